"""Test generic operators against brute-force results, including hot keys and long chains."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, repeat, spark_partition_id

from jobloom.analytics import employers
from jobloom.operators import baskets, graph, quantiles, similarity, tile_scores
from jobloom.operators.balance import SALT_COLUMN, HotKeys, Lookup
from jobloom.operators.keyed import join_null_safe
from jobloom.queries import skills
from jobloom.sources.literals import create_local_dataframe
from jobloom.streaming.crawl import compute_new_delays
from tests.support import assert_same_rows, records, run_duckdb_query, collect_tuples


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")


def skewed_facts(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(3_000).selectExpr("id", key_expr)


def jaccard(left, right):
    return len(set(left) & set(right)) / len(set(left) | set(right))


def test_salting_splits_only_hot_keys_into_even_buckets(spark):
    facts = skewed_facts(spark)
    hot_keys = HotKeys.of(facts, ["key"])
    assert hot_keys.pieces.count() == 2
    max_bucket_size = (
        hot_keys.salted(facts)
        .groupBy("key", SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_bucket_size < 3_000 / 8 / 2


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    rows = [(0, "a"), (0, "b"), (4, "c"), (None, "d"), (-1, "e")]
    labels = create_local_dataframe(spark, rows, "key long, label string")
    facts = skewed_facts(spark)
    lookup = Lookup.of(labels, "labels")
    assert not lookup.fits_broadcast
    assert_same_rows(
        lookup.join(facts, ["key"], how), join_null_safe(facts, labels, ["key"], how)
    )


def test_broadcast_requires_small_uncompressed_size(spark):
    assert Lookup.of(spark.range(10), "small").fits_broadcast
    compressible_df = spark.range(300_000).select(
        "id", repeat(lit("x"), 1_000).alias("text")
    )
    assert not Lookup.of(compressible_df, "compressible").fits_broadcast


def test_quartiles_match_numpy_across_magnitudes(spark, as_if_large):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.normal(size=999) ** 9,
        "tied": rng.integers(0, 3, 50) / 1,
        None: [7.0],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    counts = quantiles.count_values(
        create_local_dataframe(spark, rows, "g string, x double"), ["g"], "x"
    )
    expected = [
        (name, *np.quantile(x, [0.25, 0.5, 0.75]).tolist())
        for name, x in groups.items()
    ]
    assert_same_rows(
        quantiles.compute_quartiles(quantiles.rank_values(counts, ["g"]), ["g"]),
        expected,
    )


def test_connected_components_of_chain_star_and_random_edges(spark, either_join):
    rng = random.Random(2)
    chain = rng.sample(range(70), 70)
    edge_rows = list(zip(chain, chain[1:])) + [(399, leaf) for leaf in range(200, 400)]
    edge_rows += [(rng.randrange(70, 200), rng.randrange(70, 200)) for _ in range(70)]
    expected = {node: frozenset([node]) for node in range(410)}
    for a, b in edge_rows:
        expected |= dict.fromkeys(expected[a] | expected[b], expected[a] | expected[b])

    edges = create_local_dataframe(spark, edge_rows, "a long, b long")
    nodes = graph.with_component(spark.range(410), "id", edges)
    actual = collect_tuples(nodes.groupBy("component").agg(collect_list("id")))
    assert sorted(sorted(ids) for _, ids in actual) == sorted(
        map(sorted, set(expected.values()))
    )


def test_ancestors_handles_deep_hierarchy_and_cycle(spark, either_join):
    rows = [(node, node - 1) for node in range(40)] + [
        (50, 51),
        (51, 52),
        (52, 50),
        (53, 50),
    ]
    expected = [(node, ancestor) for node in range(40) for ancestor in range(node + 1)]
    expected += [
        (node, ancestor) for node in range(50, 54) for ancestor in range(50, 53)
    ] + [(53, 53)]
    assert_same_rows(
        graph.ancestors(create_local_dataframe(spark, rows, "node long, parent long")),
        expected,
    )


def test_counts_all_item_pairs_in_large_basket(spark):
    rows = [(1, list(range(600)), 2), (2, [0, 599], 3)]
    baskets_df = create_local_dataframe(
        spark, rows, "basket_id long, items array<int>, jobs long"
    )
    counts = Counter(
        jobs
        for _, _, jobs in collect_tuples(
            baskets.aggregate_item_pairs(baskets_df, ["jobs"])
        )
    )
    assert counts == {2: 600 * 599 // 2 - 1, 5: 1}


def test_centrality_solves_the_pagerank_equations(spark, data_dir):
    skill_lists = run_duckdb_query(data_dir, "skill_list")["skill_list"].to_pylist()
    pair_counts = Counter(
        pair for skill_list in skill_lists for pair in combinations(skill_list, 2)
    )
    skill_index = {
        skill: n
        for n, skill in enumerate({skill for pair in pair_counts for skill in pair})
    }
    weights = np.zeros((len(skill_index), len(skill_index)))
    for (a, b), job_count in pair_counts.items():
        weights[skill_index[a], skill_index[b]] = weights[
            skill_index[b], skill_index[a]
        ] = job_count
    system = np.eye(len(skill_index)) - 0.85 * weights / weights.sum(axis=0)
    ranks = np.linalg.solve(system, np.full(len(skill_index), 0.15 / len(skill_index)))

    actual = sorted(
        collect_tuples(skills.skill_centrality(spark, data_dir)),
        key=lambda row: skill_index[row[0]],
    )
    assert [row[1] for row in actual] == (weights > 0).sum(axis=0).tolist()
    assert [row[2] for row in actual] == pytest.approx(ranks, rel=1e-8)


def test_pagerank_of_star_graph_with_salted_hub(spark):
    num_leaves = 500
    edges = spark.range(1, num_leaves + 1).selectExpr(
        "0L AS a", "id AS b", "1 AS weight"
    )
    hub_rank = (1 + 0.85 * num_leaves) / (num_leaves + 1) / 1.85
    actual = sorted(collect_tuples(graph.pagerank(edges)))
    assert [row[1] for row in actual] == [num_leaves] + [1] * num_leaves
    assert [row[2] for row in actual] == pytest.approx(
        [hub_rank] + [(1 - hub_rank) / num_leaves] * num_leaves, 1e-8
    )


@pytest.mark.parametrize(("bucket_size", "short_size"), [(4096, 16), (2, 16), (3, 5)])
def test_similarity_search_is_exact_across_tuning_parameters(
    spark, bucket_size, short_size
):
    rng = random.Random(3)
    common = [f"c{n}" for n in range(9)]
    rare = [f"r{n}" for n in range(90)]

    def sample_items():
        start = rng.randrange(88)
        return (
            rng.sample(common, rng.randrange(1, 7))
            + rare[start : start + rng.randrange(6)]
        )

    rows = [
        (set_id, rng.randrange(2), rng.random() < 0.5, sample_items())
        for set_id in range(700)
    ]
    sets = create_local_dataframe(
        spark, rows, "id long, block int, is_offer boolean, items array<string>"
    )
    actual = collect_tuples(
        similarity.find_most_similar(sets, 0.5, bucket_size, short_size)
    )

    best_scores = {
        set_id: max(
            jaccard(items, candidate[3])
            for candidate in rows
            if candidate[1:3] == (block, True)
        )
        for set_id, block, is_candidate, items in rows
        if not is_candidate
    }
    assert {row[0]: row[2] for row in actual} == {
        n: s for n, s in best_scores.items() if s >= 0.5
    }
    for query_id, match_id, score in actual:
        assert rows[match_id][1:3] == (rows[query_id][1], True)
        assert jaccard(rows[query_id][3], rows[match_id][3]) == score


def make_long_skill_lists(spark, count):
    """Generate lists of 18 out of 60 skills; every fourth list is a variant of the previous one."""
    rng = random.Random(count)
    vocabulary = [f"s{n}" for n in range(60)]
    rows = []
    for set_id in range(count):
        shared = rng.sample(rows[-1][3], rng.randint(12, 15)) if set_id % 4 == 1 else []
        others = rng.sample(
            [skill for skill in vocabulary if skill not in shared], 18 - len(shared)
        )
        rows.append((set_id, 0, set_id % 2 == 0, shared + others))
    schema = "id long, block int, is_offer boolean, items array<string>"
    return rows, create_local_dataframe(spark, rows, schema)


def test_similarity_search_has_high_recall_on_long_lists(spark):
    rows, sets = make_long_skill_lists(spark, 4000)
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(similarity.find_most_similar(sets, 0.5))
    }
    candidates = [set(row[3]) for row in rows[::2]]
    overlaps = {
        row[0]: max(map(len, map(set(row[3]).intersection, candidates)))
        for row in rows[1::2]
    }
    best_scores = {
        query_id: overlap / (36 - overlap)
        for query_id, overlap in overlaps.items()
        if overlap >= 12
    }
    assert all(
        jaccard(rows[n][3], rows[match_id][3]) == score
        for n, (match_id, score) in actual.items()
    )
    assert sum(
        best_scores[query_id] == score for query_id, (_, score) in actual.items()
    ) >= 0.95 * len(best_scores)


def test_comparisons_scale_linearly_with_number_of_long_lists(spark):
    def count_comparisons(num_lists):
        members = make_long_skill_lists(spark, num_lists)[1].withColumnRenamed(
            "items", "rest"
        )
        ordered = similarity.sort_by_minhash(members).drop("rest").toPandas()
        candidate_flags = ordered.groupby(
            tile_scores.assign_neighbour_tiles(ordered, 16)
        ).is_offer
        return (
            candidate_flags.sum() * (candidate_flags.size() - candidate_flags.sum())
        ).sum()

    assert count_comparisons(4000) < 2.3 * count_comparisons(2000)


def test_hot_reposts_are_deduplicated_before_join(spark, as_if_large, monkeypatch):
    bucket_sizes, original_salted = [], HotKeys.salted

    def record_bucket_sizes(hot_keys, facts, spread_by=()):
        salted_df = original_salted(hot_keys, facts, spread_by)
        bucket_sizes.extend(
            row["count"]
            for row in salted_df.groupBy(*hot_keys.keys, SALT_COLUMN).count().collect()
        )
        return salted_df

    monkeypatch.setattr(HotKeys, "salted", record_bucket_sizes)
    postings = spark.range(9000).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS job_url",
        "'Acme' AS company",
        "rpad(string(if(id % 3 < 2, 0, id)), 200, 'x') AS job_description",
    )
    assert employers.repost_groups(postings).filter("group_size = 3001").count() == 3001
    assert max(bucket_sizes) < 9000 / 12


def test_hot_url_pairs_are_distributed_across_partitions(spark, as_if_large):
    events = spark.range(900).selectExpr(
        "id % 2 = 0 AS is_card",
        "id",
        "string(if(id < 300, 0, id)) AS job_url",
        *("0L AS at", "true AS succeeded", "0L AS day"),
    )
    pairs = compute_new_delays(events, events.limit(0))
    partition_sizes = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 150 * 150
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


def test_comparable_jobs_have_highest_similarity(spark, data_dir):
    current_jobs = records(run_duckdb_query(data_dir, "newest_jobs"))
    jobs = {job["posting_id"]: job for job in current_jobs if job["skill_list"]}
    candidates = [job for job in jobs.values() if job["salary_lpa_min"] is not None]

    def score_pair(job, candidate):
        same_level = job["experience_level"] == candidate["experience_level"]
        return jaccard(job["skill_list"], candidate["skill_list"]) if same_level else 0

    query_jobs = [job for job in jobs.values() if job["salary_lpa_min"] is None]
    best_scores = {
        job["posting_id"]: max(score_pair(job, candidate) for candidate in candidates)
        for job in query_jobs
    }
    actual = collect_tuples(skills.comparable_salaried_jobs(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(
        key for key in best_scores if best_scores[key] >= 0.5
    )
    for query_id, match_id, score, salary in actual:
        assert (
            score == best_scores[query_id] == score_pair(jobs[query_id], jobs[match_id])
        )
        assert salary == jobs[match_id]["salary_lpa_min"]
