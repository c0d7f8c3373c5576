"""Test SimHash fingerprints, anchor bucketing and grouping against an all-pairs comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from jobloom.llm import queries, simhash
from jobloom.llm.simhash import (
    HammingCover,
    find_similar_fingerprint_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from jobloom.sources.literals import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_corpus_df,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples


def slow_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [
        xxhash.xxh64(b" ".join(words[start : start + 3]), seed=42).intdigest()
        for start in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in bit_columns),
        2,
    )


def reference_groups(fingerprints: list[int]) -> list[int]:
    groups = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and groups[a] != groups[
            b
        ]:
            low, high = sorted([groups[a], groups[b]])
            groups = [low if group == high else group for group in groups]
    return groups


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_pairs(fingerprints: set[int], max_distance: int) -> list[tuple[int, int]]:
    pairs = combinations(sorted(fingerprints, key=signed), 2)
    return [
        (signed(a), signed(b)) for a, b in pairs if (a ^ b).bit_count() <= max_distance
    ]


def make_fingerprints_df(spark, fingerprints: set[int]):
    return create_local_dataframe(
        spark, [(signed(value),) for value in fingerprints], "fingerprint long"
    )


@pytest.mark.parametrize(
    ("parity_bits", "distance"), [(5, 2), (6, 2), (3, 4), (5, 3), (4, 0)]
)
def test_finds_each_pair_within_hamming_distance_once(spark, parity_bits, distance):
    rng = random.Random(parity_bits)
    fingerprints = {0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(10))}
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    actual = find_similar_fingerprint_pairs(
        make_fingerprints_df(spark, fingerprints), distance, HammingCover(parity_bits)
    )
    assert_same_rows(actual, reference_pairs(fingerprints, distance))


def test_splits_skewed_anchor_bucket_without_losing_pairs(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(3)
    # Equal halves cancel out when folded, so a third of the fingerprints map to anchor zero.
    skewed = [half | half << 31 for half in range(600)]
    fingerprints = {*skewed, *(rng.getrandbits(64) for _ in range(600))}
    fingerprints |= {
        value ^ sum(1 << bit for bit in rng.sample(range(64), 2)) for value in skewed
    }
    original_join = simhash._meetings
    max_bucket_sizes = []

    def spy_join(probe_df, index_df, *args):
        max_bucket_sizes.append(
            max(
                count for _, count in collect_tuples(index_df.groupBy("anchor").count())
            )
        )
        return original_join(probe_df, index_df, *args)

    monkeypatch.setattr(simhash, "_meetings", spy_join)
    assert_same_rows(
        find_similar_fingerprint_pairs(make_fingerprints_df(spark, fingerprints)),
        reference_pairs(fingerprints, 2),
    )
    assert len(max_bucket_sizes) == 2
    assert max(max_bucket_sizes) <= 128


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_candidate_filter_has_no_false_negatives(spark, distance):
    rng, fingerprints = random.Random(distance), {0, 1, 2**64 - 1, 2**63 - 1}
    for bits in combinations(range(64), distance):
        value = rng.getrandbits(64)
        fingerprints |= {value, value ^ sum(1 << bit for bit in bits)}
    candidates_df = simhash._filter_candidate_fingerprints(
        make_fingerprints_df(spark, fingerprints), distance
    )
    assert sorted(collect_tuples(candidates_df)) == sorted(
        (signed(value),) for value in fingerprints
    )


def test_unrelated_texts_skip_anchor_probing_and_grouping(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(5)
    article = random_text(rng, 3000)
    variants = (f"{article} edit {n}" for n in range(100))
    near_duplicate = next(
        text for text in variants if slow_fingerprint(text) != slow_fingerprint(article)
    )
    # Synthetic texts with no words in common.
    unrelated_rows = [
        (doc_id, f"a{doc_id} b{doc_id} c{doc_id}") for doc_id in range(10, 210)
    ]
    edge_case_rows = [
        (None, article),
        (2, near_duplicate),
        (2, "same id"),
        (None, "no id"),
        (4, None),
        (3, ""),
    ]
    original_visits = HammingCover.visits
    original_with_component = simhash.with_component
    row_counts = {}

    def spy_visits(cover, fingerprints_df, radius):
        row_counts["visitors"] = fingerprints_df.count()
        return original_visits(cover, fingerprints_df, radius)

    def spy_with_component(fingerprints_df, *args):
        row_counts["grouped"] = fingerprints_df.count()
        return original_with_component(fingerprints_df, *args)

    monkeypatch.setattr(HammingCover, "visits", spy_visits)
    monkeypatch.setattr(simhash, "with_component", spy_with_component)
    groups = find_near_duplicate_groups(
        make_corpus_df(spark, edge_case_rows + unrelated_rows)
    ).drop("fingerprint")
    expected = [(None, 2), (2, 2), (2, 2), (None, None), (4, 3), (3, 3)]
    assert_same_rows(
        groups, expected + [(doc_id, doc_id) for doc_id, _ in unrelated_rows]
    )
    assert row_counts == {"visitors": 2, "grouped": 3}


def test_groups_near_duplicates_transitively(spark, as_if_large):
    rng = random.Random(1)
    words = random_text(rng, 1500).split()
    revisions = []
    for _ in range(40):
        words[rng.randrange(len(words))] = "edit"
        revisions.append(" ".join(words))
    texts = [
        *EDGE_CASE_TEXTS,
        *revisions,
        "Two WORDS",
        "two\twords",
        "Ä b",
        "ä b",
        random_text(rng, 30_000),
    ]
    texts += ["one third of the rows are copies"] * 27
    rng.shuffle(texts)
    fingerprints = list(map(slow_fingerprint, texts))
    groups = reference_groups(fingerprints)
    assert any(
        (fingerprints[n] ^ fingerprints[group]).bit_count() > 2
        for n, group in enumerate(groups)
    )
    expected = zip(range(len(texts)), map(signed, fingerprints), groups)
    assert_same_rows(find_near_duplicate_groups(corpus(spark, texts)), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (3, "A B C"),
        (3, "A B C"),
        (None, "a b c"),
        (3, "same id, other text"),
    ]
    rows += [
        (None, "no id at all"),
        (None, "no id at all"),
        (9, None),
        (8, ""),
        (10, " "),
    ]
    expected = [
        (3, "A B C"),
        (3, "same id, other text"),
        (None, "no id at all"),
        (8, ""),
    ]
    assert_same_rows(drop_near_duplicates(make_corpus_df(spark, rows)), expected)
    groups = collect_tuples(
        find_near_duplicate_groups(make_corpus_df(spark, rows)).select(
            "doc_id", "component_id"
        )
    )
    assert_same_rows(
        groups, zip([row[0] for row in rows], [3, 3, 3, 3, 3, None, None, 8, 8, 8])
    )


def test_assigns_group_ids_without_text_hash_column(spark, as_if_large, capsys):
    rows = [
        (7, "a b c"),
        (7, "A B C"),
        (None, "a  b c"),
        (7, "other"),
        (None, None),
        (None, ""),
    ]
    groups = find_near_duplicate_groups(make_corpus_df(spark, rows))
    groups.explain("formatted")
    assert "text_hash" not in capsys.readouterr().out
    expected = zip([row[0] for row in rows], [7, 7, 7, 7, None, None])
    assert_same_rows(groups.drop("fingerprint"), expected)


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    doc_ids = [row["doc_id"] for row in sample_documents]
    fingerprints = [slow_fingerprint(row["text"]) for row in sample_documents]
    groups = [doc_ids[root_index] for root_index in reference_groups(fingerprints)]
    expected = zip(doc_ids, [f"{value:016x}" for value in fingerprints], groups)
    assert_same_rows(queries.find_simhash_groups(spark, sample_dir), expected)
