"""Similarity search that avoids all-pairs comparison."""

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_min,
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    left,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from jobloom.functions.text import fingerprint
from jobloom.operators.balance import (
    Lookup,
    get_shuffle_partitions,
    repartition_small_scan,
)
from jobloom.operators.baskets import encode_baskets, explode_baskets
from jobloom.operators.graph import build_star_edges
from jobloom.operators.tile_scores import score_neighbours, score_tiles
from jobloom.sources.storage import materialize

_BUCKET_KEYS = ("block", "shared")
_ROWS_PER_CALL = 20_000
_MATCH_SCHEMA = "id long, match_id long, similarity double"

_HASHES_PER_BAND = 10
_BANDS_PER_DOUBLING = 4
_NUM_NEIGHBOURS = 16


def explode_one_edit_patterns(names: DataFrame, column: str) -> DataFrame:
    """Emit one row per wildcard ``pattern`` of each name; names sharing one are within one edit.

    A pattern either replaces one character with a wildcard or inserts a wildcard next to it.
    """
    name = col(column)
    edit_positions = explode(sequence(lit(0), length(name) * 2))
    prefix_len = shiftright("place", 1)
    skip_len = col("place") % 2
    pattern = concat_ws(
        ":", prefix_len, left(name, prefix_len), substr(name, prefix_len + skip_len + 1)
    )
    exploded = repartition_small_scan(names).withColumn("place", edit_positions)
    return exploded.withColumn("pattern", fingerprint(pattern)).drop("place")


def build_one_edit_edges(names: DataFrame, column: str) -> DataFrame:
    """Build edges (``a``, ``b``) connecting names one insertion, deletion or substitution apart."""
    return build_star_edges(explode_one_edit_patterns(names, column), "pattern", column)


def find_most_similar(
    sets: DataFrame, threshold: float, bucket_size: int = 4096, max_exact_size: int = 16
) -> DataFrame:
    """For each query set, find the candidate in its block with the highest Jaccard similarity.

    ``sets`` has a unique ``id``, a blocking key ``block``, distinct ``items`` and ``is_offer``,
    which is true for candidates and false for queries. The result has ``id``, ``match_id`` and the
    exact ``similarity`` for queries that reach ``threshold``. The best match is guaranteed for
    queries of up to ``max_exact_size`` items. Larger ones have too many subsets for an exact search,
    so their best match is found with high probability. ``bucket_size`` tunes performance.
    """
    members = materialize(_encode_sets(sets), "sets")
    size = col("size")
    is_candidate = col("is_offer")
    small_sets = members.filter(
        when(is_candidate, size * threshold).otherwise(size) <= max_exact_size
    )
    large_sets = members.filter(
        when(is_candidate, size / threshold).otherwise(size) > max_exact_size
    )
    matches = _match_by_prefix_filter(small_sets, threshold, bucket_size)
    if not large_sets.filter(~is_candidate).isEmpty():
        score_batches = partial(score_neighbours, offers_per_tile=_NUM_NEIGHBOURS)
        matches.append(
            sort_by_minhash(large_sets).mapInPandas(score_batches, _MATCH_SCHEMA)
        )
    return (
        reduce(DataFrame.union, matches)
        .filter(col("similarity") >= threshold)
        .groupBy("id")
        .agg(F.max(struct("similarity", "match_id")).alias("best"))
        .select("id", "best.match_id", "best.similarity")
    )


def _encode_sets(sets: DataFrame) -> DataFrame:
    """Encode each set's items as integer IDs in ``rest``, least frequent first.

    Items found only in queries or only in candidates can't overlap, so they count only towards
    ``size``. Candidates that are otherwise identical are deduplicated.
    """
    item_ids = (
        explode_baskets(sets)
        .groupBy("skill")
        .agg(count("*").alias("sets"), count_if("is_offer").alias("offers"))
        .filter(col("offers").between(1, col("sets") - 1))
        .orderBy("sets", "skill")
        .select("skill", monotonically_increasing_id().alias("item"))
    )
    sets_with_size = sets.select(
        "id", "block", "is_offer", F.size("items").alias("size"), "items"
    )
    return (
        encode_baskets(sets_with_size, Lookup.of(item_ids, "item-order"))
        .groupBy(
            "block", "is_offer", "size", "items", when(~col("is_offer"), col("id"))
        )
        .agg(F.min("id").alias("id"))
        .selectExpr("id", "block", "is_offer", "size", "items AS rest")
    )


def sort_by_minhash(members: DataFrame) -> DataFrame:
    """Replicate the sets per ``band`` and sort by MinHash signature to colocate similar sets.

    This is an LSH forest (Bawa et al., 2005): the candidates nearest to a query in sort order share
    the longest signature prefix with it. More candidates make it likelier that a good match is
    displaced, so the number of bands grows logarithmically with the candidate count.
    """
    num_candidates = members.filter("is_offer").count()
    num_bands = math.ceil(_BANDS_PER_DOUBLING * math.log2(num_candidates + 2))

    def compute_minhash(seed: Column) -> Column:
        return array_min(transform("rest", lambda item: F.hash(item, "band", seed)))

    signature = transform(sequence(lit(1), lit(_HASHES_PER_BAND)), compute_minhash)
    sort_keys = ("block", "band", "hashes", xxhash64("id", "band"))
    return (
        members.withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .withColumn("hashes", signature)
        .repartitionByRange(get_shuffle_partitions(members.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("hashes")
    )


def _match_by_prefix_filter(
    members: DataFrame, threshold: float, bucket_size: int
) -> list[DataFrame]:
    """Return DataFrames of scored pairs that together include every query's best match.

    Sets are bucketed by the first item they could share with a qualifying match (prefix filtering,
    Bayardo et al., 2007). Queries are compared with all of a bucket's candidates only if there are
    at most ``bucket_size``. Larger buckets are split repeatedly by the next shared item. Among
    their candidates that share no further items the shortest is the most similar, so only that one
    needs scoring.
    """
    is_oversized = col("offers") > bucket_size
    members = members.selectExpr(
        "*", "CAST(array() AS array<long>) AS shared", "0d AS best"
    )
    leaf_buckets, matches = [], []
    while True:
        members = materialize(_extend_prefixes(members, threshold), "buckets")
        bucket_counts = Lookup.of(_find_two_sided_buckets(members), "bucket-sizes")
        bucketed = bucket_counts.join(members, _BUCKET_KEYS)
        leaf_buckets.append((bucketed.filter(~is_oversized), members.count()))
        if bucket_counts.rows.filter(is_oversized).isEmpty():
            break
        members = _score_shortest_candidate(
            bucketed.filter(is_oversized).select(*members.columns)
        )
        matches.append(
            members.filter("NOT is_offer").select("id", "match_id", "similarity")
        )
        members = members.withColumn("best", greatest("best", "similarity"))

    leaf_dfs, row_counts = zip(*leaf_buckets)
    return [
        *matches,
        _find_best_matches_in_tiles(
            reduce(DataFrame.union, leaf_dfs), bucket_size, sum(row_counts)
        ),
    ]


def _extend_prefixes(members: DataFrame, threshold: float) -> DataFrame:
    """Extend the ``shared`` prefix by each item that leaves enough of ``rest`` to beat ``best``."""
    size = col("size")
    min_overlap = greatest(ceil(size * threshold - 1e-9), floor(size * col("best")) + 1)
    max_skips = (F.size("shared") + F.size("rest") - min_overlap).cast("int")
    prefix_items = posexplode(F.slice("rest", 1, greatest(max_skips + 1, lit(0))))
    return members.select("*", prefix_items.alias("position", "item")).select(
        *("id", "is_offer", "size", "best", "block"),
        array_append("shared", col("item")).alias("shared"),
        F.slice("rest", col("position") + 2, F.size("rest")).alias("rest"),
    )


def _find_two_sided_buckets(members: DataFrame) -> DataFrame:
    counts = count_if("is_offer").alias("offers"), count_if(~col("is_offer")).alias(
        "seekers"
    )
    return (
        members.groupBy(*_BUCKET_KEYS).agg(*counts).filter("offers > 0 AND seekers > 0")
    )


def _score_shortest_candidate(members: DataFrame) -> DataFrame:
    """Add the ``match_id`` and ``similarity`` of the bucket's shortest candidate to each query.

    The similarity is exact in the bucket whose ``shared`` prefix holds the pair's first common
    items. Other buckets underestimate it, so their scores never affect the best match.
    """
    shortest = F.min(struct("size", "id", "rest")).alias("offer")
    candidates = Lookup.of(
        members.filter("is_offer").groupBy(*_BUCKET_KEYS).agg(shortest), "short-offers"
    )
    overlap = F.size("shared") + F.size(array_intersect("rest", "offer.rest"))
    similarity = overlap / (col("size") + col("offer.size") - overlap)
    scores = {
        "match_id": col("offer.id"),
        "similarity": when(~col("is_offer"), similarity),
    }
    return candidates.join(members, _BUCKET_KEYS).withColumns(scores)


def _find_best_matches_in_tiles(
    members: DataFrame, tile_size: int, row_count: int
) -> DataFrame:
    """Split buckets into tiles of about ``tile_size`` rows per side and score many per UDF call."""
    for side, is_on_side in {
        "offers": col("is_offer"),
        "seekers": ~col("is_offer"),
    }.items():
        num_salts = ceil(col(side) / tile_size)
        salt = pmod(xxhash64("id"), num_salts)
        all_salts = sequence(lit(0), num_salts - 1)
        assigned_salts = when(is_on_side, array(salt)).otherwise(all_salts)
        members = members.withColumn(f"piece_of_{side}", explode(assigned_salts))
    tile = (
        struct(*_BUCKET_KEYS, "piece_of_offers", "piece_of_seekers")
        .cast("string")
        .alias("tile")
    )
    num_calls = row_count // _ROWS_PER_CALL + 1
    return (
        members.select(
            tile, "id", "is_offer", "size", "rest", F.size("shared").alias("depth")
        )
        .withColumn("call", pmod(xxhash64("tile"), num_calls))
        .repartition(
            min(num_calls, get_shuffle_partitions(members.sparkSession)), "call"
        )
        .groupBy("call")
        .applyInPandas(score_tiles, _MATCH_SCHEMA)
    )
