"""Market basket analysis of job skill lists.

Jobs with identical lists are aggregated into one weighted basket, and infrequent skills are pruned
before candidate generation. Combinations are only generated within a single job's skill list.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    try_divide,
)

from jobloom.operators.balance import Lookup, get_shuffle_partitions
from jobloom.sources.storage import RollingCheckpoint, materialize

TOTAL_COLUMNS = ("jobs", "salaried_jobs", "salary_sum")
_PAIR_TILE_SIZE = 256


def job_totals() -> list[Column]:
    """Return aggregate expressions that compute ``TOTAL_COLUMNS`` from job rows."""
    return [
        count("*").alias("jobs"),
        count("salary_lpa_min").alias("salaried_jobs"),
        F.sum("salary_lpa_min").alias("salary_sum"),
    ]


def summed_totals() -> list[Column]:
    """Return aggregate expressions that sum ``TOTAL_COLUMNS`` over pre-aggregated rows."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def average_salary() -> Column:
    return try_divide("salary_sum", "salaried_jobs").alias("avg_salary")


def build_skill_baskets(jobs: DataFrame) -> DataFrame:
    """Materialize each distinct skill list, even if empty, as ``items`` with an ID and totals."""
    grouped = jobs.groupBy(col("skill_list").alias("items"))
    basket_id = F.min("posting_id").alias("basket_id")
    return materialize(grouped.agg(basket_id, *job_totals()), "baskets")


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per basket and ``skill``."""
    return baskets.withColumn("skill", explode("items")).drop("items")


def encode_baskets(baskets: DataFrame, vocabulary: Lookup) -> DataFrame:
    """Encode skills as sorted vocabulary ``item`` values, dropping out-of-vocabulary skills."""
    group_columns = [name for name in baskets.columns if name != "items"]
    matched_df = vocabulary.join(explode_baskets(baskets), ["skill"])
    return matched_df.groupBy(*group_columns).agg(
        sort_array(collect_list("item")).alias("items")
    )


def common_skills(baskets: DataFrame, min_jobs: int) -> DataFrame:
    """Return each ``skill`` that appears in at least ``min_jobs`` jobs, with its job count."""
    counts = explode_baskets(baskets).groupBy("skill").agg(F.sum("jobs").alias("jobs"))
    return counts.filter(col("jobs") >= min_jobs)


def aggregate_item_pairs(
    baskets: DataFrame, total_columns: Sequence[str] = TOTAL_COLUMNS
) -> DataFrame:
    """Sum ``total_columns`` for each item pair ``a`` < ``b`` that co-occurs in a basket.

    Large baskets are split into tiles so that no single task has to generate all of their pairs.
    """
    basket_size = size("items")
    tile_starts = explode(sequence(lit(1), basket_size, lit(_PAIR_TILE_SIZE)))
    large_baskets = baskets.filter(basket_size > _PAIR_TILE_SIZE).withColumn(
        "tile", tile_starts
    )
    small_baskets = baskets.filter(basket_size <= _PAIR_TILE_SIZE).withColumn(
        "tile", lit(1)
    )
    return (
        small_baskets.union(
            large_baskets.repartition(
                get_shuffle_partitions(baskets.sparkSession), "basket_id", "tile"
            )
        )
        .select(
            "*",
            posexplode(F.slice("items", col("tile"), _PAIR_TILE_SIZE)).alias(
                "offset", "a"
            ),
        )
        .withColumn(
            "b", explode(F.slice("items", col("tile") + col("offset") + 1, basket_size))
        )
        .groupBy("a", "b")
        .agg(*[F.sum(name).alias(name) for name in total_columns])
    )


def frequent_sets(baskets: DataFrame, min_jobs: int) -> DataFrame:
    """Mine frequent itemsets of two or more skills that appear in at least ``min_jobs`` jobs.

    Each row is a sorted ``skill_set`` with its totals. Itemsets grow by one skill per pass, and
    each basket extends only its frequent itemsets. Unlike FP-growth, this computes salary totals
    along with the support counts.
    """
    frequent_items = common_skills(baskets, min_jobs).select(
        "skill", col("skill").alias("item")
    )
    pruned_baskets = encode_baskets(
        baskets, Lookup.of(frequent_items, "common-skills")
    ).filter(size("items") > 1)
    merged_baskets = materialize(
        pruned_baskets.groupBy("items").agg(*summed_totals()), "common-baskets"
    )
    prefixes = _extend_itemsets(
        merged_baskets.withColumn("skill_set", array().cast("array<string>"))
    )
    itemsets_by_level = []
    prefix_checkpoint = RollingCheckpoint("growing-sets")
    while True:
        candidates = _extend_itemsets(prefixes)
        candidate_totals = candidates.groupBy("skill_set").agg(*summed_totals())
        frequent_itemsets = Lookup.of(
            candidate_totals.filter(col("jobs") >= min_jobs), "frequent-sets"
        )
        itemsets_by_level.append(frequent_itemsets.rows)
        if frequent_itemsets.rows.isEmpty():
            return reduce(DataFrame.union, itemsets_by_level)
        extensible_candidates = candidates.filter(size("items") > 0)
        prefixes = prefix_checkpoint.store(
            frequent_itemsets.join(extensible_candidates, ["skill_set"], "semi")
        )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend ``skill_set`` by each remaining item in turn, keeping only the ``items`` after it."""
    return itemsets.select("*", posexplode("items").alias("position", "item")).select(
        array_append("skill_set", col("item")).alias("skill_set"),
        F.slice("items", col("position") + 2, size("items")).alias("items"),
        *TOTAL_COLUMNS,
    )
