"""Exact ranks and quantiles without moving an entire group into a single task.

Spark's ``percentile`` holds a group's distinct values in memory, and ``percent_rank`` sorts a
group in one task. This module first aggregates rows to counts per value, then computes cumulative
counts at two levels: within narrow value bands, and across the band totals.
Without grouping keys Spark warns about an unpartitioned window, but it holds only the band totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    log1p,
    signum,
    when,
)

from jobloom.operators.balance import HotKeys
from jobloom.operators.keyed import join_null_safe

# Bands are about 0.4% wide, so a group has fewer than 400,000 over the full range of doubles.
_BANDS_PER_LOG_UNIT = 256
IQR_MULTIPLIER = 1.5


def count_values(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Return the row count or total weight ``n`` for each group and non-null ``value``."""
    n = count("*") if weight is None else F.sum(weight)
    counts = df.groupBy(*keys, col(value_col).cast("double").alias("value")).agg(
        n.alias("n")
    )
    return counts.filter(col("value").isNotNull())


def rank_values(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``below``, the number of rows in the group with a lower value, and the group ``total``."""
    value = col("value")
    band = floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    band_keys = [*keys, "_band"]
    banded = counts.withColumn("_band", band)

    running_window = Window.partitionBy(*keys).orderBy("_band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        banded.groupBy(*band_keys)
        .agg(F.sum("n").alias("n"))
        .select(
            *band_keys,
            (F.sum("n").over(running_window) - col("n")).alias("_offset"),
            F.sum("n").over(full_window).alias("total"),
        )
    )
    rank_in_band = F.sum("n").over(
        Window.partitionBy(*band_keys).orderBy("value")
    ) - col("n")
    return (
        join_null_safe(banded.withColumn("below", rank_in_band), offsets, band_keys)
        .withColumn("below", col("below") + col("_offset"))
        .drop("_band", "_offset")
    )


def rank_values_skew_aware(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank materialized counts like ``rank_values``, banding only groups too large to sort.

    A small group has nearly as many bands as values, so groups with at most a quarter of the
    average rows per task are ranked directly, in a single shuffle.
    """
    large_groups, small_groups = HotKeys.of(counts, keys).split(counts)
    running_window = Window.partitionBy(*keys).orderBy("value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        "below": F.sum("n").over(running_window) - col("n"),
        "total": F.sum("n").over(full_window),
    }
    return rank_values(large_groups, keys).unionByName(
        small_groups.withColumns(rank_cols)
    )


def quantile(p: float) -> Column:
    """Aggregate ranked values to the linearly interpolated quantile at position p * (n - 1)."""
    position = (col("total") - 1) * p
    lower = F.max(when(col("below") <= floor(position), col("value")))
    upper = F.max(when(col("below") <= ceil(position), col("value")))
    return when(upper > lower, lower + (upper - lower) * F.max(position % 1)).otherwise(
        lower
    )


def compute_quartiles(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``q1``, ``median`` and ``q3`` for each group of ranked values."""
    return ranked.groupBy(*keys).agg(
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
    )


def is_outlier(value: Column) -> Column:
    """Check whether the value is outside Tukey's fences, using the ``q1`` and ``q3`` columns."""
    fence_offset = (col("q3") - col("q1")) * IQR_MULTIPLIER
    return (value < col("q1") - fence_offset) | (value > col("q3") + fence_offset)


def compute_box_statistics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per group: ``n``, quartiles, whiskers and the outlier count."""
    quartiles = compute_quartiles(rank_values(counts, keys), keys)
    outlier_flag = is_outlier(col("value"))
    inlier_value = when(~outlier_flag, col("value"))
    return (
        join_null_safe(counts, quartiles, keys)
        .groupBy(*keys, "q1", "median", "q3")
        .agg(
            F.sum("n").alias("n"),
            least(F.min(inlier_value), "q1").alias("whisker_lo"),
            greatest(F.max(inlier_value), "q3").alias("whisker_hi"),
            F.sum(when(outlier_flag, col("n")).otherwise(0)).alias("outliers"),
        )
        .select(
            *keys, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers"
        )
    )
