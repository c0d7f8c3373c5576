"""Approximate statistics with error bounds, using fixed-size sketches and bootstrap resampling."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from jobloom.analytics.measures import (
    SALARY,
    explode_skills,
    location_or_unknown,
    count_jobs_by_salary,
)
from jobloom.functions.dates import utc_month
from jobloom.functions.fields import normalise_employer_name
from jobloom.functions.skills import skill_group
from jobloom.operators.versions import get_current_jobs
from jobloom.sources.storage import checkpoint

SALARY_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
DISTINCT_COUNTS = ("urls", "employers", "skills")
ALL_PERIODS = "all"

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14
# Sketches are merged in two stages, so no single task receives one from every input partition.
_MERGE_GROUPS = 64
_STABLE_DECIMALS = 9


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def approx_salary_quantiles(jobs: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate salary quantiles per city and experience level.

    Each quantile is an observed salary within ``rank_error`` of the target rank.
    """
    quantiles = percentile_approx(
        SALARY, list(SALARY_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        jobs.groupBy(location_or_unknown(), "experience_level")
        .agg(count(SALARY).alias("n"), quantiles.alias("bands"))
        .filter(F.col("n") > 0)
        .withColumns(
            {name: F.col("bands")[index] for index, name in enumerate(SALARY_QUANTILES)}
        )
        .drop("bands")
    )


def build_monthly_summaries(jobs: DataFrame) -> DataFrame:
    """Build monthly job counts and HyperLogLog sketches of URLs, employers and skills.

    ``deliveries`` holds a checksum of the month's scrapes, used to detect redelivered batches.
    """
    exploded = jobs.select(
        utc_month(F.col("scraped_at")).alias("period"),
        _merge_group(),
        xxhash64("job_url").alias("url"),
        xxhash64("posting_id", "job_url", "scraped_at")
        .cast("decimal(28,0)")
        .alias("scrape"),
        normalise_employer_name(F.col("company")).alias("employer"),
        "skill_list",
    ).select("*", posexplode_outer("skill_list").alias("position", "skill"))
    is_first_job_row = coalesce("position", lit(0)) == 0
    sketch_inputs = {
        "urls": when(is_first_job_row, F.col("url")),
        "employers": when(is_first_job_row, F.col("employer")),
        "skills": F.col("skill"),
    }
    partial_summaries = exploded.groupBy("period", "merge_group").agg(
        count_if(is_first_job_row).alias("jobs"),
        F.sum(when(is_first_job_row, F.col("scrape"))).alias("checksum"),
        *[
            hll_sketch_agg(col, _HLL_PRECISION).alias(name)
            for name, col in sketch_inputs.items()
        ],
    )
    return _merge_summaries(partial_summaries, deliveries=array(F.sum("checksum")))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries that have the same ``period``."""
    return _merge_summaries(summaries, deliveries=flatten(collect_list("deliveries")))


def _merge_summaries(summaries: DataFrame, deliveries: Column) -> DataFrame:
    sketches = [hll_union_agg(name).alias(name) for name in DISTINCT_COUNTS]
    agg_exprs = F.sum("jobs").alias("jobs"), *sketches, deliveries.alias("deliveries")
    return summaries.groupBy("period").agg(*agg_exprs)


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct counts per period and across all periods, using only the summaries."""
    periods = explode(array("period", lit(ALL_PERIODS)))
    merged = merge_summaries(summaries.withColumn("period", periods)).drop("deliveries")
    return merged.withColumns(
        {name: hll_sketch_estimate(name) for name in DISTINCT_COUNTS}
    )


def approx_top_skills(jobs: DataFrame, error: float = 0.001) -> DataFrame:
    """Estimate counts of the most frequent skills, using memory independent of vocabulary size.

    As fractions of all skill mentions: counts are off by at most ``error``, skills at or above
    ``2 * error`` are always reported, and skills below ``error`` never are. The frequent-items
    sketches and top-k truncation each lose under ``error / 4``, allowing a ``1.5 * error`` cutoff.
    """
    top_k = expr(f"approx_top_k(skill, {round(4 / error)}, {round(16 / error)})").alias(
        "top"
    )
    mentions = explode_skills(jobs.select(_merge_group(), "skill_list"), "merge_group")
    partials = checkpoint(
        mentions.groupBy("merge_group").agg(top_k, count("*").alias("mentions"))
    )
    return (
        partials.select(inline("top"))
        .groupBy(F.col("item").alias("skill"))
        .agg(F.sum("count").alias("jobs"))
        .filter(F.col("jobs") >= partials.agg(F.sum("mentions")).scalar() * 1.5 * error)
    )


def _bootstrap_means(counts: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Compute the ``mean`` of each bootstrap resample per skill group.

    In the Poisson bootstrap, a salary shared by n jobs is drawn Poisson(n) times, independently of
    the others. Each task can therefore resample its own salary counts, at a cost independent of the
    job count. Draws are seeded per group and salary, so they don't depend on partitioning.
    """

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group_totals = defaultdict(lambda: np.zeros((resamples, 2)))
        for batch in batches:
            for row in batch.itertuples():
                draws = np.random.default_rng(row.seed % 2**64).poisson(
                    row.n, resamples
                )
                group_totals[row.skill_group] += np.outer(draws, [1, row.value])
        for group, totals in group_totals.items():
            pdf = pd.DataFrame(totals, columns=["drawn", "total"])
            yield pdf.assign(skill_group=group, resample=pdf.index)

    mean = F.round(try_divide(F.sum("total"), F.sum("drawn")), _STABLE_DECIMALS)
    return (
        counts.withColumn("seed", xxhash64("skill_group", "value", lit(seed)))
        .mapInPandas(
            resample, "drawn double, total double, skill_group string, resample long"
        )
        .groupBy("skill_group", "resample")
        .agg(mean.alias("mean"))
    )


def bootstrap_salary_intervals(
    jobs: DataFrame, confidence: float = 0.95, resamples: int = 2000, seed: int = 0
) -> DataFrame:
    """Compute bootstrap confidence intervals for current jobs' mean salary per skill group."""
    current = get_current_jobs(
        jobs.withColumn("skill_group", skill_group()), "skill_group", SALARY
    )
    counts = checkpoint(count_jobs_by_salary(current, "skill_group"))
    ci_quantiles = {"ci_lo": (1 - confidence) / 2, "ci_hi": (1 + confidence) / 2}
    intervals = (
        _bootstrap_means(counts, resamples, seed)
        .groupBy("skill_group")
        .agg(*[percentile("mean", q).alias(bound) for bound, q in ci_quantiles.items()])
    )
    stats = counts.groupBy("skill_group").agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("avg_salary"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    clamped = {
        bound: least(greatest(bound, "lowest"), "highest") for bound in ci_quantiles
    }
    return (
        stats.join(intervals, "skill_group")
        .withColumns(clamped)
        .drop("lowest", "highest")
    )
