"""Statistics for exploratory charts: missing values, distributions, box plots and correlations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    size,
    sqrt,
    stack,
    try_divide,
    when,
)

from jobloom.analytics.measures import (
    SALARY,
    WEIGHT,
    job_count,
    count_jobs_by_salary,
    aggregate_job_weights,
)
from jobloom.analytics.reports import count_jobs_by, skill_demand
from jobloom.functions.fields import KNOWN_LEVELS
from jobloom.operators.keyed import join_null_safe
from jobloom.operators.quantiles import (
    compute_box_statistics,
    count_values,
    rank_values,
)
from jobloom.skill_model import ADVANCED, BI, CORE, LAYERS, get_column_names
from jobloom.sources.schemas import JOB_SCHEMA
from jobloom.sources.storage import checkpoint

PREVIEW_ROWS = 5
HISTOGRAM_BINS = 20
BOX_PLOT_SCORES = (CORE.column, ADVANCED.column)
SALARY_FACTORS = (*get_column_names(LAYERS), "experience_min")


def _unpivot(columns: dict[str, Column], label_col: str, value_col: str) -> Column:
    """Build a ``stack`` expression that produces one row per named column."""
    stack_args = [
        arg for name, column in columns.items() for arg in (lit(name), column)
    ]
    return stack(lit(len(columns)), *stack_args).alias(label_col, value_col)


def preview(jobs: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` jobs by ``posting_id``, or by URL if that column is absent."""
    return jobs.orderBy(
        "posting_id" if "posting_id" in jobs.columns else "job_url"
    ).limit(num_rows)


def shape(jobs: DataFrame) -> DataFrame:
    return jobs.agg(
        job_count(jobs).alias("rows"), lit(len(JOB_SCHEMA)).alias("columns")
    )


def null_profile(
    df: DataFrame, columns: Sequence[str] = tuple(JOB_SCHEMA.names)
) -> DataFrame:
    """Return the fraction of nulls in each column, in descending order."""
    fractions = df.agg(
        *[expr(f"avg(int(`{name}` IS NULL)) AS `{name}`") for name in columns]
    )
    unpivoted = fractions.unpivot([], list(columns), "column_name", "null_fraction")
    return unpivoted.orderBy(desc("null_fraction"), "column_name")


def jobs_by_location(jobs: DataFrame) -> DataFrame:
    counts = count_jobs_by(jobs, "location_clean").filter(
        col("location_clean").isNotNull()
    )
    return counts.orderBy(desc("jobs"), "location_clean")


def level_distribution(jobs: DataFrame) -> DataFrame:
    """Count jobs at Entry, Mid and Senior level, in that order, including zero counts."""
    level = col("experience_level")
    wide = jobs.agg(
        *[job_count(jobs, level == name).alias(name) for name in KNOWN_LEVELS]
    )
    return wide.unpivot([], list(KNOWN_LEVELS), "experience_level", "jobs")


def core_score_distribution(jobs: DataFrame) -> DataFrame:
    return count_jobs_by(jobs, CORE.column).orderBy(CORE.column)


def compute_skill_demand_pct(jobs: DataFrame) -> DataFrame:
    return skill_demand(jobs).select("skill", "pct").orderBy("pct", "skill")


def bi_demand(jobs: DataFrame) -> DataFrame:
    return skill_demand(jobs, BI.skills).select("skill", "demand")


def salary_histogram(jobs: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count jobs in equal-width bins spanning the salary range, including empty bins.

    Salaries are binned against the reported edges, so a value on an edge falls in the higher bin
    regardless of rounding. The last bin includes its upper edge.
    """
    counts = checkpoint(count_jobs_by_salary(jobs))
    low, high = counts.agg(F.min("value"), F.max("value")).first()
    if low is not None and low == high:
        low, high = low - 0.5, high + 0.5

    def bin_edge(index: Column) -> Column:
        start = lit(low).cast("double")
        end = lit(high).cast("double")
        return start + index * (end - start) / bins

    bin_ids = sequence(lit(1), lit(bins))
    lower_bins = F.filter(bin_ids, lambda i: (i < bins) & (col("value") >= bin_edge(i)))
    binned = counts.groupBy((size(lower_bins) + 1).alias("filled_bin")).agg(
        F.sum("n").alias("n")
    )
    bin_id = col("bin")
    return (
        binned.withColumn("bin", explode(bin_ids))
        .groupBy("bin")
        .agg(
            F.sum(when(bin_id == col("filled_bin"), col("n")).otherwise(0)).alias(
                "jobs"
            )
        )
        .select(
            "bin",
            bin_edge(bin_id - 1).alias("lo"),
            bin_edge(bin_id).alias("hi"),
            "jobs",
        )
        .orderBy("bin")
    )


def compute_salary_box_stats(
    jobs: DataFrame, scores: Sequence[str] = BOX_PLOT_SCORES
) -> DataFrame:
    """Compute salary box-plot statistics for each value of each score column."""
    keys = ["score_name", "score"]
    by_score = aggregate_job_weights(jobs, *scores, SALARY).select(
        _unpivot({name: col(name) for name in scores}, *keys), SALARY, WEIGHT
    )
    return compute_box_statistics(
        checkpoint(count_jobs_by_salary(by_score, *keys)), keys
    )


def compute_salary_box_stats_for_score(jobs: DataFrame, score: str) -> DataFrame:
    """Compute salary box-plot statistics for each value of a single score column."""
    return compute_box_statistics(
        checkpoint(count_jobs_by_salary(jobs, score)), [score]
    ).orderBy(score)


def compute_salary_correlations(
    jobs: DataFrame, factors: Sequence[str] = SALARY_FACTORS
) -> DataFrame:
    """Compute the Pearson and Spearman correlations between salary and each factor.

    Both use job counts per value pair, so only aggregated rows are ranked. They are null when
    either variable is constant.
    """
    unpivoted = aggregate_job_weights(jobs, *factors, SALARY).select(
        _unpivot({name: col(name).cast("double") for name in factors}, "factor", "x"),
        col(SALARY).alias("y"),
        WEIGHT,
    )
    pair_counts = checkpoint(
        aggregate_job_weights(unpivoted, "factor", "x", "y")
    ).dropna()
    centred = pair_counts.join(
        _compute_deviations(pair_counts, "x"), ["factor", "x"]
    ).join(_compute_deviations(pair_counts, "y"), ["factor", "y"])
    correlations = centred.groupBy("factor").agg(
        F.sum(WEIGHT).alias("n"),
        _correlation(col("x_value"), col("y_value")).alias("pearson"),
        _correlation(col("x_rank"), col("y_rank")).alias("spearman"),
    )
    all_factors = jobs.sparkSession.range(1).select(
        explode(lit(list(factors))).alias("factor")
    )
    return join_null_safe(all_factors, correlations, ["factor"], "left").fillna(
        0, ["n"]
    )


def _compute_deviations(pair_counts: DataFrame, column: str) -> DataFrame:
    """Mean-centre the values of ``column`` and their average ranks within each factor."""
    counts = count_values(pair_counts, ["factor"], column, col(WEIGHT))
    value, n = col("value"), col("n")
    mean = when(count("*") > 1, F.sum(value * n) / F.sum(n)).alias("mean")
    ranked = rank_values(counts, ["factor"]).join(
        counts.groupBy("factor").agg(mean), "factor"
    )
    return ranked.select(
        "factor",
        value.alias(column),
        (value - col("mean")).alias(f"{column}_value"),
        (col("below") + (n - col("total")) / 2).alias(f"{column}_rank"),
    )


def _correlation(x: Column, y: Column) -> Column:
    weight = col(WEIGHT)
    denominator = sqrt(F.sum(weight * x * x)) * sqrt(F.sum(weight * y * y))
    return try_divide(F.sum(weight * x * y), denominator)
