"""Demand and salary comparisons across cities, roles, experience levels and peer groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    sort_array,
    struct,
    try_divide,
    when,
)

from jobloom.analytics.measures import (
    SALARY,
    WEIGHT,
    job_count,
    explode_skills,
    location_or_unknown,
    mean_salary,
    aggregate_by_skill,
    count_jobs_by_salary,
    aggregate_job_weights,
)
from jobloom.analytics.reports import aggregate_salary_by
from jobloom.functions.fields import ENTRY, age_in_days, parse_min_applicants
from jobloom.functions.skills import required_skill_labels, skill_group
from jobloom.operators.balance import Lookup
from jobloom.operators.keyed import join_null_safe
from jobloom.operators.quantiles import (
    count_values,
    is_outlier,
    quantile,
    compute_quartiles,
    rank_values_skew_aware,
    rank_values,
)
from jobloom.operators.versions import get_current_jobs
from jobloom.skill_model import (
    ADVANCED,
    BI,
    CLOUD,
    CORE,
    SCORED_SKILLS,
    get_column_names,
)
from jobloom.sources.storage import checkpoint, materialize

PEER_GROUP_KEYS = ("location_clean", "experience_level")
FILTER_DIMENSIONS = ("location_clean", "experience_level", "skill_group")
UNFILTERED = "All"
LAYER_MEANS = {
    "avg_core": CORE,
    "avg_bi": BI,
    "avg_advanced": ADVANCED,
    "avg_cloud": CLOUD,
}


def compute_median_salaries(jobs: DataFrame, *keys: str) -> DataFrame:
    """Compute the exact ``median_salary`` of each group with at least one salary."""
    ranked = rank_values(count_jobs_by_salary(jobs, *keys), keys)
    return ranked.groupBy(*keys).agg(quantile(0.5).alias("median_salary"))


def compare_skills_by_city(jobs: DataFrame) -> DataFrame:
    """Compute demand, job share, lift over all cities and median salary per city and skill."""
    city = "location_clean"
    counts = checkpoint(
        aggregate_job_weights(jobs, city, *get_column_names(SCORED_SKILLS), SALARY)
    ).dropna(subset=[city])
    demand = aggregate_by_skill(
        counts,
        SCORED_SKILLS,
        lambda flag: [
            job_count(counts, flag).alias("demand"),
            job_count(counts).alias("jobs"),
        ],
        by=[city],
    )
    skill_rows = counts.withColumn(
        "skill", explode(required_skill_labels(SCORED_SKILLS))
    )

    skill_window = Window.partitionBy("skill")
    share = col("demand") / col("jobs")
    overall_share = F.sum("demand").over(skill_window) / F.sum("jobs").over(
        skill_window
    )
    lift = try_divide(share, overall_share)
    shares = demand.select(
        city, "skill", "demand", share.alias("share"), lift.alias("lift")
    )
    return shares.join(
        compute_median_salaries(skill_rows, city, "skill"), [city, "skill"], "left"
    )


def compare_roles(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute volume, entry-level share, mean salary and mean layer scores per searched role."""
    roles = Lookup.of(runs.select("run_id", lower("role").alias("role")), "roles")
    scores = {name: layer.column for name, layer in LAYER_MEANS.items()}
    columns = (
        "posting_id",
        "run_id",
        "job_url",
        "experience_level",
        SALARY,
        *scores.values(),
    )
    return (
        roles.join(jobs.select(*columns), ["run_id"], "left")
        .groupBy(coalesce("role", lit("unknown")).alias("role"))
        .agg(
            count("*").alias("jobs"),
            count_distinct("job_url").alias("urls"),
            avg((col("experience_level") == ENTRY).cast("int")).alias("entry_share"),
            avg(SALARY).alias("avg_salary"),
            *[avg(score).alias(name) for name, score in scores.items()],
        )
    )


def _expand_filter_combinations(df: DataFrame) -> DataFrame:
    """Expand each row into the eight combinations of filtered and unfiltered dimensions."""
    for dimension in FILTER_DIMENSIONS:
        df = df.withColumn(dimension, explode(array(dimension, lit(UNFILTERED))))
    return df


def build_dashboard_cube(jobs: DataFrame) -> DataFrame:
    """Compute job count, distinct URLs, mean and median salary per dashboard filter combination.

    Rows are pre-aggregated before being expanded into the eight grouping sets. For the distinct
    count, URLs are grouped by the set of cube cells they appear in (there are under 100 cells).
    """
    dimensions = (
        location_or_unknown(),
        "experience_level",
        skill_group().alias("skill_group"),
    )
    facts = materialize(jobs.select(*dimensions, SALARY, "job_url"), "placed-jobs")
    salaries = _expand_filter_combinations(
        checkpoint(aggregate_job_weights(facts, *FILTER_DIMENSIONS, SALARY))
    )
    cells = sort_array(collect_set(struct(*FILTER_DIMENSIONS))).alias("cells")
    cells_by_url = facts.groupBy("job_url").agg(cells)
    url_counts = (
        _expand_filter_combinations(
            aggregate_job_weights(cells_by_url, "cells").select("*", inline("cells"))
        )
        .distinct()
        .groupBy(*FILTER_DIMENSIONS)
        .agg(F.sum(WEIGHT).alias("urls"))
    )
    return (
        aggregate_salary_by(salaries, *FILTER_DIMENSIONS)
        .join(url_counts, list(FILTER_DIMENSIONS))
        .join(
            compute_median_salaries(salaries, *FILTER_DIMENSIONS),
            list(FILTER_DIMENSIONS),
            "left",
        )
        .select(*FILTER_DIMENSIONS, "jobs", "urls", "avg_salary", "median_salary")
    )


def compute_skill_salary_premium(jobs: DataFrame) -> DataFrame:
    """Compare the mean salary of jobs with and without each skill, per experience level."""
    salary = col(SALARY)
    salary_stats = aggregate_by_skill(
        jobs,
        SCORED_SKILLS,
        lambda flag: [
            count(when(flag, salary)).alias("jobs_with"),
            count(when(~flag, salary)).alias("jobs_without"),
            mean_salary(jobs, flag).alias("avg_with"),
            mean_salary(jobs, ~flag).alias("avg_without"),
        ],
        by=["experience_level"],
    )
    salaried = salary_stats.filter(col("jobs_with") + col("jobs_without") > 0)
    return salaried.withColumn("premium", try_divide("avg_with", "avg_without"))


def rank_salaries_by_peer_group(jobs: DataFrame) -> DataFrame:
    """Compute each salary's percent rank and outlier flag within its city and experience level.

    Ranks are computed once per distinct salary and joined back, to avoid sorting whole peer groups.
    """
    projected = materialize(
        jobs.select("posting_id", *PEER_GROUP_KEYS, SALARY), "placed-jobs"
    )
    salaried = projected.dropna(subset=[SALARY])
    ranked = rank_values(
        checkpoint(count_jobs_by_salary(salaried, *PEER_GROUP_KEYS)), PEER_GROUP_KEYS
    )
    salary_ranks = join_null_safe(
        ranked, compute_quartiles(ranked, PEER_GROUP_KEYS), PEER_GROUP_KEYS
    ).select(
        *PEER_GROUP_KEYS,
        col("value").alias(SALARY),
        col("total").alias("peers"),
        (col("below") / greatest(col("total") - 1, lit(1))).alias("pct_rank"),
        is_outlier(col("value")).alias("is_outlier"),
    )
    ranked_jobs = Lookup.of(salary_ranks, "salary-ranks").join(
        salaried, [*PEER_GROUP_KEYS, SALARY]
    )
    return ranked_jobs.select("posting_id", "peers", "pct_rank", "is_outlier")


def compute_applicant_competition(jobs: DataFrame) -> DataFrame:
    """Compare current jobs' median daily applicants per level and skill with the level's median."""
    level = "experience_level"
    rate = parse_min_applicants(col("applicants")) / (
        age_in_days(col("posted_time")) + 1
    )
    current = get_current_jobs(
        jobs.withColumn("rate", rate), level, "skill_list", "rate"
    )
    job_rates = materialize(
        current.select(level, "skill_list", "rate"), "applicant-rates"
    )

    group_keys = [level, "skill"]
    skill_rows = explode_skills(job_rates, level, "rate")
    rate_counts = count_values(skill_rows, group_keys, "rate")
    # These rows have no ``value`` or ``n``, so they pass through ranking without affecting medians.
    null_rate_counts = aggregate_job_weights(
        skill_rows.filter(isnull("rate")), *group_keys
    )
    counts = checkpoint(
        rate_counts.unionByName(null_rate_counts, allowMissingColumns=True)
    )

    ranked_levels = rank_values(count_values(job_rates, [level], "rate"), [level])
    # Safe to broadcast: there are only four levels.
    level_medians = broadcast(
        ranked_levels.groupBy(level).agg(quantile(0.5).alias("usual"))
    )
    measured_count = coalesce(F.sum("n"), lit(0))
    return (
        rank_values_skew_aware(counts, group_keys)
        .groupBy(*group_keys)
        .agg(
            (measured_count + job_count(null_rate_counts)).alias("jobs"),
            measured_count.alias("measured_jobs"),
            when(isnotnull(level), quantile(0.5)).alias("median_rate"),
        )
        .join(level_medians, level, "left")
        .withColumn("competition", try_divide("median_rate", "usual"))
        .drop("usual")
    )
