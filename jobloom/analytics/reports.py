"""Standard skill demand and salary reports. Each takes cleaned or pre-aggregated, weighted jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, lit, posexplode, sort_array, struct

from jobloom.analytics.measures import (
    SALARY,
    job_count,
    mean_salary,
    aggregate_by_skill,
    salaried_count,
    count_jobs_by_salary,
    aggregate_job_weights,
)
from jobloom.functions.fields import SENIOR
from jobloom.functions.numbers import percent, round_half_even
from jobloom.functions.skills import (
    has_skill,
    count_required_skills,
    skill_group,
    tool_combo,
)
from jobloom.operators.quantiles import quantile, rank_values
from jobloom.skill_model import (
    ADVANCED,
    AWS,
    AZURE,
    COMBO_TOOLS,
    CORE,
    MACHINE_LEARNING,
    MAIN_TOOLS,
    SCORED_SKILLS,
    Skill,
)
from jobloom.sources.storage import checkpoint


def count_jobs_by(jobs: DataFrame, *keys: str | Column) -> DataFrame:
    return jobs.groupBy(*keys).agg(job_count(jobs).alias("jobs"))


def aggregate_salary_by(jobs: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute ``jobs``, ``salaried_jobs`` and ``avg_salary`` for each group."""
    return jobs.groupBy(*keys).agg(
        job_count(jobs).alias("jobs"),
        salaried_count(jobs).alias("salaried_jobs"),
        mean_salary(jobs).alias("avg_salary"),
    )


def aggregate_salary_by_skill(jobs: DataFrame, skills: Sequence[Skill]) -> DataFrame:
    """Compute ``jobs`` and ``avg_salary`` per skill. A job counts for every skill it requires."""
    return aggregate_by_skill(
        jobs,
        skills,
        lambda requires_skill: [
            job_count(jobs, requires_skill).alias("jobs"),
            mean_salary(jobs, requires_skill).alias("avg_salary"),
        ],
    )


def skill_demand(jobs: DataFrame, skills: Sequence[Skill] = MAIN_TOOLS) -> DataFrame:
    """Return each skill's job count (``demand``) and percentage of all jobs (``pct``)."""
    total = job_count(jobs).alias("jobs")
    counts = aggregate_by_skill(
        jobs,
        skills,
        lambda requires_skill: [job_count(jobs, requires_skill).alias("demand"), total],
    )
    return counts.select(
        "skill", "demand", percent(col("demand"), col("jobs")).alias("pct")
    )


def with_rounded_salary(report: DataFrame) -> DataFrame:
    return report.withColumn("avg_salary", round_half_even(col("avg_salary"), 2))


def _demand_column_name(skill: Skill) -> str:
    return f"{skill.label.lower().replace(' ', '')}_demand"


def total_jobs(jobs: DataFrame) -> DataFrame:
    return jobs.agg(job_count(jobs).alias("total_jobs"))


def jobs_by_level(jobs: DataFrame) -> DataFrame:
    return count_jobs_by(jobs, "experience_level").orderBy(
        desc("jobs"), "experience_level"
    )


def jobs_by_core_score(jobs: DataFrame) -> DataFrame:
    return count_jobs_by(jobs, CORE.column).orderBy(desc(CORE.column))


def jobs_by_combo_score(jobs: DataFrame) -> DataFrame:
    """Count jobs by how many of SQL, Python and Power BI they require."""
    return count_jobs_by(
        jobs, count_required_skills(COMBO_TOOLS).alias("combo_score")
    ).orderBy(desc("combo_score"))


def compute_skill_demand_wide(jobs: DataFrame) -> DataFrame:
    """Return a single row with the job count for each main tool."""
    return jobs.agg(
        *[
            job_count(jobs, has_skill(s)).alias(_demand_column_name(s))
            for s in MAIN_TOOLS
        ]
    )


def core_demand_pct(jobs: DataFrame) -> DataFrame:
    """Return a single row with the percentage of jobs requiring each core tool."""
    shares = {
        s: percent(job_count(jobs, has_skill(s)), job_count(jobs)) for s in CORE.skills
    }
    return jobs.agg(
        *[share.alias(_demand_column_name(skill)) for skill, share in shares.items()]
    )


def advanced_cloud_demand(jobs: DataFrame) -> DataFrame:
    skill_by_column = {
        "ml_jobs": MACHINE_LEARNING,
        "aws_jobs": AWS,
        "azure_jobs": AZURE,
    }
    return jobs.agg(
        *[
            job_count(jobs, has_skill(s)).alias(name)
            for name, s in skill_by_column.items()
        ]
    )


def top_skills(jobs: DataFrame) -> DataFrame:
    return skill_demand(jobs).select("skill", "demand").orderBy(desc("demand"), "skill")


def skill_demand_ranked(
    jobs: DataFrame, skills: Sequence[Skill] = MAIN_TOOLS
) -> DataFrame:
    """Return ``skill_demand`` with a rank. Skills are few, so an array sort replaces a window."""
    entries = [
        struct(
            (-job_count(jobs, has_skill(s))).alias("negated"),
            lit(s.label).alias("skill"),
        )
        for s in skills
    ]
    ranking = jobs.agg(
        sort_array(array(*entries)).alias("ranking"), job_count(jobs).alias("jobs")
    )
    demand = -col("entry.negated")
    return ranking.select("jobs", posexplode("ranking").alias("place", "entry")).select(
        "entry.skill",
        demand.alias("demand"),
        percent(demand, col("jobs")).alias("pct"),
        (col("place") + 1).alias("demand_rank"),
    )


def compute_senior_skill_demand(jobs: DataFrame) -> DataFrame:
    return skill_demand(jobs.filter(col("experience_level") == SENIOR), SCORED_SKILLS)


def salary_overall(jobs: DataFrame) -> DataFrame:
    return with_rounded_salary(aggregate_salary_by(jobs).select("avg_salary"))


def salary_by_level(jobs: DataFrame) -> DataFrame:
    by_level = aggregate_salary_by(jobs, "experience_level").select(
        "experience_level", "avg_salary"
    )
    return with_rounded_salary(by_level)


def salary_by_skill(
    jobs: DataFrame, skills: Sequence[Skill] = COMBO_TOOLS
) -> DataFrame:
    return aggregate_salary_by_skill(jobs, skills).select("skill", "avg_salary")


def salary_by_skill_rounded(jobs: DataFrame) -> DataFrame:
    return with_rounded_salary(salary_by_skill(jobs))


def salary_by_advanced_score(jobs: DataFrame) -> DataFrame:
    by_score = aggregate_salary_by(jobs, ADVANCED.column).select(
        ADVANCED.column, "avg_salary"
    )
    return by_score.orderBy(desc(ADVANCED.column))


def salary_by_skill_group(jobs: DataFrame) -> DataFrame:
    return aggregate_salary_by(jobs, skill_group().alias("skill_group")).select(
        "skill_group", "avg_salary"
    )


def aggregate_salary_by_tool_combo(jobs: DataFrame) -> DataFrame:
    return aggregate_salary_by(jobs, tool_combo().alias("combo")).drop("salaried_jobs")


def aggregate_salary_by_level_and_skill_group(jobs: DataFrame) -> DataFrame:
    return aggregate_salary_by(
        jobs, "experience_level", skill_group().alias("skill_group")
    )


def compute_headline_kpis(jobs: DataFrame) -> DataFrame:
    """Return a single row with total and salaried job counts, exact median and mean salary."""
    salaries = checkpoint(aggregate_job_weights(jobs, SALARY))
    median = rank_values(count_jobs_by_salary(salaries), []).agg(quantile(0.5)).scalar()
    kpis = with_rounded_salary(aggregate_salary_by(salaries)).withColumn(
        "median_salary", median
    )
    return kpis.selectExpr(
        "jobs AS total_jobs", "salaried_jobs", "median_salary", "avg_salary"
    )


def fill_missing_salary_with_zero(jobs: DataFrame) -> DataFrame:
    """Fill null salaries with 0, as legacy reports did when averaging their all-string table."""
    return jobs.fillna(0.0, [SALARY])
