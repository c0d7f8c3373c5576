"""Count and mean aggregations shared by the reports.

They accept either individual jobs or weighted rows from ``aggregate_job_weights``, so multiple
reports can share a single pre-aggregation of the jobs table.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from jobloom.functions.fields import UNKNOWN
from jobloom.functions.skills import has_skill
from jobloom.operators.quantiles import count_values
from jobloom.skill_model import Skill

SALARY = "salary_lpa_min"
WEIGHT = "job_weight"


def weight(jobs: DataFrame) -> Column:
    """Return the number of jobs each row represents."""
    return col(WEIGHT) if WEIGHT in jobs.columns else lit(1)


def aggregate_job_weights(jobs: DataFrame, *columns: str | Column) -> DataFrame:
    """Aggregate jobs into one weighted row per distinct combination of ``columns``."""
    return jobs.groupBy(*columns).agg(job_count(jobs).alias(WEIGHT))


def job_count(jobs: DataFrame, condition: Column | None = None) -> Column:
    """Build an aggregate that counts jobs matching an optional condition; 0 if there are none."""
    if WEIGHT not in jobs.columns:
        return count("*") if condition is None else count_if(condition)
    row_weight = col(WEIGHT) if condition is None else when(condition, col(WEIGHT))
    return coalesce(F.sum(row_weight), lit(0))


def salaried_count(jobs: DataFrame) -> Column:
    return job_count(jobs, col(SALARY).isNotNull())


def mean_salary(jobs: DataFrame, condition: Column | None = None) -> Column:
    """Build an aggregate that averages non-null salaries; null if there are none."""
    salary = col(SALARY) if condition is None else when(condition, col(SALARY))
    if WEIGHT not in jobs.columns:
        return avg(salary)
    return try_divide(F.sum(salary * col(WEIGHT)), job_count(jobs, salary.isNotNull()))


def count_jobs_by_salary(jobs: DataFrame, *keys: str) -> DataFrame:
    """Count jobs per group and non-null salary, in the schema the quantile operators expect."""
    return count_values(jobs, keys, SALARY, weight(jobs))


def aggregate_by_skill(
    jobs: DataFrame,
    skills: Sequence[Skill],
    build_aggs: Callable[[Column], Iterable[Column]],
    by: Sequence[str | Column] = (),
) -> DataFrame:
    """Return one row per group and skill, with aggregates from ``build_aggs(skill_flag)``.

    All skills are aggregated in a single scan and then unpivoted, so a skill that no job requires
    still gets a row.
    """
    rows = [
        struct(lit(s.label).alias("skill"), *build_aggs(has_skill(s))) for s in skills
    ]
    wide = jobs.groupBy(*by).agg(array(*rows).alias("_skills"))
    return wide.select("*", inline("_skills")).drop("_skills")


def explode_skills(jobs: DataFrame, *columns: str | Column) -> DataFrame:
    """Explode ``skill_list`` into one row per job and ``skill``.

    Uses ``explode_outer`` because plain ``explode`` makes the optimiser add a size filter that
    evaluates the list-cleaning expression two more times.
    """
    exploded = jobs.select(*columns, explode_outer("skill_list").alias("skill"))
    return exploded.filter(col("skill").isNotNull())


def location_or_unknown() -> Column:
    return coalesce("location_clean", lit(UNKNOWN)).alias("location_clean")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
