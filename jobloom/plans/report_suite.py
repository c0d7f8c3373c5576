"""The two analytic views and the standard demand and salary reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from jobloom.analytics import reports
from jobloom.analytics.measures import SALARY, aggregate_job_weights, union_all
from jobloom.functions.skills import skill_group
from jobloom.skill_model import (
    ADVANCED,
    CLOUD,
    CORE,
    MACHINE_LEARNING,
    SALARY_TOOLS,
    get_column_names,
)
from jobloom.sources.schemas import JOB_SCHEMA
from jobloom.sources.storage import checkpoint
from jobloom.sources.tables import read_input
from jobloom.sources.text_form import with_label_headers
from jobloom.sources.text_views import ANALYTIC_COLUMNS

ANALYTIC_SCHEMA = StructType([JOB_SCHEMA[name] for name in ANALYTIC_COLUMNS])

REPORTS = {
    "total_jobs": reports.total_jobs,
    "jobs_by_level": reports.jobs_by_level,
    "jobs_by_core_score": reports.jobs_by_core_score,
    "jobs_by_combo_score": reports.jobs_by_combo_score,
    "skill_demand": reports.top_skills,
    "advanced_cloud_demand": reports.advanced_cloud_demand,
    "core_demand_pct": reports.core_demand_pct,
    "salary_by_skill": lambda jobs: reports.salary_by_skill(jobs, SALARY_TOOLS),
    "salary_by_advanced_score": reports.salary_by_advanced_score,
    "salary_overall": reports.salary_overall,
    "salary_by_level": reports.salary_by_level,
    "salary_by_skill_rounded": reports.salary_by_skill_rounded,
}

# Item labels for unpivoting the single-row reports, in column order.
_ONE_ROW_ITEMS = {
    "total_jobs": ["all"],
    "salary_overall": ["all"],
    "advanced_cloud_demand": [
        skill.label for skill in (MACHINE_LEARNING, *CLOUD.skills)
    ],
    "core_demand_pct": [skill.label for skill in CORE.skills],
}


def create_views(jobs: DataFrame) -> None:
    """Create or replace the temp views ``job_analytics`` and ``skill_salary``."""
    jobs.select(*ANALYTIC_COLUMNS).createOrReplaceTempView("job_analytics")
    reports.salary_by_skill(jobs, SALARY_TOOLS).createOrReplaceTempView("skill_salary")


def run_sql_query(
    jobs: DataFrame, statement: str, label_headers: bool = False
) -> DataFrame:
    """Run a Spark SQL query against the ``jobs``, ``job_analytics`` and ``skill_salary`` views."""
    spark = jobs.sparkSession
    create_views(jobs)
    for view, df in {
        "jobs": jobs,
        "job_analytics": jobs.select(*ANALYTIC_COLUMNS),
    }.items():
        (with_label_headers(df) if label_headers else df).createOrReplaceTempView(view)
    try:
        return spark.sql(statement)
    finally:
        spark.catalog.dropTempView("jobs")


def run_reports(jobs: DataFrame) -> dict[str, DataFrame]:
    """Create the views and return all reports by name, sharing a single scan of ``jobs``."""
    create_views(jobs)
    weighted_jobs = checkpoint(
        aggregate_job_weights(
            jobs.sparkSession.table("job_analytics"), *ANALYTIC_COLUMNS
        )
    )
    return {name: build_report(weighted_jobs) for name, build_report in REPORTS.items()}


def report_on_stored_jobs(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Run all reports on a Parquet jobs table."""
    return run_reports(read_input(spark, path, ANALYTIC_SCHEMA))


def _add_report_labels(name: str, df: DataFrame, *value_exprs: str) -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS report", f"string({df.columns[0]}) AS item", *value_exprs
    )


def as_one_table(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ``run_reports`` results in long format: ``report``, ``item`` and ``value``."""

    def to_long_format(name: str, df: DataFrame) -> DataFrame:
        if name in _ONE_ROW_ITEMS:
            df = df.toDF(*_ONE_ROW_ITEMS[name]).unpivot([], None, "item", "value")
        return _add_report_labels(name, df, f"double({df.columns[1]}) AS value")

    return union_all(to_long_format(name, df) for name, df in results.items())


def legacy_salary_reports(compat_jobs: DataFrame) -> DataFrame:
    """Reproduce the legacy salary reports from jobs cleaned with ``compat``."""
    zero_filled_jobs = reports.fill_missing_salary_with_zero(compat_jobs)
    group_columns = (
        "experience_level",
        SALARY,
        *get_column_names(SALARY_TOOLS),
        ADVANCED.column,
    )
    weighted_jobs = checkpoint(aggregate_job_weights(zero_filled_jobs, *group_columns))
    overall = reports.aggregate_salary_by(weighted_jobs).select(
        lit("all").alias("item"), "*"
    )
    results = {
        "salary_overall": reports.with_rounded_salary(overall),
        "salary_by_level": reports.with_rounded_salary(
            reports.aggregate_salary_by(weighted_jobs, "experience_level")
        ),
        "salary_by_skill": reports.aggregate_salary_by_skill(
            weighted_jobs, SALARY_TOOLS
        ),
        "salary_by_advanced_score": reports.aggregate_salary_by(
            weighted_jobs, ADVANCED.column
        ),
        "salary_by_skill_group": reports.aggregate_salary_by(
            weighted_jobs, skill_group().alias("skill_group")
        ),
    }
    return union_all(
        _add_report_labels(name, df, "jobs", "avg_salary")
        for name, df in results.items()
    )
