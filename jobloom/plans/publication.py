"""Publish the SQL reports, chart data and dashboard panels for a jobs table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jobloom.analytics.reports import (
    fill_missing_salary_with_zero,
    salary_by_skill_group,
)
from jobloom.plans import chart_data, dashboard, report_suite
from jobloom.sources.database import TableTarget
from jobloom.sources.schemas import JOB_SCHEMA
from jobloom.sources.storage import Folder, materialize
from jobloom.sources.tables import read_loaded_table


@dataclass(frozen=True)
class Publication:
    """Published tables, with long-format accessors (suite, report, item, measure, value)."""

    reports: Mapping[str, DataFrame]
    charts: Mapping[str, DataFrame]
    panels: DataFrame

    def report_figures(self) -> DataFrame:
        metrics = report_suite.as_one_table(self.reports)
        return metrics.selectExpr(
            "'sql' AS suite", "report", "item", "'value' AS measure", "value"
        )

    def chart_figures(self) -> DataFrame:
        metrics = chart_data.to_long_format(self.charts).withColumnRenamed(
            "chart", "report"
        )
        return metrics.selectExpr("'exploration' AS suite", "*")

    def panel_figures(self) -> DataFrame:
        measures = (
            "stack(2, 'jobs', double(jobs), 'salary', salary) AS (measure, value)"
        )
        return self.panels.selectExpr(
            "'dashboard' AS suite", "panel AS report", "item", measures
        )


def publish(jobs: DataFrame, output: Folder, compat: bool = False) -> Publication:
    """Overwrite the tables under ``reports``, ``charts`` and ``panels`` in the output folder.

    With ``compat``, reports treat null salaries as 0 and include salary by skill group, matching
    the legacy reports. Charts and panels always exclude null salaries.
    """
    report_input = fill_missing_salary_with_zero(jobs) if compat else jobs
    reports = report_suite.run_reports(report_input)
    if compat:
        reports["salary_by_skill_group"] = salary_by_skill_group(report_input)
    return Publication(
        reports=(output / "reports").store_each(reports),
        charts=(output / "charts").store_each(chart_data.explore(jobs)),
        panels=dashboard.refresh(jobs, (output / "panels").path),
    )


def publish_from_table(
    spark: SparkSession, table: TableTarget, output: str, compat: bool = False
) -> Publication:
    """Read a loaded jobs table once, create its two persistent views and run ``publish``."""
    jobs = materialize(read_loaded_table(spark, table, JOB_SCHEMA), "loaded-jobs")
    table.store_views(spark)
    return publish(jobs, Folder(spark, output), compat)
