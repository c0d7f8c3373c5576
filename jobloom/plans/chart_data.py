"""Build the tables for the exploratory charts. Rendering is left to a notebook or a BI tool."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobloom.analytics import exploration
from jobloom.analytics.measures import SALARY, aggregate_job_weights, union_all
from jobloom.analytics.reports import skill_demand_ranked
from jobloom.skill_model import ADVANCED, CORE, MAIN_TOOLS, get_column_names
from jobloom.sources.schemas import JOB_SCHEMA
from jobloom.sources.storage import checkpoint
from jobloom.sources.tables import read_input

PREVIEW = "preview"


def explore(jobs: DataFrame) -> dict[str, DataFrame]:
    """Return a five-row preview and one small table per chart, keyed by name.

    All tables except the preview and the null profile derive from a single pre-aggregation.
    """
    skill_cols = (*get_column_names(MAIN_TOOLS), *exploration.BOX_PLOT_SCORES)
    job_weights = checkpoint(
        aggregate_job_weights(
            jobs, "location_clean", "experience_level", *skill_cols, SALARY
        )
    )
    box_stats = checkpoint(exploration.compute_salary_box_stats(job_weights))

    def get_box_stats(score_name: str) -> DataFrame:
        return (
            box_stats.filter(col("score_name") == score_name)
            .drop("score_name")
            .orderBy("score")
        )

    return {
        PREVIEW: exploration.preview(jobs),
        "shape": exploration.shape(job_weights).select(lit("all").alias("item"), "*"),
        "null_profile": exploration.null_profile(jobs),
        "jobs_by_location": exploration.jobs_by_location(job_weights),
        "level_distribution": exploration.level_distribution(job_weights),
        "salary_histogram": exploration.salary_histogram(job_weights),
        "skill_demand_ranked": skill_demand_ranked(job_weights),
        "core_score_distribution": exploration.core_score_distribution(job_weights),
        "salary_box_by_core": get_box_stats(CORE.column),
        "salary_box_by_advanced": get_box_stats(ADVANCED.column),
        "bi_demand": exploration.bi_demand(job_weights).withColumnRenamed(
            "demand", "jobs"
        ),
    }


def explore_stored_jobs(
    spark: SparkSession, location: str, input_format: str = "parquet"
) -> dict[str, DataFrame]:
    return explore(read_input(spark, location, JOB_SCHEMA, input_format))


def to_long_format(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union the chart tables. The first column is the item; the rest are measures."""

    def unpivot(chart: str, table: DataFrame) -> DataFrame:
        item_col, *measure_cols = table.columns
        stack_args = ", ".join(f"'{name}', double(`{name}`)" for name in measure_cols)
        return table.selectExpr(
            f"'{chart}' AS chart",
            f"string({item_col}) AS item",
            f"stack({len(measure_cols)}, {stack_args}) AS (measure, value)",
        )

    return union_all(
        unpivot(chart, table) for chart, table in tables.items() if chart != PREVIEW
    )
