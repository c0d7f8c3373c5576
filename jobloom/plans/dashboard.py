"""Build and publish the dashboard's panel table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from jobloom.analytics import reports
from jobloom.analytics.exploration import salary_histogram
from jobloom.analytics.measures import SALARY, aggregate_job_weights, union_all
from jobloom.skill_model import MAIN_TOOLS, SALARY_TOOLS, get_column_names
from jobloom.sources.storage import Folder, checkpoint


def panels(jobs: DataFrame) -> DataFrame:
    """Return one row per ``panel`` and ``item`` with its ``jobs`` and ``salary`` measures.

    The jobs are read exactly once, into a checkpointed aggregate, so the panels stay consistent
    even if the jobs table changes during the refresh.
    """
    job_weights = checkpoint(
        aggregate_job_weights(
            jobs, "experience_level", *get_column_names(MAIN_TOOLS), SALARY
        )
    )
    panel_dfs = {
        "kpi": reports.compute_headline_kpis(job_weights).selectExpr(
            "'all'", "total_jobs", "median_salary"
        ),
        "salary_distribution": salary_histogram(job_weights).selectExpr(
            "string(bin)", "jobs", "lo"
        ),
        "salary_vs_experience": reports.aggregate_salary_by(
            job_weights, "experience_level"
        ).drop("salaried_jobs"),
        "skill_demand": reports.skill_demand(job_weights).selectExpr(
            "skill", "demand", "double(NULL)"
        ),
        "skill_vs_salary": reports.aggregate_salary_by_skill(job_weights, SALARY_TOOLS),
        "tool_combination": reports.aggregate_salary_by_tool_combo(job_weights),
    }
    return union_all(
        df.toDF("item", "jobs", "salary").select(lit(panel).alias("panel"), "*")
        for panel, df in panel_dfs.items()
    )


def refresh(jobs: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the published panel table and return its contents."""
    return Folder(jobs.sparkSession, output_path).store(panels(jobs).hint("rebalance"))
