"""Queries that compute descriptive statistics on cleaned jobs for exploratory charts."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.analytics import exploration
from jobloom.operators.cleaning import clean_jobs, select_published_columns
from jobloom.plans import chart_data
from jobloom.queries.inputs import read_jobs, read_postings, store_jobs
from jobloom.skill_model import ADVANCED, CORE
from jobloom.sources.schemas import JOB_SCHEMA


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five jobs."""
    return select_published_columns(
        clean_jobs(exploration.preview(read_postings(spark, data_dir)))
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of missing values in each jobs column, in descending order."""
    return exploration.null_profile(read_jobs(spark, data_dir))


def jobs_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job counts per city, in descending order."""
    return exploration.jobs_by_location(read_jobs(spark, data_dir))


def level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs at the Entry, Mid and Senior levels."""
    return exploration.level_distribution(read_jobs(spark, data_dir))


def core_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs by core score (number of core tools), in ascending score order."""
    return exploration.core_score_distribution(read_jobs(spark, data_dir))


def skill_demand_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of jobs requiring each main tool, in ascending order."""
    return exploration.compute_skill_demand_pct(read_jobs(spark, data_dir))


def bi_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand for Power BI and Tableau."""
    return exploration.bi_demand(read_jobs(spark, data_dir))


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a salary histogram with twenty equal-width bins."""
    return exploration.salary_histogram(read_jobs(spark, data_dir))


def salary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary box plot statistics by core tool count and by advanced skill count."""
    return exploration.compute_salary_box_stats(read_jobs(spark, data_dir))


def salary_box_by_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary box plot statistics by core tool count."""
    return exploration.compute_salary_box_stats_for_score(
        read_jobs(spark, data_dir), CORE.column
    )


def salary_box_by_advanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary box plot statistics by advanced skill count."""
    return exploration.compute_salary_box_stats_for_score(
        read_jobs(spark, data_dir), ADVANCED.column
    )


def salary_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of salary with each layer score and with experience."""
    return exploration.compute_salary_correlations(read_jobs(spark, data_dir))


def exploration_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for all exploratory charts as one long-format table."""
    jobs_path = store_jobs(spark, data_dir, "posting_id", *JOB_SCHEMA.names)
    return chart_data.to_long_format(chart_data.explore_stored_jobs(spark, jobs_path))
