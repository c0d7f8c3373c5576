"""Queries that track job ads across repeated scrapes."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.analytics import trends
from jobloom.operators import versions
from jobloom.plans import current_jobs
from jobloom.plans.daily_refresh import CrawlStore
from jobloom.queries.inputs import read_jobs, read_postings
from jobloom.sources.storage import create_scratch_folder
from jobloom.sources.tables import read_table


def upsert_current_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert postings batch by batch and return the current version of each job ad."""
    table = current_jobs.open_current_jobs_table(
        spark, create_scratch_folder(spark, "current").path
    )
    return current_jobs.merge_backlog(table, read_postings(spark, data_dir))


def posting_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each job ad's change history for location, experience, salary and skills."""
    return versions.build_change_history(read_jobs(spark, data_dir))


def weekly_skill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's weekly share of newly seen job ads."""
    return trends.compute_weekly_skill_trend(read_jobs(spark, data_dir))


def open_jobs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open job ads by day and city."""
    return trends.count_open_jobs_by_day(read_jobs(spark, data_dir))


def daily_crawl_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily metrics: jobs, changes, pending listings and median salary."""
    store = CrawlStore(create_scratch_folder(spark, "daily"))
    store.take_in_backlog(
        *[read_table(spark, data_dir, t) for t in ("listings", "detail_pages")]
    )
    return store.days()
