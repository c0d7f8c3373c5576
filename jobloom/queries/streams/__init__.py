"""Queries that replay stored tables through a streaming job and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.sources.storage import create_scratch_folder
from jobloom.streaming import crawl, jobs


def stream_listing_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one up-to-date record per job URL from the listing card stream."""
    return crawl.ListingSightings(create_scratch_folder(spark, "stream")).backfill(
        data_dir
    )


def stream_extract_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a posting for each listed URL from its latest valid page in the stream."""
    return crawl.ExtractPostings(create_scratch_folder(spark, "stream")).backfill(
        data_dir
    )


def stream_listing_fetch_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed page's fetch delay by joining the listing and fetch streams."""
    return crawl.ListingFetchDelay(create_scratch_folder(spark, "stream")).backfill(
        data_dir
    )


def stream_fetch_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fetch failure rates over sliding one-hour windows to detect outages and blocking."""
    return crawl.FetchFailureRate(create_scratch_folder(spark, "stream")).backfill(
        data_dir
    )


def stream_clean_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the jobs table from incoming postings with exactly-once appends."""
    return jobs.CleanJobs(create_scratch_folder(spark, "stream")).backfill(data_dir)


def stream_daily_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily demand and salary for each modelled skill from the postings stream."""
    return jobs.DailySkillDemand(create_scratch_folder(spark, "stream")).backfill(
        data_dir
    )


def stream_current_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute job count and mean salary per level, using only each posting's latest scrape."""
    return jobs.CurrentKpis(create_scratch_folder(spark, "stream")).backfill(data_dir)
