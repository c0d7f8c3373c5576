"""Incrementally maintain a table with the current version of every job posting."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from jobloom.operators.cleaning import clean_jobs
from jobloom.operators.versions import get_current_jobs_with_first_seen, merge_current
from jobloom.sources.merged_table import MergedTable
from jobloom.sources.storage import Folder

CURRENT_JOB_COLUMNS = (
    "job_title",
    "company",
    "location_clean",
    "experience_level",
    "salary_lpa_min",
    "key_skills",
)


def open_current_jobs_table(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(Folder(spark, path), merge_current)


def merge_delivery(table: MergedTable, postings: DataFrame) -> None:
    """Upsert a delivery of postings into the table, keyed by URL.

    The latest scrape is kept regardless of which delivery contains it, so deliveries may overlap,
    be replayed or arrive out of order.
    """
    current_jobs = get_current_jobs_with_first_seen(
        clean_jobs(postings), *CURRENT_JOB_COLUMNS
    )
    scrape_cols = ("job_url", "posting_id", "first_scraped_at", "scraped_at")
    table.merge(current_jobs.select(*scrape_cols, *CURRENT_JOB_COLUMNS))


def split_into_deliveries(
    postings: DataFrame, num_deliveries: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split postings into equal-width ``loaded_at`` ranges, each labelled with its bounds."""
    loaded_micros = unix_micros("loaded_at")
    stats = postings.agg(F.min(loaded_micros), F.max(loaded_micros), count("*")).first()
    min_ts, max_ts, row_count = (value or 0 for value in stats)
    boundaries = [
        min_ts + (max_ts + 1 - min_ts) * i // num_deliveries
        for i in range(num_deliveries + 1)
    ]
    for start, end in pairwise(boundaries):
        start_ts = timestamp_micros(lit(start))
        end_ts = timestamp_micros(lit(end))
        in_range = (col("loaded_at") >= start_ts) & (col("loaded_at") < end_ts)
        yield f"loaded_{start}_to_{end}_of_{row_count}_rows", postings.filter(in_range)


def merge_backlog(
    table: MergedTable, postings: DataFrame, num_deliveries: int = 3
) -> DataFrame:
    """Backfill from a full postings table in several deliveries; a restart skips completed ones."""
    completion_markers = table.folder / "deliveries"
    for label, delivery in split_into_deliveries(postings, num_deliveries):
        if not (completion_markers / label).exists():
            merge_delivery(table, delivery)
            completion_markers.mark(label)
    return table.read()
