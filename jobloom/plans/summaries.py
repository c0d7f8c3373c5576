"""Monthly sketches for estimating distinct counts over any period without rescanning the jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from jobloom.analytics.estimates import (
    estimate_distinct_counts,
    merge_summaries,
    build_monthly_summaries,
)
from jobloom.sources.merged_table import MergedTable
from jobloom.sources.storage import Folder


def update_distinct_counts(jobs: DataFrame, path: str) -> DataFrame:
    """Merge a batch of jobs into the stored monthly summaries and estimate distinct counts.

    Late-arriving rows are merged into their own month. Replaying a batch is a no-op. Duplicates in
    a partially overlapping batch increase the ``jobs`` count but do not affect the estimates.
    """
    table = MergedTable(Folder(jobs.sparkSession, path), merge_summaries)
    new_summaries = build_monthly_summaries(jobs)
    if table.change_count():
        merged_checksums = table.read().select(explode("deliveries").alias("checksum"))
        new_summaries = new_summaries.join(
            merged_checksums, col("deliveries")[0] == col("checksum"), "anti"
        )
    table.merge(new_summaries)
    return estimate_distinct_counts(table.read())
