"""Deduplicate repeated scrapes of job postings and build their version history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from jobloom.operators.balance import HotKeys
from jobloom.operators.keyed import first_per_key, last_per_key
from jobloom.sources.storage import materialize

SCRAPE_ORDER = ("scraped_at", "posting_id")
TRACKED_COLUMNS = ("location_clean", "experience_min", "salary_lpa_min", "key_skills")


def _select_scrape_columns(jobs: DataFrame, columns: Sequence[str]) -> DataFrame:
    return jobs.select(*dict.fromkeys(["job_url", *SCRAPE_ORDER, *columns]))


def get_current_jobs(jobs: DataFrame, *columns: str) -> DataFrame:
    """Return each URL's latest scrape with the given columns, pruning others before the shuffle."""
    return last_per_key(
        _select_scrape_columns(jobs, columns), ["job_url"], SCRAPE_ORDER
    )


def get_earliest_jobs(jobs: DataFrame, *columns: str) -> DataFrame:
    """Return each URL's earliest scrape with the given columns."""
    return first_per_key(
        _select_scrape_columns(jobs, columns), ["job_url"], SCRAPE_ORDER
    )


def get_current_jobs_with_first_seen(jobs: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows as ``get_current_jobs``, with each URL's ``first_scraped_at``."""
    scrapes = _select_scrape_columns(jobs, columns).withColumn(
        "first_scraped_at", col("scraped_at")
    )
    return merge_current(scrapes)


def merge_current(rows: DataFrame) -> DataFrame:
    """Deduplicate any union of ``get_current_jobs_with_first_seen`` results to one row per URL."""
    return last_per_key(
        rows, ["job_url"], SCRAPE_ORDER, first_scraped_at=F.min("first_scraped_at")
    )


def build_change_history(
    jobs: DataFrame, tracked_cols: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per URL and version.

    A version is a run of consecutive scrapes with the same values in the tracked columns. A window
    sorts all scrapes of a URL in one task, so hot URLs are split into chunks by time and their
    versions are merged afterwards.
    """
    scrapes = jobs.select(
        "job_url", *SCRAPE_ORDER, struct(*tracked_cols).alias("state")
    )
    hot_urls = HotKeys.of(scrapes, ["job_url"])
    if hot_urls.pieces.isEmpty():
        versions = _build_versions(scrapes, "job_url")
    else:
        hot_scrapes, other_scrapes = hot_urls.split(scrapes)
        versions = _build_versions(other_scrapes, "job_url").unionByName(
            _build_chunked_versions(hot_scrapes)
        )
    return versions.select(
        "job_url", "version_no", "valid_from", "valid_to", "scrapes", "state.*"
    )


def _build_versions(scrapes: DataFrame, *keys: str) -> DataFrame:
    scrape_window = Window.partitionBy(*keys).orderBy(*SCRAPE_ORDER)
    has_changed = ~col("state").eqNullSafe(lag("state").over(scrape_window))
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("version_no")
    )
    return (
        scrapes.withColumn(
            "version_no", count_if(has_changed).over(scrape_window).cast("int")
        )
        .groupBy(*keys, "version_no", "state")
        .agg(F.min("scraped_at").alias("valid_from"), count("*").alias("scrapes"))
        .withColumn("valid_to", next_valid_from)
    )


def _build_chunked_versions(scrapes: DataFrame) -> DataFrame:
    """Build versions per chunk, then renumber and merge them using one summary row per chunk."""
    partitioned = scrapes.repartitionByRange("job_url", *SCRAPE_ORDER)
    chunked = partitioned.withColumn("chunk", spark_partition_id())
    chunk_versions = materialize(
        _build_versions(chunked, "job_url", "chunk"), "chunk-versions"
    )
    version_no = (col("versions_before") + col("version_no")).cast("int")
    return (
        chunk_versions.join(
            _compute_chunk_boundaries(chunk_versions), ["job_url", "chunk"]
        )
        .groupBy("job_url", version_no.alias("version_no"), "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max(coalesce("valid_to", "next_change_at")).alias("valid_to"),
            F.sum("scrapes").alias("scrapes"),
        )
    )


def _compute_chunk_boundaries(chunk_versions: DataFrame) -> DataFrame:
    """Compute, per URL and chunk, the version offset and the time of any change at its end."""
    summaries = chunk_versions.groupBy("job_url", "chunk").agg(
        min_by("state", "version_no").alias("first_state"),
        max_by("state", "version_no").alias("last_state"),
        F.min("valid_from").alias("starts_at"),
        count("*").alias("pieces"),
    )
    chunk_window = Window.partitionBy("job_url").orderBy("chunk")
    changes_at_boundary = ~col("last_state").eqNullSafe(
        lead("first_state").over(chunk_window)
    )
    num_closed_versions = col("pieces") - 1 + col("changes").cast("int")
    return summaries.withColumn("changes", changes_at_boundary).select(
        "job_url",
        "chunk",
        (F.sum(num_closed_versions).over(chunk_window) - num_closed_versions).alias(
            "versions_before"
        ),
        when(col("changes"), lead("starts_at").over(chunk_window)).alias(
            "next_change_at"
        ),
    )
