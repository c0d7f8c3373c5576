"""The four pipeline stages, each run independently and linked by intermediate CSV files."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from jobloom.operators import cleaning, details, listings
from jobloom.sources.csv_files import read_csv_text, write_csv
from jobloom.sources.database import TableTarget
from jobloom.sources.schemas import LISTING_SCHEMA, POSTING_SCHEMA
from jobloom.sources.tables import read_with_declared_schema, read_input
from jobloom.sources.text_form import to_text, with_label_headers

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageOutput:
    """A stage's CSV output, read back from storage, and its row count."""

    rows: DataFrame
    row_count: int


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Attach a row count observation to ``df`` to avoid a second pass.

    Returns the observed DataFrame and a function that gets the count after it has been written.
    """
    observation = Observation()
    return (
        df.observe(observation, count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


def write_stage_output(
    df: DataFrame, path: str, label_headers: bool = False
) -> StageOutput:
    """Write ``df`` to ``path`` as CSV, overwriting any existing output."""
    observed_df, get_row_count = observe_row_count(
        with_label_headers(df) if label_headers else df
    )
    return StageOutput(write_csv(observed_df, path), get_row_count())


def harvest_listings(
    spark: SparkSession, search_pages: str, crawl_runs: str, output: str
) -> StageOutput:
    """Parse stored search result pages into the listings CSV, with one row per job URL."""
    listings_df = listings.harvest(
        read_with_declared_schema(spark, search_pages, "search_pages"),
        read_with_declared_schema(spark, crawl_runs, "crawl_runs"),
    )
    result = write_stage_output(listings_df, output)
    log.info("saved %d job URLs to %s", result.row_count, output)
    return result


def extract_postings(
    spark: SparkSession,
    listings_input: str,
    detail_pages: str,
    output: str,
    failures_output: str,
    input_format: str = "parquet",
    compat: bool = False,
) -> StageOutput:
    """Write extracted postings to CSV, and listings without a usable detail page to Parquet.

    A malformed page never fails the job: invalid markup and encodings are parsed on a best-effort
    basis, and a parser error is recorded as a failed fetch.
    """
    listings_df = read_input(spark, listings_input, LISTING_SCHEMA, input_format)
    pages = read_with_declared_schema(spark, detail_pages, "detail_pages")
    extraction = details.extract(listings_df, pages, compat)
    extraction.failures.write.mode("overwrite").parquet(failures_output)
    result = write_stage_output(extraction.postings, output)
    log.info("saved %d postings to %s", result.row_count, output)
    return result


def clean_jobs(
    spark: SparkSession,
    postings_input: str,
    output: str,
    input_format: str = "parquet",
    compat: bool = False,
    null_values: Sequence[str] = (),
    label_headers: bool = False,
) -> StageOutput:
    """Write the jobs CSV: every posting with its normalised fields, skill flags and scores."""
    postings, get_input_count = observe_row_count(
        read_input(spark, postings_input, POSTING_SCHEMA, input_format, null_values)
    )
    jobs = cleaning.select_published_columns(
        cleaning.clean_jobs(postings, compat=compat)
    )
    result = write_stage_output(jobs, output, label_headers)
    log.info(
        "read %d postings with %d columns", get_input_count(), len(postings.columns)
    )
    log.info(
        "saved %d jobs with %d columns to %s",
        result.row_count,
        len(jobs.columns),
        output,
    )
    return result


def replace_text_table(df: DataFrame, target: TableTarget) -> DataFrame:
    """Overwrite ``target`` with ``df``, casting all columns to string and filling nulls with ''."""
    return target.replace(to_text(df).fillna(""))


def load_jobs_table(
    spark: SparkSession, jobs_csv: str, target: TableTarget
) -> DataFrame:
    """Overwrite the string-typed jobs table with the jobs CSV and return the loaded rows."""
    return replace_text_table(read_csv_text(spark, jobs_csv), target)
