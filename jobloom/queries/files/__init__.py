"""Queries that ingest and export CSV files and load the string-typed jobs table."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators import deliveries
from jobloom.operators.cleaning import select_published_columns
from jobloom.plans import ingest, stages
from jobloom.queries.inputs import read_jobs, read_postings
from jobloom.sources.csv_files import write_csv
from jobloom.sources.database import CatalogTable
from jobloom.sources.storage import create_scratch_folder
from jobloom.sources.tables import read_table, table_path


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the postings as CSV and read them back."""
    return write_csv(
        read_postings(spark, data_dir), create_scratch_folder(spark, "export").path
    )


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the string-typed catalog table ``jobs`` directly from the cleaned postings."""
    target = CatalogTable("jobs", create_scratch_folder(spark, "table").path)
    return stages.replace_text_table(
        select_published_columns(read_jobs(spark, data_dir)), target
    )


def load_jobs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the jobs CSV and overwrite the string-typed catalog table ``jobs`` with its rows."""
    folder = create_scratch_folder(spark, "load")
    jobs_csv = (folder / "csv").path
    stages.clean_jobs(spark, table_path(data_dir, "postings"), jobs_csv)
    return stages.load_jobs_table(
        spark, jobs_csv, CatalogTable("jobs", (folder / "table").path)
    )


def ingest_posting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posting CSV files, returning accepted records and quarantining the rest."""
    files = read_table(spark, data_dir, "posting_files")
    return ingest.ingest_posting_files(
        files, create_scratch_folder(spark, "intake").path
    ).postings


def posting_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input file's header status, accepted and rejected records, and duplicates."""
    return deliveries.audit_files(read_table(spark, data_dir, "posting_files"))
