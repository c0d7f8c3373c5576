"""Shared input helpers for the queries."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators.cleaning import clean_jobs
from jobloom.sources.storage import create_scratch_folder
from jobloom.sources.tables import read_table


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "postings")


def read_jobs(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """Read and lazily clean the postings; column pruning skips any columns a query doesn't use."""
    return clean_jobs(read_postings(spark, data_dir), compat=compat)


def store_jobs(spark: SparkSession, data_dir: str, *columns: str) -> str:
    """Write the given columns of the cleaned postings to a scratch table and return its path."""
    folder = create_scratch_folder(spark, "jobs")
    folder.store(read_jobs(spark, data_dir).select(*columns))
    return folder.path
