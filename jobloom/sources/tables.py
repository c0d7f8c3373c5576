"""Readers for the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobloom.sources.csv_files import read_csv
from jobloom.sources.database import CatalogTable, TableTarget
from jobloom.sources.schemas import TABLE_SCHEMAS, require_columns
from jobloom.sources.text_form import from_text, with_column_headers

FORMATS = ("parquet", "csv", "table")


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_with_declared_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` with the declared schema of table ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``<data_dir>/<name>.parquet``."""
    return read_with_declared_schema(spark, table_path(data_dir, name), name)


def read_loaded_table(
    spark: SparkSession, table: TableTarget, schema: StructType
) -> DataFrame:
    """Read a catalog or database table, validate its columns and cast them if all are strings."""
    return _validate_and_cast(table.read(spark), schema, table.name)


def _validate_and_cast(
    source_df: DataFrame, schema: StructType, name: str
) -> DataFrame:
    df = with_column_headers(source_df)
    require_columns(df, schema, name)
    return (
        from_text(df)
        if all(data_type == "string" for _, data_type in df.dtypes)
        else df
    )


def read_input(
    spark: SparkSession,
    location: str,
    schema: StructType,
    input_format: str = "parquet",
    null_words: Sequence[str] = (),
) -> DataFrame:
    """Read a stage's input from Parquet, CSV or a catalog table and check for required columns.

    These get their declared types, even in an all-string catalog table. Extra columns are kept.
    """
    if input_format == "csv":
        return read_csv(spark, location, schema, null_words)
    if input_format == "table":
        if spark.catalog.tableExists(location):
            return _validate_and_cast(spark.table(location), schema, location)
        return read_loaded_table(spark, CatalogTable(location), schema)
    if input_format != "parquet":
        raise ValueError(
            f"unknown input format {input_format!r}; choose one of {FORMATS}"
        )
    file_schema = spark.read.parquet(location).schema
    fields = [
        schema[field.name] if field.name in schema.names else field
        for field in file_schema
    ]
    df = spark.read.schema(StructType(fields)).parquet(location)
    require_columns(df, schema, location)
    return df
