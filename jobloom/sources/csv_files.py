"""CSV files exchanged between stages, with a header, RFC 4180 quoting and multi-line fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from jobloom.sources.schemas import require_columns
from jobloom.sources.text_form import from_text, to_text, with_column_headers

_DIALECT = {"header": True, "escape": '"'}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    # The default is NUL, which would strip NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    # Unquoted empty fields are always null. A noncharacter sentinel keeps "" an empty string.
    "nullValue": "\uffff\ufffe\uffff",
}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a CSV directory and read it back as a typed DataFrame.

    Multi-line CSV is not splittable, so each task writes its own file to keep reads parallel.
    """
    to_text(df).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
    string_schema = StructType([StructField(name, StringType()) for name in df.columns])
    raw_df = df.sparkSession.read.options(**_READ_OPTIONS).csv(path, string_schema)
    return from_text(with_column_headers(raw_df), null_words=())


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read all CSV columns as strings, treating unquoted empty fields as null.

    A header mismatch between files fails the job instead of misaligning columns.
    """
    return spark.read.options(**_READ_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, null_words: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files whose header contains at least the columns of ``schema``, in any order.

    Types are declared, never inferred. Pass ``NULL_WORDS`` for files from tools that write missing
    values as placeholder strings.
    """
    raw_df = with_column_headers(read_csv_text(spark, path))
    require_columns(raw_df, schema, f"the CSV header of {path}")
    return from_text(raw_df, null_words)


def read_delivered_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the CSV files under ``input_dir``, one row per file, with the ``posting_files`` schema.

    ``file_id`` hashes path and content, so it is stable across runs but changes on a correction.
    """
    reader = spark.read.options(pathGlobFilter="*.csv", recursiveFileLookup=True)
    return reader.load(input_dir, format="binaryFile").select(
        xxhash64("path", "content").alias("file_id"),
        col("path").alias("file_name"),
        col("modificationTime").alias("delivered_at"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )
