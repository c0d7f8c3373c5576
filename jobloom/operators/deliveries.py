"""Record-level validation of delivered CSV files of postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    lit,
    min_by,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from jobloom.functions.csv_text import (
    parse_csv_fields,
    split_csv_records,
    quotes_are_closed,
)
from jobloom.functions.text import fingerprint
from jobloom.operators.balance import Lookup, repartition_small_scan
from jobloom.sources.schemas import POSTING_FIELDS
from jobloom.sources.text_form import NULL_WORDS

OK = "ok"
EMPTY = "empty"
BAD_HEADER = "bad_header"
ACCEPTED = "accepted"
MALFORMED = "malformed"
MISSING_URL = "missing_url"


def _with_status(files: DataFrame) -> DataFrame:
    """Add each file's ``status`` and, for valid files, its ``records`` excluding the header."""
    header = get("records", 0)
    is_valid_header = (
        parse_csv_fields(header) == lit(list(POSTING_FIELDS))
    ) & quotes_are_closed(header)
    status = (
        when(header.isNull(), EMPTY).when(is_valid_header, OK).otherwise(BAD_HEADER)
    )
    data_records = when(col("status") == OK, F.slice("records", 2, size("records")))
    return (
        files.withColumn("records", split_csv_records(col("content")))
        .withColumn("status", status)
        .withColumn("records", data_records)
    )


def validate_records(files: DataFrame) -> DataFrame:
    """Return one row per record with its ``verdict``, parsed ``values`` and raw text if rejected.

    A file with no usable records still produces one row, with the file status as its ``verdict``.
    """
    records = _with_status(files).select(
        "file_id", "status", posexplode_outer("records").alias("position", "record")
    )
    record, values = col("record"), col("values")
    validation_result = (
        when(record.isNull(), col("status"))
        .when(
            (size(values) != len(POSTING_FIELDS)) | ~quotes_are_closed(record),
            MALFORMED,
        )
        .when(values[POSTING_FIELDS.index("job_url")].isNull(), MISSING_URL)
        .otherwise(ACCEPTED)
    )
    parsed_values = transform(
        parse_csv_fields(record), lambda text: when(~text.isin(*NULL_WORDS), text)
    )
    validated_df = records.withColumn("values", parsed_values).withColumn(
        "verdict", validation_result
    )
    return validated_df.select(
        "file_id",
        "status",
        (col("position") + 1).alias("record_no"),
        "verdict",
        when(col("verdict") != ACCEPTED, record).alias("record"),
        "values",
    )


def accepted_postings(checked: DataFrame) -> DataFrame:
    fields = [
        col("values")[index].alias(name) for index, name in enumerate(POSTING_FIELDS)
    ]
    return checked.filter(col("verdict") == ACCEPTED).select("file_id", *fields)


def rejections(checked: DataFrame) -> DataFrame:
    """Return rejected records and files with a reason. ``record_no`` is null for rejected files."""
    rejected_df = checked.filter(~col("verdict").isin(ACCEPTED, OK))
    return rejected_df.select(
        "file_id", "record_no", col("verdict").alias("reason"), "record"
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's status, record counts by verdict and the file it duplicates, if any."""
    verdicts = (ACCEPTED, MALFORMED, MISSING_URL)
    count_exprs = [
        count_if(col("verdict") == verdict).alias(verdict) for verdict in verdicts
    ]
    record_counts = (
        validate_records(repartition_small_scan(files))
        .groupBy("file_id", "status")
        .agg(*count_exprs)
    )

    digests = files.select(
        "file_id", "delivered_at", fingerprint(col("content")).alias("digest")
    )
    earliest_file_id = min_by("file_id", struct("delivered_at", "file_id")).alias(
        "original"
    )
    original_files = Lookup.of(
        digests.groupBy("digest").agg(earliest_file_id), "original-files"
    )
    is_duplicate = (col("status") != EMPTY) & (col("original") != col("file_id"))
    return record_counts.join(
        original_files.join(digests, ["digest"]), "file_id"
    ).select(
        *record_counts.columns, when(is_duplicate, col("original")).alias("repeat_of")
    )
