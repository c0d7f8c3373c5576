"""Conversion between typed columns and the string columns of CSV files and the text jobs table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_format, from_json, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampType,
)

from jobloom.functions.numbers import plain_decimal
from jobloom.skill_model import FLAGGED_SKILLS
from jobloom.sources.schemas import COLUMN_TYPES

# Null markers written by spreadsheets and DataFrame libraries.
NULL_WORDS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

_ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _literal_col(name: str) -> Column:
    """Reference a column by its escaped name, since headers may contain dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _cast_to_string(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return to_json(column)
    if isinstance(data_type, DoubleType):
        return plain_decimal(column)
    if isinstance(data_type, TimestampType):
        return date_format(column, _ISO_INSTANT)
    return column.cast("string")


def _cast_from_string(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return from_json(column, data_type)
    if isinstance(data_type, IntegralType):
        # DataFrame libraries write integer columns with nulls as e.g. "5.0", which isn't a valid int.
        return column.cast("decimal(20,0)").cast(data_type)
    return column.cast(data_type)


def to_text(df: DataFrame) -> DataFrame:
    """Cast all columns to strings: arrays as JSON, doubles without exponents. Nulls are preserved."""
    return df.withColumns(
        {
            field.name: _cast_to_string(_literal_col(field.name), field.dataType)
            for field in df.schema
            if not isinstance(field.dataType, StringType)
        }
    )


def from_text(df: DataFrame, null_words: Sequence[str] = ("",)) -> DataFrame:
    """Cast known columns of an all-string DataFrame to their declared types; others stay strings."""
    normalized_df = df.replace(list(null_words), None) if null_words else df
    return normalized_df.withColumns(
        {
            name: _cast_from_string(col(name), COLUMN_TYPES[name])
            for name in df.columns
            if not isinstance(COLUMN_TYPES.get(name, StringType()), StringType)
        }
    )


def with_label_headers(jobs: DataFrame) -> DataFrame:
    """Rename flag columns to the labels that dashboards expect, e.g. has_power_bi to 'Power BI'."""
    return jobs.withColumnsRenamed(
        {skill.column: skill.label for skill in FLAGGED_SKILLS}
    )


def with_column_headers(jobs: DataFrame) -> DataFrame:
    """Restore the column names replaced by ``with_label_headers``."""
    return jobs.withColumnsRenamed(
        {skill.label: skill.column for skill in FLAGGED_SKILLS}
    )
