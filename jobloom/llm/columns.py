"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    split,
    struct,
    transform,
    xxhash64,
)

# Words are separated by ASCII whitespace only. Use this inside a regex character class.
ASCII_WHITESPACE = r"\x20\x09-\x0D"


def sanitise_text(col_name: str) -> Column:
    """Cast a column to string, repairing invalid UTF-8 and replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def split_words(text: Column) -> Column:
    return array_remove(split(text, f"[{ASCII_WHITESPACE}]+"), "")


def build_array(count: Column, func: Callable[[Column], Column]) -> Column:
    """Build the array ``[func(0), ..., func(count - 1)]``; empty unless ``count`` is positive.

    Use this instead of ``slice`` inside a lambda, where ``slice`` copies its whole input each time.
    """
    return transform(array_repeat(lit(0), count), lambda _, index: func(index))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null row key for narrow tables that distinguishes texts with the same id."""
    return struct(col(id_col).alias("doc_id"), xxhash64(text_col).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_findings(
    docs: DataFrame, join_key: Column, findings: DataFrame, output_col: str
) -> DataFrame:
    """Left join findings where ``row`` equals ``join_key``, adding ``found`` as ``output_col``.

    Unmatched documents get an empty array. If the findings are materialized, adaptive query
    execution broadcasts them when they are small and otherwise splits skewed partitions.
    """
    struct_col = unique_column_name(docs, f"{output_col}_finding")
    right_df = findings.select(struct("row", "found").alias(struct_col))
    joined_df = docs.join(right_df, join_key == col(struct_col)["row"], "left")
    return joined_df.withColumn(
        output_col, coalesce(col(struct_col)["found"], array())
    ).drop(struct_col)
