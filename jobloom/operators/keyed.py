"""Deduplication by key and null-safe joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct


def _deduplicate_by_key(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    totals: dict[str, Column],
) -> DataFrame:
    value_columns = [
        name for name in frame.columns if name not in keys and name not in totals
    ]
    selected_row = agg_func(struct(*value_columns), struct(*order)).alias("_winner")
    aggregated_df = frame.groupBy(*keys).agg(
        selected_row, *[expr.alias(name) for name, expr in totals.items()]
    )
    output_columns = dict.fromkeys([*frame.columns, *totals])
    return aggregated_df.select(
        *[
            f"_winner.{name}" if name in value_columns else name
            for name in output_columns
        ]
    )


def first_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return each key's first row by ``order``, plus ``totals`` aggregated over all its rows.

    Partial aggregation means each task shuffles only one row per key, regardless of skew.
    """
    return _deduplicate_by_key(frame, keys, order, min_by, totals)


def last_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return each key's last row by ``order``. See ``first_per_key``."""
    return _deduplicate_by_key(frame, keys, order, max_by, totals)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` with null-safe equality, keeping the left key columns."""
    right_key_names = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key))
        for key, right_key in right_key_names.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_key_names), join_conditions, how
    ).drop(*right_key_names.values())
