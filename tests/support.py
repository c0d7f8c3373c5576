"""Test helpers for building input tables and comparing results."""

from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from jobloom.operators.cleaning import clean_jobs
from jobloom.queries.sql import build_duckdb_sql
from jobloom.sources.literals import create_local_dataframe
from jobloom.sources.schemas import TABLE_SCHEMAS

START = datetime(2025, 1, 6, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the UTC timestamp at the given offset from Monday, 6 January 2025."""
    return START + timedelta(**offset)


def _required_values(row_id: int) -> dict:
    """Return default values for the non-nullable columns of the given row."""
    return {
        **dict.fromkeys(
            ["posting_id", "listing_id", "fetch_id", "file_id", "term_id"], row_id
        ),
        **dict.fromkeys(["run_id", "city_ord", "page_no"], 1),
        **dict.fromkeys(["started_at", "fetched_at", "seen_at", "scraped_at"], START),
        **dict.fromkeys(["loaded_at", "delivered_at"], at(minutes=row_id)),
        **dict.fromkeys(
            ["url", "job_url"], f"https://www.jobs.example/job-listings-{row_id}"
        ),
        "role": "data analyst",
        "cities": ["Pune"],
        "city": "Pune",
        "max_pages": 10,
        "file_name": f"{row_id}.csv",
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table in Arrow. IDs start at 1 and omitted nullable columns are null."""
    full_rows = [
        _required_values(row_id) | row for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(full_rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_jobs_df(spark: SparkSession, postings: Iterable[dict]) -> DataFrame:
    return clean_jobs(make_input_df(spark, "postings", postings))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to the folder as Parquet, empty unless rows are given."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, query_name: str) -> pa.Table:
    """Run the named SQL query in DuckDB against the input tables."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            conn.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return conn.sql(build_duckdb_sql(query_name)).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in records(result)]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | datetime)
    ]
    return exact_values, [
        str(value) for value in row if isinstance(value, float | datetime)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        approx_row = [
            pytest.approx(v, 1e-9, 1e-12) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(row) == approx_row, f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Sequence,
    dtype: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = create_local_dataframe(
        spark, list(enumerate(values)), f"place int, value {dtype}"
    )
    result_df = input_df.repartition(2).select(
        "place", column_fn(col("value")).alias("result")
    )
    return [
        result
        for _, result in sorted(collect_tuples(result_df), key=lambda row: row[0])
    ]


def assert_column_mapping(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    cases: dict,
    dtype: str = "string",
) -> None:
    actual = dict(zip(cases, evaluate(spark, column_fn, list(cases), dtype)))
    mismatches = {
        case: (actual[case], cases[case])
        for case in cases
        if actual[case] != cases[case]
    }
    assert not mismatches, f"value: (found, expected) {mismatches}"
