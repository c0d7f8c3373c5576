"""Test queries that can be expressed in SQL against their DuckDB equivalents."""

import duckdb
import pytest

from jobloom.llm import duckdb_sql, queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.texts_without_boilerplate, duckdb_sql.TEXTS_WITHOUT_BOILERPLATE),
        (queries.repeat_removal_digests, duckdb_sql.REPEAT_REMOVAL_DIGESTS),
    ],
    ids=["boilerplate", "repeats"],
)
def test_query_matches_duckdb(spark, tiny_dir, query, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tiny_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(sql).to_arrow_table()
    result = query(spark, tiny_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
