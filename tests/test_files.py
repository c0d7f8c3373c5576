"""Tests for CSV I/O, file ingestion and the all-string table, using synthetic edge cases."""

import csv
import io
import random
import re
from collections import Counter

import pytest

from jobloom.operators.cleaning import select_published_columns
from jobloom.plans import ingest, stages
from jobloom.queries import files
from jobloom.queries.inputs import read_jobs
from jobloom.sources.csv_files import read_csv, read_delivered_files, write_csv
from jobloom.sources.database import CatalogTable, JdbcTable
from jobloom.sources.schemas import (
    JOB_SCHEMA,
    POSTING_SCHEMA,
    POSTING_FIELDS,
    MissingColumnsError,
)
from jobloom.sources.tables import read_input, read_table
from jobloom.sources.text_form import NULL_WORDS, to_text
from tests.support import (
    assert_same_rows,
    make_input_df,
    make_jobs_df,
    read_table_rows,
    collect_tuples,
)

HEADER = ",".join(POSTING_FIELDS)
# Sentinels for a carriage return that is not a record terminator, and for an end-of-file record.
LONE_RETURN, END = "\ue000", "\ue001"


def reference_validate_file(content):
    """Return the file status and each record's status and values, using the stdlib CSV reader."""
    text = re.sub(
        r"\r(?!\n)", LONE_RETURN, (content or "").removeprefix("\N{BYTE ORDER MARK}")
    )
    *rows, last_row = filter(
        None, csv.reader(io.StringIO(f"{text}\n{END}", newline=""))
    )
    truncated_rows = [] if last_row == [END] else [[]]
    header, *rows = rows + truncated_rows or [None]
    if header != list(POSTING_FIELDS):
        return "empty" if header is None else "bad_header", []
    validated_rows = []
    for row in rows:
        values = [
            None if cell in NULL_WORDS else cell.replace(LONE_RETURN, "\r")
            for cell in row
        ]
        row_status = (
            "malformed"
            if len(row) != 10
            else "accepted" if values[9] else "missing_url"
        )
        validated_rows.append((row_status, values))
    return "ok", validated_rows


def test_ingested_records_match_reference(spark, data_dir):
    expected = [
        (file["file_id"], *values)
        for file in read_table_rows(data_dir, "posting_files")
        for row_status, values in reference_validate_file(file["content"])[1]
        if row_status == "accepted"
    ]
    assert_same_rows(files.ingest_posting_files(spark, data_dir), expected)


def test_file_audit_matches_reference(spark, data_dir):
    expected, first_id_by_content = [], {}
    posting_files = read_table_rows(data_dir, "posting_files")
    for file in sorted(
        posting_files, key=lambda row: (row["delivered_at"], row["file_id"])
    ):
        file_status, validated_rows = reference_validate_file(file["content"])
        status_counts = Counter(row_status for row_status, _ in validated_rows)
        counts = [
            status_counts[name] for name in ("accepted", "malformed", "missing_url")
        ]
        expected.append(
            (
                file["file_id"],
                file_status,
                *counts,
                first_id_by_content.get(file["content"]),
            )
        )
        if file_status != "empty":
            first_id_by_content.setdefault(file["content"], file["file_id"])
    assert_same_rows(files.posting_file_audit(spark, data_dir), expected)


def test_incremental_ingest_adds_only_new_files(
    spark, awkward_dir, tmp_path, as_if_large
):
    posting_files = read_table(spark, awkward_dir, "posting_files")
    full_load = ingest.ingest_posting_files(posting_files, str(tmp_path / "once"))
    for batch in (posting_files.filter("file_id < 70"), posting_files, posting_files):
        incremental_load = ingest.ingest_posting_files(
            batch, str(tmp_path / "repeated")
        )
    assert_same_rows(incremental_load.postings, full_load.postings)
    assert_same_rows(incremental_load.quarantine, full_load.quarantine)


def test_directory_ingest_quarantines_rejects_with_reason(spark, tmp_path):
    (tmp_path / "in" / "week").mkdir(parents=True)
    (tmp_path / "in" / "week" / "a.csv").write_text(
        f"{HEADER}\nT,,,,,,,,,u\nshort\nT,,,,,,,,,NA\n"
    )
    (tmp_path / "in" / "b.csv").write_text("title,url\nT,u\n")
    posting_files = read_delivered_files(spark, str(tmp_path / "in"))
    result = ingest.ingest_posting_files(posting_files, str(tmp_path / "out"))
    assert collect_tuples(result.postings.select("job_title", "job_url")) == [
        ("T", "u")
    ]
    rejects = [(2, "malformed", "short"), (3, "missing_url", "T,,,,,,,,,NA")]
    assert_same_rows(
        result.quarantine.drop("file_id"), [*rejects, (None, "bad_header", None)]
    )


def test_redelivered_file_is_ingested_only_if_content_changed(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for title in ("First", "First", "Corrected"):
        (tmp_path / "in" / "a.csv").write_text(f"{HEADER}\n{title},,,,,,,,,u\n")
        posting_files = read_delivered_files(spark, str(tmp_path / "in"))
        result = ingest.ingest_posting_files(posting_files, str(tmp_path / "out"))
    assert_same_rows(result.postings.select("job_title"), [("First",), ("Corrected",)])


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"a,\"'\\\r\n \t#\0\x1a\x85\u2028\uffff₹😀",
        "\r\n",
        '""',
        "NA",
        "\N{BYTE ORDER MARK}",
    ]

    def make_random_text():
        return (
            "".join(rng.choices(fragments, k=rng.randrange(5)))
            if rng.random() < 0.9
            else None
        )

    rows = [{name: make_random_text() for name in POSTING_FIELDS} for _ in range(2_000)]
    rows += [
        dict.fromkeys(POSTING_FIELDS),
        {"job_description": 'long "text"\r\n' * 200_000},
    ]
    postings = make_input_df(spark, "postings", rows).select(*POSTING_FIELDS)
    assert_same_rows(write_csv(postings, str(tmp_path)), postings)
    assert_same_rows(read_csv(spark, str(tmp_path), POSTING_SCHEMA), postings)


def test_reads_jobs_csv_exported_by_pandas(spark, awkward_dir, tmp_path):
    jobs = select_published_columns(read_jobs(spark, awkward_dir)).filter(
        "key_skills RLIKE '^[a-z, ]+$'"
    )
    pandas_df = jobs.toPandas().rename(columns={"has_power_bi": "Power BI"})
    pandas_df["skill_list"] = pandas_df["skill_list"].map(list)
    pandas_df.to_csv(tmp_path / "jobs.csv", index=False)
    derived_columns = ["posting_id", *JOB_SCHEMA.names[len(POSTING_SCHEMA) :]]
    actual = read_csv(spark, str(tmp_path / "jobs.csv"), JOB_SCHEMA, NULL_WORDS)
    assert_same_rows(actual.select(*derived_columns), jobs.select(*derived_columns))


def test_csv_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "old.csv").write_text(HEADER.replace("applicants,", "") + "\n")
    with pytest.raises(MissingColumnsError, match="applicants"):
        stages.clean_jobs(
            spark, str(tmp_path / "old.csv"), str(tmp_path / "out"), "csv"
        )


def test_catalog_table_is_replaced_and_read_with_schema(spark, tmp_path):
    target = CatalogTable("replaced_jobs", str(tmp_path))
    target.replace(spark.range(3))
    jobs = select_published_columns(
        make_jobs_df(spark, [{"key_skills": "SQL", "salary": "3 LPA"}, {}])
    )
    stages.replace_text_table(jobs, target)
    assert_same_rows(read_input(spark, "replaced_jobs", JOB_SCHEMA, "table"), jobs)

    spark.sql("DROP TABLE replaced_jobs")
    target.store_views(spark)
    assert dict(collect_tuples(spark.table("default.skill_salary").dropna())) == {
        "SQL": 3
    }


def test_jdbc_table_is_replaced(spark, awkward_dir):
    partition_predicates = ['LENGTH("posting_id") < 3', 'LENGTH("posting_id") >= 3']
    target = JdbcTable(
        "jdbc:derby:memory:market;create=true", read_predicates=partition_predicates
    )
    assert target.replace(spark.range(3)).rdd.getNumPartitions() == 2
    jobs = select_published_columns(read_jobs(spark, awkward_dir))
    assert_same_rows(stages.replace_text_table(jobs, target), to_text(jobs).fillna(""))
