"""End-to-end tests for the CLI commands, chained as a scheduler would run them."""

import os
import shlex
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from jobloom.cli import main
from jobloom.queries.catalog import all_queries
from jobloom.sources.tables import table_path
from tests.slow_pages import CrawlReference
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Return a CLI runner that expands @name to an input table path and /name to tmp_path/name."""

    def expand_arg(arg: str) -> str:
        if arg.startswith("@"):
            return table_path(awkward_dir, arg[1:]) if arg[1:] else awkward_dir
        return f"{tmp_path}{arg}" if arg.startswith("/") else arg

    return lambda command: main([expand_arg(arg) for arg in shlex.split(command)])


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_stages_chain_through_intermediate_csv(
    run, stored, awkward_dir, tmp_path, caplog
):
    run("harvest @search_pages @crawl_runs /listings")
    run("extract /listings @detail_pages /postings /failures")
    run("clean /postings /jobs --label-headers")
    run("load /jobs --table chained_jobs --table-path /table")
    run("report chained_jobs /reports --format table")
    run("explore /jobs /charts")
    run("dashboard /jobs /panels")

    reference = CrawlReference(awkward_dir)
    company_by_url = {
        listing[5]: listing[1] for listing in reference.harvest_listings()
    }
    postings = reference.postings(company_by_url)
    assert f"saved {len(company_by_url)} job URLs" in caplog.text
    assert f"read {len(postings)} postings with 10 columns" in caplog.text
    assert f"saved {len(postings)} jobs with 31 columns" in caplog.text
    assert stored("failures").count() == len(company_by_url) - len(postings)
    expected_dir = write_tables(tmp_path / "expected", postings=postings)
    for output, query in [
        ("reports/salary_by_level", "salary_by_level"),
        ("charts/null_profile", "null_profile"),
        ("panels", "dashboard_refresh"),
    ]:
        assert_same_rows(stored(output), run_duckdb_query(expected_dir, query))


def test_custom_sql_accepts_skill_labels_as_column_names(run, stored, awkward_dir):
    run("clean @postings /jobs --format parquet")
    statement = (
        "SELECT 'Power BI' AS skill, SUM(`Power BI`) AS demand FROM job_analytics"
    )
    statement += " UNION ALL SELECT 'Tableau', SUM(Tableau) FROM jobs"
    run(f'sql /jobs "{statement}" --label-headers --output /answer')
    assert_same_rows(stored("answer"), run_duckdb_query(awkward_dir, "bi_demand"))


def test_jdbc_credentials_are_read_from_config_file(spark, run, tmp_path):
    url = "jdbc:derby:memory:loaded;create=true"
    # Dummy credentials, used only by this test.
    credentials = '[properties]\nuser = "app"\npassword = "made-up"'
    (tmp_path / "database.toml").write_text(
        f'url = "{url}"\nmax_connections = 2\n{credentials}'
    )
    run("clean @postings /jobs --format parquet")
    run("load /jobs --jdbc /database.toml")
    assert spark.read.jdbc(url, "jobs").count() == 600


def test_new_process_overwrites_table_from_previous_process(run, awkward_dir, tmp_path):
    def run_in_subprocess(*args):
        env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
        command = [sys.executable, "-m", "jobloom", *args]
        subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=300)
        return pq.read_table(tmp_path / "spark-warehouse" / "jobs")

    for header in ("a,b", "c,d"):
        (tmp_path / "jobs.csv").write_text(f"{header}\n1,2\n")
        assert run_in_subprocess("load", "jobs.csv").to_pylist() == [
            dict(zip(header[::2], "12"))
        ]

    run("run @ /work --table stopped_jobs")
    (marker,) = (tmp_path / "work" / "report").glob("_FINISHED*")
    marker.unlink()
    assert run_in_subprocess("run", awkward_dir, "work").num_columns == 31
    assert marker.exists()


def test_stateful_commands(run, stored, awkward_dir, capsys):
    run("merge @postings /current --output /snapshot")
    assert_same_rows(
        stored("snapshot"), run_duckdb_query(awkward_dir, "upsert_current_jobs")
    )
    run("ingest @posting_files /intake")
    assert "missing_url" in capsys.readouterr().out
    run("summarise @postings /sketches")
    assert "2025-02" in capsys.readouterr().out
    run("run @ /work --table staged_jobs --table-path /table")
    assert "salaried_jobs" in capsys.readouterr().out


def test_stream_processes_all_files_in_landing_directory(
    run, stored, awkward_dir, tmp_path
):
    postings = pq.read_table(table_path(awkward_dir, "postings"))
    pq.write_to_dataset(
        postings, tmp_path / "landing", max_rows_per_file=300, row_group_size=300
    )
    run("stream-clean-jobs /landing /stream --files-per-batch 1")
    run("stream-result clean-jobs /stream --output /snapshot")
    for output in ("stream/jobs", "snapshot"):
        assert_same_rows(
            stored(output), run_duckdb_query(awkward_dir, "stream_clean_jobs")
        )


def test_models_are_trained_and_applied(run, stored, caplog):
    run("train level @postings /model --held-out-from 2025-05-19")
    assert "accuracy" in caplog.text
    run("predict level @postings /model /levels")
    assert stored("levels").dropna().count() == 600
    run("segment @postings /clusters")
    assert stored("clusters/segments").count() == 6


def test_queries_are_listed_and_run_by_name(run, stored, capsys):
    run("list")
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == sorted(all_queries())
    run("query total_jobs @ --output /total")
    assert stored("total").first().total_jobs == 600


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("query nothing @", "no query 'nothing'"),
        ("publish /all --table unloaded", "no table unloaded"),
        ("clean @listings /jobs --format parquet", "lacks the column(s) salary"),
    ],
)
def test_invalid_input_exits_with_error_message(run, capsys, line, message):
    with pytest.raises(SystemExit):
        run(line)
    assert message in capsys.readouterr().err
