"""Tests that streaming KPIs efficiently track the latest scrape per URL, using synthetic data."""

from datetime import date

import pyarrow.parquet as pq

from jobloom.session import scoped_settings
from jobloom.sources.storage import Folder
from jobloom.streaming import jobs, newest_state
from jobloom.streaming.runtime import read_stream
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    run_duckdb_query,
    write_tables,
)


def ingest_batch(spark, base_dir, batch_id, postings):
    """Write one file to the landing directory and run the streaming job to completion."""
    landing_dir = base_dir / "postings"
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table("postings", postings), landing_dir / f"{batch_id}.parquet"
    )
    job = jobs.CurrentKpis(Folder(spark, str(base_dir / "job")))
    query = job.start(
        read_stream(spark, str(landing_dir), "postings"), state_partitions=2
    )
    query.awaitTermination()
    return job, query


def test_stateful_plan_has_no_python_udfs(spark, tmp_path, capsys):
    _, query = ingest_batch(spark, tmp_path, 0, [{"job_url": "a"}, {"job_url": "b"}])
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan
    assert not any(operator in plan for operator in ("Pandas", "Arrow", "EvalPython"))


def test_superseded_scrapes_are_retracted_after_log_compaction(spark, tmp_path):
    postings = []
    for batch_id, day in enumerate([3, 1, 4, 4, 2, 5, 0, 2, 6]):
        scrape = {
            "scraped_at": at(days=day),
            "experience": f"{batch_id}-12 Yrs",
            "salary": f"{batch_id + 2}-20 Lacs P.A." if batch_id % 4 else None,
        }
        urls = ["every time", f"now and then {batch_id % 7}", None]
        batch = [
            scrape | {"job_url": url, "posting_id": len(postings) + i}
            for i, url in enumerate(urls)
        ]
        postings += batch
        job, _ = ingest_batch(spark, tmp_path, batch_id, batch)
    expected_dir = write_tables(tmp_path / "whole", postings=postings)
    assert_same_rows(
        job.result(), run_duckdb_query(expected_dir, "stream_current_kpis")
    )


def make_scrape_df(spark, first_day, batch_day):
    return spark.range(1).selectExpr(
        f"DATE '{first_day}' AS first_day",
        "id AS shard",
        f"DATE '{batch_day}' AS batch_day",
    )


def make_log_df(spark, num_days):
    """Build a log with 1,000 rows per day across four shards, starting on 1 January 2025."""
    return spark.range(1000 * num_days).selectExpr(
        "DATE '2025-01-01' + int(id DIV 1000) AS first_day",
        "id % 1000 DIV 250 AS shard",
    )


def test_pruned_scan_for_known_url_is_independent_of_log_size(spark, tmp_path):
    def count_scanned_rows(num_days):
        folder = Folder(spark, str(tmp_path / str(num_days)))
        log = folder.store(make_log_df(spark, num_days), maxRecordsPerFile="250")
        scrape = make_scrape_df(spark, date(2025, 1, 2), date(2025, 6, 1))
        with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            pruned_log = newest_state.prune_scrape_log(log, scrape)
            pruned_log.collect()
        scan = pruned_log._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(8) == count_scanned_rows(32) == 250


def test_log_pruning_tolerates_clock_rollback(spark):
    scrape = make_scrape_df(spark, date(2025, 1, 2), date(2025, 1, 2))
    days = (
        newest_state.prune_scrape_log(make_log_df(spark, 3), scrape)
        .select("first_day")
        .distinct()
    )
    assert_same_rows(days, [(date(2025, 1, 2),), (date(2025, 1, 3),)])
