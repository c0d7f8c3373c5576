"""Test that jobs interrupted at critical points restart without data loss or duplicates."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from jobloom.plans import current_jobs, end_to_end, ingest
from jobloom.session import scoped_settings
from jobloom.sources.database import CatalogTable
from jobloom.sources.literals import create_local_dataframe
from jobloom.sources.merged_table import MergedTable
from jobloom.sources.storage import Folder
from jobloom.sources.tables import read_table
from jobloom.streaming import crawl, jobs
from jobloom.streaming.runtime import read_stream, replay
from tests.slow_pages import CrawlReference
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_duckdb_query,
    read_table_rows,
    collect_tuples,
)

STREAMS = {
    "stream_clean_jobs": jobs.CleanJobs,
    "stream_daily_skill_demand": jobs.DailySkillDemand,
    "stream_current_kpis": jobs.CurrentKpis,
    "stream_listing_sightings": crawl.ListingSightings,
    "stream_fetch_failure_rate": crawl.FetchFailureRate,
    "stream_listing_fetch_delay": crawl.ListingFetchDelay,
}


@contextmanager
def stopped_before(marker: str):
    """Inject a failure between a data write and its commit marker, and expect the block to raise."""
    original_mark = Folder.mark

    def mark_or_fail(folder, name):
        if marker in f"{folder.path}/{name}":
            raise InterruptedError("stopped for the test")
        original_mark(folder, name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "mark", mark_or_fail)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="for the test"
        ):
            yield


class Arrivals:
    """Test harness that lands input tables in three chunks and streams the available data."""

    def __init__(self, spark, data_dir, folder: Path, job_type):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.job = job_type(Folder(spark, str(folder / "job")))

    def land(self, chunk_index: int) -> "Arrivals":
        for name in self.job.streamed:
            rows = pq.read_table(f"{self.data_dir}/{name}.parquet")
            (self.folder / name).mkdir(exist_ok=True)
            staging_path = self.folder / name / f"_{chunk_index}.parquet"
            pq.write_table(rows[chunk_index::3], staging_path)
            staging_path.rename(staging_path.with_name(f"{chunk_index}.parquet"))
        return self

    def run(self):
        spark, job = self.spark, self.job
        inputs = [
            read_stream(spark, str(self.folder / name), name) for name in job.streamed
        ]
        inputs += [read_table(spark, self.data_dir, name) for name in job.fixed]
        job.start(*inputs, state_partitions=2).awaitTermination()
        return job.result()

    def forget_commit(self, batch_id: int) -> None:
        """Delete a batch's checkpoint commit to simulate a crash between write and commit."""
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            (self.folder / "job" / "checkpoint" / "commits" / name).unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_batch_replay_is_idempotent(spark, awkward_dir, tmp_path, name):
    arrivals = Arrivals(spark, awkward_dir, tmp_path, STREAMS[name])
    arrivals.land(0).run()
    arrivals.land(1).run()
    arrivals.forget_commit(1)
    assert_same_rows(arrivals.land(2).run(), run_duckdb_query(awkward_dir, name))


@pytest.mark.parametrize(
    ("name", "marker"),
    [
        ("stream_current_kpis", "result/commits/1"),
        ("stream_listing_fetch_delay", "matches/commits/1"),
    ],
)
def test_stream_recovers_from_failure_between_table_commits(
    spark, awkward_dir, tmp_path, name, marker
):
    arrivals = Arrivals(spark, awkward_dir, tmp_path, STREAMS[name])
    arrivals.land(0).run()
    with stopped_before(marker):
        arrivals.land(1).run()
    assert_same_rows(arrivals.land(2).run(), run_duckdb_query(awkward_dir, name))


def test_streaming_extraction_restarts_and_records_each_failure_once(
    spark, awkward_dir, tmp_path
):
    arrivals = Arrivals(spark, awkward_dir, tmp_path, crawl.ExtractPostings)
    arrivals.land(2).run()
    with stopped_before("postings/commits/1"):
        arrivals.land(0).run()
    assert_same_rows(
        arrivals.land(1).run(), CrawlReference(awkward_dir).extract_postings()
    )
    fetches = read_table_rows(awkward_dir, "detail_pages")
    failed_ids = {(row["fetch_id"],) for row in fetches if row["html"] is None}
    assert_same_rows(arrivals.job.failures.read().select("fetch_id"), failed_ids)


@pytest.mark.parametrize(("files", "batches"), [(1, [600]), (6, [200, 200, 200])])
def test_table_replay_splits_batches_on_file_boundaries(
    spark, awkward_dir, tmp_path, files, batches
):
    rows = pq.read_table(f"{awkward_dir}/postings.parquet")
    rows_per_file = 600 // files
    pq.write_to_dataset(
        rows,
        tmp_path / "table",
        max_rows_per_file=rows_per_file,
        row_group_size=rows_per_file,
    )
    postings = replay(spark, str(tmp_path / "table"), "postings")
    query = jobs.CleanJobs(Folder(spark, str(tmp_path))).start(postings)
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == batches


def test_multi_file_table_is_replayed_in_place(spark, awkward_dir, tmp_path):
    table_folder = Folder(spark, str(tmp_path / "listings.parquet"))
    table_folder.store(read_table(spark, awkward_dir, "listings").repartition(5))
    result = crawl.ListingSightings(Folder(spark, str(tmp_path / "job"))).backfill(
        str(tmp_path)
    )
    assert_same_rows(result, run_duckdb_query(awkward_dir, "stream_listing_sightings"))


def test_running_job_results_are_readable_from_folder_path(
    spark, awkward_dir, tmp_path
):
    arrivals = Arrivals(spark, awkward_dir, tmp_path, jobs.CurrentKpis).land(0)
    postings = read_stream(spark, str(tmp_path / "postings"), "postings")
    reader = jobs.CurrentKpis(Folder(spark, arrivals.job.folder.path))
    query = arrivals.job.start(postings, interval="1 second")
    try:
        query.processAllAvailable()
        assert reader.result().count()
        arrivals.land(1).land(2)
        query.processAllAvailable()
        assert_same_rows(
            reader.result(), run_duckdb_query(awkward_dir, "stream_current_kpis")
        )
    finally:
        query.stop()


def test_small_batch_updates_only_affected_state_rows(spark, awkward_dir, tmp_path):
    arrivals = Arrivals(spark, awkward_dir, tmp_path, jobs.CurrentKpis)
    initial_count = sum(row.jobs for row in arrivals.land(0).land(1).run().collect())
    pq.write_table(
        make_arrow_table("postings", [{"job_url": "new"}]),
        tmp_path / "postings/new.parquet",
    )
    query = arrivals.job.start(
        read_stream(spark, str(tmp_path / "postings"), "postings")
    )
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsUpdated, state.numRowsTotal) == (1, initial_count + 1)
    assert sum(row.jobs for row in arrivals.job.result().collect()) == initial_count + 1


def test_late_row_scans_only_relevant_days_regardless_of_log_size(spark, tmp_path):
    def count_scanned_rows(days):
        events = spark.range(1000 * days).selectExpr(
            "string(id) AS job_url", "id DIV 1000 AS day"
        )
        event_log = Folder(spark, str(tmp_path / str(days))).store(
            events, maxRecordsPerFile="250"
        )
        rows = [("late", 0, True), ("recent", days - 1, False)]
        batch = create_local_dataframe(
            spark, rows, "job_url string, day long, is_card boolean"
        )
        with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            pruned_log = crawl.prune_event_log(event_log, batch)
            pruned_log.collect()
        scan = pruned_log._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(8) == count_scanned_rows(32) == 4000


def test_interrupted_merge_preserves_previous_table_version(
    spark, awkward_dir, tmp_path
):
    postings = read_table(spark, awkward_dir, "postings")
    table = current_jobs.open_current_jobs_table(spark, str(tmp_path))
    with stopped_before("commits/1"):
        current_jobs.merge_backlog(table, postings)
    _, first_batch = next(current_jobs.split_into_deliveries(postings, 3))
    assert_same_rows(
        table.read().select("job_url"), first_batch.select("job_url").distinct()
    )

    expected = run_duckdb_query(awkward_dir, "upsert_current_jobs")
    assert_same_rows(current_jobs.merge_backlog(table, postings), expected)
    assert table.change_count() == 3
    current_jobs.merge_delivery(table, first_batch)
    assert_same_rows(table.read(), expected)


def test_interrupted_ingestion_completes_on_next_run(spark, awkward_dir, tmp_path):
    files = read_table(spark, awkward_dir, "posting_files")
    with stopped_before("quarantine/commits/0"):
        ingest.ingest_posting_files(
            files.filter("file_id < 70"), str(tmp_path / "broken")
        )
    resumed = ingest.ingest_posting_files(files, str(tmp_path / "broken"))
    baseline = ingest.ingest_posting_files(files, str(tmp_path / "unbroken"))
    assert_same_rows(resumed.postings, baseline.postings)
    assert_same_rows(resumed.quarantine, baseline.quarantine)


def test_compaction_preserves_all_changes_and_supersedes_old_folders(spark, tmp_path):
    table = MergedTable(
        Folder(spark, str(tmp_path)), lambda df: df.agg(F.sum("n").alias("n")), 2
    )
    with pytest.raises(FileNotFoundError):
        table.read()
    for i in range(7):
        table.merge(create_local_dataframe(spark, [(2**i,)], "n long"))
        assert collect_tuples(table.read()) == [(2 ** (i + 1) - 1,)]
    assert sorted(collect_tuples(table.before(7))) == [(15,), (48,), (64,)]
    superseded = {Path(path).name for path in table.superseded_paths()}
    active = set(table.folder.names("changes-*")) - superseded
    assert active == {"changes-0-4", "changes-4-6", "changes-6-7"}


def test_resumed_pipeline_recomputes_only_unfinished_stages(
    spark, awkward_dir, tmp_path
):
    def run_pipeline(work_dir):
        target = CatalogTable("restarted_jobs", str(tmp_path / "table"))
        return end_to_end.pages_to_report(
            spark, awkward_dir, str(tmp_path / work_dir), target
        )

    baseline = run_pipeline("unbroken")
    for stage in ("listings", "postings", "report"):
        with stopped_before(f"{stage}/_FINISHED"):
            run_pipeline("broken")
    resumed = run_pipeline("broken")
    assert resumed.stages.computed == ["report"]
    assert_same_rows(resumed.report, baseline.report)
    counts = resumed.stages.row_counts
    assert counts == baseline.stages.row_counts
    assert (
        counts["listings"] - counts["failures"]
        == counts["postings"]
        == counts["jobs"]
        > 0
    )


def test_changing_compat_mode_invalidates_completed_stages(
    spark, awkward_dir, tmp_path
):
    target = CatalogTable("reruled_jobs", str(tmp_path / "table"))
    first_run, second_run = (
        end_to_end.pages_to_report(
            spark, awkward_dir, str(tmp_path / "work"), target, compat
        )
        for compat in (False, True)
    )
    assert second_run.stages.computed == first_run.stages.computed
