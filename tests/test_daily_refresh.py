"""Tests comparing the incremental daily refresh with a full recomputation of each day."""

from datetime import UTC
from statistics import median

from jobloom.operators import details
from jobloom.operators.cleaning import clean_jobs
from jobloom.operators.versions import TRACKED_COLUMNS
from jobloom.plans.daily_refresh import CrawlStore
from jobloom.queries import history
from jobloom.sources.storage import Folder
from jobloom.sources.tables import read_table
from tests.slow_pages import extract_posting
from tests.support import (
    assert_same_rows,
    records,
    run_duckdb_query,
    read_table_rows,
    write_tables,
)
from tests.test_restarts import stopped_before


def reference_daily_rows(data_dir: str, work_dir) -> list[tuple]:
    listings = [
        (row["seen_at"], row["job_url"])
        for row in read_table_rows(data_dir, "listings")
    ]
    fetches = read_table_rows(data_dir, "detail_pages")
    successful_fetches = [row for row in fetches if row["html"] is not None]
    successful_fetches.sort(key=lambda row: (row["fetched_at"], row["fetch_id"]))
    postings_dir = write_tables(
        work_dir, postings=[extract_posting(row["html"]) for row in successful_fetches]
    )
    cleaned_jobs = sorted(
        records(run_duckdb_query(postings_dir, "clean_jobs")),
        key=lambda r: r["posting_id"],
    )

    def to_utc_date(timestamp):
        return timestamp.astimezone(UTC).date()

    rows, previous_jobs = [], {}
    timestamps = [seen_at for seen_at, _ in listings] + [
        row["fetched_at"] for row in fetches
    ]
    for day in sorted(set(map(to_utc_date, timestamps))):
        listed_urls = {
            url for seen_at, url in listings if url and to_utc_date(seen_at) <= day
        }
        jobs = {
            page["url"]: {name: job[name] for name in TRACKED_COLUMNS}
            for page, job in zip(successful_fetches, cleaned_jobs)
            if page["url"] in listed_urls and to_utc_date(page["fetched_at"]) <= day
        }
        num_changed = sum(jobs[url] != job for url, job in previous_jobs.items())
        salaries = [
            job["salary_lpa_min"]
            for job in jobs.values()
            if job["salary_lpa_min"] is not None
        ]
        counts = (
            len(jobs),
            len(jobs) - len(previous_jobs),
            num_changed,
            len(listed_urls) - len(jobs),
        )
        rows.append((day, *counts, median(salaries) if salaries else None))
        previous_jobs = jobs
    return rows


def test_daily_refresh_matches_reference(spark, sample_dir, tmp_path):
    actual = history.daily_crawl_refresh(spark, sample_dir)
    assert_same_rows(actual, reference_daily_rows(sample_dir, tmp_path))


def test_refresh_tolerates_late_listings_interruption_and_replay(
    spark, awkward_dir, tmp_path, as_if_large
):
    listings, pages = (
        read_table(spark, awkward_dir, name) for name in ("listings", "detail_pages")
    )
    store = CrawlStore(Folder(spark, str(tmp_path / "store")))
    store.take_in(listings.limit(0), pages.filter("fetch_id % 2 = 0"))
    with stopped_before("days/commits/1"):
        store.take_in(listings, pages.limit(0))
    assert {row.jobs for row in store.days().collect()} == {0}

    store.take_in(listings.filter("listing_id % 2 = 0"), pages)
    assert_same_rows(
        store.days(), reference_daily_rows(awkward_dir, tmp_path / "expected")
    )
    assert_same_rows(store.jobs(), clean_jobs(details.build_postings(listings, pages)))
    assert_same_rows(store.queue(), run_duckdb_query(awkward_dir, "posting_failures"))
