"""Test that parsing memory stays constant as pages per task increase. All pages are synthetic."""

import tracemalloc

import pyarrow as pa

from jobloom.operators import page_scan
from tests.support import assert_same_rows, make_input_df


def result_page(page_id: int, card_count: int) -> str:
    """Build a search results page with about 5 KB per card, using links unique to the page."""
    return "".join(
        f'<div class="cust-job-tuple"><a class="title" href="/{page_id}-{card:x<5000}">Job</a></div>'
        for card in range(card_count)
    )


def test_peak_memory_does_not_grow_with_batch_size(spark, monkeypatch):
    pages = make_input_df(spark, "search_pages", []).select("url", "html")
    monkeypatch.setattr(
        type(pages), "mapInArrow", lambda self, function, schema: function
    )
    read_batches = page_scan.scan_search_pages(pages, ["cards"])

    def measure_peak_bytes(page_count):
        markup = [result_page(page_id, 4).encode() for page_id in range(page_count)]
        batch = pa.record_batch(
            {"url": ["https://www.jobs.example"] * page_count, "html": markup}
        )
        tracemalloc.start()
        try:
            assert sum(map(len, read_batches(iter([batch])))) == page_count
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    small_batch_peak = measure_peak_bytes(100)
    large_batch_peak = measure_peak_bytes(400)
    assert large_batch_peak < 1.5 * small_batch_peak


def test_large_batch_is_fully_parsed_and_preserves_row_alignment(spark):
    card_counts = [0, 250, *range(40), 0, 250, 1, 0]
    rows = [
        {"html": result_page(page_id, card_count) or None}
        for page_id, card_count in enumerate(card_counts)
    ]
    pages = (
        make_input_df(spark, "search_pages", rows)
        .select("fetch_id", "url", "html")
        .coalesce(1)
    )
    expected = [
        (fetch_id, f"https://www.jobs.example/job-listings-{fetch_id}", card_count)
        for fetch_id, card_count in enumerate(card_counts, start=1)
    ]
    assert_same_rows(page_scan.scan_search_pages(pages, ["card_count"]), expected)
