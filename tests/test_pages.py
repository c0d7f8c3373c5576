"""Tests for queries on stored pages. The inline HTML is synthetic."""

import pytest
from pyspark.sql.functions import lit

from jobloom.operators import details, page_scan
from jobloom.queries.catalog import all_queries
from tests.slow_pages import CrawlReference, read_detail_page
from tests.support import (
    assert_same_rows,
    make_input_df,
    records,
    run_duckdb_query,
    collect_tuples,
    write_tables,
)

QUERIES = all_queries()

FIRST_SENTENCE = (
    "Build weekly sales reports for the regional finance and operations teams."
)
SECOND_SENTENCE = (
    "Maintain data quality checks on the order tables and explain every anomaly found."
)
PAGE = f"""<html><head><title>t</title><script>var s="</p>";</script></head><body>
<h1>Data Analyst</h1>
<div class="comp-name">Acme 4.1 1259 Reviews</div>
<div class="exp">2 - 5 years</div><div class="loc">Mumbai, Hyderabad</div>
<div>Salary</div><div>3.5-6 Lacs P.A.</div>
<div>Posted: 3 days ago | Applicants: 100+</div>
<h2>Job description</h2><p>{FIRST_SENTENCE}<p>{SECOND_SENTENCE}<p>Prior experience with retail data is a plus.
<h2>Key Skills</h2>
<a>SQL</a> <a>sql</a> <a>SQL</a> <a>R</a> <a>BI</a> <a>Careers</a> <a>Terms &amp; Conditions</a>"""


def extract_field(spark, field_name, *pages, compat=False):
    fetches = make_input_df(spark, "detail_pages", [{"html": html} for html in pages])
    extracted = details.extract_fields(fetches, [field_name], compat).orderBy(
        "fetch_id"
    )
    return [row[field_name] for row in records(extracted)]


@pytest.mark.parametrize("name", read_detail_page(""))
def test_per_page_query_matches_brute_force(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), CrawlReference(data_dir).per_page(name)
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(CrawlReference, name)]
)
def test_crawl_query_matches_brute_force(spark, data_dir, name):
    expected = list(getattr(CrawlReference(data_dir), name)())
    assert expected
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


def test_end_to_end_pipeline_matches_brute_force(spark, data_dir, tmp_path):
    reference = CrawlReference(data_dir)
    postings = reference.postings(
        {card[5]: card[1] for card in reference.harvest_listings()}
    )
    jobs = run_duckdb_query(write_tables(tmp_path, postings=postings), "all_jobs")
    aggregations = [
        ("job_url", "count"),
        ("salary_lpa_min", "count"),
        ("salary_lpa_min", "mean"),
    ]
    expected = jobs.group_by(["experience_level", "skill_group"]).aggregate(
        aggregations
    )
    assert_same_rows(QUERIES["pages_to_report"](spark, data_dir), expected)


def test_builds_expected_posting_from_sample_page(spark):
    listings = make_input_df(spark, "listings", [{"company": " ", "job_url": "u"}])
    pages = make_input_df(spark, "detail_pages", [{"url": "u", "html": PAGE}])
    assert records(details.build_postings(listings, pages)) == [
        {
            "job_title": "Data Analyst",
            "company": "Acme",
            "location": "Mumbai, Hyderabad",
            "experience": "2 - 5 years",
            "salary": "3.5-6 Lacs P.A.",
            "posted_time": "3 days ago",
            "applicants": "100+",
            "job_description": f"{FIRST_SENTENCE} {SECOND_SENTENCE}",
            "key_skills": "SQL, sql, BI, Terms & Conditions",
            "job_url": "u",
        }
    ]


def test_length_limits_count_code_points(spark):
    def make_paragraphs(*lengths):
        return "".join(f"<p>{'x':😀<{length}}" for length in lengths)

    actual = extract_field(
        spark,
        "job_description",
        make_paragraphs(150),
        make_paragraphs(151, 19),
        make_paragraphs(130, 20),
    )
    assert [text and len(text) for text in actual] == [None, 151, 151]
    links = "".join(f"<a>{'😀' * length}</a>" for length in (1, 2, 39, 40))
    assert extract_field(spark, "key_skills", f"<b>Key Skills</b>{links}") == [
        "😀😀, " + "😀" * 39
    ]


def test_keeps_only_first_fifteen_distinct_skills(spark):
    links = "".join(f"<a>s{i // 2}</a>" for i in range(40))
    expected = ", ".join(f"s{i}" for i in range(15))
    assert extract_field(spark, "key_skills", f"<h2>Key Skills</h2>{links}") == [
        expected
    ]


def test_invalid_candidate_falls_back_to_next_selector(spark):
    page = '<i class="block">Agra</i><div class="loc" hidden>Old</div><div class="loc">Goa</div>'
    assert extract_field(spark, "location", page) == ["Agra"]


def test_legacy_salary_pattern_drops_digits_before_decimal_point(spark):
    assert extract_field(spark, "salary", "Pays 3.5-6 Lacs") == ["3.5-6 Lacs"]
    assert extract_field(spark, "salary", "Pays 3.5-6 Lacs", compat=True) == [
        "5-6 Lacs"
    ]


def test_long_page_is_parsed_without_truncation(spark):
    page = f"<p>{FIRST_SENTENCE}" * 20_000 + "<div>" * 3_000 + "Applicants: 7"
    assert extract_field(spark, "applicants", page) == ["7"]
    assert extract_field(spark, "job_description", page) == [
        " ".join([FIRST_SENTENCE] * 20_000)
    ]


def test_invalid_page_encoding_does_not_fail_job(spark):
    # Deliberately invalid UTF-8.
    invalid_html = lit(b"<h1>Caf\xe9</h1>").cast("string")
    pages = make_input_df(spark, "detail_pages", [{}]).withColumn("html", invalid_html)
    assert (
        details.extract_fields(pages).first().job_title
        == "Caf\N{REPLACEMENT CHARACTER}"
    )


def test_deeply_nested_salary_elements_and_links_are_scanned_once(spark):
    nested = "<div class=pay>" * 4000 + ("x" * 999 + " ") * 600
    inner = "<i class=pay>Per year: <i class=pay>ten lakhs</i></i>"
    assert extract_field(spark, "salary", nested, nested + inner) == [None, "ten lakhs"]
    links = (
        "<b>Key Skills</b>" * 4000 + "<a><div>" * 4000 + "y" * 600_000 + "<a>SQL</a>"
    )
    assert extract_field(spark, "key_skills", links) == ["SQL"]


def test_parser_error_is_reported_as_failure(spark, monkeypatch):
    class FailingPage(page_scan.Page):
        def all_text(self):
            if "poison" in self.text():
                raise ValueError("made to fail")
            return super().all_text()

    monkeypatch.setattr(page_scan, "Page", FailingPage)
    listings = make_input_df(
        spark, "listings", [{"job_url": "bad"}, {"job_url": "good"}]
    )
    rows = [{"url": "bad", "html": "poison"}, {"url": "good", "html": PAGE}]
    postings, failures = details.extract(
        listings, make_input_df(spark, "detail_pages", rows)
    )
    assert collect_tuples(postings.select("job_url", "job_title")) == [
        ("good", "Data Analyst")
    ]
    (failure,) = records(failures)
    assert (failure["job_url"], failure["last_error"]) == (
        "bad",
        "ValueError('made to fail')",
    )
