"""Tests for end-to-end cleaning and for reports on small, hand-computed cases."""

import pytest

from jobloom.analytics import exploration, reports
from jobloom.operators.cleaning import clean_jobs, select_published_columns
from jobloom.plans import chart_data, report_suite
from jobloom.queries.inputs import read_jobs
from jobloom.skill_model import (
    DEFAULT_MODEL,
    Layer,
    Skill,
    SkillModel,
    get_column_names,
)
from jobloom.sources.schemas import JOB_SCHEMA, MissingColumnsError
from tests.support import (
    assert_same_rows,
    make_input_df,
    make_jobs_df,
    records,
    collect_tuples,
)


def make_jobs_with_salaries(spark, *salaries):
    return make_jobs_df(spark, [{"salary": f"{salary} LPA"} for salary in salaries])


def test_flags_match_substrings_except_for_data_analysis(spark):
    cases = {
        "BI, Data Analyst": {"has_power_bi", "has_data_analysis", "is_data_role"},
        "Exploratory Data Analysis": {"is_data_role"},
        "NoSQL, Labour Laws, Operational Excellence": {
            "has_sql",
            "has_aws",
            "has_excel",
        },
        "PowerBI, GCP, MIS Reporting": {"has_data_visualization"},
        "Power, Big Data, Python 3": set(),
        None: set(),
    }
    jobs = records(
        make_jobs_df(spark, [{"key_skills": text} for text in cases]).orderBy(
            "posting_id"
        )
    )
    flags = get_column_names(DEFAULT_MODEL.flags)
    assert [set(filter(job.get, flags)) for job in jobs] == list(cases.values())


def test_cleaning_matches_declared_schema_and_is_idempotent(spark, awkward_dir):
    jobs = select_published_columns(read_jobs(spark, awkward_dir))
    assert jobs.drop("posting_id").schema.simpleString() == JOB_SCHEMA.simpleString()
    assert_same_rows(clean_jobs(jobs), jobs)


def test_cleaning_supports_custom_skill_model(spark):
    go = Skill("Go", "has_go", ("go",), exact=True)
    model = SkillModel(
        (go,), (Layer("backend_score", (go,)),), (("golang", "go"),), ("apply",)
    )
    postings = make_input_df(
        spark, "postings", [{"key_skills": "Golang, Apply now, Code Review"}]
    )
    job = clean_jobs(postings, model).first()
    assert (job.skill_list, job.has_go, job.backend_score) == (
        ["code review", "go"],
        1,
        1,
    )


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="salary, key_skills"):
        clean_jobs(make_input_df(spark, "postings", []).drop("salary", "key_skills"))


def test_null_salary_is_excluded_unless_filled_with_zero(spark):
    jobs = make_jobs_with_salaries(spark, 4, 8, None)
    assert collect_tuples(reports.compute_headline_kpis(jobs)) == [(3, 2, 6.0, 6.0)]
    assert collect_tuples(
        reports.salary_overall(reports.fill_missing_salary_with_zero(jobs))
    ) == [(4.0,)]


def test_skill_demand_breaks_ties_by_name_and_rounds_half_even(spark):
    ranked = reports.skill_demand_ranked(
        make_jobs_df(spark, [{"key_skills": "SQL"}] + [{}] * 15)
    )
    assert collect_tuples(ranked)[:3] == [
        ("SQL", 1, 6.2, 1),
        ("Excel", 0, 0, 2),
        ("Power BI", 0, 0, 3),
    ]


def test_histogram_edges(spark):
    bins = records(
        exploration.salary_histogram(make_jobs_with_salaries(spark, 0, 1, 19, 20))
    )
    assert [row["jobs"] for row in bins] == [1, 1, *[0] * 17, 2]
    nonempty_bins = [
        row
        for row in collect_tuples(
            exploration.salary_histogram(make_jobs_with_salaries(spark, 4, 4))
        )
        if row[3]
    ]
    assert nonempty_bins == [(11, 4.0, 4.05, 2)]


def test_box_plot_statistics(spark):
    box_stats = exploration.compute_salary_box_stats_for_score(
        make_jobs_with_salaries(spark, 1, 2, 3, 10), "advanced_score"
    )
    assert collect_tuples(box_stats) == [(0, 4, 1.75, 2.5, 4.75, 1, 4.75, 1)]


def test_reports_are_sorted_and_rerun_replaces_views(spark, awkward_dir):
    results = report_suite.run_reports(read_jobs(spark, awkward_dir))
    by_count = dict.fromkeys(["jobs_by_level", "skill_demand"], 1)
    by_score = {name: 0 for name in results if name.endswith("_score")}
    for name, sort_index in (by_count | by_score).items():
        values = [row[sort_index] for row in collect_tuples(results[name])]
        assert values == sorted(values, reverse=True), name

    report_suite.run_reports(
        make_jobs_df(spark, [{"key_skills": "Tableau", "salary": "5 LPA"}])
    )
    assert [len(row) for row in collect_tuples(spark.table("job_analytics"))] == [16]
    expected = [("SQL", None), ("Python", None), ("Power BI", None), ("Tableau", 5.0)]
    assert_same_rows(spark.table("skill_salary"), expected)


def test_exploration_returns_preview_and_descending_null_profile(spark, awkward_dir):
    tables = chart_data.explore(read_jobs(spark, awkward_dir))
    assert [row["posting_id"] for row in records(tables["preview"])] == [1, 2, 3, 4, 5]
    null_fractions = [
        fraction for _, fraction in collect_tuples(tables["null_profile"])
    ]
    assert null_fractions == sorted(null_fractions, reverse=True)
