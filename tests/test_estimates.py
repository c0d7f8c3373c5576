"""Tests that approximate results stay within their stated error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from jobloom.analytics import estimates
from jobloom.plans import summaries
from jobloom.queries import market, skills
from jobloom.queries.inputs import read_jobs
from tests.support import (
    assert_same_rows,
    at,
    make_jobs_df,
    records,
    run_duckdb_query,
    collect_tuples,
)


def group_salaries_by(jobs, key_fn):
    groups = defaultdict(list)
    for job in records(jobs):
        if job["salary_lpa_min"] is not None:
            groups[key_fn(job)].append(job["salary_lpa_min"])
    return {group: np.array(values) for group, values in groups.items()}


def check_top_skills(result, exact_counts):
    approx_counts = dict(collect_tuples(result))
    max_error = exact_counts.total() / 1_000
    assert {
        skill for skill, count in exact_counts.items() if count >= 2 * max_error
    } <= set(approx_counts)
    for skill, estimate in approx_counts.items():
        assert exact_counts[skill] >= max_error >= abs(estimate - exact_counts[skill])


def test_approx_salary_quantiles(spark, data_dir):
    groups = group_salaries_by(
        run_duckdb_query(data_dir, "clean_jobs"),
        lambda job: (job["location_clean"] or "Unknown", job["experience_level"]),
    )
    actual = collect_tuples(market.approx_salary_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(salaries) for key, salaries in groups.items()
    }
    for city, level, _, *quantiles in actual:
        salaries = groups[city, level]
        for p, quantile in zip([0.1, 0.5, 0.9, 0.99], quantiles, strict=True):
            assert quantile in salaries
            assert (
                np.mean(salaries < quantile) - 0.005
                <= p
                <= np.mean(salaries <= quantile) + 0.005
            )


def test_approx_distinct_counts(spark, data_dir):
    jobs_by_period = defaultdict(list)
    for job in records(run_duckdb_query(data_dir, "all_jobs")):
        for period in ("all", f"{job['scrape_date']:%Y-%m}"):
            jobs_by_period[period].append(job)
    actual = collect_tuples(market.approx_distinct_counts(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        key: len(jobs) for key, jobs in jobs_by_period.items()
    }
    for period, _, *approx_counts in actual:
        urls = {job["job_url"] for job in jobs_by_period[period]}
        employers = {job["employer"] for job in jobs_by_period[period]} - {None}
        skill_names = {
            skill for job in jobs_by_period[period] for skill in job["skill_list"]
        }
        assert approx_counts == pytest.approx(
            [len(urls), len(employers), len(skill_names)], 0.05, 2
        )


def test_late_arriving_row_updates_its_month_idempotently(spark, tmp_path):
    def update_counts(day, *urls):
        jobs = make_jobs_df(
            spark, [{"job_url": url, "scraped_at": at(days=day)} for url in urls]
        )
        return summaries.update_distinct_counts(jobs, str(tmp_path))

    update_counts(0, *map(str, range(100)))
    update_counts(30, "0", "new")
    expected = [
        ("2025-01", 101, 101, 0, 0),
        ("2025-02", 2, 2, 0, 0),
        ("all", 103, 102, 0, 0),
    ]
    assert_same_rows(update_counts(1, "late"), expected)
    assert_same_rows(update_counts(1, "late"), expected)


def test_approx_top_skills(spark, data_dir):
    skill_lists = run_duckdb_query(data_dir, "skill_list")["skill_list"].to_pylist()
    exact_counts = Counter(skill for skill_list in skill_lists for skill in skill_list)
    check_top_skills(skills.approx_top_skills(spark, data_dir), exact_counts)


def test_approx_top_skills_when_cardinality_exceeds_sketch_capacity(spark):
    skills_expr = (
        "array(concat('rare', id), concat('common', int(pow(id % 1000 / 100, 3))))"
    )
    jobs = spark.range(0, 200_000, numPartitions=3).selectExpr(
        f"{skills_expr} AS skill_list"
    )
    exact_counts = Counter(
        skill for (skill_list,) in collect_tuples(jobs) for skill in skill_list
    )
    check_top_skills(estimates.approx_top_skills(jobs), exact_counts)


def test_bootstrap_intervals(spark, data_dir):
    groups = group_salaries_by(
        run_duckdb_query(data_dir, "newest_jobs"), lambda job: job["skill_group"]
    )
    actual = collect_tuples(market.salary_group_intervals(spark, data_dir))
    expected = [
        (group, len(salaries), float(salaries.mean()))
        for group, salaries in groups.items()
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    for group, n, _, low, high in actual:
        assert groups[group].min() <= low <= high <= groups[group].max()
        if n >= 100:
            means = (
                np.random.default_rng(0).choice(groups[group], (10_000, n)).mean(axis=1)
            )
            assert 0.005 <= np.mean(means < low) <= 0.07
            assert 0.93 <= np.mean(means < high) <= 0.995
    repartitioned_jobs = read_jobs(spark, data_dir).repartition(5)
    assert_same_rows(estimates.bootstrap_salary_intervals(repartitioned_jobs), actual)
