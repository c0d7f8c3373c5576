"""Tests for applicant competition results and shuffle behaviour, using synthetic postings."""

import re
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql.functions import lit, nullif

from jobloom.analytics.comparisons import compute_applicant_competition
from tests.support import assert_same_rows, at, make_jobs_df


def make_posting(skills: str | None, applicants: int | None, **overrides) -> dict:
    count = None if applicants is None else str(applicants)
    defaults = {"experience": "1 year", "posted_time": "1 day ago"}
    return defaults | {"key_skills": skills, "applicants": count} | overrides


def make_rare_skill(index: int) -> str:
    return "tool " + "".join("abcdefghij"[int(digit)] for digit in str(index))


@pytest.mark.parametrize("large", [False, True])
def test_medians_are_exact_for_common_and_rare_skills(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    counts = [None if i % 7 == 0 else i**2 % 401 for i in range(600)]
    postings, rates_by_skill = [], defaultdict(list)
    for i, count in enumerate(counts):
        skills = ["sql", make_rare_skill(i % 150)]
        postings.append(make_posting(", ".join(skills), count))
        for skill in skills:
            rates_by_skill[skill].append(None if count is None else count / 2)
    non_null_rates = {
        skill: [r for r in rates if r is not None]
        for skill, rates in rates_by_skill.items()
    }
    baseline = median(non_null_rates["sql"])
    expected = [
        (
            "Entry",
            skill,
            len(rates_by_skill[skill]),
            len(rates),
            median(rates),
            median(rates) / baseline,
        )
        for skill, rates in non_null_rates.items()
    ]
    assert_same_rows(
        compute_applicant_competition(make_jobs_df(spark, postings)), expected
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    duplicate = make_posting(
        "sql, excel", 8, job_url="u", posting_id=90, scraped_at=at(days=1)
    )
    postings = [
        duplicate,
        duplicate,
        make_posting("java", 100, job_url="u"),
        make_posting(None, 0),
    ]
    postings += [
        make_posting("sql, aws", None),
        make_posting("", None),
        make_posting("sql", 0, experience="9"),
    ]
    postings += [make_posting("sql", count, experience=None) for count in (6, None)]
    level = nullif("experience_level", lit("Unknown"))
    jobs = make_jobs_df(spark, postings).withColumn("experience_level", level)
    expected = [
        ("Entry", "sql", 2, 1, 4.0, 2.0),
        ("Entry", "excel", 1, 1, 4.0, 2.0),
        ("Entry", "aws", 1, 0, None, None),
        ("Senior", "sql", 1, 1, 0.0, None),
        (None, "sql", 2, 1, None, None),
    ]
    assert_same_rows(compute_applicant_competition(jobs), expected)
    assert compute_applicant_competition(make_jobs_df(spark, [])).isEmpty()


def test_rare_skill_rates_are_ranked_in_one_shuffle(spark, as_if_large, capsys):
    postings = [make_posting(make_rare_skill(i % 100), i) for i in range(300)]
    result = compute_applicant_competition(make_jobs_df(spark, postings))
    assert len(result.collect()) == 100
    result.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"Exchange hashpartitioning\(.*skill#", final_plan)) == 1
