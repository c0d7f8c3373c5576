"""Unit tests for the column functions, with hand-computed expected values."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import lit

from jobloom.functions import dates, fields, numbers, skills, urls
from tests.support import assert_column_mapping, at


def test_clean_location(spark):
    cases = {
        "Mumbai, Hyderabad": "Hyderabad",
        "Chennai, Bengaluru": "Bengaluru",
        "BANGALORE Rural": "Bengaluru",
        "Navi Mumbai": "Mumbai",
        "Pune": "Other",
        "": "Other",
        None: None,
    }
    assert_column_mapping(spark, fields.clean_location, cases)


def test_min_experience(spark):
    cases = {
        "1.5-3 years": 1,
        "6 months": 6,
        "03–05 years": 3,
        "2147483647": 2147483647,
    }
    unparseable = dict.fromkeys(["Fresher", "३ वर्ष", "2147483648", None])
    assert_column_mapping(spark, fields.min_experience, cases | unparseable)


@pytest.mark.parametrize(("compat", "missing"), [(False, "Unknown"), (True, "Senior")])
def test_experience_level(spark, compat, missing):
    cases = {0: "Entry", 2: "Entry", 3: "Mid", 5: "Mid", 6: "Senior", None: missing}
    assert_column_mapping(
        spark, partial(fields.experience_level, compat=compat), cases, "int"
    )


@pytest.mark.parametrize("compat", [False, True])
def test_min_salary(spark, compat):
    expected_by_mode = {
        "3-6 Lacs P.A.": (3, 3),
        "₹ 10\u00a0– 15\u00a0LPA": (10, 10),
        "80 Lacs-1 Cr": (80, 80),
        "2-5 years\r\n4-7 LPA": (4, 4),
        "3.5-6 Lacs": (3.5, 5),
        "2.25-4.75 Lacs P.A.": (2.25, 75),
        "50,000-3 Lacs": (0.5, 0),
        "5 to 8 LPA": (5, 8),
    }
    unparseable = [
        "2 years, 5 lakhs",
        "5 LPA\nNot Disclosed",
        "7\nLPA",
        "1-1.5 Cr",
        "",
        None,
    ]
    cases = {
        text: expected[compat] for text, expected in expected_by_mode.items()
    } | dict.fromkeys(unparseable)
    assert_column_mapping(spark, partial(fields.min_salary, compat=compat), cases)


def test_age_in_days(spark):
    cases = {" Just NOW": 0, "Few hours ago": 0, "30+ days ago": 30, "2 weeks ago": 14}
    unparseable = dict.fromkeys(["12345 days ago", "2  days ago", "1 month ago", None])
    assert_column_mapping(spark, fields.age_in_days, cases | unparseable)


def test_description_quality(spark):
    prefix = "one two three four\u00a0"
    cases = {
        prefix.ljust(50, "x"): True,
        prefix.ljust(49, "x"): False,
        prefix.ljust(50): False,
        prefix + "HOMEwork".ljust(40, "x"): False,
        "- " * 30: False,
        None: False,
    }
    assert_column_mapping(spark, fields.is_real_description, cases)


def test_skill_parsing(spark):
    cases = {
        "SQL,\u00a0sql\t,,\r\nPower  BI": ["sql", "sql", "power  bi"],
        "BI,Analytics,Business Analytics": [
            "power bi",
            "data analysis",
            "business analytics",
        ],
        "R, 😀, AWS S3, ३d, Code Review, Employer home, https://x": [],
        "x" * 100_000 + " " * 100_000 + "1,go": ["go"],
        None: [],
    }
    assert_column_mapping(spark, skills.named_skills, cases)


def test_search_url(spark):
    base_url = "https://www.jobs.example/Data-analyst-jobs-in-bengaluru-bangalore"
    build_url = partial(urls.search_url, lit("Data analyst"), lit("BENGALURU"))
    assert_column_mapping(
        spark, build_url, {1: base_url, 12: f"{base_url}-12?page=12"}, "int"
    )


def test_plain_decimal(spark):
    cases = {
        3.0: "3.0",
        2.25: "2.25",
        0.0005: "0.0005",
        2.5e7: "25000000.0",
        None: None,
    }
    cases |= {12345678.9: "12345678.9", -1e-5: "-0.00001", 2e23: "2" + "0" * 23 + ".0"}
    cases[1e-21] = "0." + "0" * 20 + "1"
    assert_column_mapping(spark, numbers.plain_decimal, cases, "double")


def test_round_half_even_tolerates_floating_point_error(spark):
    cases = {4.105: 4.1, 4.1050000000000004: 4.1, 4.114999999999999: 4.12, 4.1051: 4.11}
    assert_column_mapping(
        spark, partial(numbers.round_half_even, decimals=2), cases, "double"
    )


def test_dates_use_utc_regardless_of_session_time_zone(spark):
    cases = {
        at(microseconds=-1): date(2024, 12, 30),
        at(days=6, hours=23): date(2025, 1, 6),
    }
    assert_column_mapping(spark, dates.utc_week_start, cases, "timestamp")
    before_epoch = at().replace(year=1969, month=12, day=31, hour=23)
    assert_column_mapping(
        spark, dates.utc_month, {before_epoch: "1969-12"}, "timestamp"
    )
