"""Cleaning audits: dropped tokens, unparsed values and differences from the legacy rules."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, lit, lower

from jobloom.functions import fields, skills
from jobloom.functions.numbers import plain_decimal
from jobloom.functions.text import has_content


def get_dropped_skill_tokens(postings: DataFrame) -> DataFrame:
    """Return each skill token dropped during cleaning, with the reason and its posting count."""
    tokens = skills.tokenize_skills(col("key_skills"))
    dropped = array_distinct(
        F.filter(tokens, lambda t: skills.drop_reason(t).isNotNull())
    )
    counts = postings.select(explode(dropped).alias("token")).groupBy("token").count()
    reason = skills.drop_reason(col("token")).alias("reason")
    return counts.select("token", reason, col("count").alias("postings"))


def get_unparsed_salary_patterns(postings: DataFrame) -> DataFrame:
    """Count unparseable salary strings by pattern, ignoring blank and undisclosed salaries."""
    salary = col("salary")
    is_unparsed = (
        has_content(salary)
        & ~lower(salary).contains(fields.UNDISCLOSED)
        & fields.min_salary(salary).isNull()
    )
    return (
        postings.filter(is_unparsed)
        .groupBy(fields.to_salary_pattern(salary).alias("form"))
        .agg(count("*").alias("postings"), F.min(salary).alias("example"))
    )


def compute_legacy_rule_impact(postings: DataFrame) -> DataFrame:
    """Count postings per differing (``legacy_value``, ``value``) pair to explain report changes."""

    def parse_level(experience: Column, compat: bool) -> Column:
        return fields.experience_level(fields.min_experience(experience), compat)

    levels = _count_changed_values(
        postings, "experience", "experience_level", parse_level
    )
    salaries = _count_changed_values(
        postings, "salary", "salary_lpa_min", fields.min_salary
    )
    string_cols = {name: plain_decimal(col(name)) for name in ("legacy_value", "value")}
    return levels.union(salaries.withColumns(string_cols))


def _count_changed_values(
    postings: DataFrame,
    source_col: str,
    field: str,
    parse: Callable[[Column, bool], Column],
) -> DataFrame:
    legacy = parse(col(source_col), True)
    current = parse(col(source_col), False)
    return (
        postings.filter(~legacy.eqNullSafe(current))
        .groupBy(
            lit(field).alias("field"),
            legacy.alias("legacy_value"),
            current.alias("value"),
        )
        .agg(count("*").alias("postings"), F.min(source_col).alias("example"))
    )
