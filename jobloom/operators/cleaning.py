"""Clean raw postings into jobs with normalised fields and skills, skill flags and layer scores."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, concat_ws, size, sort_array, when

from jobloom.functions import fields, skills
from jobloom.skill_model import DEFAULT_MODEL, SkillModel
from jobloom.sources.schemas import JOB_SCHEMA, POSTING_SCHEMA, require_columns

_PARSED_COLUMNS = (
    "location_clean",
    "experience_min",
    "experience_level",
    "salary_lpa_min",
    "skill_list",
)


@cache
def _build_cleaning_steps(
    model: SkillModel, compat: bool
) -> tuple[dict[str, Column], ...]:
    """Build the derived columns in steps so expensive expressions are computed once and reused."""
    named_skills = col("_named_skills")
    joined_skills = col("_joined_skills")
    skill_list = col("skill_list")
    key_skills = when(
        size(skill_list) > 0, concat_ws(skills.SKILL_SEPARATOR, skill_list)
    )
    return (
        {
            "location_clean": fields.clean_location(col("location")),
            "experience_min": fields.min_experience(col("experience")),
            "salary_lpa_min": fields.min_salary(col("salary"), compat),
            "_named_skills": skills.named_skills(col("key_skills"), model),
        },
        {
            "experience_level": fields.experience_level(col("experience_min"), compat),
            "skill_list": sort_array(array_distinct(named_skills)),
            "_joined_skills": concat_ws(skills.SKILL_SEPARATOR, named_skills),
        },
        {
            flag.column: skills.skill_flag(flag, named_skills, joined_skills)
            for flag in model.flags
        },
        {
            layer.column: skills.count_required_skills(layer.skills)
            for layer in model.layers
        }
        | {"key_skills": key_skills},
    )


def clean_jobs(
    postings: DataFrame, model: SkillModel = DEFAULT_MODEL, compat: bool = False
) -> DataFrame:
    """Add the derived columns and rewrite ``key_skills``. No row is dropped, merged or shuffled.

    ``compat`` reproduces legacy reports: missing experience is classified as Senior, and salaries
    are parsed as whole numbers.
    """
    require_columns(postings, POSTING_SCHEMA, "the postings input")
    jobs = postings
    for step in _build_cleaning_steps(model, compat):
        jobs = jobs.withColumns(step)
    derived_columns = [
        *_PARSED_COLUMNS,
        *(item.column for item in model.flags + model.layers),
    ]
    return jobs.selectExpr(
        *[f"`{name}`" for name in postings.columns if name not in derived_columns],
        *derived_columns,
    )


def select_published_columns(jobs: DataFrame) -> DataFrame:
    """Select the jobs file columns, with ``posting_id`` if present and without crawl metadata."""
    return jobs.select(
        *[name for name in ("posting_id", *JOB_SCHEMA.names) if name in jobs.columns]
    )
