"""Column expressions for cleaning raw skill text and deriving skill flags and groups."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    replace,
    transform,
    when,
)

from jobloom.functions.text import (
    SPACE,
    extract_all_matches,
    any_of,
    contains_any,
    substitute,
)
from jobloom.skill_model import (
    COMBO_TOOLS,
    DEFAULT_MODEL,
    PYTHON,
    SQL,
    Skill,
    SkillModel,
)

SKILL_SEPARATOR = ", "

_DIGIT = r"\p{Nd}"
_STRIPPED_TOKEN_PATTERN = rf"[^,{SPACE}](?:[^,\n]*[^,{SPACE}])?"
# Matches a stripped token between two commas that has at least two characters and no digits.
_DIGIT_FREE_TOKEN_PATTERN = (
    rf",{SPACE}*+([^,{_DIGIT}]+[^,{SPACE}{_DIGIT}]){SPACE}*+(?=,)"
)


def tokenize_skills(key_skills: Column) -> Column:
    """Split on commas and newlines into lowercase, stripped, non-empty tokens; never null."""
    return extract_all_matches(
        lower(coalesce(key_skills, lit(""))), _STRIPPED_TOKEN_PATTERN
    )


def drop_reason(token: Column, model: SkillModel = DEFAULT_MODEL) -> Column:
    """Return why a token is dropped ('digit', 'review', 'blacklist', 'short'), or null if kept."""
    phrase_reason = when(token.contains("review"), "review").otherwise("blacklist")
    return (
        when(token.rlike(_DIGIT), "digit")
        .when(contains_any(token, model.junk_phrases), phrase_reason)
        .when(length(token) < 2, "short")
    )


def named_skills(key_skills: Column, model: SkillModel = DEFAULT_MODEL) -> Column:
    """Return the tokens with no ``drop_reason``, in order and with aliases resolved; never null.

    A single regex handles splitting, stripping and two of the drop rules, at half the cost of
    applying them token by token.
    """
    comma = lit(",")
    single_line = replace(lower(coalesce(key_skills, comma)), lit("\n"), comma)
    digit_free_tokens = extract_all_matches(
        concat(comma, single_line, comma), _DIGIT_FREE_TOKEN_PATTERN, 1
    )
    valid_tokens = F.filter(
        digit_free_tokens, lambda token: ~contains_any(token, model.junk_phrases)
    )
    return transform(valid_tokens, lambda token: substitute(token, dict(model.aliases)))


def skill_flag(skill: Skill, skills: Column, joined_skills: Column) -> Column:
    """Return 1 if the job requires the skill, otherwise 0.

    Skills never contain commas, so searching the joined list once is equivalent to searching every
    element. Unlike a lambda, it also stays inside whole-stage code generation.
    """
    if skill.exact:
        return any_of(
            array_contains(skills, keyword) for keyword in skill.keywords
        ).cast("int")
    return contains_any(joined_skills, skill.keywords).cast("int")


def has_skill(skill: Skill) -> Column:
    """Check whether the skill's flag is set on a cleaned job."""
    return col(skill.column) == 1


def count_required_skills(skills: Sequence[Skill]) -> Column:
    """Count how many of the given skills a cleaned job requires."""
    return reduce(add, (col(skill.column) for skill in skills))


def required_skill_labels(skills: Sequence[Skill]) -> Column:
    """Return the labels of the given skills that a cleaned job requires."""
    labels = [when(has_skill(skill), skill.label).otherwise("") for skill in skills]
    return array_remove(array(*labels), "")


def skill_group() -> Column:
    """Classify a cleaned job as 'SQL + Python', 'SQL only', 'Python only' or 'Other'."""
    has_sql = has_skill(SQL)
    has_python = has_skill(PYTHON)
    return (
        when(has_sql & has_python, "SQL + Python")
        .when(has_sql, "SQL only")
        .when(has_python, "Python only")
        .otherwise("Other")
    )


def tool_combo(tools: Sequence[Skill] = COMBO_TOOLS) -> Column:
    """Return the exact tool combination a cleaned job requires, e.g. 'SQL + Power BI' or 'None'."""
    return when(
        count_required_skills(tools) > 0,
        array_join(required_skill_labels(tools), " + "),
    ).otherwise("None")
