"""SQL definitions of the two analytic database views over the all-string jobs table."""

from collections.abc import Callable, Sequence

from jobloom.skill_model import (
    DATA_VISUALIZATION,
    LAYERS,
    SALARY_TOOLS,
    SCORED_SKILLS,
    get_column_names,
)

VIEW_NAMES = ("job_analytics", "skill_salary")

_SKILL_FLAGS = (*SCORED_SKILLS, DATA_VISUALIZATION)
_LEVEL = "experience_level"
_SALARY = "salary_lpa_min"
ANALYTIC_COLUMNS = (
    _LEVEL,
    _SALARY,
    *get_column_names(_SKILL_FLAGS),
    *get_column_names(LAYERS),
)


def _resolve_headers(columns: Sequence[str]) -> dict[str, str]:
    """Map canonical column names to the table's headers, which may use labels for skill flags."""
    label_to_column = {skill.label: skill.column for skill in _SKILL_FLAGS}
    return {label_to_column.get(header, header): header for header in columns}


def has_view_columns(columns: Sequence[str]) -> bool:
    return set(ANALYTIC_COLUMNS) <= set(_resolve_headers(columns))


def view_definitions(
    table: str, columns: Sequence[str], quote: Callable[[str], str], double_cast: str
) -> dict[str, str]:
    """Return the SQL query for each view, casting strings to numbers and treating '' as null.

    ``quote`` quotes an identifier. ``double_cast`` is the SQL template for a string-to-double cast.
    """
    headers = _resolve_headers(columns)

    def cast_column(name: str) -> str:
        string_expr = f"NULLIF(TRIM(CAST({quote(headers[name])} AS CHAR(254))), '')"
        if name == _LEVEL:
            return string_expr
        return (
            double_cast.format(string_expr)
            if name == _SALARY
            else f"CAST({string_expr} AS DECIMAL(10, 0))"
        )

    select_list = ", ".join(
        f"{cast_column(name)} AS {quote(name)}" for name in ANALYTIC_COLUMNS
    )
    salary_queries = [
        f"SELECT TRIM('{skill.label}') AS {quote('skill')},"
        f" AVG({cast_column(_SALARY)}) AS {quote('avg_salary')}"
        f" FROM {table} WHERE {cast_column(skill.column)} = 1"
        for skill in SALARY_TOOLS
    ]
    return dict(
        zip(
            VIEW_NAMES,
            [f"SELECT {select_list} FROM {table}", " UNION ALL ".join(salary_queries)],
        )
    )
