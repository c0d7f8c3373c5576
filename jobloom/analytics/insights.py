"""Evaluate common claims about the job market against the jobs data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, try_divide

from jobloom.analytics.measures import job_count, mean_salary
from jobloom.functions.fields import ENTRY, MID, SENIOR
from jobloom.functions.skills import has_skill
from jobloom.skill_model import ADVANCED, BI, CLOUD, CORE, MACHINE_LEARNING, PYTHON, SQL


def hiring_insights(jobs: DataFrame) -> DataFrame:
    """Return one row per ``claim``, with ``holds`` true if ``value`` exceeds ``baseline``.

    Values are shares of jobs or mean salaries. ``holds`` is null when there is insufficient data.
    """
    all_jobs = lit(True)

    def share(condition: Column, population: Column = all_jobs) -> Column:
        return try_divide(
            job_count(jobs, condition & population), job_count(jobs, population)
        )

    def compare_salaries(condition: Column) -> tuple[Column, Column]:
        return mean_salary(jobs, condition), mean_salary(jobs, ~condition)

    sql = has_skill(SQL)
    python = has_skill(PYTHON)
    ml = has_skill(MACHINE_LEARNING)
    entry, mid, senior = (
        col("experience_level") == level for level in (ENTRY, MID, SENIOR)
    )
    bi, advanced, cloud = (col(layer.column) > 0 for layer in (BI, ADVANCED, CLOUD))
    several_core_tools = col(CORE.column) > 1
    claims = {
        "Most jobs ask for SQL": (share(sql), lit(0.5)),
        "More jobs ask for SQL than for Python": (share(sql), share(python)),
        "Most jobs ask for several core tools": (share(several_core_tools), lit(0.5)),
        "Over a quarter of jobs ask for a BI tool": (share(bi), lit(0.25)),
        "Entry is the largest level": (
            share(entry),
            greatest(share(mid), share(senior)),
        ),
        "Senior jobs ask more for ML": (share(ml, senior), share(ml, entry | mid)),
        "Senior jobs ask more for cloud": (
            share(cloud, senior),
            share(cloud, entry | mid),
        ),
        "SQL with Python pays more": compare_salaries(sql & python),
        "Several core tools pay more": compare_salaries(several_core_tools),
        "Advanced skills pay more": compare_salaries(advanced),
    }
    rows = [
        struct(
            lit(claim).alias("claim"), value.alias("value"), baseline.alias("baseline")
        )
        for claim, (value, baseline) in claims.items()
    ]
    claim_metrics = jobs.agg(array(*rows).alias("claims")).select(inline("claims"))
    return claim_metrics.withColumn("holds", col("value") > col("baseline"))
