"""Job market time series. Window functions run over daily or weekly aggregates, never job rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_dt_interval,
    sequence,
    try_divide,
)

from jobloom.analytics.measures import (
    WEIGHT,
    job_count,
    location_or_unknown,
    aggregate_by_skill,
    aggregate_job_weights,
)
from jobloom.functions.dates import utc_date, utc_week_start
from jobloom.operators.versions import (
    get_current_jobs_with_first_seen,
    get_earliest_jobs,
)
from jobloom.skill_model import SCORED_SKILLS, get_column_names
from jobloom.sources.storage import checkpoint

SMOOTHING_WEEKS = 4


def _date_spine(df: DataFrame, date_column: str, step_days: int) -> Column:
    """Return an array of dates spanning the range of ``date_column``, or null if ``df`` is empty."""
    step = make_dt_interval(lit(step_days))
    return df.agg(sequence(F.min(date_column), F.max(date_column), step)).scalar()


def compute_weekly_skill_trend(jobs: DataFrame) -> DataFrame:
    """Compute each skill's share of newly seen jobs per week and over a rolling four-week window."""
    flag_columns = get_column_names(SCORED_SKILLS)
    week_start = utc_week_start(col("scraped_at")).alias("week_start")
    new_job_weights = checkpoint(
        aggregate_job_weights(
            get_earliest_jobs(jobs, *flag_columns), week_start, *flag_columns
        )
    )
    week_spine = jobs.sparkSession.range(1).select(
        explode(_date_spine(new_job_weights, "week_start", 7)).alias("week_start"),
        lit(0).alias(WEIGHT),
    )
    gap_filled = new_job_weights.unionByName(week_spine, allowMissingColumns=True)
    new_job_count = job_count(gap_filled).alias("new_jobs")
    weekly_demand = aggregate_by_skill(
        gap_filled,
        SCORED_SKILLS,
        lambda requires_skill: [
            new_job_count,
            job_count(gap_filled, requires_skill).alias("demand"),
        ],
        by=["week_start"],
    )
    rolling_window = (
        Window.partitionBy("skill")
        .orderBy("week_start")
        .rowsBetween(1 - SMOOTHING_WEEKS, 0)
    )
    rolling_share = try_divide(
        F.sum("demand").over(rolling_window), F.sum("new_jobs").over(rolling_window)
    )
    return weekly_demand.withColumns(
        {"share": try_divide("demand", "new_jobs"), "share_4w": rolling_share}
    )


def count_open_jobs_by_day(jobs: DataFrame) -> DataFrame:
    """Count open jobs per day and city. A job is open from its first scrape through its last.

    Uses a running total of openings and closings to avoid exploding each job into one row per day.
    """
    date_ranges = checkpoint(
        aggregate_job_weights(
            get_current_jobs_with_first_seen(jobs, "location_clean"),
            location_or_unknown(),
            utc_date(col("first_scraped_at")).alias("first_seen"),
            utc_date(col("scraped_at")).alias("last_seen"),
        )
    )
    events = date_ranges.unpivot(
        ["location_clean", WEIGHT], ["first_seen", "last_seen"], "event", "day"
    )
    day_spine = (
        date_ranges.select("location_clean")
        .distinct()
        .withColumn("day", explode(_date_spine(events, "day", 1)))
    )
    gap_filled = events.unionByName(day_spine, allowMissingColumns=True)
    daily_counts = gap_filled.groupBy("day", "location_clean").agg(
        job_count(gap_filled, col("event") == "first_seen").alias("first_seen"),
        job_count(gap_filled, col("event") == "last_seen").alias("last_seen"),
    )
    cumulative_window = Window.partitionBy("location_clean").orderBy("day")
    open_at_day_end = F.sum(col("first_seen") - col("last_seen")).over(
        cumulative_window
    )
    open_jobs = (open_at_day_end + col("last_seen")).alias("open_jobs")
    return daily_counts.select(
        "day", "location_clean", open_jobs, "first_seen", "last_seen"
    )
