"""Track the latest scrape of each URL in a stream's keyed state.

The state uses a built-in aggregation, since a Python function costs over a millisecond per URL. An
aggregation doesn't emit the values it replaces, so its rows are also written to a log sorted by
``LOG_SORT_COLUMNS``. All rows of a URL share one sort key, which lets Parquet skip unrelated data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    lit,
    pmod,
    struct,
    xxhash64,
)

from jobloom.analytics.measures import WEIGHT
from jobloom.functions.dates import utc_date
from jobloom.operators.keyed import join_null_safe
from jobloom.operators.versions import SCRAPE_ORDER

LOG_SORT_COLUMNS = ("first_day", "shard")

_NUM_SHARDS = 1024


def _newest(columns: Sequence[str]) -> Column:
    """Aggregate to the latest scrape. ``columns`` break ties, so the state and the log agree."""
    return F.max(struct(*SCRAPE_ORDER, *columns)).alias("_newest")


def track_latest_scrapes(jobs: DataFrame, *columns: str) -> DataFrame:
    """Return the latest scrape so far for each URL in a batch, for the update output mode.

    A URL is ``known`` if it appeared in an earlier batch, and ``first_day`` is when it first
    arrived. Each task shuffles only one row per URL, even for hot keys.
    """
    first_seen = F.min("_batch_time")
    last_seen = F.max("_batch_time")
    return (
        jobs.withColumn("_batch_time", current_timestamp())
        .groupBy("job_url")
        .agg(
            _newest(columns),
            (first_seen != last_seen).alias("known"),
            utc_date(first_seen).alias("first_day"),
        )
        .select("job_url", "_newest.*", "known", "first_day")
        .withColumn("shard", pmod(xxhash64("job_url"), lit(_NUM_SHARDS)))
        .withColumn("batch_day", utc_date(current_timestamp()))
    )


def prune_scrape_log(scrape_log: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Filter the log to the days and shards of the given ``track_latest_scrapes`` rows.

    Setting the clock back makes ``first_day`` earlier, so days after the batch day are read too.
    """
    filter_values = scrapes.agg(
        collect_set("first_day"), collect_set("shard"), F.min("batch_day")
    )
    days, shards, batch_day = filter_values.first()
    day_filter = col("first_day").isin(days) | (col("first_day") > batch_day)
    return scrape_log.filter(day_filter & col("shard").isin(shards))


def build_changelog(
    batch: DataFrame, scrape_log: DataFrame, *columns: str
) -> DataFrame:
    """Build the changelog of current jobs from a ``track_latest_scrapes`` batch and the prior log.

    Each URL's latest scrape is emitted with weight 1, and its previous version is retracted with
    weight -1. The two cancel out if only older scrapes have arrived.
    """
    known = batch.filter("known")
    logged = join_null_safe(
        prune_scrape_log(scrape_log, known),
        known.select("job_url"),
        ["job_url"],
        "semi",
    )
    replaced = logged.groupBy("job_url").agg(_newest(columns)).select("_newest.*")
    return batch.select(*columns, lit(1).alias(WEIGHT)).union(
        replaced.select(*columns, lit(-1).alias(WEIGHT))
    )
