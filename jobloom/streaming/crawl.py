"""Streaming jobs over crawl data: search result listings and detail page fetches."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from jobloom.functions.dates import MICROS_PER_DAY, MICROS_PER_SECOND, floor_divide
from jobloom.operators import details
from jobloom.operators.balance import HotKeys, Lookup, join_with_two_sided_salt
from jobloom.operators.keyed import first_per_key, last_per_key
from jobloom.operators.listings import FETCH_ORDER
from jobloom.sources.merged_table import MergedTable
from jobloom.sources.schemas import POSTING_FIELDS
from jobloom.sources.storage import RollingCheckpoint
from jobloom.streaming.runtime import (
    MergingJob,
    StreamJob,
    deduplicate_stream,
    merge_stateful_batch,
)

MAX_FETCH_DELAY_MICROS = MICROS_PER_DAY


class ListingSightings(MergingJob):
    """Maintain the first-seen time, last-seen time and listing count for each URL."""

    streamed = ("listings",)

    def updates(self, listings: DataFrame) -> DataFrame:
        valid_listings = listings.select(
            "listing_id", "job_url", "seen_at", "city"
        ).filter("job_url != ''")
        return deduplicate_stream(valid_listings).selectExpr(
            "job_url",
            "listing_id AS first_listing_id",
            "seen_at AS first_seen_at",
            "city AS first_city",
            "seen_at AS last_seen_at",
            "1L AS sightings",
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return first_per_key(
            df,
            ["job_url"],
            ["first_seen_at", "first_listing_id"],
            last_seen_at=F.max("last_seen_at"),
            sightings=F.sum("sightings"),
        )


class FetchFailureRate(MergingJob):
    """Maintain the fetch failure rate over one-hour windows that slide every 15 minutes."""

    streamed = ("detail_pages",)

    def updates(self, detail_pages: DataFrame) -> DataFrame:
        fetches = detail_pages.select(
            "fetch_id", "fetched_at", isnull("html").alias("failed")
        )
        return (
            deduplicate_stream(fetches)
            .select(
                window("fetched_at", "1 hour", "15 minutes").alias("hour"), "failed"
            )
            .selectExpr(
                "hour.start AS period_start",
                "1L AS fetches",
                "bigint(failed) AS failures",
            )
        )

    def combine(self, df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("fetches", "failures")]
        return df.groupBy("period_start").agg(*sums)

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .withColumn("failure_rate", col("failures") / col("fetches"))
        )


class ExtractPostings(StreamJob):
    """Upsert the posting from the latest valid page of each URL in a static listings table.

    Listings are filtered in place by each batch's URLs, to avoid shuffling the listings table.
    """

    streamed = ("detail_pages",)
    fixed = ("listings",)

    def writer(self, detail_pages: DataFrame, listings: DataFrame) -> DataStreamWriter:
        first_listings = details.first_cards(listings, "company")
        fetch_checkpoint = RollingCheckpoint("fetches")
        url_checkpoint = RollingCheckpoint("batch-urls")
        listing_checkpoint = RollingCheckpoint("batch-cards")

        def upsert(batch_df: DataFrame, batch_id: int) -> None:
            fetches = fetch_checkpoint.store(details.parse_fetches(batch_df))
            fetch_results = fetches.withColumnRenamed("job_url", "url")
            failed_fetches = fetch_results.filter("NOT succeeded").select(
                batch_df.drop("html").columns
            )
            self.failures.merge(failed_fetches.distinct(), batch_id)
            url_lookup = Lookup.of(
                fetch_results.select("url").distinct(), url_checkpoint
            )
            listing_lookup = Lookup.of(
                url_lookup.join(first_listings.rows, ["url"], "semi"),
                listing_checkpoint,
            )
            self._postings.merge(
                details.assemble_postings(listing_lookup, fetches), batch_id
            )

        return detail_pages.writeStream.foreachBatch(upsert)

    def result(self) -> DataFrame:
        return self._postings.read().select(*POSTING_FIELDS)

    @property
    def failures(self) -> MergedTable:
        """The deduplicated table of failed fetches and unparseable pages, with their errors."""
        return MergedTable(self.folder / "failures", lambda df: df.distinct())

    @property
    def _postings(self) -> MergedTable:
        get_latest_per_url = partial(last_per_key, keys=["job_url"], order=FETCH_ORDER)
        return MergedTable(self.folder / "postings", get_latest_per_url)


class ListingFetchDelay(StreamJob):
    """Join each listing to fetches of its URL in the following 24 hours and append the matches.

    Either side can be arbitrarily late, so a stream-stream join would keep all of a URL's events in
    one task's state indefinitely. Events are written to a Parquet log sorted by day instead. A batch
    reads only the days and URLs it can match, and hot URLs are salted to spread them across tasks.
    """

    streamed = ("listings", "detail_pages")

    def writer(self, listings: DataFrame, detail_pages: DataFrame) -> DataStreamWriter:
        listing_events = listings.selectExpr(
            "true", "listing_id", "job_url", "seen_at", "true"
        )
        succeeded = isnotnull("html")
        fetch_events = detail_pages.select(
            lit(False), "fetch_id", "url", "fetched_at", succeeded
        )
        events = listing_events.toDF(
            "is_card", "id", "job_url", "at", "succeeded"
        ).union(fetch_events)
        new_events = deduplicate_stream(events).withColumn("at", unix_micros("at"))
        events_with_day = new_events.withColumn(
            "day", floor_divide(col("at"), MAX_FETCH_DELAY_MICROS)
        )
        return events_with_day.writeStream.outputMode("update").foreachBatch(
            self._match
        )

    def result(self) -> DataFrame:
        return self._matches.read()

    @property
    def _matches(self) -> MergedTable:
        return MergedTable(self.folder / "matches")

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        event_log = MergedTable(
            self.folder / "events", lambda events: events.orderBy("day")
        )
        new_events = merge_stateful_batch(
            event_log, batch_df.sortWithinPartitions("day"), batch_id
        )
        previous_events = (
            prune_event_log(event_log.before(batch_id), new_events)
            if batch_id
            else new_events.limit(0)
        )
        self._matches.merge(compute_new_delays(new_events, previous_events), batch_id)


def prune_event_log(event_log: DataFrame, events: DataFrame) -> DataFrame:
    """Filter the log to rows that ``events`` can match. Predicate pushdown skips the other days."""
    day = col("day")
    exploded_days = explode(
        array(day, when(col("is_card"), day + 1).otherwise(day - 1))
    )
    candidate_keys = events.select("job_url", exploded_days.alias("day")).distinct()
    candidate_days = [
        row.day for row in candidate_keys.select("day").distinct().collect()
    ]
    return event_log.filter(day.isin(candidate_days)).join(
        candidate_keys, ["job_url", "day"], "semi"
    )


def _listing_events(events: DataFrame) -> DataFrame:
    return events.filter("is_card").selectExpr(
        "id AS listing_id", "job_url", "at AS seen", "day"
    )


def _fetch_events(events: DataFrame) -> DataFrame:
    """Explode each fetch to its own day and the previous one, as its listings can be on either."""
    exploded_days = "explode(array(day - 1, day)) AS day"
    fetches = events.filter("NOT is_card")
    return fetches.selectExpr(
        "id AS fetch_id", "job_url", "at", "succeeded", exploded_days
    )


def compute_new_delays(new_events: DataFrame, previous_events: DataFrame) -> DataFrame:
    """Compute delays for pairs with a new event. Joining on day avoids pairing distant events."""
    join_keys = ["job_url", "day"]
    events = new_events.unionByName(previous_events)
    hot_keys = HotKeys.of(_listing_events(events), join_keys), HotKeys.of(
        _fetch_events(events), join_keys
    )
    pairs = join_with_two_sided_salt(
        _listing_events(new_events), _fetch_events(events), *hot_keys
    ).union(
        join_with_two_sided_salt(
            _listing_events(previous_events), _fetch_events(new_events), *hot_keys
        )
    )
    delay_micros = col("at") - col("seen")
    delay_seconds = floor_divide(delay_micros, MICROS_PER_SECOND).alias("delay_seconds")
    pairs_in_window = pairs.filter(delay_micros.between(0, MAX_FETCH_DELAY_MICROS))
    return pairs_in_window.select(
        "listing_id", "fetch_id", "job_url", delay_seconds, "succeeded"
    )
