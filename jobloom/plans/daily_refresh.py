"""Daily refresh: ingest new cards and pages, update the current jobs and publish daily metrics."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
)

from jobloom.analytics.measures import SALARY
from jobloom.functions.dates import utc_date
from jobloom.operators import details
from jobloom.operators.balance import Lookup
from jobloom.operators.cleaning import clean_jobs
from jobloom.operators.keyed import last_per_key
from jobloom.operators.listings import FETCH_ORDER, SIGHTING_ORDER
from jobloom.operators.quantiles import quantile, rank_values
from jobloom.operators.versions import TRACKED_COLUMNS
from jobloom.sources.merged_table import MergedTable
from jobloom.sources.schemas import JOB_SCHEMA
from jobloom.sources.storage import Folder, checkpoint, materialize

_COUNT_COLUMNS = ("jobs", "new_jobs", "changed_jobs", "listed")
_QUEUE_COLUMNS = ("job_url", "reason", "attempts", "last_attempt_at", "last_error")


@dataclass(frozen=True)
class CrawlStore:
    """The persistent state of the daily refresh, stored in one folder.

    Each delivery's pages are parsed once and appended to a ledger. Derived tables apply its changes
    incrementally and recompute only the affected URLs. Deliveries may therefore be late, replayed
    or out of order, and an interruption at any point leaves the previous tables readable.
    """

    folder: Folder

    def take_in(self, listings: DataFrame, detail_pages: DataFrame) -> None:
        """Ingest one delivery and complete any left partially applied by an interrupted run."""
        cards = listings.select("job_url", "company", *SIGHTING_ORDER)
        events = cards.unionByName(
            details.parse_fetches(detail_pages), allowMissingColumns=True
        )
        self._ledger.merge(
            events.withColumn("day", utc_date(coalesce("seen_at", "fetched_at")))
        )
        num_published = self._latest("days", "day").change_count()
        for delivery_no in range(num_published, self._ledger.change_count()):
            self._follow(delivery_no)

    def take_in_backlog(
        self, listings: DataFrame, detail_pages: DataFrame, num_deliveries: int = 3
    ) -> None:
        """Backfill from full tables in several deliveries; a restart skips completed ones."""
        completion_markers = self.folder / "backlog"
        for index in range(num_deliveries):
            if not (completion_markers / f"{index}_of_{num_deliveries}").exists():
                cards = listings.filter(pmod("listing_id", num_deliveries) == index)
                self.take_in(
                    cards,
                    detail_pages.filter(pmod("fetch_id", num_deliveries) == index),
                )
                completion_markers.mark(f"{index}_of_{num_deliveries}")

    def jobs(self) -> DataFrame:
        """Return the latest cleaned job for each listed URL with a usable detail page."""
        return (
            self._latest("urls", "job_url")
            .read()
            .filter("reason IS NULL")
            .select(*JOB_SCHEMA.names)
        )

    def queue(self) -> DataFrame:
        """Return the listed URLs that still lack a usable detail page."""
        urls = self._latest("urls", "job_url").read()
        return urls.filter("reason IS NOT NULL").select(*_QUEUE_COLUMNS)

    def days(self) -> DataFrame:
        """Return the metrics as of each day that has a card or fetch."""
        return self._latest("days", "day").read().drop("delivery")

    @property
    def _ledger(self) -> MergedTable:
        return MergedTable(self.folder / "ledger")

    def _latest(self, name: str, key: str) -> MergedTable:
        keep_latest = partial(last_per_key, keys=[key], order=["delivery"])
        return MergedTable(self.folder / name, keep_latest)

    def _follow(self, delivery_no: int) -> None:
        """Apply a ledger change: retract the affected URLs' old contributions and add new ones."""
        change = self._ledger.change(delivery_no)
        history, retractions = change, None
        if delivery_no:
            affected_urls = Lookup.of(
                change.select("job_url").distinct(), "touched-urls"
            )
            prior_events = affected_urls.join(
                self._ledger.before(delivery_no), ["job_url"], "semi"
            )
            prior_events = materialize(prior_events, "earlier-rows")
            history = change.union(prior_events)
            retractions = _compute_daily_deltas(prior_events).withColumns(
                {name: -col(name) for name in _COUNT_COLUMNS}
            )
        deltas = (
            _compute_daily_deltas(history).union(retractions)
            if retractions
            else _compute_daily_deltas(history)
        )

        deltas_table = MergedTable(self.folder / "movements", _sum_deltas)
        deltas_table.merge(_sum_deltas(deltas), delivery_no)
        for name, key, updates in [
            ("urls", "job_url", _build_jobs_and_queue(history)),
            ("days", "day", _compute_daily_metrics(checkpoint(deltas_table.read()))),
        ]:
            self._latest(name, key).merge(
                updates.withColumn("delivery", lit(delivery_no)), delivery_no
            )


def _build_jobs_and_queue(history: DataFrame) -> DataFrame:
    cards = details.first_cards(history.filter("seen_at IS NOT NULL"), "company")
    fetches = history.filter("fetched_at IS NOT NULL")
    jobs = clean_jobs(details.assemble_postings(cards, fetches)).select(
        *JOB_SCHEMA.names
    )
    queue = details.find_pending_urls(cards.rows.selectExpr("url AS job_url"), fetches)
    return jobs.unionByName(queue, allowMissingColumns=True)


def _sum_deltas(movements: DataFrame) -> DataFrame:
    return movements.groupBy("day", SALARY).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def _compute_daily_deltas(history: DataFrame) -> DataFrame:
    """Compute each URL's count deltas by ``day`` and salary, for every day on which it appears.

    The windows run over one row per URL and day, however often a URL was seen or fetched.
    """
    fetch_order = when(col("succeeded"), struct(*FETCH_ORDER))
    daily = (
        clean_jobs(history)
        .groupBy("job_url", "day")
        .agg(
            F.max(expr("seen_at IS NOT NULL AND job_url != ''")).alias("is_listed"),
            max_by(struct(*TRACKED_COLUMNS), fetch_order).alias("page"),
        )
    )
    url_window = Window.partitionBy("job_url").orderBy("day")
    is_listed = F.max("is_listed").over(url_window)
    job = when(is_listed, last("page", ignorenulls=True).over(url_window))
    states = daily.withColumns({"job": job, "is_listed": is_listed}).withColumns(
        {
            "old": lag("job").over(url_window),
            "was_listed": lag("is_listed", 1, False).over(url_window),
        }
    )
    has_job = isnotnull("job")
    had_job = isnotnull("old")
    additions = {
        "jobs": has_job,
        "new_jobs": has_job & ~had_job,
        "changed_jobs": had_job & ~col("job").eqNullSafe(col("old")),
        "listed": col("is_listed") & ~col("was_listed"),
    }
    retractions = dict.fromkeys(_COUNT_COLUMNS, lit(0)) | {"jobs": -had_job.cast("int")}
    delta_structs = [
        struct(
            col(f"{state}.{SALARY}"),
            *[counts[name].cast("long").alias(name) for name in _COUNT_COLUMNS],
        )
        for state, counts in [("job", additions), ("old", retractions)]
    ]
    return states.select("day", inline(array(*delta_structs)))


def _compute_daily_metrics(movements: DataFrame) -> DataFrame:
    """Compute daily counts, running totals and the median salary of the jobs as of each day."""
    day_window = Window.orderBy("day")
    total_jobs = F.sum("jobs").over(day_window)
    total_listed = F.sum("listed").over(day_window)
    daily_deltas = movements.groupBy("day").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    counts = daily_deltas.withColumns(
        {"jobs": total_jobs, "waiting": total_listed - total_jobs}
    ).drop("listed")

    salary_window = Window.partitionBy(SALARY).orderBy("day")
    last_day = movements.agg(F.max("day")).scalar()
    validity_intervals = movements.dropna(subset=[SALARY]).select(
        "day",
        coalesce(date_sub(lead("day").over(salary_window), 1), last_day).alias("until"),
        col(SALARY).alias("value"),
        F.sum("jobs").over(salary_window).alias("n"),
    )
    salary_counts = validity_intervals.filter("n > 0").withColumn(
        "day", explode(sequence("day", "until"))
    )
    median = quantile(0.5).alias("median_salary")
    return counts.join(
        rank_values(salary_counts, ["day"]).groupBy("day").agg(median), "day", "left"
    )
