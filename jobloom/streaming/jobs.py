"""Streaming jobs that process postings as they arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from jobloom.analytics.measures import (
    SALARY,
    WEIGHT,
    job_count,
    mean_salary,
    aggregate_by_skill,
    aggregate_job_weights,
)
from jobloom.analytics.reports import aggregate_salary_by
from jobloom.functions.dates import utc_date
from jobloom.operators.cleaning import clean_jobs
from jobloom.operators.keyed import last_per_key
from jobloom.operators.versions import SCRAPE_ORDER
from jobloom.skill_model import SCORED_SKILLS
from jobloom.sources.merged_table import MergedTable
from jobloom.sources.schemas import JOB_SCHEMA
from jobloom.streaming.newest_state import (
    LOG_SORT_COLUMNS,
    track_latest_scrapes,
    build_changelog,
)
from jobloom.streaming.runtime import MergingJob, StreamJob, merge_stateful_batch

_KPI_GROUP_COLUMNS = ("experience_level", SALARY)


class CleanJobs(StreamJob):
    """Clean each posting and append it to a Parquet jobs table.

    The file sink's metadata log guarantees that readers see each posting exactly once.
    """

    streamed = ("postings",)

    def writer(self, postings: DataFrame) -> DataStreamWriter:
        scrape_date = utc_date(col("scraped_at")).alias("scrape_date")
        jobs = clean_jobs(postings).select("posting_id", *JOB_SCHEMA.names, scrape_date)
        return jobs.writeStream.format("parquet").option(
            "path", (self.folder / "jobs").path
        )

    def result(self) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / "jobs").path)


class DailySkillDemand(MergingJob):
    """Maintain daily demand and mean salary for each scored skill.

    The state holds one row per day, and a batch writes only the days that it changed.
    """

    streamed = ("postings",)

    def updates(self, postings: DataFrame) -> DataFrame:
        jobs = clean_jobs(postings)

        def build_measures(has_skill: Column) -> list[Column]:
            demand = job_count(jobs, has_skill)
            avg_salary = mean_salary(jobs, has_skill)
            return [demand.alias("demand"), avg_salary.alias("avg_salary")]

        day = utc_date(col("scraped_at")).alias("day")
        return aggregate_by_skill(jobs, SCORED_SKILLS, build_measures, by=[day]).filter(
            col("demand") > 0
        )

    def combine(self, df: DataFrame) -> DataFrame:
        """Keep the latest row per day and skill. Demand only increases, so the highest is latest."""
        return last_per_key(df, ["day", "skill"], ["demand"])


class CurrentKpis(MergingJob):
    """Maintain job counts and mean salary per experience level from each URL's latest scrape.

    The state holds the latest scrape per URL. A batch updates only its own URLs, adding their latest
    scrapes and retracting the superseded ones, and reads only the relevant parts of the scrape log.
    """

    streamed = ("postings",)

    def updates(self, postings: DataFrame) -> DataFrame:
        return track_latest_scrapes(clean_jobs(postings), *_KPI_GROUP_COLUMNS)

    def combine(self, df: DataFrame) -> DataFrame:
        """Count jobs per level and salary. Unlike salary sums, counts can be retracted exactly."""
        return aggregate_job_weights(df, *_KPI_GROUP_COLUMNS).filter(col(WEIGHT) != 0)

    def result(self) -> DataFrame:
        return aggregate_salary_by(super().result(), "experience_level")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        def compact_scrapes(scrapes: DataFrame) -> DataFrame:
            order_columns = [*SCRAPE_ORDER, *_KPI_GROUP_COLUMNS]
            latest_scrapes = last_per_key(
                scrapes, ["job_url"], order_columns, first_day=F.min("first_day")
            )
            return latest_scrapes.sortWithinPartitions(*LOG_SORT_COLUMNS)

        scrape_log = MergedTable(self.folder / "scrapes", compact_scrapes)
        new_scrapes = merge_stateful_batch(
            scrape_log, batch_df.sortWithinPartitions(*LOG_SORT_COLUMNS), batch_id
        )
        previous_scrapes = (
            scrape_log.before(batch_id) if batch_id else new_scrapes.limit(0)
        )
        self._table.merge(
            self.combine(
                build_changelog(new_scrapes, previous_scrapes, *_KPI_GROUP_COLUMNS)
            ),
            batch_id,
        )
