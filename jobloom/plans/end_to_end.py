"""Resumable end-to-end pipeline, from stored pages to the salary report."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from jobloom.analytics.reports import (
    fill_missing_salary_with_zero,
    aggregate_salary_by_level_and_skill_group,
)
from jobloom.operators import cleaning, details, listings
from jobloom.plans.publication import Publication, publish_from_table
from jobloom.plans.stages import observe_row_count, replace_text_table
from jobloom.sources.database import TableTarget
from jobloom.sources.storage import Folder
from jobloom.sources.tables import read_table
from jobloom.sources.text_form import from_text

log = logging.getLogger(__name__)


@dataclass
class StageStore:
    """Stores stage outputs as Parquet, each with a completion marker that records its row count.

    The marker name includes ``rules``, so output written under a different rule set is not reused.
    """

    folder: Folder
    rules: str
    row_counts: dict[str, int] = field(default_factory=dict)
    computed: list[str] = field(default_factory=list)

    def run(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Run a stage, or reuse its completed output if no earlier stage was recomputed."""
        output = self.folder / name
        marker_prefix = f"_FINISHED_{self.rules}_ROWS_"
        markers = output.names(f"{marker_prefix}*")
        if markers and not self.computed:
            self.row_counts[name] = int(markers[0].removeprefix(marker_prefix))
            log.info(
                "stage %s was finished before, with %d rows",
                name,
                self.row_counts[name],
            )
            return output.spark.read.parquet(output.path)

        observed_df, get_row_count = observe_row_count(compute())
        stored_df = output.store(observed_df)
        output.mark(f"{marker_prefix}{get_row_count()}")
        self.row_counts[name] = get_row_count()
        self.computed.append(name)
        log.info("stage %s finished with %d rows", name, self.row_counts[name])
        return stored_df


@dataclass(frozen=True)
class PipelineResult:
    report: DataFrame
    stages: StageStore


def _build_jobs_from_pages(
    spark: SparkSession, data_dir: str, work_dir: str, compat: bool
) -> tuple[DataFrame, StageStore]:
    stages = StageStore(Folder(spark, work_dir), "LEGACY" if compat else "CURRENT")
    runs, search_pages, detail_pages = (
        read_table(spark, data_dir, name)
        for name in ("crawl_runs", "search_pages", "detail_pages")
    )
    listings_df = stages.run("listings", lambda: listings.harvest(search_pages, runs))
    get_extraction = cache(lambda: details.extract(listings_df, detail_pages, compat))
    stages.run("failures", lambda: get_extraction().failures)
    postings = stages.run("postings", lambda: get_extraction().postings)
    return (
        stages.run("jobs", lambda: cleaning.clean_jobs(postings, compat=compat)),
        stages,
    )


def pages_to_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    target: TableTarget,
    compat: bool = False,
) -> PipelineResult:
    """Harvest, extract, clean and load jobs, then report salary by level and skill group.

    Rerunning with the same ``work_dir`` resumes an interrupted run; new pages require a new
    ``work_dir``. With ``compat``, every stage uses the legacy rules.
    """
    jobs, stages = _build_jobs_from_pages(spark, data_dir, work_dir, compat)

    def load_and_report() -> DataFrame:
        loaded_jobs = from_text(replace_text_table(jobs, target))
        return aggregate_salary_by_level_and_skill_group(
            fill_missing_salary_with_zero(loaded_jobs) if compat else loaded_jobs
        )

    return PipelineResult(stages.run("report", load_and_report), stages)


def pages_to_publication(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    target: TableTarget,
    compat: bool = False,
) -> Publication:
    """Like ``pages_to_report``, but publish all reports, charts and panels under ``work_dir``."""
    jobs, stages = _build_jobs_from_pages(spark, data_dir, work_dir, compat)
    replace_text_table(jobs, target)
    return publish_from_table(spark, target, (stages.folder / "published").path, compat)
