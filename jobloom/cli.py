"""Job-posting analytics on Spark, with one subcommand per Spark job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobloom.analytics.reports import fill_missing_salary_with_zero
from jobloom.models.level import LevelModel
from jobloom.models.salary import SalaryModel
from jobloom.models.skill_tagger import SkillTagger
from jobloom.operators.cleaning import clean_jobs
from jobloom.plans import (
    chart_data,
    current_jobs,
    daily_refresh,
    dashboard,
    end_to_end,
    ingest,
    publication,
    report_suite,
    stages,
    summaries,
    training,
)
from jobloom.queries.catalog import all_queries
from jobloom.session import get_or_create_session
from jobloom.sources.csv_files import read_delivered_files
from jobloom.sources.database import (
    CatalogTable,
    JdbcTable,
    MissingTableError,
    TableTarget,
)
from jobloom.sources.schemas import JOB_SCHEMA, MissingColumnsError
from jobloom.sources.storage import Folder
from jobloom.sources.tables import (
    FORMATS,
    read_with_declared_schema,
    read_input,
    read_loaded_table,
)
from jobloom.sources.text_form import NULL_WORDS
from jobloom.streaming import crawl, jobs
from jobloom.streaming.runtime import read_stream

MODELS = {"salary": SalaryModel, "level": LevelModel, "skills": SkillTagger}

STREAMS = {
    "clean-jobs": jobs.CleanJobs,
    "daily-skill-demand": jobs.DailySkillDemand,
    "current-kpis": jobs.CurrentKpis,
    "listing-sightings": crawl.ListingSightings,
    "fetch-failure-rate": crawl.FetchFailureRate,
    "listing-fetch-delay": crawl.ListingFetchDelay,
    "extract-postings": crawl.ExtractPostings,
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_ARGUMENTS = {
    "search_pages": {"help": "Parquet table of stored result pages"},
    "crawl_runs": {"help": "Parquet table of crawl settings"},
    "listings": {"help": "the listings"},
    "detail_pages": {"help": "Parquet table of stored detail pages"},
    "postings": {"help": "the raw postings"},
    "jobs": {
        "help": "the cleaned jobs: a location, or a table's name in the catalog or database"
    },
    "files": {
        "help": "Parquet table of delivered files, or with --folder a folder of CSV files"
    },
    "data_dir": {"help": "folder that holds the input tables as <name>.parquet"},
    "work_dir": {
        "help": "folder for the stages' outputs; give it again to continue a stopped run"
    },
    "output": {"help": "folder for the result; its content is replaced"},
    "failures": {
        "help": "folder for the listings without a usable page; its content is replaced"
    },
    "store": {"help": "folder that keeps the result from run to run"},
    "model": {"choices": MODELS},
    "model_dir": {"help": "folder of the saved model"},
    "query": {"help": "the query's name, as the command 'list' shows it"},
    "statement": {"help": "Spark SQL over jobs, job_analytics and skill_salary"},
    "stream": {"choices": STREAMS},
    "--output": {"help": "folder to replace by the whole result, as Parquet"},
    "--format": {
        "choices": FORMATS,
        "default": "csv",
        "help": "of the first input (default csv)",
    },
    "--folder": {"action": "store_true", "help": "the input is a folder of CSV files"},
    "--compat": {
        "action": "store_true",
        "help": "follow the legacy rules for level and salary",
    },
    "--null-words": {
        "action": "store_true",
        "help": "read NA, null and the like as missing",
    },
    "--label-headers": {
        "action": "store_true",
        "help": "name flags 'Power BI', not has_power_bi",
    },
    "--table": {"default": "jobs", "help": "name of the all-text table (default jobs)"},
    "--table-path": {
        "help": "where the catalog keeps the table (default: the warehouse)"
    },
    "--jdbc": {
        "type": Path,
        "help": "TOML file with the url and login of a database to use",
    },
    "--interval": {
        "help": "such as '1 minute'; without it, work off what has arrived and end"
    },
    "--publish": {
        "action": "store_true",
        "help": "write all reports, charts and panels instead",
    },
    "--files-per-batch": {"type": int, "help": "the most files to take into one batch"},
    "--held-out-from": {
        "type": _parse_timestamp,
        "required": True,
        "help": "advertisements first seen from this ISO date on only measure the model",
    },
}
_SOURCE_OPTIONS = ("--format", "--jdbc")
_TARGET_OPTIONS = ("--table", "--table-path", "--jdbc")

_CommandHandler = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[str, tuple[_CommandHandler, str, Sequence[str]]] = {}


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.partition("\n")[0].replace("``", "")


def _command(
    name: str, *arguments: str
) -> Callable[[_CommandHandler], _CommandHandler]:
    def register(handler: _CommandHandler) -> _CommandHandler:
        _COMMANDS[name] = handler, _get_docstring_summary(handler), arguments
        return handler

    return register


def _target(args: Namespace) -> TableTarget:
    if args.jdbc:
        return JdbcTable.from_file(args.jdbc, args.table)
    return CatalogTable(args.table, args.table_path)


def _read_and_clean_postings(spark: SparkSession, args: Namespace) -> DataFrame:
    return clean_jobs(read_with_declared_schema(spark, args.postings, "postings"))


def _read_stored_jobs(
    spark: SparkSession, args: Namespace, required_schema: StructType = JOB_SCHEMA
) -> DataFrame:
    """Read the stored jobs for reporting. With ``--compat``, null salaries are filled with 0."""
    if args.jdbc:
        stored_jobs = read_loaded_table(
            spark, JdbcTable.from_file(args.jdbc, args.jobs), required_schema
        )
    else:
        stored_jobs = read_input(spark, args.jobs, required_schema, args.format)
    return (
        fill_missing_salary_with_zero(stored_jobs)
        if vars(args).get("compat")
        else stored_jobs
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        Folder(result.sparkSession, args.output).store(result)
    else:
        result.show(truncate=60)


@_command("harvest", "search_pages", "crawl_runs", "output")
def _harvest(spark: SparkSession, args: Namespace) -> None:
    """Parse stored search result pages and write the listings file."""
    stages.harvest_listings(spark, args.search_pages, args.crawl_runs, args.output)


@_command(
    "extract", "listings", "detail_pages", "output", "failures", "--format", "--compat"
)
def _extract(spark: SparkSession, args: Namespace) -> None:
    """Join listings to their stored detail pages and write the postings file."""
    paths = (args.listings, args.detail_pages, args.output, args.failures)
    stages.extract_postings(spark, *paths, args.format, args.compat)


@_command(
    "clean",
    "postings",
    "output",
    "--format",
    "--compat",
    "--null-words",
    "--label-headers",
)
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean raw postings and write the jobs file."""
    null_values = NULL_WORDS if args.null_words else ()
    stages.clean_jobs(
        spark,
        args.postings,
        args.output,
        args.format,
        args.compat,
        null_values,
        args.label_headers,
    )


@_command("load", "jobs", *_TARGET_OPTIONS)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the all-string jobs table with the contents of the jobs file."""
    stages.load_jobs_table(spark, args.jobs, _target(args))


@_command("report", "jobs", "output", *_SOURCE_OPTIONS, "--compat")
def _report(spark: SparkSession, args: Namespace) -> None:
    """Run the standard demand and salary reports and write one table per report."""
    results = report_suite.run_reports(
        _read_stored_jobs(spark, args, report_suite.ANALYTIC_SCHEMA)
    )
    Folder(spark, args.output).store_each(results)


@_command(
    "sql",
    "jobs",
    "statement",
    *_SOURCE_OPTIONS,
    "--compat",
    "--label-headers",
    "--output",
)
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run an ad hoc SQL query."""
    _write_or_show(
        report_suite.run_sql_query(
            _read_stored_jobs(spark, args), args.statement, args.label_headers
        ),
        args,
    )


@_command("explore", "jobs", "output", *_SOURCE_OPTIONS)
def _explore(spark: SparkSession, args: Namespace) -> None:
    """Write a preview and the source table for each exploratory chart."""
    Folder(spark, args.output).store_each(
        chart_data.explore(_read_stored_jobs(spark, args))
    )


@_command("dashboard", "jobs", "output", *_SOURCE_OPTIONS, "--compat")
def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the dashboard's panel table."""
    dashboard.refresh(_read_stored_jobs(spark, args), args.output)


@_command("publish", "output", *_TARGET_OPTIONS, "--compat")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Write all reports, charts and panels from the loaded table, and persist its two views."""
    publication.publish_from_table(spark, _target(args), args.output, args.compat)


@_command("run", "data_dir", "work_dir", *_TARGET_OPTIONS, "--compat", "--publish")
def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline, from stored pages to the salary report."""
    pipeline_args = (spark, args.data_dir, args.work_dir, _target(args), args.compat)
    if args.publish:
        end_to_end.pages_to_publication(*pipeline_args)
    else:
        end_to_end.pages_to_report(*pipeline_args).report.show()


@_command("ingest", "files", "store", "--folder", "--output")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV files of postings and quarantine invalid data."""
    if args.folder:
        files = read_delivered_files(spark, args.files)
    else:
        files = read_with_declared_schema(spark, args.files, "posting_files")
    result = ingest.ingest_posting_files(files, args.store)
    result.quarantine.groupBy("reason").count().show()
    _write_or_show(result.postings, args)


@_command("merge", "postings", "store", "--output")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of postings into the current jobs table."""
    table = current_jobs.open_current_jobs_table(spark, args.store)
    current_jobs.merge_delivery(
        table, read_with_declared_schema(spark, args.postings, "postings")
    )
    if args.output:
        _write_or_show(table.read(), args)


@_command("refresh", "listings", "detail_pages", "store", "--output")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest a batch of listings and detail pages; update the jobs, queue and daily metrics."""
    store = daily_refresh.CrawlStore(Folder(spark, args.store))
    listings = read_with_declared_schema(spark, args.listings, "listings")
    store.take_in(
        listings, read_with_declared_schema(spark, args.detail_pages, "detail_pages")
    )
    if args.output:
        tables = {"days": store.days(), "jobs": store.jobs(), "queue": store.queue()}
        Folder(spark, args.output).store_each(tables)
    else:
        store.days().orderBy("day", ascending=False).show()


@_command("summarise", "postings", "store", "--output")
def _summarise(spark: SparkSession, args: Namespace) -> None:
    """Update the monthly sketches and show their distinct count estimates."""
    counts = summaries.update_distinct_counts(
        _read_and_clean_postings(spark, args), args.store
    )
    _write_or_show(counts.orderBy("period", ascending=False), args)


@_command("train", "model", "postings", "model_dir", "--held-out-from")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model, and evaluate it on held-out jobs."""
    model_class = MODELS[args.model]
    cleaned_jobs = _read_and_clean_postings(spark, args)
    training.train_and_apply(
        model_class, cleaned_jobs, args.model_dir, args.held_out_from
    )


@_command("predict", "model", "postings", "model_dir", "output")
def _predict(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to postings."""
    predictions = training.apply_saved_model(
        MODELS[args.model], _read_and_clean_postings(spark, args), args.model_dir
    )
    Folder(spark, args.output).store(predictions)


@_command("segment", "postings", "output")
def _segment(spark: SparkSession, args: Namespace) -> None:
    """Cluster jobs by their skills; write each job's segment and each segment's profile."""
    output = Folder(spark, args.output)
    assignments = training.publish_segments(
        _read_and_clean_postings(spark, args), (output / "segments").path
    )
    (output / "assignments").store(assignments)


@_command("query", "query", "data_dir", "--output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    _write_or_show(all_queries()[args.query](spark, args.data_dir), args)


@_command("stream-result", "stream", "store", "--output")
def _read_stream_result(spark: SparkSession, args: Namespace) -> None:
    """Read the current output of a streaming job."""
    _write_or_show(STREAMS[args.stream](Folder(spark, args.store)).result(), args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    job_class = STREAMS[args.command.removeprefix("stream-")]
    job = job_class(Folder(spark, args.store))
    paths = vars(args)
    inputs = [
        read_stream(spark, paths[name], name, args.files_per_batch)
        for name in job.streamed
    ]
    inputs += [
        read_with_declared_schema(spark, paths[name], name) for name in job.fixed
    ]
    job.start(*inputs, interval=args.interval).awaitTermination()


def build_parser() -> ArgumentParser:
    common_stream_args = ("store", "--interval", "--files-per-batch")
    stream_commands = {
        f"stream-{name}": (
            _stream,
            _get_docstring_summary(job),
            (*job.streamed, *job.fixed, *common_stream_args),
        )
        for name, job in STREAMS.items()
    }
    parser = ArgumentParser(prog="jobloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, summary, arguments) in (_COMMANDS | stream_commands).items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:28}{_get_docstring_summary(query)}")
        return
    if args.command == "query" and args.query not in all_queries():
        parser.error(f"there is no query {args.query!r}; 'jobloom list' shows them")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("jobloom").setLevel(logging.INFO)
    try:
        args.action(get_or_create_session(), args)
    except (MissingColumnsError, MissingTableError) as error:
        parser.error(str(error))
