"""Standard skill demand and salary reports, available individually and as suites."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.analytics import insights, reports
from jobloom.analytics.measures import union_all
from jobloom.operators.cleaning import select_published_columns
from jobloom.plans import dashboard, end_to_end, publication, report_suite, stages
from jobloom.queries.inputs import read_jobs, store_jobs
from jobloom.sources.database import CatalogTable, create_serverless_target
from jobloom.sources.storage import create_scratch_folder


def _view(spark: SparkSession, data_dir: str, view_name: str) -> DataFrame:
    report_suite.create_views(read_jobs(spark, data_dir))
    return spark.table(view_name)


def total_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all jobs."""
    return reports.total_jobs(read_jobs(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the job count, median salary and mean salary."""
    return reports.compute_headline_kpis(read_jobs(spark, data_dir))


def jobs_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs per experience level, ordered by count descending."""
    return reports.jobs_by_level(read_jobs(spark, data_dir))


def jobs_by_core_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs by number of core tools required, highest score first."""
    return reports.jobs_by_core_score(read_jobs(spark, data_dir))


def jobs_by_combo_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs by how many of SQL, Python and Power BI they require, highest score first."""
    return reports.jobs_by_combo_score(read_jobs(spark, data_dir))


def skill_demand_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand for the five main tools as a single row."""
    return reports.compute_skill_demand_wide(read_jobs(spark, data_dir))


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand for the five main tools in descending order."""
    return reports.top_skills(read_jobs(spark, data_dir))


def skill_demand_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five main tools by demand, including their share of all jobs."""
    return reports.skill_demand_ranked(read_jobs(spark, data_dir))


def core_demand_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of jobs requiring each of SQL, Python and Excel as a single row."""
    return reports.core_demand_pct(read_jobs(spark, data_dir))


def advanced_cloud_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand for machine learning, AWS and Azure, in one row."""
    return reports.advanced_cloud_demand(read_jobs(spark, data_dir))


def senior_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skill demand for senior jobs."""
    return reports.compute_senior_skill_demand(read_jobs(spark, data_dir))


def salary_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary, rounded to two decimals."""
    return reports.salary_overall(read_jobs(spark, data_dir))


def salary_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary per experience level, rounded to two decimals."""
    return reports.salary_by_level(read_jobs(spark, data_dir))


def salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary of jobs requiring each of SQL, Python and Power BI."""
    return reports.salary_by_skill(read_jobs(spark, data_dir))


def salary_by_skill_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary for SQL, Python and Power BI, rounded to two decimals."""
    return reports.salary_by_skill_rounded(read_jobs(spark, data_dir))


def salary_by_advanced_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary by number of advanced skills, highest score first."""
    return reports.salary_by_advanced_score(read_jobs(spark, data_dir))


def salary_by_skill_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare salaries of jobs requiring both SQL and Python, only one, or neither."""
    return reports.salary_by_skill_group(read_jobs(spark, data_dir))


def salary_by_tool_combo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and salary for each exact combination of SQL, Python and Power BI."""
    return reports.aggregate_salary_by_tool_combo(read_jobs(spark, data_dir))


def hiring_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ten common claims about demand and salary, including the metrics for each."""
    return insights.hiring_insights(read_jobs(spark, data_dir))


def view_job_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view of each job's level, salary, flags and scores."""
    return _view(spark, data_dir, "job_analytics")


def view_skill_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view of mean salaries for SQL, Python, Power BI and Tableau."""
    return _view(spark, data_dir, "skill_salary")


def view_jobs_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs per experience level using the ``job_analytics`` view."""
    return reports.jobs_by_level(view_job_analytics(spark, data_dir))


def view_jobs_by_core_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs by number of core tools using the ``job_analytics`` view."""
    counts_df = reports.jobs_by_core_score(view_job_analytics(spark, data_dir))
    return counts_df.withColumnRenamed("jobs", "job_count")


def sql_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all standard reports on the stored jobs table and return them in long format."""
    location = store_jobs(spark, data_dir, *report_suite.ANALYTIC_COLUMNS)
    return report_suite.as_one_table(
        report_suite.report_on_stored_jobs(spark, location)
    )


def salary_reports_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute legacy salary metrics (missing salary treated as 0) to reconcile old reports."""
    return report_suite.legacy_salary_reports(read_jobs(spark, data_dir, compat=True))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's panels and return them."""
    return dashboard.refresh(
        read_jobs(spark, data_dir), create_scratch_folder(spark, "dashboard").path
    )


def pages_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on stored pages and return salary by level and skill group."""
    work_dir = create_scratch_folder(spark, "run")
    target = CatalogTable("jobs", (work_dir / "table").path)
    return end_to_end.pages_to_report(spark, data_dir, work_dir.path, target).report


def pages_to_compat_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all report and chart metrics from stored pages, using legacy rules at every stage."""
    work_dir = create_scratch_folder(spark, "run")
    target = CatalogTable("jobs", (work_dir / "table").path)
    published = end_to_end.pages_to_publication(
        spark, data_dir, work_dir.path, target, compat=True
    )
    return published.report_figures().union(published.chart_figures())


def database_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all report, chart and dashboard metrics from the string-typed database table."""
    work_dir = create_scratch_folder(spark, "publication")
    target = create_serverless_target(work_dir / "database")
    stages.replace_text_table(
        select_published_columns(read_jobs(spark, data_dir)), target
    )
    published = publication.publish_from_table(spark, target, work_dir.path)
    return union_all(
        [
            published.report_figures(),
            published.chart_figures(),
            published.panel_figures(),
        ]
    )
