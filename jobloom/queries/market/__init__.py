"""Queries that compare job market segments and estimate their size."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.analytics import comparisons, estimates
from jobloom.plans import summaries
from jobloom.queries.inputs import read_jobs
from jobloom.sources.storage import create_scratch_folder
from jobloom.sources.tables import read_table


def city_skill_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand and salary for each modelled skill across cities."""
    return comparisons.compare_skills_by_city(read_jobs(spark, data_dir))


def role_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the searched roles by volume, seniority, salary and skill layers."""
    runs = read_table(spark, data_dir, "crawl_runs")
    return comparisons.compare_roles(read_jobs(spark, data_dir), runs)


def dashboard_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of dashboard metrics over city, level and skill group."""
    return comparisons.build_dashboard_cube(read_jobs(spark, data_dir))


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's salary premium within a level, to control for seniority."""
    return comparisons.compute_skill_salary_premium(read_jobs(spark, data_dir))


def salary_peer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salaries within each city and level, and flag outliers."""
    return comparisons.rank_salaries_by_peer_group(read_jobs(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary quantiles by city and experience level."""
    return estimates.approx_salary_quantiles(read_jobs(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of job ads, employers and skills, per month and overall."""
    summaries_path = create_scratch_folder(spark, "summaries").path
    return summaries.update_distinct_counts(read_jobs(spark, data_dir), summaries_path)


def salary_group_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the mean salary of the SQL and Python groups."""
    return estimates.bootstrap_salary_intervals(read_jobs(spark, data_dir))


def applicant_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute applicants per day by skill and level, to compare supply with demand."""
    return comparisons.compute_applicant_competition(read_jobs(spark, data_dir))
