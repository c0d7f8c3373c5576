"""Queries on employers and their reposted job ads."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.analytics import employers
from jobloom.queries.inputs import read_jobs, read_postings


def employer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each employer's job ads, cities, median salary and most requested skill."""
    return employers.build_employer_profiles(read_jobs(spark, data_dir))


def employer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employer name variants that differ by case, legal suffix or typos."""
    return employers.cluster_employer_names(read_postings(spark, data_dir))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group URLs that are reposts of the same vacancy, to avoid overcounting demand."""
    return employers.repost_groups(read_postings(spark, data_dir))


def vacancy_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scrapes, job ads and deduplicated vacancies per skill, to measure overcounting."""
    return employers.compute_vacancy_skill_demand(read_jobs(spark, data_dir))


def vacancy_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vacancy lifetimes by level, merging reposts and accounting for open vacancies."""
    return employers.estimate_vacancy_lifetimes(read_jobs(spark, data_dir))
