"""Queries that clean postings and audit the data lost during cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub

from jobloom.analytics import cleaning_audit
from jobloom.functions import fields
from jobloom.functions.dates import utc_date
from jobloom.plans import stages
from jobloom.queries.inputs import read_jobs, read_postings
from jobloom.skill_model import DEFAULT_MODEL, LAYERS, SCORED_SKILLS, get_column_names
from jobloom.sources.storage import create_scratch_folder
from jobloom.sources.tables import table_path


def clean_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the jobs CSV, with normalised fields, skill flags and layer scores."""
    output = create_scratch_folder(spark, "jobs").path
    return stages.clean_jobs(spark, table_path(data_dir, "postings"), output).rows


def location_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each posting's location to one of four cities or Other."""
    return read_jobs(spark, data_dir).select("posting_id", "location_clean")


def experience_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum years of experience required by each posting."""
    return read_jobs(spark, data_dir).select("posting_id", "experience_min")


def experience_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's minimum experience and its level under current and legacy rules."""
    legacy_level = fields.experience_level(col("experience_min"), compat=True).alias(
        "level_compat"
    )
    jobs = read_jobs(spark, data_dir)
    return jobs.select("posting_id", "experience_min", "experience_level", legacy_level)


def salary_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's minimum salary in lakhs per annum under current and legacy rules."""
    legacy_salary = fields.min_salary(col("salary"), compat=True).alias(
        "salary_lpa_compat"
    )
    return read_jobs(spark, data_dir).select(
        "posting_id", "salary_lpa_min", legacy_salary
    )


def skill_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's cleaned, sorted skills as an array and as a string."""
    return read_jobs(spark, data_dir).select("posting_id", "skill_list", "key_skills")


def skill_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's cleaned skills as a string, or null if it has none."""
    return read_jobs(spark, data_dir).select("posting_id", "key_skills")


def skill_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's role flag, eleven skill flags and four layer scores."""
    columns = get_column_names(DEFAULT_MODEL.flags) + get_column_names(LAYERS)
    return read_jobs(spark, data_dir).select("posting_id", *columns)


def role_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag postings whose skills indicate a data role."""
    return read_jobs(spark, data_dir).select("posting_id", "is_data_role")


def tool_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's flags for the nine scored skills."""
    return read_jobs(spark, data_dir).select(
        "posting_id", *get_column_names(SCORED_SKILLS)
    )


def visualization_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag postings that require visualization, dashboard or reporting skills."""
    return read_jobs(spark, data_dir).select("posting_id", "has_data_visualization")


def analysis_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each posting lists data analysis itself as a skill."""
    return read_jobs(spark, data_dir).select("posting_id", "has_data_analysis")


def layer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the core, BI, advanced and cloud skills required by each posting."""
    return read_jobs(spark, data_dir).select("posting_id", *get_column_names(LAYERS))


def description_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag postings whose description is valid content rather than page boilerplate."""
    is_valid = fields.is_real_description(col("job_description")).alias("is_valid")
    return read_postings(spark, data_dir).select("posting_id", is_valid)


def posting_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's age in days, posting date and minimum applicant count."""
    return read_postings(spark, data_dir).select(
        "posting_id",
        fields.age_in_days(col("posted_time")).alias("age_days"),
        date_sub(utc_date(col("scraped_at")), "age_days").alias("posted_on"),
        fields.parse_min_applicants(col("applicants")).alias("applicants_min"),
    )


def dropped_skill_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tokens dropped by the skill filters, to find valid skills removed as noise."""
    return cleaning_audit.get_dropped_skill_tokens(read_postings(spark, data_dir))


def unparsed_salary_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patterns of unparsed salary strings, to identify unsupported formats."""
    return cleaning_audit.get_unparsed_salary_patterns(read_postings(spark, data_dir))


def legacy_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the levels and salaries that differ under the legacy rules, with posting counts."""
    return cleaning_audit.compute_legacy_rule_impact(read_postings(spark, data_dir))
