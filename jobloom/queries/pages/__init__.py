"""Queries on stored detail pages."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.analytics import crawl_health
from jobloom.operators import details
from jobloom.plans import stages
from jobloom.sources.storage import create_scratch_folder
from jobloom.sources.tables import read_table, table_path


def _extract_per_fetch(
    spark: SparkSession, data_dir: str, **fields: details.FieldExtractor
) -> DataFrame:
    return details.extract_per_fetch(
        read_table(spark, data_dir, "detail_pages"), **fields
    )


def _extract_markup_field(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    return _extract_per_fetch(
        spark, data_dir, **{field: details.marked_up_fields()[field]}
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text from every fetched page."""
    title = details.field_from_part("title")
    text = details.field_from_part("body_text")
    return _extract_per_fetch(spark, data_dir, job_title=title, body_text=text)


def page_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each page's first top-level heading."""
    return _extract_markup_field(spark, data_dir, "job_title")


def page_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the company name from each page, excluding rating and review text."""
    return _extract_markup_field(spark, data_dir, "company")


def page_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the job location text from each page."""
    return _extract_markup_field(spark, data_dir, "location")


def page_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw experience requirement from each page."""
    return _extract_markup_field(spark, data_dir, "experience")


def page_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the salary text from each page using both the current and legacy patterns."""
    return _extract_per_fetch(
        spark,
        data_dir,
        salary=details.marked_up_fields()["salary"],
        salary_compat=details.marked_up_fields(compat=True)["salary"],
    )


def page_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the job description from each page, excluding boilerplate lines."""
    return _extract_markup_field(spark, data_dir, "job_description")


def page_key_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the skill links that follow the skills heading on each page."""
    return _extract_markup_field(spark, data_dir, "key_skills")


def text_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract company, experience, location, salary, posting age and applicants from page text."""
    return _extract_per_fetch(spark, data_dir, **details.stated_fields())


def posting_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a posting for each listed URL from its latest valid page."""
    pages_df = read_table(spark, data_dir, "detail_pages")
    return details.build_postings(read_table(spark, data_dir, "listings"), pages_df)


def extract_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the postings file from listings and detail pages, quarantining failed pages."""
    output_dir = create_scratch_folder(spark, "extraction")
    return stages.extract_postings(
        spark,
        table_path(data_dir, "listings"),
        table_path(data_dir, "detail_pages"),
        output=(output_dir / "postings").path,
        failures_output=(output_dir / "failures").path,
    ).rows


def listing_page_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between listing cards and detail pages to detect extraction errors."""
    pages_df = read_table(spark, data_dir, "detail_pages")
    return crawl_health.listing_page_mismatch(
        read_table(spark, data_dir, "listings"), pages_df
    )


def extraction_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly fill rate of each extracted field to detect page layout changes."""
    return crawl_health.extraction_fill_rates(
        read_table(spark, data_dir, "detail_pages")
    )
