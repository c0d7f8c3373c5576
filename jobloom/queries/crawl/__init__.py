"""Queries on crawl runs, search result pages and listings."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.analytics import crawl_health
from jobloom.operators import details, listings
from jobloom.plans import stages
from jobloom.sources.storage import create_scratch_folder
from jobloom.sources.tables import read_table, table_path


def search_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's crawl frontier: one search URL per role, city and page."""
    return listings.search_frontier(read_table(spark, data_dir, "crawl_runs"))


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every job card and its absolute URL from the stored search result pages."""
    return listings.listing_cards(read_table(spark, data_dir, "search_pages"))


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's title link, falling back to its first job ad link."""
    return listing_cards(spark, data_dir).select("fetch_id", "card_pos", "job_url")


def pagination_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's pages before the first page without cards, up to the page limit."""
    runs = read_table(spark, data_dir, "crawl_runs")
    return listings.get_reached_pages(read_table(spark, data_dir, "search_pages"), runs)


def harvest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listings CSV from stored search result pages, keeping the first card per URL."""
    pages_path = table_path(data_dir, "search_pages")
    runs_path = table_path(data_dir, "crawl_runs")
    return stages.harvest_listings(
        spark, pages_path, runs_path, create_scratch_folder(spark, "listings").path
    ).rows


def unseen_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return harvested listings whose URL is not yet in the listings archive."""
    runs = read_table(spark, data_dir, "crawl_runs")
    harvested_df = listings.harvest(read_table(spark, data_dir, "search_pages"), runs)
    return listings.unseen(harvested_df, read_table(spark, data_dir, "listings"))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings in the listings with null."""
    return listings.blank_to_null(read_table(spark, data_dir, "listings"))


def listing_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by job URL, keeping the earliest and converting blank fields to null."""
    cards = read_table(spark, data_dir, "listings").drop("run_id")
    return listings.first_sightings(cards).drop("seen_at")


def posting_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry queue of listings without a usable detail page."""
    pages = read_table(spark, data_dir, "detail_pages")
    return details.failures(read_table(spark, data_dir, "listings"), pages)


def crawl_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's pagination status and, if interrupted, the URL to resume from."""
    runs = read_table(spark, data_dir, "crawl_runs")
    return crawl_health.get_resume_points(
        runs, read_table(spark, data_dir, "search_pages")
    )


def search_depth_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new URLs by city and page number, to help tune the page limit."""
    return crawl_health.count_new_urls_by_page(read_table(spark, data_dir, "listings"))
