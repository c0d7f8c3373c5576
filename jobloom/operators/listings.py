"""Build listings, one per job URL, from crawl settings and stored search result pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, explode, lit, posexplode, sequence

from jobloom.functions.urls import BOARD_URL, search_url
from jobloom.operators.keyed import first_per_key, last_per_key
from jobloom.operators.page_scan import select_scan_input, scan_search_pages
from jobloom.sources.schemas import LISTING_SCHEMA

SEARCH_KEYS = ("run_id", "city_ord")
FETCH_ORDER = ("fetched_at", "fetch_id")
SIGHTING_ORDER = ("seen_at", "listing_id")
CRAWL_ORDER = ("started_at", "run_id", "city_ord", "page_no", "card_pos")


def get_planned_searches(runs: DataFrame) -> DataFrame:
    """Return one row per run and city with at least one page to crawl."""
    return (
        runs.filter(col("max_pages") >= 1)
        .select(
            "run_id",
            "role",
            "max_pages",
            posexplode("cities").alias("city_ord", "city"),
        )
        .filter(col("city").isNotNull())
        .withColumn("city_ord", col("city_ord") + 1)
    )


def build_page_url(page_no: Column, board_url: str = BOARD_URL) -> Column:
    """Build the URL of a result page for a planned search."""
    return search_url(col("role"), col("city"), page_no, board_url)


def search_frontier(runs: DataFrame, board_url: str = BOARD_URL) -> DataFrame:
    """Return the URL of every result page that each run should crawl."""
    return (
        get_planned_searches(runs)
        .withColumn("page_no", explode(sequence(lit(1), "max_pages")))
        .select(
            *SEARCH_KEYS,
            "page_no",
            "city",
            build_page_url(col("page_no"), board_url).alias("url")
        )
    )


def _explode_linked_cards(pages: DataFrame, *page_columns: str) -> DataFrame:
    return (
        pages.select(*page_columns, posexplode("cards").alias("position", "card"))
        .select(*page_columns, (col("position") + 1).alias("card_pos"), "card.*")
        .filter(col("job_url").isNotNull())
    )


def listing_cards(search_pages: DataFrame) -> DataFrame:
    """Extract the cards that have a job URL from each distinct fetch. Missing fields are ''."""
    pages = scan_search_pages(
        select_scan_input(search_pages, "fetch_id", "city", "page_no"), ["cards"]
    )
    cards = _explode_linked_cards(pages, "fetch_id", "city", "page_no")
    return cards.select("fetch_id", "card_pos", *LISTING_SCHEMA.names).distinct()


def paginate(
    search_pages: DataFrame, runs: DataFrame, with_cards: bool = False
) -> DataFrame:
    """Return the latest successful fetch of each page up to ``max_pages``, with a ``reached`` flag.

    Pagination stops at the first page that is missing or has no cards, so page n is reached if and
    only if pages 1 to n all have cards. Each window partition holds at most ``max_pages`` rows.
    """
    numbered_pages = search_pages.filter(col("page_no") >= 1)
    fetches = scan_search_pages(
        select_scan_input(
            numbered_pages, *SEARCH_KEYS, "page_no", "city", *FETCH_ORDER
        ),
        ["card_count", "cards"] if with_cards else ["card_count"],
    )
    search_window = Window.partitionBy(*SEARCH_KEYS).orderBy("page_no")
    pages_with_cards = count_if(col("card_count") > 0).over(search_window)
    return (
        last_per_key(fetches.drop("url"), [*SEARCH_KEYS, "page_no"], FETCH_ORDER)
        .join(runs.select("run_id", "started_at", "max_pages"), "run_id")
        .filter(col("page_no") <= col("max_pages"))
        .withColumn("reached", pages_with_cards == col("page_no"))
    )


def get_reached_pages(search_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the pages reached by pagination, each with its fetch ID and card count."""
    reached_pages = paginate(search_pages, runs).filter("reached")
    return reached_pages.select(
        *SEARCH_KEYS, "page_no", "fetch_id", col("card_count").alias("cards")
    )


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, leaving whitespace-only strings unchanged."""
    return df.replace("", None)


def harvest(search_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Extract one listing per URL from the reached pages, keeping the first card in crawl order."""
    reached_pages = paginate(search_pages, runs, with_cards=True).filter("reached")
    cards = _explode_linked_cards(
        reached_pages, "started_at", *SEARCH_KEYS, "page_no", "city"
    )
    return blank_to_null(
        first_per_key(cards, ["job_url"], CRAWL_ORDER).select(*LISTING_SCHEMA.names)
    )


def first_sightings(listings: DataFrame) -> DataFrame:
    """Deduplicate listings by URL, keeping the earliest row and replacing empty strings with null.

    Listings files have no ``seen_at`` timestamps, so there the lowest page number is kept.
    """
    listings_with_url = listings.filter(col("job_url") != "")
    order_columns = [name for name in SIGHTING_ORDER if name in listings.columns]
    if "listing_id" not in order_columns:
        order_columns += [
            name
            for name in dict.fromkeys(["page_no", *LISTING_SCHEMA.names])
            if name in listings.columns
        ]
    return blank_to_null(first_per_key(listings_with_url, ["job_url"], order_columns))


def unseen(listings: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the listings whose URL is not in the archive."""
    return listings.join(
        archive.select("job_url").distinct(), "job_url", "anti"
    ).select(*listings.columns)
