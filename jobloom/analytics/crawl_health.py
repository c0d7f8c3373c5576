"""Health checks for crawling and field extraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from jobloom.functions import fields
from jobloom.functions.dates import utc_week_start
from jobloom.functions.text import empty_to_null, strip
from jobloom.functions.urls import BOARD_URL
from jobloom.operators.details import (
    extract_fields,
    first_cards,
    get_latest_pages,
    parse_fetches,
)
from jobloom.operators.keyed import first_per_key
from jobloom.operators.listings import (
    SEARCH_KEYS,
    SIGHTING_ORDER,
    build_page_url,
    paginate,
    get_planned_searches,
)
from jobloom.sources.schemas import PAGE_FIELDS

_COMPARED_FIELDS = ("job_title", "location", "experience")


def get_resume_points(
    runs: DataFrame, search_pages: DataFrame, board_url: str = BOARD_URL
) -> DataFrame:
    """Return pagination progress, stop reason and resume URL for each search of a started run."""
    progress = (
        paginate(search_pages, runs)
        .groupBy(*SEARCH_KEYS)
        .agg(
            count_if("reached").cast("int").alias("pages_done"),
            F.min(when(~col("reached"), col("page_no"))).alias("next_fetched"),
        )
    )
    started_runs = runs.join(search_pages.select("run_id").distinct(), "run_id")
    next_page = col("pages_done") + 1
    state = (
        when(col("pages_done") == col("max_pages"), "limit")
        .when(col("next_fetched") == next_page, "exhausted")
        .otherwise("interrupted")
    )
    next_url = when(state == "interrupted", build_page_url(next_page, board_url))
    return (
        get_planned_searches(started_runs)
        .join(progress, list(SEARCH_KEYS), "left")
        .fillna(0, ["pages_done"])
        .select(
            *SEARCH_KEYS, "pages_done", state.alias("state"), next_url.alias("next_url")
        )
    )


def count_new_urls_by_page(listings: DataFrame) -> DataFrame:
    """Count listing cards with a previously unseen URL, per searched city and page number."""
    keys = ["city", "page_no"]
    cards = listings.select(
        lower("city").alias("city"), "page_no", "job_url", *SIGHTING_ORDER
    )
    per_url = cards.groupBy(*keys, "job_url").agg(
        count_distinct("listing_id").alias("cards")
    )
    totals = per_url.groupBy(*keys).agg(
        F.sum("cards").alias("cards"), count("*").alias("urls")
    )
    new_urls = first_per_key(
        cards.filter(col("job_url") != ""), ["job_url"], SIGHTING_ORDER
    )
    return (
        totals.join(
            new_urls.groupBy(*keys).agg(count("*").alias("first_sightings")),
            keys,
            "left",
        )
        .fillna(0, ["first_sightings"])
        .withColumn("new_share", col("first_sightings") / col("cards"))
    )


def _normalise_compared_fields(source: Column) -> Column:
    return create_map(
        lit("job_title"),
        empty_to_null(strip(lower(source["job_title"]))),
        lit("location_clean"),
        fields.clean_location(source["location"]),
        lit("experience_min"),
        fields.min_experience(source["experience"]).cast("string"),
    )


def listing_page_mismatch(listings: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Find title, city and experience mismatches between listing cards and their detail pages."""
    cards = first_cards(listings, *_COMPARED_FIELDS)
    pages = get_latest_pages(
        cards, parse_fetches(detail_pages, _COMPARED_FIELDS, cards=cards)
    )
    card_values = explode(_normalise_compared_fields(col("card"))).alias(
        "field", "card_value"
    )
    return (
        pages.select(
            "job_url",
            "card",
            _normalise_compared_fields(struct(*_COMPARED_FIELDS)).alias("page"),
        )
        .select("job_url", card_values, "page")
        .withColumn("page_value", col("page")[col("field")])
        .filter(col("card_value") != col("page_value"))
        .drop("page")
    )


def extraction_fill_rates(detail_pages: DataFrame) -> DataFrame:
    """Compute each field's weekly fill rate on fetched pages; a drop indicates a layout change."""
    fill_flags = extract_fields(detail_pages).select(
        "fetch_id",
        utc_week_start(col("fetched_at")).alias("week_start"),
        *[isnotnull(name).alias(name) for name in PAGE_FIELDS],
    )
    return (
        fill_flags.distinct()
        .groupBy("week_start")
        .agg(
            count("*").alias("pages"),
            *[count_if(name).alias(name) for name in PAGE_FIELDS],
        )
        .unpivot(["week_start", "pages"], list(PAGE_FIELDS), "field", "filled")
        .selectExpr(
            "week_start", "field", "pages", "filled", "filled / pages AS fill_rate"
        )
    )
