"""Extract postings from stored detail pages."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    nvl2,
    struct,
    when,
)

from jobloom.functions import page_rules
from jobloom.functions.text import empty_to_null, has_content
from jobloom.operators.balance import Lookup
from jobloom.operators.keyed import last_per_key
from jobloom.operators.listings import FETCH_ORDER, SIGHTING_ORDER, first_sightings
from jobloom.operators.page_scan import select_scan_input, scan_detail_pages
from jobloom.sources.schemas import PAGE_FIELDS, POSTING_FIELDS
from jobloom.sources.storage import materialize


class FieldExtractor(NamedTuple):
    """An extraction rule and the scanned page parts it depends on."""

    rule: Column
    parts: tuple[str, ...]


def field_from_part(name: str) -> FieldExtractor:
    return FieldExtractor(col(name), (name,))


def _field_from_rule(
    rule: Callable[..., Column], *parts: str, **options: bool
) -> FieldExtractor:
    return FieldExtractor(rule(*map(col, parts), **options), parts)


@cache
def marked_up_fields(compat: bool = False) -> Mapping[str, FieldExtractor]:
    """Return the extractors for fields parsed from a page's markup."""
    salary_parts = ("body_text", "mentions_salary", "pay_line")
    return {
        "job_title": field_from_part("title"),
        "company": _field_from_rule(page_rules.company, "company_candidates"),
        "location": _field_from_rule(page_rules.location, "location_candidates"),
        "experience": _field_from_rule(
            page_rules.experience, "experience_candidates", "body_text"
        ),
        "salary": _field_from_rule(page_rules.salary, *salary_parts, compat=compat),
        "job_description": _field_from_rule(page_rules.description, "body_text"),
        "key_skills": _field_from_rule(page_rules.key_skills, "skill_links"),
    }


@cache
def stated_fields() -> Mapping[str, FieldExtractor]:
    """Return the fallback extractors for fields parsed from a page's plain text."""
    fallback_rules = page_rules.extract_fallback_fields(col("body_text"))
    return {
        name: FieldExtractor(rule, ("body_text",))
        for name, rule in fallback_rules.items()
    }


def _posting_field(name: str, compat: bool) -> FieldExtractor:
    """Build an extractor that reads a field from the markup, falling back to the plain text."""
    extractors = [
        mapping[name]
        for mapping in (marked_up_fields(compat), stated_fields())
        if name in mapping
    ]
    parts = tuple(part for extractor in extractors for part in extractor.parts)
    return FieldExtractor(
        coalesce(*[extractor.rule for extractor in extractors]), parts
    )


def _with_fields(pages: DataFrame, fields: Mapping[str, FieldExtractor]) -> DataFrame:
    """Replace ``html`` with the extracted fields and ``parse_error``."""
    scanned_pages = scan_detail_pages(
        pages, [part for extractor in fields.values() for part in extractor.parts]
    )
    field_exprs = [extractor.rule.alias(name) for name, extractor in fields.items()]
    return scanned_pages.select(
        *pages.drop("html").columns, *field_exprs, "parse_error"
    )


def extract_per_fetch(detail_pages: DataFrame, **fields: FieldExtractor) -> DataFrame:
    """Extract the given fields for each distinct fetch, treating failed fetches as empty pages."""
    pages = select_scan_input(detail_pages, "fetch_id", keep_failed=True)
    return _with_fields(pages, fields).drop("url", "parse_error").distinct()


def parse_fetches(
    detail_pages: DataFrame,
    field_names: Sequence[str] = PAGE_FIELDS,
    compat: bool = False,
    cards: Lookup | None = None,
) -> DataFrame:
    """Parse each fetch into its fields, a ``succeeded`` flag and, on failure, a ``fetch_error``.

    Pages are parsed map-side, so no HTML is sorted or shuffled. A parse error counts as a failed
    fetch. If ``cards`` (from ``first_cards``) can be broadcast, pages for other URLs are skipped.
    """
    pages = select_scan_input(
        detail_pages, *FETCH_ORDER, "fetch_error", keep_failed=True
    )
    pages_to_parse = (
        cards.join(pages, ["url"], "semi") if cards and cards.fits_broadcast else pages
    )
    fields = {name: _posting_field(name, compat) for name in field_names}
    parsed_df = _with_fields(
        pages_to_parse.withColumn("fetched", isnotnull("html")), fields
    )
    return parsed_df.select(
        col("url").alias("job_url"),
        *FETCH_ORDER,
        coalesce("parse_error", "fetch_error").alias("fetch_error"),
        (col("fetched") & isnull("parse_error")).alias("succeeded"),
        *[empty_to_null(col(name)).alias(name) for name in field_names],
    )


def extract_fields(
    detail_pages: DataFrame,
    field_names: Sequence[str] = PAGE_FIELDS,
    compat: bool = False,
) -> DataFrame:
    """Extract posting fields from each fetch with HTML, keeping its ``job_url``, time and ID."""
    fetches = parse_fetches(detail_pages.filter(isnotnull("html")), field_names, compat)
    return fetches.drop("fetch_error", "succeeded")


def first_cards(listings: DataFrame, *columns: str) -> Lookup:
    """Build a lookup from each ``url`` to a ``card`` struct of its first listing's ``columns``."""
    input_columns = ("job_url", *columns, "page_no", *SIGHTING_ORDER)
    cards = first_sightings(
        listings.select(*[name for name in input_columns if name in listings.columns])
    )
    url = col("job_url").alias("url")
    card = struct(*columns).alias("card")
    return Lookup.of(cards.select(url, card), "first-cards")


def get_latest_pages(cards: Lookup, fetches: DataFrame) -> DataFrame:
    """Return the latest successful fetch for each listed URL, joined to its ``card``.

    ``cards`` comes from ``first_cards`` and ``fetches`` from ``parse_fetches``.
    """
    successful_fetches = fetches.filter("succeeded").drop("succeeded", "fetch_error")
    cards_df = cards.rows.withColumnRenamed("url", "job_url")
    latest_fetches = last_per_key(successful_fetches, ["job_url"], FETCH_ORDER)
    return latest_fetches.join(
        broadcast(cards_df) if cards.fits_broadcast else cards_df, "job_url"
    )


def assemble_postings(cards: Lookup, fetches: DataFrame) -> DataFrame:
    """Build a posting from each row of ``get_latest_pages``, keeping the fetch time and ID.

    The card's company is more reliable than the page's, so it takes precedence unless blank.
    """
    card_company = when(has_content(col("card.company")), col("card.company"))
    return (
        get_latest_pages(cards, fetches)
        .withColumn("company", coalesce(card_company, "company"))
        .select(*POSTING_FIELDS, *FETCH_ORDER)
    )


def build_postings(
    listings: DataFrame, detail_pages: DataFrame, compat: bool = False
) -> DataFrame:
    """Build the ten-field posting for every listed URL with a successfully parsed page."""
    cards = first_cards(listings, "company")
    fetches = parse_fetches(detail_pages, compat=compat, cards=cards)
    return assemble_postings(cards, fetches).select(*POSTING_FIELDS)


class ExtractionResult(NamedTuple):
    """Extracted postings and failures. Every listed URL appears in exactly one of the two."""

    postings: DataFrame
    failures: DataFrame


def extract(
    listings: DataFrame, detail_pages: DataFrame, compat: bool = False
) -> ExtractionResult:
    """Compute ``build_postings`` and ``failures``, including parse failures, in one page scan."""
    cards = first_cards(listings, "company")
    fetches = materialize(
        parse_fetches(detail_pages, compat=compat, cards=cards), "fetches"
    )
    urls = cards.rows.select(col("url").alias("job_url"))
    return ExtractionResult(
        assemble_postings(cards, fetches).select(*POSTING_FIELDS),
        find_pending_urls(urls, fetches),
    )


def failures(listings: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Return the listed URLs for which no fetch returned HTML, without parsing any pages."""
    urls = listings.select("job_url").filter(col("job_url") != "").distinct()
    outcome_columns = {"job_url": col("url"), "succeeded": isnotnull("html")}
    return find_pending_urls(urls, detail_pages.withColumns(outcome_columns))


def find_pending_urls(urls: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the URLs with no successful fetch, along with their attempt count and last error."""
    outcomes = fetches.select(
        "job_url", *FETCH_ORDER, "fetch_error", "succeeded"
    ).distinct()
    attempts = last_per_key(
        outcomes,
        ["job_url"],
        FETCH_ORDER,
        attempts=count("*"),
        succeeded=F.max("succeeded"),
    )
    return (
        urls.join(attempts, "job_url", "left")
        .filter(~col("succeeded").eqNullSafe(True))
        .select(
            "job_url",
            nvl2("attempts", lit("fetch_failed"), lit("not_fetched")).alias("reason"),
            coalesce("attempts", lit(0)).alias("attempts"),
            col("fetched_at").alias("last_attempt_at"),
            col("fetch_error").alias("last_error"),
        )
    )
