"""The one Python pass over stored HTML.

It replaces each page by a few short texts, its *parts*, so markup doesn't reach the steps that
follow. Only the parts that are asked for are made.
"""

import re
import sys
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from jobloom.functions.page_rules import MAX_SKILL_LENGTH, SALARY_KEYWORDS
from jobloom.operators.balance import repartition_small_scan
from jobloom.sources import markup
from jobloom.sources.markup import Page, Selector, read_tag

# The tasks carry this code with them, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The tags and parts of pages take many times the memory of their markup, so a task reads only this
# much markup before it hands on the parts and forgets the tags.
_CHUNK_BYTES = 1 << 20


def _build_class_selector(tags: tuple[str, ...], tokens: str) -> Selector:
    return Selector(tags, rf"(?a)(?<!\S)(?:{tokens})(?!\S)")


# Where the board's result pages keep their job cards and each card's fields.
CARD_SELECTOR = _build_class_selector(("div",), "cust-job-tuple|srp-job-promotion")
CARD_FIELD_SELECTORS = {
    "job_title": _build_class_selector(("a",), "title"),
    "company": _build_class_selector(("a",), "comp-name"),
    "location": _build_class_selector(("span",), "locWdth"),
    "experience": _build_class_selector(("span",), "expwdth"),
    "posted_time": _build_class_selector(("span",), "job-post-day"),
}
JOB_LINK_SELECTOR = Selector(("a",), "job-listings", "href")

# Where the layouts of detail pages keep each field, the most trusted place first. A text stands for
# the element that follows a label with that text.
TITLE_SELECTOR = Selector(("h1",))
COMPANY_LOCATORS = (
    _build_class_selector(("a", "div", "span"), "comp-name"),
    Selector(("a",), "/company/|/cmp/", "href"),
    Selector(pattern="companyName|comp-name"),
    "Company:",
)
LOCATION_LOCATORS = (
    _build_class_selector(("span", "div"), "loc|location"),
    Selector(pattern="loc"),
    "Location:",
)
EXPERIENCE_LOCATORS = ("Experience", Selector(pattern="exp"))
SALARY_SELECTOR = Selector(pattern="salary|ctc|pay")
SALARY_INCLUDE_PATTERN = re.compile("|".join(SALARY_KEYWORDS), re.IGNORECASE)
SALARY_EXCLUDE_PATTERN = re.compile("year", re.IGNORECASE)
SKILLS_HEADING = "key skills"
LINK_SELECTOR = Selector(("a",))


class _PartExtractor(NamedTuple):
    """Something to take from a page: its Arrow type, and how to read it given the page's URL."""

    kind: pa.DataType
    read: Callable[[Page, str], object]


def _extract_first_text(page: Page, selector: Selector, within: int = 0) -> str | None:
    found = page.select(selector, within)
    return page.text(found[0]) if found else None


def _extract_labelled_text(page: Page, label: str) -> str | None:
    labels = [element for element, text in page.own_texts.items() if label in text]
    values = list(filter(None, map(page.next_sibling, labels)))
    return page.text(min(values)) if values else None


def _extract_candidates(
    places: Sequence[Selector | str], page: Page, url: str
) -> list[str | None]:
    return [
        (_extract_labelled_text if isinstance(at, str) else _extract_first_text)(
            page, at
        )
        for at in places
    ]


def _extract_skill_links(page: Page, url: str) -> dict[str, list]:
    """The ``texts`` of the links after any skills heading, and where each heading's links start.

    A link that is too long for a skill has no text: an unclosed one may hold most of the page.
    """
    own_texts = page.own_texts.items()
    headings = sorted(
        element for element, text in own_texts if SKILLS_HEADING in text.lower()
    )
    links = page.select(LINK_SELECTOR)
    starts = [bisect_left(links, page.ends[heading]) for heading in headings]
    first = min(starts, default=len(links))
    texts = [
        None if page.shows_more_than(link, MAX_SKILL_LENGTH) else page.text(link)
        for link in links[first:]
    ]
    return {"texts": texts, "starts": [at - first for at in starts]}


def _extract_salary_line(page: Page, url: str) -> str | None:
    return page.first_line(
        SALARY_SELECTOR, SALARY_INCLUDE_PATTERN, SALARY_EXCLUDE_PATTERN
    )


def _extract_card_url(page: Page, card: int, page_url: str) -> str | None:
    for selector in (CARD_FIELD_SELECTORS["job_title"], JOB_LINK_SELECTOR):
        links = page.select(selector, card)
        if links and (href := page.tags[links[0]].href):
            try:
                return urljoin(page_url, href.strip(" \t\n\f\r"))
            except ValueError:
                return href
    return None


def _extract_cards(page: Page, url: str) -> list[dict]:
    return [
        {
            name: _extract_first_text(page, selector, card) or ""
            for name, selector in CARD_FIELD_SELECTORS.items()
        }
        | {"job_url": _extract_card_url(page, card, url)}
        for card in page.select(CARD_SELECTOR)
    ]


_TEXT, _TEXTS = pa.string(), pa.list_(pa.string())
_CARDS_TYPE = pa.list_(
    pa.struct(dict.fromkeys([*CARD_FIELD_SELECTORS, "job_url"], _TEXT))
)
_LINKS_TYPE = pa.struct({"texts": _TEXTS, "starts": pa.list_(pa.int32())})
_SEARCH_PARTS = {
    "cards": _PartExtractor(_CARDS_TYPE, _extract_cards),
    "card_count": _PartExtractor(
        pa.int32(), lambda page, url: len(page.select(CARD_SELECTOR))
    ),
}
_DETAIL_PARTS = {
    "title": _PartExtractor(
        _TEXT, lambda page, url: _extract_first_text(page, TITLE_SELECTOR)
    ),
    "body_text": _PartExtractor(_TEXT, lambda page, url: page.text()),
    "company_candidates": _PartExtractor(
        _TEXTS, partial(_extract_candidates, COMPANY_LOCATORS)
    ),
    "location_candidates": _PartExtractor(
        _TEXTS, partial(_extract_candidates, LOCATION_LOCATORS)
    ),
    "experience_candidates": _PartExtractor(
        _TEXTS, partial(_extract_candidates, EXPERIENCE_LOCATORS)
    ),
    "mentions_salary": _PartExtractor(
        pa.bool_(), lambda page, url: "salary" in page.all_text().lower()
    ),
    "pay_line": _PartExtractor(_TEXT, _extract_salary_line),
    "skill_links": _PartExtractor(_LINKS_TYPE, _extract_skill_links),
}


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """All rows of the batch, cut after each page that makes ``_PORTION_BYTES`` full."""
    start = held = 0
    for end, size in enumerate(pc.binary_length(batch["html"]).to_pylist(), start=1):
        held += size or 0
        if held >= _CHUNK_BYTES or end == len(batch):
            yield batch[start:end]
            start, held = end, 0


def _scan(
    pages: DataFrame,
    selectors: Sequence[Selector],
    parts: Mapping[str, _PartExtractor],
    lenient: bool,
) -> DataFrame:
    kinds = {name: part.kind for name, part in parts.items()}
    if lenient:
        kinds["parse_error"] = _TEXT

    def read_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tag_reader = cache(partial(read_tag, selectors))

        @cache
        def read_page(html: bytes | None, url: str) -> dict:
            try:
                page = Page((html or b"").decode(errors="replace"), tag_reader)
                return {name: part.read(page, url) for name, part in parts.items()}
            except Exception as error:
                if not lenient:
                    raise
                return {"parse_error": repr(error)}

        rows = list(map(read_page, batch["html"].to_pylist(), batch["url"].to_pylist()))
        batch = batch.drop_columns("html")
        for name, kind in kinds.items():
            batch = batch.append_column(
                name, pa.array([row.get(name) for row in rows], kind)
            )
        return batch

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            read_batch(portion) for batch in batches for portion in _split_batch(batch)
        )

    # As bytes, a page in a broken encoding is repaired instead of failing the task.
    raw = pages.withColumn("html", col("html").cast("binary"))
    found = [StructField(name, from_arrow_type(kind)) for name, kind in kinds.items()]
    return raw.mapInArrow(
        read_batches, StructType(raw.drop("html").schema.fields + found)
    )


def select_scan_input(
    fetches: DataFrame, *columns: str, keep_failed: bool = False
) -> DataFrame:
    """The columns with ``url`` and ``html``. Pruning is by hand, as it can't see through Python."""
    pages = fetches if keep_failed else fetches.filter(col("html").isNotNull())
    return repartition_small_scan(pages.select(*columns, "url", "html"))


def scan_search_pages(pages: DataFrame, parts: Iterable[str]) -> DataFrame:
    """Replace ``html`` by ``card_count`` or ``cards``; an unlinked card has no ``job_url``."""
    selectors = (CARD_SELECTOR, *CARD_FIELD_SELECTORS.values(), JOB_LINK_SELECTOR)
    return _scan(
        pages, selectors, {name: _SEARCH_PARTS[name] for name in parts}, lenient=False
    )


def scan_detail_pages(pages: DataFrame, parts: Iterable[str]) -> DataFrame:
    """Replace ``html`` by the named parts: the visible text and the candidates for each field.

    A page on which the reader fails has null parts and a ``parse_error``; the others go on.
    """
    places = (
        *COMPANY_LOCATORS,
        *LOCATION_LOCATORS,
        *EXPERIENCE_LOCATORS,
        TITLE_SELECTOR,
        SALARY_SELECTOR,
        LINK_SELECTOR,
    )
    selectors = [place for place in places if isinstance(place, Selector)]
    return _scan(
        pages, selectors, {name: _DETAIL_PARTS[name] for name in parts}, lenient=True
    )
