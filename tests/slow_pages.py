"""Brute-force reference implementations of the page queries, using html.parser and plain loops."""

import re
from collections import Counter
from datetime import timedelta
from functools import cache
from html.parser import HTMLParser
from itertools import count, takewhile
from urllib.parse import urljoin

from jobloom.functions.fields import CITY_ALIASES
from jobloom.functions.page_rules import BOILERPLATE_PHRASES, NAVIGATION_LINKS, PLACES
from jobloom.sources.schemas import PAGE_FIELDS
from tests.support import records, run_duckdb_query, read_table_rows

BLOCK_TAGS = "div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr section article header footer".split()
BLOCK_TAGS += ["nav", "main", "aside"]
EXPERIENCE_PATTERN = r"(?i)[0-9]+\s*-\s*[0-9]+\s*years|[0-9]+\+\s*years"


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.parent = parent
        self.children = []
        attributes = {name: value or "" for name, value in reversed(attributes)}
        self.classes = attributes.get("class", "")
        self.href = attributes.get("href", "")
        style = "".join(attributes.get("style", "").lower().split())
        is_hidden = tag in ("head", "script", "style") or "hidden" in attributes
        self.hidden = (
            is_hidden or "display:none" in style or bool(parent and parent.hidden)
        )

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def is_a(self, tags, *class_names):
        return self.tag in tags.split() and bool(
            set(class_names) & set(self.classes.split())
        )

    def own_text(self):
        return next((child for child in self.children if isinstance(child, str)), "")

    def label(self):
        siblings = [child for child in self.parent.children if isinstance(child, Node)]
        return ([""] + [node.own_text() for node in siblings])[siblings.index(self)]

    def flat(self):
        if self.hidden:
            return ""
        parts = [
            re.sub(r"\s", " ", c) if isinstance(c, str) else c.flat()
            for c in self.children
        ]
        return (
            "\n{}\n".format("".join(parts))
            if self.tag in (*BLOCK_TAGS, "br")
            else "".join(parts)
        )

    def text(self):
        return "\n".join(
            " ".join(line.split()) for line in self.flat().split("\n") if line.strip()
        )


class Tree(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = Node("", [], None)
        self.open, self.all_text = [self.root], ""
        self.feed(re.sub(r"<[a-zA-Z/!][^>]*\Z", "", html or ""))
        self.close()
        self.nodes = list(self.root.descendants())

    def end(self, tags, boundary_tags=()):
        for depth, node in reversed(list(enumerate(self.open))):
            if node.tag in tags:
                del self.open[depth:]
            if node.tag in (*tags, *boundary_tags):
                return

    def handle_starttag(self, tag, attributes):
        self.end(["p"] if tag in BLOCK_TAGS else [])
        self.end(
            ["li", "dt", "dd"] if tag in ("li", "dt", "dd") else [], ["ul", "ol", "dl"]
        )
        self.open[-1].children.append(Node(tag, attributes, self.open[-1]))
        if tag not in ("br", "meta", "img", "hr", "input", "link"):
            self.open.append(self.open[-1].children[-1])

    def handle_endtag(self, tag):
        self.end([tag])

    def handle_data(self, data):
        self.open[-1].children.append(data)
        self.all_text += data

    def texts(self, max_length, *predicates):
        first_matches = [
            next(filter(predicate, self.nodes), None) for predicate in predicates
        ]
        return [
            node.text()
            for node in first_matches
            if node and 0 < len(node.text()) <= max_length
        ]


def first(values):
    return next(iter(values), None)


def found(pattern, text, transform=str):
    return first(
        transform(match[match.lastindex or 0]) for match in re.finditer(pattern, text)
    )


def company(page):
    candidates = page.texts(
        99,
        lambda node: node.is_a("a div span", "comp-name"),
        lambda node: node.tag == "a" and re.search("/company/|/cmp/", node.href),
        lambda node: re.search("companyName|comp-name", node.classes),
        lambda node: "Company:" in node.label(),
    )
    noise_pattern = (
        r"\n(?s:.*)|[0-9]+\.[0-9]+ *[0-9]+ *Reviews|Reviews|Employees.*choice"
    )
    return first(
        name
        for text in candidates
        if len(name := re.sub(noise_pattern, "", text).strip()) > 1
    )


def salary(page, number_pattern):
    body = page.root.text()
    salary_texts = [
        node.text() for node in page.nodes if re.search("salary|ctc|pay", node.classes)
    ]
    line_template = r"(?im)^(?!.*(?:{})).*(?:lacs|lakhs|lpa|₹).*"
    unit_pattern = "Lacs|Lakhs|LPA"
    amount_pattern = rf"(?i)₹\s*[0-9.,-]+\s*(?:{unit_pattern}|P\.A\.)?|{number_pattern}\s*[-–]\s*{number_pattern}\s*(?:{unit_pattern})"
    return (
        found(
            line_template.format("year|yrs"),
            body if "salary" in page.all_text.lower() else "",
        )
        or found(line_template.format("year"), "\n".join(salary_texts))
        or found(amount_pattern, body, str.strip)
    )


def extract_description(body):
    before_skills = re.split("(?i)key skills|preferred keyskills", body)[0].strip()
    boilerplate_pattern = "|".join(
        [*map(re.escape, BOILERPLATE_PHRASES), "^terms and conditions$"]
    )
    description = " ".join(
        re.findall(
            rf"(?im)^(?!.*(?:{boilerplate_pattern}))(?=.*[^\W_]).{{20,}}", before_skills
        )
    )
    return description if len(description) > 150 else None


def key_skills(page):
    for index, node in enumerate(page.nodes):
        if "key skills" in node.own_text().lower():
            following_nodes = page.nodes[index + 1 + len(list(node.descendants())) :]
            link_texts = Counter(
                link.text() for link in following_nodes if link.tag == "a"
            )
            skills = [
                t
                for t in link_texts
                if 2 <= len(t) <= 39 and t.lower() not in NAVIGATION_LINKS
            ]
            if skills:
                return ", ".join(skills[:15])
    return None


@cache
def read_detail_page(html):
    """Return the expected result of each per-page query, keyed by query name."""
    page = Tree(html)
    body = page.root.text()
    location_texts = page.texts(
        99,
        lambda node: node.is_a("span div", "loc", "location"),
        lambda node: "loc" in node.classes,
        lambda node: "Location:" in node.label(),
    )
    experience_texts = page.texts(
        49, lambda n: "Experience" in n.label(), lambda n: "exp" in n.classes
    )
    title = first(node.text() for node in page.nodes if node.tag == "h1")
    return {
        "page_text": (title, body),
        "page_title": (title,),
        "page_company": (company(page),),
        "page_location": (first(location_texts),),
        "page_experience": (
            first(experience_texts) or found(EXPERIENCE_PATTERN, body),
        ),
        "page_salary": (
            salary(page, r"[0-9][0-9,]*(?:\.[0-9]+)?"),
            salary(page, "[0-9]+"),
        ),
        "page_description": (extract_description(body),),
        "page_key_skills": (key_skills(page),),
        "text_metadata": (
            found(r"Company\s*:\s*(.+)", body, str.strip),
            found(EXPERIENCE_PATTERN, body),
            found(rf"(?i)\b(?:{'|'.join(PLACES)})\b", body),
            found(r"(?i)₹\s*[0-9.,]+\s*(?:Lacs|Lakhs|LPA)?|Not Disclosed", body),
            found(r"(?i)Posted\s*:\s*([^\n|]+)", body, str.strip),
            found(r"(?i)Applicants\s*:\s*([0-9]+\+?)", body),
        ),
    }


def extract_posting(html, listed_company=None):
    parsed = read_detail_page(html)
    field_names = (
        "company",
        "experience",
        "location",
        "salary",
        "posted_time",
        "applicants",
    )
    fields = dict(zip(field_names, parsed["text_metadata"]))
    for name in PAGE_FIELDS:
        markup_value = parsed.get("page_" + name.removeprefix("job_"), [None])[0]
        fields[name] = markup_value or fields.get(name) or None
    return fields | (
        {"company": listed_company} if (listed_company or "").strip() else {}
    )


@cache
def read_cards(html, page_url):
    selectors = (
        "a.title a.comp-name span.locWdth span.expwdth span.job-post-day".split()
    )
    cards = []
    for card in Tree(html).nodes:
        if card.is_a("div", "cust-job-tuple", "srp-job-promotion"):
            descendants = list(card.descendants())
            nodes = [
                first(n for n in descendants if n.is_a(*selector.split(".")))
                for selector in selectors
            ]
            fallback_hrefs = [
                n.href for n in descendants if n.tag == "a" and "job-listings" in n.href
            ]
            href = (nodes[0] and nodes[0].href) or first(fallback_hrefs)
            texts = [node.text() if node else "" for node in nodes]
            cards.append((*texts, href and urljoin(page_url, href)))
    return cards


def _latest_successful_fetches(fetches, *keys):
    sorted_fetches = sorted(
        fetches, key=lambda row: (row["fetched_at"], row["fetch_id"])
    )
    return {
        tuple(map(row.get, keys)): row
        for row in sorted_fetches
        if row["html"] is not None
    }


def _extract_linked_cards(page):
    cards = enumerate(read_cards(page["html"], page["url"]), start=1)
    return [
        (position, *card, page["city"], page["page_no"])
        for position, card in cards
        if card[-1]
    ]


def _normalize_for_comparison(row):
    location = row["location"]
    min_years = found("[0-9]+", row["experience"] or "", int)
    location_lower = (location or "").lower()
    matched_cities = [
        city
        for city, aliases in CITY_ALIASES.items()
        for alias in aliases
        if alias in location_lower
    ]
    return {
        "job_title": (row["job_title"] or "").lower().strip(),
        "location_clean": location and (first(matched_cities) or "Other"),
        "experience_min": min_years is not None
        and min_years < 2**31
        and str(min_years),
    }


class CrawlReference:
    """Compute expected query results for a data directory. Methods are named after the queries."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.runs = {
            run["run_id"]: run for run in read_table_rows(data_dir, "crawl_runs")
        }
        self.search_pages = read_table_rows(data_dir, "search_pages")
        self.fetches = {
            row["fetch_id"]: row for row in read_table_rows(data_dir, "detail_pages")
        }
        self.listings = {
            r["job_url"]: r
            for r in records(run_duckdb_query(data_dir, "listing_dedup"))
        }
        self.pages = _latest_successful_fetches(
            self.search_pages, "run_id", "city_ord", "page_no"
        )

    def per_page(self, query_name):
        return [
            (fetch_id, *read_detail_page(row["html"])[query_name])
            for fetch_id, row in self.fetches.items()
        ]

    def reached(self, run_id, city_ord):
        max_pages = self.runs[run_id]["max_pages"]
        pages = (
            self.pages.get((run_id, city_ord, n)) if n <= max_pages else None
            for n in count(1)
        )
        return list(
            takewhile(
                lambda page: page and read_cards(page["html"], page["url"]), pages
            )
        )

    def in_crawl_order(self):
        searches = {key[:2] for key in self.pages if key[0] in self.runs}
        sorted_searches = sorted(
            searches, key=lambda search: (self.runs[search[0]]["started_at"], search)
        )
        return [page for search in sorted_searches for page in self.reached(*search)]

    def listing_cards(self):
        return {
            (p["fetch_id"], *card)
            for p in self.search_pages
            for card in _extract_linked_cards(p)
        }

    def listing_links(self):
        return [(*card[:2], card[7]) for card in self.listing_cards()]

    def pagination_cutoff(self):
        columns = ("run_id", "city_ord", "page_no", "fetch_id")
        pages = self.in_crawl_order()
        return [
            (*map(p.get, columns), len(read_cards(p["html"], p["url"]))) for p in pages
        ]

    def harvest_listings(self):
        cards = [
            card[1:]
            for page in self.in_crawl_order()
            for card in _extract_linked_cards(page)
        ]
        return {
            card[5]: tuple(value or None for value in card) for card in cards[::-1]
        }.values()

    def unseen_listings(self):
        return [
            card for card in self.harvest_listings() if card[5] not in self.listings
        ]

    def crawl_resume_points(self):
        frontier = records(run_duckdb_query(self.data_dir, "search_frontier"))
        urls = {
            (row["run_id"], row["city_ord"], row["page_no"]): row["url"]
            for row in frontier
        }
        started_run_ids = {page["run_id"] for page in self.search_pages}
        for search in {key[:2] for key in urls if key[0] in started_run_ids}:
            pages_crawled = len(self.reached(*search))
            if (*search, pages_crawled + 1) not in urls:
                yield *search, pages_crawled, "limit", None
            elif (*search, pages_crawled + 1) in self.pages:
                yield *search, pages_crawled, "exhausted", None
            else:
                yield *search, pages_crawled, "interrupted", urls[
                    *search, pages_crawled + 1
                ]

    def postings(self, company_by_url):
        latest_fetches = _latest_successful_fetches(self.fetches.values(), "url")
        matched_pages = [
            (url, page["html"])
            for (url,), page in latest_fetches.items()
            if url in company_by_url
        ]
        return [
            extract_posting(html, company_by_url[url]) | {"job_url": url}
            for url, html in matched_pages
        ]

    def extract_postings(self):
        postings = self.postings(
            {url: row["company"] for url, row in self.listings.items()}
        )
        return [(*map(row.get, PAGE_FIELDS), row["job_url"]) for row in postings]

    posting_assemble = stream_extract_postings = extract_postings

    def listing_page_mismatch(self):
        for row in self.postings(dict.fromkeys(self.listings)):
            card = _normalize_for_comparison(self.listings[row["job_url"]])
            page = _normalize_for_comparison(row)
            for name in card:
                if card[name] and page[name] and card[name] != page[name]:
                    yield row["job_url"], name, card[name], page[name]

    def extraction_fill_rates(self):
        page_counts = Counter()
        non_null_counts = Counter()
        for row in self.fetches.values():
            week_start = row["fetched_at"].date() - timedelta(
                row["fetched_at"].weekday()
            )
            for name, value in (
                extract_posting(row["html"]).items() if row["html"] is not None else []
            ):
                page_counts[week_start, name] += 1
                non_null_counts[week_start, name] += value is not None
        return [
            (*key, n, non_null_counts[key], non_null_counts[key] / n)
            for key, n in page_counts.items()
        ]
