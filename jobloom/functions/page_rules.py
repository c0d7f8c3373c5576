"""Rules for extracting job posting fields from detail page text."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    get,
    length,
    lower,
    regexp_replace,
    rtrim,
    size,
    substring_index,
    transform,
    trim,
    when,
)

from jobloom.functions.fields import AMOUNT_PATTERN
from jobloom.functions.skills import SKILL_SEPARATOR
from jobloom.functions.text import (
    ALPHANUMERIC,
    evaluate_once,
    contains_any,
    empty_to_null,
    first_match,
    has_alphanumeric,
    filter_lines,
    strip,
)

MAX_NAME_LENGTH = 99
MAX_EXPERIENCE_LENGTH = 49
MIN_LINE_LENGTH = 20
MIN_DESCRIPTION_LENGTH = 151
MAX_SKILL_LENGTH = 39
MAX_SKILLS = 15

# Patterns for the job board's ratings, experience, salary and labelled fields. The only whitespace
# in page text is single spaces and newlines, so a plain \s is enough.
RATING_PATTERN = r"[0-9]+\.[0-9]+\s*[0-9]+\s*Reviews|Reviews|Employees.*choice"
EXPERIENCE_PATTERN = r"(?iu)[0-9]+\s*-\s*[0-9]+\s*years|[0-9]+\+\s*years"
SALARY_PATTERN = r"(?iu)₹\s*[0-9.,-]+\s*(?:Lacs|Lakhs|LPA|P\.A\.)?|{n}\s*[-–]\s*{n}\s*(?:Lacs|Lakhs|LPA)"
FALLBACK_SALARY_PATTERN = r"(?iu)₹\s*[0-9.,]+\s*(?:Lacs|Lakhs|LPA)?|Not Disclosed"
FALLBACK_COMPANY_PATTERN = r"Company\s*:\s*(.+)"
FALLBACK_POSTED_PATTERN = r"(?iu)Posted\s*:\s*([^\n|]+)"
FALLBACK_APPLICANTS_PATTERN = r"(?iu)Applicants\s*:\s*([0-9]+\+?)"
SALARY_KEYWORDS = ("lacs", "lakhs", "lpa", "₹")
PLACES = (
    "Hyderabad",
    "Bengaluru",
    "Bangalore",
    "Chennai",
    "Mumbai",
    "Pune",
    "Delhi",
    "Gurgaon",
    "Noida",
    "Remote",
    "Hybrid",
)

# Lines containing any of these phrases are page boilerplate and excluded from the description.
BOILERPLATE_PHRASES = (
    "role:",
    "industry type:",
    "department:",
    "employment type:",
    "role category:",
    "education",
    "ug:",
    "pg:",
    "doctorate:",
    "skills:",
    "experience",
    "skills highlighted",
    "are preferred",
    "skills required:",
    "basic qualifications:",
    "preferred qualifications:",
    "beware of imposters",
    "about the company",
    "salary insights",
    "reviews",
    "posted:",
    "applicants:",
    "company:",
    "read more",
    "share",
    "home",
    "about us",
    "careers",
)
BOILERPLATE_LINE = "terms and conditions"
SKILLS_SECTION_PATTERN = r"(?ius)(?:key skills|preferred keyskills).*"

# Labels of the navigation and footer links that follow the skill links.
NAVIGATION_LINKS = (
    "read more",
    "home",
    "security guidelines",
    "terms and conditions",
    "connect with us",
    "about us",
    "careers",
    "employer",
    "sitemap",
    "credits",
    "help center",
    "summons",
    "notices",
    "grievances",
    "report issue",
    "privacy policy",
    "fraud alert",
    "trust & safety",
    "hyderabad",
    "reviews",
    "website",
    "employee",
    "jobs.example",
)


def _first(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return get(F.filter(values, predicate), 0)


def _make_length_check(max_length: int) -> Callable[[Column], Column]:
    return lambda text: length(text).between(1, max_length)


def company(candidates: Column) -> Column:
    """Return the first valid company name after removing ratings and review counts."""
    names = transform(
        F.filter(candidates, _make_length_check(MAX_NAME_LENGTH)),
        lambda text: trim(
            regexp_replace(substring_index(text, "\n", 1), RATING_PATTERN, "")
        ),
    )
    return _first(names, lambda name: length(name) > 1)


def location(candidates: Column) -> Column:
    return _first(candidates, _make_length_check(MAX_NAME_LENGTH))


def experience(candidates: Column, body_text: Column) -> Column:
    """Return the first short candidate, falling back to the first year range in the page text."""
    return coalesce(
        _first(candidates, _make_length_check(MAX_EXPERIENCE_LENGTH)),
        first_match(body_text, EXPERIENCE_PATTERN),
    )


def _find_salary_line(text: Column, without: Sequence[str]) -> Column:
    def is_salary_line(line: Column, line_lower: Column) -> Column:
        return contains_any(line_lower, SALARY_KEYWORDS) & ~contains_any(
            line_lower, without
        )

    return get(filter_lines(text, is_salary_line), 0)


def salary(
    body_text: Column, mentions_salary: Column, pay_line: Column, compat: bool = False
) -> Column:
    """Extract the salary text from the most reliable source available.

    Prefer a line with a salary keyword on a page that mentions salary, then such a line in an
    element styled as pay, then anything that looks like an amount. With ``compat``, the last step
    matches only integers and truncates '3.5-6 Lacs' to '5-6 Lacs'.
    """
    return coalesce(
        when(mentions_salary, _find_salary_line(body_text, without=("year", "yrs"))),
        pay_line,
        strip(
            first_match(
                body_text,
                SALARY_PATTERN.format(n="[0-9]+" if compat else AMOUNT_PATTERN),
            )
        ),
    )


def description(
    body_text: Column, boilerplate: Sequence[str] = BOILERPLATE_PHRASES
) -> Column:
    """Return the prose above the skills section as a single line, or null if it is too short."""

    def is_prose(line: Column, line_lower: Column) -> Column:
        return (
            (length(line) >= MIN_LINE_LENGTH)
            & has_alphanumeric(line)
            & (line_lower != BOILERPLATE_LINE)
            & ~contains_any(line_lower, boilerplate)
        )

    text_before_skills = rtrim(regexp_replace(body_text, SKILLS_SECTION_PATTERN, ""))
    prose = array_join(filter_lines(text_before_skills, is_prose), " ")
    return evaluate_once(
        prose, lambda text: when(length(text) >= MIN_DESCRIPTION_LENGTH, text)
    )


def key_skills(links: Column) -> Column:
    """Join up to ``MAX_SKILLS`` distinct skill links after the first skills heading that has any.

    ``links`` is a struct of the link ``texts`` and ``starts``, the number of links before the end
    of each heading.
    """

    def is_skill(text: Column) -> Column:
        return length(text).between(2, MAX_SKILL_LENGTH) & ~lower(text).isin(
            *NAVIGATION_LINKS
        )

    def find_section_start(last_skill_index: Column) -> Column:
        return _first(links["starts"], lambda start: start <= last_skill_index)

    texts = links["texts"]
    skill_indices = transform(texts, lambda text, index: when(is_skill(text), index))
    start = evaluate_once(array_max(skill_indices), find_section_start)
    skills = array_distinct(F.filter(F.slice(texts, start + 1, size(texts)), is_skill))
    return empty_to_null(array_join(F.slice(skills, 1, MAX_SKILLS), SKILL_SEPARATOR))


def extract_fallback_fields(text: Column) -> dict[str, Column]:
    """Extract six fields from plain text where possible, for pages without usable markup."""
    word_boundary = f"[^{ALPHANUMERIC}_]"
    location_pattern = (
        rf"(?iu)(?:\A|{word_boundary})({'|'.join(PLACES)})(?:{word_boundary}|\z)"
    )
    return {
        "company": trim(first_match(text, FALLBACK_COMPANY_PATTERN, 1)),
        "experience": first_match(text, EXPERIENCE_PATTERN),
        "location": first_match(text, location_pattern, 1),
        "salary": first_match(text, FALLBACK_SALARY_PATTERN),
        "posted_time": trim(first_match(text, FALLBACK_POSTED_PATTERN, 1)),
        "applicants": first_match(text, FALLBACK_APPLICANTS_PATTERN, 1),
    }
