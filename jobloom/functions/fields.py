"""Normalisation of a posting's free-text fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    when,
)

from jobloom.functions.text import (
    SPACE,
    contains_any,
    empty_to_null,
    first_match,
    has_alphanumeric,
    normalise_whitespace,
    strip,
)

# The tracked cities and their aliases, in priority order.
CITY_ALIASES = {
    "Hyderabad": ("hyderabad",),
    "Bengaluru": ("bangalore", "bengaluru"),
    "Chennai": ("chennai",),
    "Mumbai": ("mumbai",),
}

ENTRY = "Entry"
MID = "Mid"
SENIOR = "Senior"
UNKNOWN = "Unknown"
KNOWN_LEVELS = (ENTRY, MID, SENIOR)
ENTRY_MAX_YEARS = 2
MID_MAX_YEARS = 5

# Match a salary in lakhs, as a single amount or a range on one line; group 1 is the lower bound.
# The legacy pattern matches only integers, so it parses '3.5-6 lacs' as 5.
AMOUNT_PATTERN = r"[0-9][0-9,]*(?:\.[0-9]+)?"
_INLINE_WHITESPACE = rf"[{SPACE}&&[^\n]]*"
_SALARY_PATTERN = rf"({AMOUNT_PATTERN})(?:{_INLINE_WHITESPACE}(?:[-–]|to){_INLINE_WHITESPACE}{AMOUNT_PATTERN})?{_INLINE_WHITESPACE}(?:lac|lakh|lpa)"
_LEGACY_SALARY_PATTERN = rf"([0-9]+)(?:{_INLINE_WHITESPACE}[-–]{_INLINE_WHITESPACE}[0-9]+)?{_INLINE_WHITESPACE}(?:lac|lakh|lpa)"
_EXPERIENCE_LINE_PATTERN = r"(?md)^(?=.*years)(?!.*(?:lacs|lpa)).*"
UNDISCLOSED = "not disclosed"
RUPEES_PER_LAKH = 100_000
MIN_RUPEE_AMOUNT = 1_000

# Phrases that mark a block of text as page boilerplate.
PAGE_BOILERPLATE_PHRASES = (
    "beware of imposters",
    "about the company",
    "reviews",
    "salary insights",
    "read more",
    "home",
    "contact us",
    "privacy policy",
    "terms and conditions",
    "security guidelines",
    "fraud alert",
)
MIN_CONTENT_LENGTH = 50
MIN_CONTENT_WORDS = 5


def clean_location(
    location: Column, cities: Mapping[str, Sequence[str]] = CITY_ALIASES
) -> Column:
    """Return the highest-priority tracked city in the text, or 'Other'. Nulls are preserved."""
    lowered = lower(location)
    city_matches = [
        when(contains_any(lowered, aliases), city) for city, aliases in cities.items()
    ]
    return coalesce(*city_matches, when(location.isNotNull(), "Other"))


def min_experience(experience: Column) -> Column:
    """Extract the first integer in the text, ignoring its unit; null if it overflows an int."""
    return first_match(experience, "[0-9]+").try_cast("int")


def experience_level(years: Column, compat: bool = False) -> Column:
    """Bucket years into Entry, Mid or Senior. Null is Unknown, or Senior in legacy ``compat`` mode."""
    return (
        when(years.isNull(), SENIOR if compat else UNKNOWN)
        .when(years <= ENTRY_MAX_YEARS, ENTRY)
        .when(years <= MID_MAX_YEARS, MID)
        .otherwise(SENIOR)
    )


def min_salary(salary: Column, compat: bool = False) -> Column:
    """Parse the salary's lower bound in lakhs per year; null if undisclosed or unparseable.

    Lines about experience are skipped, and an amount of 1,000 or more is assumed to be in rupees.
    ``compat`` parses integers only and skips the unit conversion, matching legacy reports.
    """
    lowered = lower(salary)
    salary_lines = regexp_replace(lowered, _EXPERIENCE_LINE_PATTERN, "")
    disclosed_salary = when(~lowered.contains(UNDISCLOSED), salary_lines)
    if compat:
        return first_match(disclosed_salary, _LEGACY_SALARY_PATTERN, 1).cast("double")
    amount = replace(first_match(disclosed_salary, _SALARY_PATTERN, 1), lit(",")).cast(
        "double"
    )
    return amount / when(amount >= MIN_RUPEE_AMOUNT, RUPEES_PER_LAKH).otherwise(1)


def to_salary_pattern(salary: Column) -> Column:
    """Lowercase the salary text, normalise whitespace and mask each digit sequence with a 9."""
    return normalise_whitespace(regexp_replace(lower(salary), "[0-9]+", "9"))


def normalise_employer_name(company: Column) -> Column:
    """Lowercase the company name and normalise whitespace; null if the result is empty."""
    return empty_to_null(normalise_whitespace(lower(company)))


def age_in_days(posted_time: Column) -> Column:
    """Parse days since posting from text such as 'Today', '5 hours ago' or '3+ weeks ago'."""
    text = strip(lower(posted_time))
    count = first_match(text, r"\A([0-9]{1,4})\+? (?:day|week)s? ago\z", 1).cast("int")
    return (
        when(text.rlike(r"\A(?:just now|today)\z|hours? ago\z"), 0)
        .when(text.contains("week"), count * 7)
        .otherwise(count)
    )


def parse_min_applicants(applicants: Column) -> Column:
    """Parse an applicant count such as '37' or '100+'; null for any other format."""
    return first_match(strip(applicants), r"\A([0-9]{1,9})\+?\z", 1).cast("int")


def is_real_description(description: Column) -> Column:
    """Check that the text is long enough to be content and has no page boilerplate; never null."""
    min_words_pattern = rf"\A{SPACE}*+(?:[^{SPACE}]++{SPACE}*+){{{MIN_CONTENT_WORDS}}}"
    return (
        description.isNotNull()
        & (length(description) >= MIN_CONTENT_LENGTH)
        & description.rlike(min_words_pattern)
        & has_alphanumeric(description)
        & ~contains_any(lower(description), PAGE_BOILERPLATE_PHRASES)
    )
