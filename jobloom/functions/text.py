"""Unicode-aware string helpers; Spark's ``trim`` and ``\\s`` only handle ASCII whitespace."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    transform,
    trim,
    unhex,
    when,
)

SPACE = r"\p{IsWhite_Space}"
ALPHANUMERIC = r"\p{L}\p{N}"

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, list(conditions) or [lit(False)])


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    return any_of(text.contains(phrase) for phrase in phrases)


def substitute(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace text that exactly matches a key in ``replacements``; leave other text unchanged."""
    return coalesce(
        *[when(text == old, new) for old, new in replacements.items()], text
    )


def strip(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def normalise_whitespace(text: Column) -> Column:
    """Strip the text and collapse each run of whitespace to a single space."""
    return trim(regexp_replace(text, f"{SPACE}+", " "))


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def has_content(text: Column) -> Column:
    """Check whether the text has a non-whitespace character. Null input returns null."""
    return text.rlike(f"[^{SPACE}]")


def has_alphanumeric(text: Column) -> Column:
    return text.rlike(f"[{ALPHANUMERIC}]")


def first_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Return a group from the first match, or null where ``regexp_extract`` would return ''."""
    return empty_to_null(regexp_extract(text, pattern, group))


def extract_all_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside a lambda, Spark would otherwise recompute it for every reference.
    """
    return transform(array(value), func)[0]


def filter_lines(text: Column, predicate: Callable[[Column, Column], Column]) -> Column:
    """Return the lines matching ``predicate``, which receives each line and its lowercase form."""

    def matches(line: Column) -> Column:
        return evaluate_once(
            lower(line), lambda line_lower: predicate(line, line_lower)
        )

    return F.filter(split(text, "\n"), matches)


def words(text: Column) -> Column:
    """Extract the alphanumeric tokens, in order."""
    return extract_all_matches(text, f"[{ALPHANUMERIC}]+")


def fingerprint(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text, for use as a grouping or join key."""
    return unhex(sha2(text, 256))
