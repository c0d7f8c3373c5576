"""Column expressions for building and normalising job board URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    lower,
    substring_index,
    translate,
    when,
)

from jobloom.functions.text import substitute

BOARD_URL = "https://www.jobs.example"

# Cities whose URL slug on the job board combines two names.
CITY_SLUGS = {
    "hyderabad": "hyderabad-secunderabad",
    "bengaluru": "bengaluru-bangalore",
}


def search_url(
    role: Column, city: Column, page_no: Column, board_url: str = BOARD_URL
) -> Column:
    """Build the URL of a search results page for a role and city."""
    city_slug = substitute(lower(city), CITY_SLUGS)
    role_slug = translate(role, " ", "-")
    page_suffix = when(
        page_no > 1, format_string("-%d?page=%d", page_no, page_no)
    ).otherwise("")
    return concat(
        lit(f"{board_url}/"), role_slug, lit("-jobs-in-"), city_slug, page_suffix
    )


def strip_query_string(url: Column) -> Column:
    return substring_index(url, "?", 1)
