"""Schemas for the input tables and the intermediate datasets passed between stages."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from jobloom.skill_model import DEFAULT_MODEL, get_column_names

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_INSTANT = TimestampType()

CARD_FIELDS = ("job_title", "company", "location", "experience", "posted_time")
PAGE_FIELDS = (
    "job_title",
    "company",
    "location",
    "experience",
    "salary",
    "posted_time",
    "applicants",
    "job_description",
    "key_skills",
)
POSTING_FIELDS = (*PAGE_FIELDS, "job_url")

_LISTING_TYPES = {
    **dict.fromkeys(CARD_FIELDS, _TEXT),
    "job_url": _TEXT,
    "city": _TEXT,
    "page_no": _INT,
}
_POSTING_TYPES = dict.fromkeys(POSTING_FIELDS, _TEXT)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LISTING_SCHEMA = _build_schema(**_LISTING_TYPES)
POSTING_SCHEMA = _build_schema(**_POSTING_TYPES)
JOB_SCHEMA = _build_schema(
    **_POSTING_TYPES,
    location_clean=_TEXT,
    experience_min=_INT,
    experience_level=_TEXT,
    salary_lpa_min=DoubleType(),
    skill_list=ArrayType(_TEXT),
    **dict.fromkeys(
        get_column_names(DEFAULT_MODEL.flags) + get_column_names(DEFAULT_MODEL.layers),
        _INT,
    ),
)

TABLE_SCHEMAS = {
    "crawl_runs": _build_schema(
        run_id=_ID,
        role=_TEXT,
        cities=ArrayType(_TEXT),
        max_pages=_INT,
        started_at=_INSTANT,
    ),
    "search_pages": _build_schema(
        fetch_id=_ID,
        run_id=_ID,
        city=_TEXT,
        city_ord=_INT,
        page_no=_INT,
        url=_TEXT,
        fetched_at=_INSTANT,
        html=_TEXT,
    ),
    "listings": _build_schema(
        listing_id=_ID, run_id=_ID, **_LISTING_TYPES, seen_at=_INSTANT
    ),
    "detail_pages": _build_schema(
        fetch_id=_ID, url=_TEXT, fetched_at=_INSTANT, fetch_error=_TEXT, html=_TEXT
    ),
    "postings": _build_schema(
        posting_id=_ID,
        run_id=_ID,
        **_POSTING_TYPES,
        scraped_at=_INSTANT,
        loaded_at=_INSTANT,
    ),
    "posting_files": _build_schema(
        file_id=_ID, file_name=_TEXT, delivered_at=_INSTANT, content=_TEXT
    ),
    "skill_terms": _build_schema(term_id=_ID, term=_TEXT, parent_id=_ID),
}

COLUMN_TYPES = {
    field.name: field.dataType
    for schema in (*TABLE_SCHEMAS.values(), JOB_SCHEMA)
    for field in schema
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, schema: StructType, source_name: str) -> None:
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks the column(s) {', '.join(missing)}"
        )
