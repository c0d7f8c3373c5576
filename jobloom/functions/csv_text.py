"""Parsing of CSV file contents stored in a string column.

``from_csv`` reads one record per value and silently pads or truncates it, whereas validating input
files requires every record, its actual field count and whether its quotes were closed. All
quantifiers are possessive, so matching takes linear time and constant stack for any field length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    transform,
    when,
)

from jobloom.functions.text import extract_all_matches

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_CONTENT}'
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
_RECORD = rf"\G(?:\A\ufeff)?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"


def split_csv_records(content: Column) -> Column:
    """Split CSV text into raw records, dropping the BOM, record terminators and empty lines."""
    return extract_all_matches(content, _RECORD, 1)


def parse_csv_fields(record: Column) -> Column:
    """Parse a record into an array of unquoted, unescaped field values."""

    def unquote(field: Column) -> Column:
        quoted = regexp_extract(field, rf'\A"({_QUOTED_CONTENT})', 1)
        trailing = regexp_replace(field, rf'\A"{_QUOTED_CONTENT}"?+', "")
        value = concat(replace(quoted, lit('""'), lit('"')), trailing)
        return when(field.startswith('"'), value).otherwise(field)

    return transform(
        extract_all_matches(concat(lit(","), record), f",({_FIELD})", 1), unquote
    )


def quotes_are_closed(record: Column) -> Column:
    """Return false if the record is truncated inside a quoted field."""
    return record.rlike(rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")
