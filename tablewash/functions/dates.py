"""Date parsing for string columns.

The entire string must be a valid calendar date with a four-digit year. Surrounding whitespace, two-digit
years, time components, trailing text and the nonexistent year 0000 are rejected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tablewash.functions.quoting import identifier, literal

_US_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_ISO_DATE_FRAGMENT = "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_ISO_DATE_PATTERN = rf"\A{_ISO_DATE_FRAGMENT}\z"
_TIME_FRAGMENT = r"[ T](?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]++)?)?"
DATE_OR_TIMESTAMP_PATTERN = rf"\A *+{_ISO_DATE_FRAGMENT}(?:{_TIME_FRAGMENT})? *+\z"
"""Formats allowed in a cast to date. Spark's cast alone also accepts ``2023`` and ignores trailing text."""


def _parse_date(text_sql: str, pattern: str, iso_sql: str, strict: bool) -> Column:
    date_sql = (
        f"if({text_sql} RLIKE {literal(pattern)}, try_cast({iso_sql} AS date), NULL)"
    )
    if strict:
        date_sql = f"if({text_sql} IS NULL, NULL, coalesce({date_sql}, raise_error('unreadable date: ' || quote({text_sql}))))"
    return expr(date_sql)


def parse_date_us(column: str, strict: bool = False) -> Column:
    """Parse a month/day/year date. Invalid input returns null, or fails the query if ``strict``."""
    text_sql = identifier(column)
    iso_sql = f"substr({text_sql}, -4) || '-' || replace(substring_index({text_sql}, '/', 2), '/', '-')"
    return _parse_date(text_sql, _US_DATE_PATTERN, iso_sql, strict)


def parse_date_iso(column: str, strict: bool = False) -> Column:
    """Parse a year-month-day date. Invalid input returns null, or fails the query if ``strict``."""
    text_sql = identifier(column)
    return _parse_date(text_sql, _ISO_DATE_PATTERN, text_sql, strict)


def month_key(column: str) -> Column:
    """Format a date as a year-month string, such as ``2024-03``."""
    return expr(f"substr(cast({identifier(column)} AS string), 1, 7)")
