"""Parsing of fractions written as decimals (``0.15``) or percentages (``15%``).

After trimming spaces, a valid string consists of an optional minus sign, ASCII digits, an optional decimal
point followed by digits, and an optional percent sign. The number of digits is unlimited.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tablewash.functions.quoting import identifier, literal

FRACTION_STATUSES = ("missing", "unreadable", "out_of_range", "percent", "fraction")

_FRACTION_PATTERN = literal(r"\A-?[0-9]++(?:\.[0-9]++)?%?\z")
_WHOLE_DIGITS = literal(r"\A-?0*+([0-9]{0,4})")
_PLACES = literal(r"\.([0-9]++)")


def _value_sql(text_sql: str) -> str:
    """Build SQL for a fixed-precision decimal that rounds and compares with 0 and 1 like the exact value.

    Four integer digits are already out of range, and decimal places after the tenth collapse into a single
    sticky digit that records whether any of them is nonzero.
    """
    decimals_sql = f"trim(TRAILING '0' FROM regexp_extract({text_sql}, {_PLACES}))"
    truncated_sql = f"""concat(
        if(startswith({text_sql}, '-'), '-0', '0'), regexp_extract({text_sql}, {_WHOLE_DIGITS}),
        '.', left({decimals_sql}, 10), if(length({decimals_sql}) > 10, '1', '0'))"""
    multiplier_sql = f"if(endswith({text_sql}, '%'), 0.01, 1.00)"
    return f"if({text_sql} RLIKE {_FRACTION_PATTERN}, try_cast({truncated_sql} AS decimal(15, 11)) * {multiplier_sql}, NULL)"


def parse_fraction(column: str) -> Column:
    """Parse a fraction to six decimal places, rounding half away from zero.

    Returns null if the input is invalid or falls outside [0, 1] before rounding.
    """
    value_sql = _value_sql(f"trim({identifier(column)})")
    return expr(
        f"if({value_sql} BETWEEN 0 AND 1, try_cast({value_sql} AS decimal(7, 6)), NULL)"
    )


def fraction_status(column: str) -> Column:
    """Return the first applicable status in ``FRACTION_STATUSES``: the failure reason or the notation used."""
    text_sql = f"trim({identifier(column)})"
    return expr(f"""CASE
        WHEN coalesce({text_sql}, '') = '' THEN 'missing'
        WHEN NOT {text_sql} RLIKE {_FRACTION_PATTERN} THEN 'unreadable'
        WHEN {_value_sql(text_sql)} NOT BETWEEN 0 AND 1 THEN 'out_of_range'
        WHEN endswith({text_sql}, '%') THEN 'percent' ELSE 'fraction' END""")
