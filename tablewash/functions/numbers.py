"""Exact ratios. Operands are integer or decimal SQL expressions with at most six decimal places.

Doubles would round 1.005 down, and decimal division followed by ``round`` causes double rounding.
These functions round exactly once, half away from zero. A null operand or zero divisor returns null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tablewash.functions.quoting import identifier

MAX_DECIMAL_PLACES = 6


def _ratio_sql(numerator: str, denominator: str, scale: int, factor: int = 1) -> str:
    if not 0 <= scale <= MAX_DECIMAL_PLACES:
        raise ValueError(
            f"places must be between 0 and {MAX_DECIMAL_PLACES}, got {scale}"
        )
    # Count half-units in the last decimal place. Subtracting the remainder first makes the division exact.
    dividend_sql = f"(cast({numerator} AS decimal(38, 6)) * {2 * factor * 10**scale})"
    divisor_sql = f"cast({denominator} AS decimal(38, 6))"
    half_units_sql = f"try_divide({dividend_sql} - try_mod({dividend_sql}, {divisor_sql}), {divisor_sql})"
    return f"cast(round({half_units_sql} / 2) / {10**scale} AS decimal(32, {scale}))"


def exact_ratio(numerator: str, denominator: str, scale: int) -> Column:
    """Return the ratio as a decimal rounded to ``scale`` places."""
    return expr(_ratio_sql(numerator, denominator, scale))


def percent(numerator: str, denominator: str, scale: int) -> Column:
    """Return the ratio as a percentage for reporting: a bigint if ``scale`` is 0, otherwise a double."""
    return expr(
        f"cast({_ratio_sql(numerator, denominator, scale, factor=100)} AS {'double' if scale else 'bigint'})"
    )


def percent_of_total(column: str, scale: int, within: Sequence[str] = ()) -> Column:
    """Return each value as a percentage of the column total, optionally partitioned by ``within``.

    Uses a window function and is intended for data already aggregated by label, month or similar.
    """
    partition_clause = (
        f"PARTITION BY {', '.join(map(identifier, within))}" if within else ""
    )
    return percent(
        identifier(column),
        f"sum({identifier(column)}) OVER ({partition_clause})",
        scale,
    )
