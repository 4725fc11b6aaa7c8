"""Numeric range bucketing and ordered enum columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tablewash.functions.quoting import identifier, literal


def bucketize(
    column: str, ranges: Mapping[str, tuple[int, int | None]], default: str
) -> Column:
    """Return the label of the first range containing the value, or ``default`` for null or unmatched values.

    Both bounds are inclusive; an upper bound of ``None`` means unbounded.
    """
    value_sql = identifier(column)
    branches = [
        f"WHEN {value_sql} >= {low:d}"
        + ("" if high is None else f" AND {value_sql} <= {high:d}")
        + f" THEN {literal(label)}"
        for label, (low, high) in ranges.items()
    ]
    return expr(f"CASE {' '.join(branches)} ELSE {literal(default)} END")


def validate_enum(column: str, members: Sequence[str], strict: bool = False) -> Column:
    """Pass through nulls and enum members. Any other value becomes null, or fails the query if ``strict``."""
    value_sql = identifier(column)
    message_sql = literal(f"not a member of {column}: ")
    on_invalid_sql = (
        f"raise_error({message_sql} || quote({value_sql}))" if strict else "NULL"
    )
    return expr(
        f"if({value_sql} NOT IN ({', '.join(map(literal, members))}), {on_invalid_sql}, {value_sql})"
    )


def enum_ordinal(column: str, members: Sequence[str]) -> Column:
    """Return the value's 1-based position in ``members`` (null if absent), for sorting in declaration order."""
    branches = [
        f"WHEN {literal(member)} THEN {position}"
        for position, member in enumerate(members, 1)
    ]
    return expr(f"CASE {identifier(column)} {' '.join(branches)} END")
