"""SQL predicates over multiple columns."""

from collections.abc import Sequence

from tablewash.functions.quoting import identifier


def all_not_null(columns: Sequence[str]) -> str:
    """Build a predicate that is true when no column is null, so the row can match under standard equality."""
    return (
        "(" + " AND ".join(f"{identifier(name)} IS NOT NULL" for name in columns) + ")"
    )


def all_null(columns: Sequence[str]) -> str:
    """Build a predicate that is true when all the columns are null."""
    return "(" + " AND ".join(f"{identifier(name)} IS NULL" for name in columns) + ")"
