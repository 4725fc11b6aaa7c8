"""Hot-deck imputation: fill missing values from donor rows that match on all key columns.

Text keys are case- and accent-insensitive, and null keys never match. Donors are aggregated per key
to avoid a many-to-many join, and only rows with a missing value are joined.
The input is scanned more than once, so it should be materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewash.functions.conditions import all_not_null
from tablewash.functions.quoting import identifier
from tablewash.operators.duplicates import GROUP, group_key, with_group_key
from tablewash.operators.grouping import ROWS, aggregate, summarize
from tablewash.operators.joins import salted_join


def _join_donor_values(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    candidates: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Select rows where ``column`` is null, drop that column, and join the candidate values by key."""
    return salted_join(
        df.filter(f"{identifier(column)} IS NULL").drop(column),
        candidates,
        group_key(df, keys),
        how,
    )


def _select_donors(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return with_group_key(df.filter(all_not_null([*keys, column])), keys)


def impute_from_peers(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Fill each null with its minimum donor value, preserving all rows and non-null values."""
    value_col = identifier(column)
    candidates = aggregate(
        _select_donors(df, keys, column), [GROUP], f"min({value_col}) AS {value_col}"
    )
    filled = _join_donor_values(df, keys, column, candidates)
    return df.filter(f"{value_col} IS NOT NULL").unionByName(filled)


def impute_unambiguous(
    df: DataFrame, keys: Sequence[str], column: str, status_col: str
) -> DataFrame:
    """Fill each null whose donors all have the same value.

    ``status_col`` records the outcome: ``given``, ``filled``, ``ambiguous`` or ``no_donor``.
    """
    value_col = identifier(column)
    status_col = identifier(status_col)
    candidates = aggregate(
        _select_donors(df, keys, column),
        [GROUP],
        f"min({value_col}) AS _low",
        f"max({value_col}) AS _high",
    )
    filled = _join_donor_values(df, keys, column, candidates).selectExpr(
        "* EXCEPT (_low, _high)",
        f"if(_low = _high, _low, NULL) AS {value_col}",
        f"CASE WHEN _low IS NULL THEN 'no_donor' WHEN _low = _high THEN 'filled' ELSE 'ambiguous' END AS {status_col}",
    )
    return (
        df.filter(f"{value_col} IS NOT NULL")
        .selectExpr("*", f"'given' AS {status_col}")
        .unionByName(filled)
    )


def donor_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Pair each row where the text column is null with each candidate value and its number of ``donors``."""
    candidates = summarize(
        _select_donors(df, keys, column), [column], [GROUP], donors=ROWS
    ).select(GROUP, column, "donors")
    return _join_donor_values(df, keys, column, candidates, "inner")


def donor_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``recipients`` and ``donors`` counts per key and exact candidate value, for keys with missing values.

    Each key column holds its smallest spelling among those donors.
    """
    recipients = with_group_key(df.filter(f"{identifier(column)} IS NULL"), keys)
    recipient_counts = aggregate(recipients, [GROUP], "count(*) AS recipients")
    labels = [f"min({key}) AS {key}" for key in map(identifier, keys)]
    candidates = aggregate(
        _select_donors(df, keys, column), [GROUP, column], *labels, "count(*) AS donors"
    )
    return candidates.join(recipient_counts, GROUP).select(
        *keys, column, "recipients", "donors"
    )
