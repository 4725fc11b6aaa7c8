"""Upserts and corrections for the layoff history table."""

from pyspark.sql import DataFrame

from tablewash.operators.duplicates import GROUP, group_key, with_group_key
from tablewash.operators.grouping import aggregate
from tablewash.operators.joins import lookup_join
from tablewash.plans.layoff_cleaning import Corrections
from tablewash.sources.scratch import materialize
from tablewash.sources.tables import TYPED_LAYOFF_FIELDS

EVENT_KEYS = ["company", "location", "event_date"]


def merge_events(history: DataFrame, incoming: DataFrame) -> tuple[DataFrame, int]:
    """Upsert incoming events: replace all history rows with a matching event key, and insert new events.

    Either side may have several rows per key. ``origin`` is ``kept``, ``revised`` or ``new``. Matches
    are found using only the keys; when there are few, full rows are not shuffled. Both inputs are read
    twice, so they should be materialized. Returns the merged rows and the number of rows replaced.
    """
    combined = history.selectExpr(*TYPED_LAYOFF_FIELDS, "false AS is_incoming")
    combined = combined.union(incoming.selectExpr(*TYPED_LAYOFF_FIELDS, "true"))
    agg_exprs = [
        "min(is_incoming) < max(is_incoming) AS on_both_sides",
        "count_if(NOT is_incoming) AS stored_rows",
    ]
    matched_keys = materialize(
        aggregate(with_group_key(combined, EVENT_KEYS), [GROUP], *agg_exprs).filter(
            "on_both_sides"
        )
    )
    flagged = lookup_join(
        combined, matched_keys.drop("stored_rows"), group_key(combined, EVENT_KEYS)
    )
    merged = flagged.filter("is_incoming OR on_both_sides IS NULL").selectExpr(
        *TYPED_LAYOFF_FIELDS,
        "CASE WHEN NOT is_incoming THEN 'kept' WHEN on_both_sides THEN 'revised' ELSE 'new' END AS origin",
    )
    return merged, matched_keys.selectExpr("coalesce(sum(stored_rows), 0)").first()[0]


def correct_events(history: DataFrame, corrections: Corrections) -> DataFrame:
    """Apply the manual corrections. ``changed`` flags rows with any difference in industry or location."""
    with_originals = history.selectExpr(
        *TYPED_LAYOFF_FIELDS, "struct(industry, location) AS before"
    )
    return corrections.apply(with_originals).selectExpr(
        *TYPED_LAYOFF_FIELDS, "struct(industry, location) <> before AS changed"
    )
