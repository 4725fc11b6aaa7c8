"""Finding, numbering and removing duplicate rows.

Rows are duplicates when they match on all key columns. Matching is null-safe and ignores case and
accents. A unique integer ``row_id`` orders each group. No operator requires a whole group to fit in
one task, so keys can be arbitrarily skewed.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame

from tablewash.functions.matching import row_key
from tablewash.functions.quoting import identifier
from tablewash.operators.grouping import aggregate
from tablewash.operators.joins import HotKeys, find_hot_keys, lookup_join
from tablewash.operators.parallelism import spread
from tablewash.operators.schema import require_columns
from tablewash.sources.scratch import materialize

GROUP = "_group_key"
_MAX_SPLITS = 10_000


def group_key(df: DataFrame, keys: Sequence[str]) -> dict[str, Column]:
    """Map ``GROUP`` to a key expression that is equal for two rows if and only if they are duplicates."""
    require_columns(df, keys)
    return {GROUP: row_key(df, keys)}


def with_group_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the deduplication key column ``GROUP``."""
    return spread(df).withColumns(group_key(df, keys))


def drop_duplicates(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Keep the row with the lowest ``row_id`` in each group, deduplicating map-side before the shuffle."""
    first_row = f"min_by(struct({', '.join(map(identifier, df.columns))}), {identifier(row_id)}) AS first"
    return aggregate(with_group_key(df, keys), [GROUP], first_row).selectExpr("first.*")


def number_duplicates(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Add ``copy_no``, the 1-based row number within the group, and ``first_copy``, the group's lowest ``row_id``.

    Hot groups are split into ``row_id`` ranges. Each slice is numbered independently, then offset by the
    group's row count in earlier slices.
    """
    keyed = with_group_key(df, keys)
    order_col = identifier(row_id)
    hot_keys = find_hot_keys(df, group_key(df, keys))
    if hot_keys is None:
        sliced = keyed.selectExpr("*", "0 AS _slice", "0 AS _before", "NULL AS _first")
    else:
        sliced = _split_hot_groups(keyed, hot_keys, row_id)
    window = f"OVER (PARTITION BY {GROUP}, _slice ORDER BY {order_col} ROWS UNBOUNDED PRECEDING)"
    return sliced.selectExpr(
        f"coalesce(_before, 0L) + row_number() {window} AS copy_no",
        f"coalesce(_first, min({order_col}) {window}) AS first_copy",
        *map(identifier, df.columns),
    )


def _split_hot_groups(df: DataFrame, hot_keys: HotKeys, row_id: str) -> DataFrame:
    """Add ``_slice`` and, for hot groups, the slice's row offset (``_before``) and the group's lowest ID (``_first``)."""
    order_col = identifier(row_id)
    hot_rows = materialize(df.selectExpr(GROUP, order_col).filter(hot_keys.condition))
    num_slices = min(_MAX_SPLITS, sum(hot_keys.pieces.values()))
    quantiles = hot_rows.approxQuantile(
        order_col, [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(quantiles)), math.inf],
        inputCol=row_id,
        outputCol="_slice",
    )
    sizes = aggregate(
        bucketizer.transform(hot_rows),
        [GROUP, "_slice"],
        "count(*) AS size",
        f"min({order_col}) AS first",
    )
    offsets = sizes.selectExpr(
        GROUP,
        "int(_slice) AS _slice",
        f"sum(size) OVER (PARTITION BY {GROUP} ORDER BY _slice) - size AS _before",
        f"min(first) OVER (PARTITION BY {GROUP} ORDER BY _slice) AS _first",
    )
    sliced = bucketizer.transform(df).selectExpr(
        "* EXCEPT (_slice)", f"if({hot_keys.condition}, int(_slice), 0) AS _slice"
    )
    return lookup_join(sliced, materialize(offsets), [GROUP, "_slice"])


def count_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with ``surplus_rows``, the number of rows that deduplication would remove."""
    sizes = with_group_key(df, keys).groupBy(GROUP).count()
    return sizes.selectExpr("coalesce(sum(count - 1), 0) AS surplus_rows")


def reconcile_counts(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row reporting whether the input row count minus duplicates equals the output row count.

    The three counts are computed independently, so removing too many or too few rows makes ``balanced`` false.
    """
    counts = count_duplicate_rows(before, keys).selectExpr(
        "0 AS before", "surplus_rows AS removed", "0 AS after"
    )
    counts = counts.union(before.selectExpr("count(*)", "0", "0")).union(
        after.selectExpr("0", "0", "count(*)")
    )
    totals = counts.selectExpr(
        "sum(before) AS rows_before",
        "sum(removed) AS rows_removed",
        "sum(after) AS rows_after",
    )
    return totals.selectExpr("*", "rows_before - rows_removed = rows_after AS balanced")
