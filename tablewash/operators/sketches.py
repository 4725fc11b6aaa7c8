"""Approximate aggregations and sampling, for queries whose exact result would shuffle every distinct value."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tablewash.functions.matching import match_key
from tablewash.functions.quoting import identifier
from tablewash.operators.grouping import (
    ROWS,
    Measure,
    aggregate,
    combine_groups,
    join_groups,
    key_of,
    partial_agg_exprs,
    summarize,
)
from tablewash.operators.parallelism import spread
from tablewash.operators.reshaping import stack_expr
from tablewash.operators.schema import require_columns

# Every input partition yields a sketch per group. They are merged in two stages, first into this many shards,
# so that no task has to merge the sketches of a whole table.
_NUM_SHARDS = 512
# 2^14 HyperLogLog buckets: a standard error of 0.8 percent, in at most 16 KB.
_HLL_BITS = 14
# A KLL sketch is exact up to this many values; beyond that, its rank error is about 0.04 percent.
_KLL_SIZE = 8192
# The error bound of a frequent-items sketch tracking k items is about this factor times rows / k.
_FREQUENT_ITEMS_ERROR = 3.5


def summarize_sketches(
    df: DataFrame, text: Sequence[str], exact: Sequence[str] = (), **measures: Measure
) -> DataFrame:
    """Aggregate like ``grouping.summarize``, but merge in shards because sketches are far larger than scalars."""
    sharded_df = df.selectExpr("*", f"spark_partition_id() % {_NUM_SHARDS} AS _shard")
    partials_df = aggregate(
        sharded_df, [*exact, *text, "_shard"], *partial_agg_exprs(measures)
    )
    return combine_groups(partials_df, text, exact, measures)


def distinct_sketch(column: str) -> Measure:
    """Return an HLL sketch measure of the column's distinct non-null values. Read it with ``hll_sketch_estimate``."""
    # Hash first to support every data type and to count empty strings, which the sketch would skip.
    hash_sql = f"if({identifier(column)} IS NULL, NULL, xxhash64({identifier(column)}))"
    return Measure(f"hll_sketch_agg({hash_sql}, {_HLL_BITS})", "hll_union_agg")


def quantile_sketch(value_sql: str) -> Measure:
    """Return a KLL sketch measure of an integer SQL expression. Read it with ``kll_sketch_get_quantile_bigint``."""
    return Measure(
        f"kll_sketch_agg_bigint({value_sql}, {_KLL_SIZE})", "kll_merge_agg_bigint"
    )


def with_match_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the string columns among ``columns`` with their match keys."""
    require_columns(df, columns)
    types = dict(df.dtypes)
    return df.withColumns(
        {name: match_key(name) for name in columns if types[name] == "string"}
    )


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's non-null count and approximate distinct count, ignoring case and accents in strings."""
    measures, fields = {}, {}
    for i, name in enumerate(df.columns):
        measures |= {
            f"rows_{i}": Measure(f"count({identifier(name)})"),
            f"sketch_{i}": distinct_sketch(name),
        }
        fields[name] = [f"coalesce(rows_{i}, 0)", f"hll_sketch_estimate(sketch_{i})"]
    sketches_df = summarize_sketches(
        with_match_keys(spread(df), df.columns), [], **measures
    )
    return sketches_df.selectExpr(
        stack_expr(fields, "column_name", "non_null_rows", "approx_distinct")
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return every string value with at least ``min_share`` of the non-null rows, and none with less than half that.

    A fixed-size sketch finds about ``2 / min_share`` candidate hashes at most, without shuffling the values. A
    second pass counts only those, returning a representative spelling, ``row_count`` and ``total_rows``.
    """
    non_null_df = df.select(identifier(column)).filter(
        f"{identifier(column)} IS NOT NULL"
    )
    hashed_df = non_null_df.withColumn("_hash", xxhash64(match_key(column)))
    max_items_tracked = math.ceil(8 * _FREQUENT_ITEMS_ERROR / min_share)
    top_k = Measure(
        f"approx_top_k_accumulate(_hash, {max_items_tracked})", "approx_top_k_combine"
    )
    sketch_df = summarize_sketches(
        hashed_df.selectExpr("_hash", "true AS _all"),
        [],
        ["_all"],
        rows=ROWS,
        items=top_k,
    )
    estimate_row = sketch_df.selectExpr(
        "rows", f"approx_top_k_estimate(items, {math.ceil(2 / min_share)})"
    ).first()

    total_rows, frequent_items = estimate_row or (0, [])
    hashes = [
        f"{item}L"
        for item, estimate in frequent_items
        if estimate >= 0.75 * min_share * total_rows
    ]
    candidates_df = hashed_df.filter(
        f"_hash IN ({', '.join(hashes)})" if hashes else "false"
    )
    counts_df = summarize(candidates_df, [column], row_count=ROWS)
    return counts_df.selectExpr(
        identifier(column), "row_count", f"{total_rows}L AS total_rows"
    )


def sample_per_group(
    df: DataFrame, group_column: str, id_column: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rows from each group of a string column and add ``group_rows``.

    The rows with the lowest hash of seed and ID are selected, so the sample does not depend on the table's
    partitioning. Each task shuffles only its own lowest ``sample_size`` rows per group.
    """
    key = identifier(key_of(group_column))
    order_by = identifier(id_column)
    rank_sql = f"row_number() OVER (PARTITION BY {key} ORDER BY xxhash64({seed:d}L, {order_by}), {order_by}) AS _draw"
    sample_df = (
        df.withColumn(key_of(group_column), match_key(group_column))
        .selectExpr("*", rank_sql)
        .filter(f"_draw <= {sample_size:d}")
    )
    sizes_df = summarize(df, [group_column], group_rows=ROWS).drop(group_column)
    return join_groups(sample_df, sizes_df, [key_of(group_column)]).drop(
        "_draw", key_of(group_column)
    )
