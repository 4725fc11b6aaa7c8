"""Skew-resistant joins between a large table and a lookup table with few rows per key.

Spark's adaptive skew handling does not apply when the other side comes straight from an aggregation on
the join key, which is the usual case here, so hot keys are detected and salted explicitly.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from tablewash.functions.quoting import identifier
from tablewash.settings import BROADCAST_BYTES, HOT_KEY_ROWS

# Hot keys beyond this limit each hold less than 1 / _MAX_HOT_KEYS of the rows and are joined without salting.
_MAX_HOT_KEYS = 2000
# Expected sample count and number of salt buckets for a key right at the hot key threshold.
_SAMPLED_ROWS_AT_THRESHOLD = 100
_SALT_BUCKETS_AT_THRESHOLD = 10
# Per-row and per-column overhead of a broadcast hash table, excluding the values themselves.
_ROW_BYTES, _COLUMN_BYTES = 32, 16

JoinKeys = Sequence[str] | Mapping[str, Column]
"""Join key names, or a mapping from keys that exist only in the lookup table to their left-side expressions."""


def _with_join_keys(df: DataFrame, keys: JoinKeys) -> DataFrame:
    return df.withColumns(dict(keys)) if isinstance(keys, Mapping) else df


def _join(
    keyed_df: DataFrame, lookup_df: DataFrame, keys: JoinKeys, how: str, *temp_keys: str
) -> DataFrame:
    joined_df = keyed_df.join(lookup_df, [*keys, *temp_keys], how)
    return joined_df.drop(*temp_keys, *(keys if isinstance(keys, Mapping) else ()))


@dataclass(frozen=True)
class HotKeys:
    """Skewed join keys. ``pieces`` maps each key's hash to its number of salt buckets."""

    hash_sql: str
    pieces: dict[int, int]

    @property
    def condition(self) -> str:
        """SQL predicate on the key columns that matches the hot keys."""
        return f"{self.hash_sql} IN ({', '.join(f'{key_hash}L' for key_hash in self.pieces)})"

    @property
    def pieces_sql(self) -> str:
        """SQL expression for a key's number of salt buckets, which is 1 unless the key is hot."""
        entries = ", ".join(
            f"{key_hash}L, {num_buckets}"
            for key_hash, num_buckets in self.pieces.items()
        )
        return f"if({self.condition}, map({entries})[{self.hash_sql}], 1)"


def find_hot_keys(df: DataFrame, keys: JoinKeys) -> HotKeys | None:
    """Return the hot keys, or None if there are none. They affect only partitioning, never query results.

    Runs one job, which computes keys for a sample only.
    """
    threshold = HOT_KEY_ROWS.get(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / threshold)
    hash_sql = f"xxhash64({', '.join(map(identifier, keys))})"
    sample_df = _with_join_keys(df.sample(fraction, seed=0), keys).selectExpr(
        f"{hash_sql} AS key_hash"
    )
    hot_keys_df = (
        sample_df.groupBy("key_hash").count().filter(f"count >= {threshold * fraction}")
    )

    # Salt buckets are hash partitioned, so an even distribution needs a few per partition, but no more.
    max_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_counts = {
        key_hash: min(
            max_buckets,
            math.ceil(_SALT_BUCKETS_AT_THRESHOLD * count / (threshold * fraction)),
        )
        for key_hash, count in hot_keys_df.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    }
    return HotKeys(hash_sql, bucket_counts) if bucket_counts else None


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: JoinKeys,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join that salts hot keys and replicates their lookup rows to each salt bucket.

    The salt comes from the input partition ID. A row hash would keep exact duplicates together, and a
    random salt would not be deterministic across task retries. If ``df`` is expensive to compute, pass
    ``like``, a materialized table with a similar key distribution, to sample hot keys from instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied rows")
    hot_keys = find_hot_keys(df if like is None else like, keys)
    if hot_keys is None:
        return _join(_with_join_keys(df, keys), lookup_df.hint("merge"), keys, how)
    salted_df = _with_join_keys(df, keys).selectExpr(
        "*", f"spark_partition_id() % {hot_keys.pieces_sql} AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {hot_keys.pieces_sql} - 1)) AS _salt"
    )
    return _join(salted_df, replicated_df.hint("merge"), keys, how, "_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast limit. Runs one job over it."""
    size_exprs = [
        f"coalesce(octet_length(cast({identifier(name)} AS string)), 0)"
        for name in df.columns
    ]
    total_size_sql = f"sum({_ROW_BYTES + _COLUMN_BYTES * len(size_exprs)}L + {' + '.join(size_exprs)})"
    return df.selectExpr(f"coalesce({total_size_sql}, 0)").first()[
        0
    ] <= BROADCAST_BYTES.get(df.sparkSession)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: JoinKeys,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if the lookup table is small enough, and ``salted_join`` otherwise.

    ``lookup_df`` is read twice, so it should be materialized or cheap to compute.
    """
    if fits_broadcast(lookup_df):
        return _join(_with_join_keys(df, keys), lookup_df.hint("broadcast"), keys, how)
    return salted_join(df, lookup_df, keys, how, like)
