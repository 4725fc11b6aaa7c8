"""Shared Spark helpers for corpus operators: text handling, document keys and materialization."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tablewash.functions.quoting import identifier
from tablewash.llm.ragged import Ragged, block_bounds
from tablewash.operators.joins import lookup_join
from tablewash.operators.parallelism import spread
from tablewash.sources.scratch import materialize

T = TypeVar("T")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def named(column: Column | str) -> Column:
    """Resolve a string as an exact, quoted column name, or return a Column unchanged."""
    return col(identifier(column)) if isinstance(column, str) else column


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(named(column), lit("")))


def blocks(array: pa.Array, block_size: int) -> Iterator[pa.Array]:
    """Slice a string or list array into blocks of about ``block_size`` bytes or elements to bound task memory."""
    return (
        array[start:end]
        for start, end in block_bounds(Ragged.from_arrow(array).offsets, block_size)
    )


def map_blocks(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    result_type: str,
    block_size: int,
) -> Column:
    """Apply ``func`` to blocks of a string or array column. The column must not contain nulls."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, blocks(batch, block_size))

    # Mark as nondeterministic so the optimizer won't copy the UDF into inferred or pushed filters and run it twice.
    return arrow_udf(apply, result_type).asNondeterministic()(column)


def cache_per_worker(factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that lazily builds an object once per Python worker. Results must not depend on its state.

    The object is cached in the worker's copy of a broadcast variable, which is retained while tasks use it.
    """
    cache = SparkSession.active().sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def stored(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to shared storage and clean up the shuffle files that are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_with_sum(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize the DataFrame via ``stored`` and return it with the sum of ``metric`` observed during the write."""
    observation = Observation()
    materialized_df = stored(
        df.observe(observation, F.sum(metric.cast("long")).alias("total"))
    )
    return materialized_df, observation.get.get("total") or 0


def document_key(id_col: str, text_col: str) -> Column:
    """Build a document key that is stable across scans. The text hash disambiguates duplicate or null IDs."""
    return struct(
        named(id_col).alias("id"), xxhash64(named(text_col)).alias("text_hash")
    )


def select_keyed_texts(docs_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select each row's ``key`` and full sanitized ``text``, discarding the caller's column names."""
    return spread(docs_df).select(
        document_key(id_col, text_col).alias("key"),
        sanitize_text(text_col).alias("text"),
    )


def select_keyed_rows(docs_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select each row's ``key`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs_df.select(
        document_key(id_col, text_col).alias("key"), struct("*").alias("row")
    )


def deduplicate_by_key(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep one row per ``key``, shuffling only duplicates. ``keys_df`` must be materialized with every row's key."""
    duplicate_keys_df = keys_df.groupBy("key").count().filter("count > 1").select("key")
    if duplicate_keys_df.isEmpty():
        return df
    duplicate_keys_df = stored(duplicate_keys_df)
    duplicates_df = lookup_join(df, duplicate_keys_df, ["key"], "left_semi")
    return lookup_join(df, duplicate_keys_df, ["key"], "left_anti").unionByName(
        duplicates_df.dropDuplicates(["key"])
    )


def map_sorted_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition by a bigint key and apply ``func`` to sorted Arrow tables that each hold many complete groups.

    Unlike ``applyInArrow``, this has no per-group overhead. The caller must ensure that group sizes are bounded.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            keys = batch[key_col].to_numpy()
            last_group_start = int(keys.searchsorted(keys[-1]))
            if last_group_start or (
                buffer and buffer[-1][key_col][-1].as_py() != keys[0]
            ):
                yield from func(
                    pa.Table.from_batches(
                        [*buffer, batch[:last_group_start]]
                    ).combine_chunks()
                )
                buffer = []
            buffer.append(batch[last_group_start:])
        if buffer:
            yield from func(pa.Table.from_batches(buffer).combine_chunks())

    return (
        df.repartition(key_col).sortWithinPartitions(key_col).mapInArrow(apply, schema)
    )
