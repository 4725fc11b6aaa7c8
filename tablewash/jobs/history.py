"""Jobs that maintain the layoff history table. The first job on a target initializes it from ``layoffs_history``.

The table is partitioned by event month. The event date is part of the merge key, so a merge reads and
rewrites only the partitions present in the import.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tablewash.functions.dates import month_key
from tablewash.jobs.layoffs import read_corrections
from tablewash.operators.parallelism import run_concurrently
from tablewash.plans.layoff_cleaning import Corrections, clean
from tablewash.plans.layoff_history import correct_events, merge_events
from tablewash.sources.scratch import materialize
from tablewash.sources.store import Store, Update
from tablewash.sources.tables import read_validated

HISTORY_TABLE = "layoffs_history"


def _month_partition() -> Column:
    return coalesce(month_key("event_date"), lit("undated"))


def _count_rows_by_month(events_df: DataFrame) -> dict[str, int]:
    return dict(events_df.groupBy(_month_partition()).count().collect())


def open_history(spark: SparkSession, source: str, target: str) -> Store:
    """Open the target store, initializing the history table if needed."""
    store = Store(spark, target)
    if "history_rows" not in store.notes:
        events_df = read_validated(
            spark, target if HISTORY_TABLE in store.names else source, HISTORY_TABLE
        )
        with store.update() as update:
            update.write_partitions(
                HISTORY_TABLE,
                events_df,
                _month_partition(),
                replacing=store.partitions(HISTORY_TABLE),
            )
            update.notes["history_rows"] = events_df.count()
    return store


def open_history_with_import(
    spark: SparkSession, source: str, target: str
) -> tuple[Store, DataFrame]:
    """Run ``open_history`` while concurrently materializing the cleaned ``layoffs_raw`` in scratch space."""
    raw_df = read_validated(spark, source, "layoffs_raw")
    corrections = read_corrections(spark, source)
    store, incoming_df = run_concurrently(
        spark,
        lambda: open_history(spark, source, target),
        lambda: materialize(clean(raw_df, corrections)),
    )
    return store, incoming_df


def write_merge(update: Update, incoming_df: DataFrame) -> DataFrame:
    """Merge cleaned, materialized events into the history table. Return the full table with each row's ``origin``."""
    month_counts = _count_rows_by_month(incoming_df)
    merged_df, removed_count = merge_events(
        update.read(HISTORY_TABLE, month_counts), incoming_df
    )
    merged_df = materialize(merged_df)
    kept_count = update.notes["history_rows"] - removed_count
    added_count = sum(month_counts.values())
    update.write_partitions(
        HISTORY_TABLE,
        merged_df.drop("origin"),
        _month_partition(),
        replacing=month_counts,
    )
    update.notes.update(
        history_rows=kept_count + added_count,
        last_merge={"kept": kept_count, "removed": removed_count, "added": added_count},
    )
    unaffected_df = update.read(
        HISTORY_TABLE, set(update.partitions(HISTORY_TABLE)) - set(month_counts)
    )
    return merged_df.union(unaffected_df.withColumn("origin", lit("kept")))


def merge_into(store: Store, incoming_df: DataFrame) -> DataFrame:
    """Run ``write_merge`` and commit it as a standalone update."""
    with store.update() as update:
        return write_merge(update, incoming_df)


def publish_corrections(store: Store, corrections: Corrections) -> DataFrame:
    """Rewrite the month partitions affected by the corrections. Return the full table with a ``changed`` flag."""
    corrected_df = correct_events(store.read(HISTORY_TABLE), corrections)
    month_counts = _count_rows_by_month(corrected_df.filter("changed"))
    with store.update() as update:
        rewritten_df = corrections.apply(store.read(HISTORY_TABLE, month_counts))
        update.write_partitions(
            HISTORY_TABLE, rewritten_df, _month_partition(), replacing=month_counts
        )
        update.notes["last_correction"] = {"changed": sum(month_counts.values())}
    return corrected_df


def merge_import(spark: SparkSession, source: str, target: str) -> Store:
    """Clean ``layoffs_raw`` and merge it into the history table, recording kept, removed and added row counts."""
    store, incoming_df = open_history_with_import(spark, source, target)
    merge_into(store, incoming_df)
    return store


def apply_corrections(spark: SparkSession, source: str, target: str) -> Store:
    """Apply industry overrides and location repairs to the history table, recording the changed row count."""
    corrections = read_corrections(spark, source)
    store = open_history(spark, source, target)
    publish_corrections(store, corrections)
    return store
