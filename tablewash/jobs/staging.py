"""Jobs that create verified backup and staging copies of source tables before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.duplicates import number_duplicates
from tablewash.plans.layoff_cleaning import DUPLICATE_KEYS, EVENT_COLUMNS, ROW_ID
from tablewash.sources.catalog import create_and_insert
from tablewash.sources.store import Store
from tablewash.sources.tables import (
    LAYOFF_FIELDS,
    read_with_inferred_schema,
    read_validated,
)

NUMBERED_TABLE = "layoffs_numbered"
NUMBERED_COLUMNS = {"id": "bigint", ROW_ID: "bigint", **LAYOFF_FIELDS}


class CopyVerificationError(RuntimeError):
    """Raised when a copy does not match its source. The copy is not published."""


def _verify_rows(source: DataFrame, stored: DataFrame, name: str) -> int:
    expected_count = source.count()
    actual_count = stored.count()
    if actual_count != expected_count:
        raise CopyVerificationError(
            f"{name} has {actual_count} rows but its source has {expected_count}"
        )
    return actual_count


def back_up_table(spark: SparkSession, source: str, target: str, table: str) -> Store:
    """Copy a table to ``TABLE_backup``, verifying the schema and row count before replacing any previous backup."""
    source_df = read_with_inferred_schema(spark, source, table)
    name = f"{table}_backup"
    store = Store(spark, target)
    with store.update() as update:
        update.replace(name, source_df)
        backup_df = spark.read.parquet(*update.paths(name))
        if backup_df.dtypes != source_df.dtypes:
            raise CopyVerificationError(
                f"{name} has the columns {backup_df.dtypes} but its source has {source_df.dtypes}"
            )
        update.notes[name] = {"rows": _verify_rows(source_df, backup_df, name)}
    return store


def stage_like_source(
    spark: SparkSession, source: str, target: str, table: str
) -> Store:
    """Create an empty ``TABLE_staging`` with the source table's schema, then insert all source rows."""
    source_df = read_with_inferred_schema(spark, source, table)
    name = f"{table}_staging"
    store = Store(spark, target)
    with store.update() as update:
        staged_df = create_and_insert(update, name, dict(source_df.dtypes), source_df)
        update.notes[name] = {"rows": _verify_rows(source_df, staged_df, name)}
    return store


def stage_numbered(spark: SparkSession, source: str, target: str) -> Store:
    """Load all raw rows into ``layoffs_numbered`` using an explicit schema, numbered within each duplicate group."""
    raw_df = read_validated(spark, source, "layoffs_raw")
    numbered_df = number_duplicates(raw_df, DUPLICATE_KEYS, ROW_ID).selectExpr(
        "copy_no", *EVENT_COLUMNS
    )
    store = Store(spark, target)
    with store.update() as update:
        staged_df = create_and_insert(
            update, NUMBERED_TABLE, NUMBERED_COLUMNS, numbered_df
        )
        update.notes[NUMBERED_TABLE] = {
            "rows": _verify_rows(raw_df, staged_df, NUMBERED_TABLE)
        }
    return store
