"""Duplicate detection and deduplication queries for the raw layoffs table."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators import duplicates
from tablewash.plans import layoff_audits
from tablewash.plans.layoff_cleaning import DUPLICATE_KEYS, ROW_ID, deduplicate
from tablewash.sources.tables import LAYOFF_FIELDS, read_table


def _read_layoffs_raw(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "layoffs_raw")


def find_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return the rows that deduplication would drop, each with the ID of the retained row."""
    duplicates_df = duplicates.number_duplicates(
        _read_layoffs_raw(spark, source), DUPLICATE_KEYS, ROW_ID
    ).filter("copy_no > 1")
    return duplicates_df.selectExpr(
        "copy_no AS id", ROW_ID, "first_copy AS kept_src_id", *LAYOFF_FIELDS
    )


def drop_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate layoff events, treating rows that differ only by date as duplicates."""
    return deduplicate(_read_layoffs_raw(spark, source))


def drop_duplicates_dated(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate layoff events with the raw date string included in the key."""
    return deduplicate(_read_layoffs_raw(spark, source), date_in_key=True)


def reconcile_counts(spark: SparkSession, source: str) -> DataFrame:
    """Check whether the input row count minus the duplicate count equals the deduplicated row count."""
    raw = _read_layoffs_raw(spark, source)
    return duplicates.reconcile_counts(raw, deduplicate(raw), DUPLICATE_KEYS)


def duplicate_date_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate groups with conflicting dates, which may indicate separate events."""
    return layoff_audits.duplicate_date_conflicts(_read_layoffs_raw(spark, source))
