"""Individual cleaning steps, each applied to a full table to show the effect of one rule in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tablewash.functions import dates, text
from tablewash.functions.matching import starts_with
from tablewash.jobs.layoffs import read_corrections
from tablewash.operators import imputation, rewrites, schema
from tablewash.plans import layoff_cleaning as rules
from tablewash.plans.retail_preparation import CATEGORY, age_group
from tablewash.sources.tables import read_table


def _read_layoffs_raw(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "layoffs_raw")


def _read_layoffs_history(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "layoffs_history")


def _read_retail_raw(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "retail_raw")


def trim_columns(spark: SparkSession, source: str) -> DataFrame:
    """Trim leading and trailing spaces from the raw text columns."""
    return rewrites.trim_columns(
        _read_layoffs_raw(spark, source).selectExpr("src_id", *rules.TEXT_COLUMNS),
        rules.TEXT_COLUMNS,
    )


def strip_trailing(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw country before and after stripping trailing periods."""
    return _read_layoffs_raw(spark, source).select(
        "src_id", "country", text.strip_trailing("country", ".").alias("stripped")
    )


def canonicalize_prefix(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw industry with its canonical label from the prefix rules."""
    label = text.canonicalize_prefix("industry", rules.INDUSTRY_PREFIXES)
    return _read_layoffs_raw(spark, source).select(
        "src_id", "industry", label.alias("canonical")
    )


def blank_to_null(spark: SparkSession, source: str) -> DataFrame:
    """Replace empty strings in the raw industry column with null."""
    return _read_layoffs_raw(spark, source).select(
        "src_id", text.blank_to_null("industry").alias("industry")
    )


def parse_date_us(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw layoff's US-format date string with its parsed date."""
    return _read_layoffs_raw(spark, source).select(
        "src_id", "date_text", dates.parse_date_us("date_text").alias("event_date")
    )


def override_by_key(spark: SparkSession, source: str) -> DataFrame:
    """Apply the manual overrides to the raw industry column."""
    industries_df = _read_layoffs_raw(spark, source).selectExpr(
        "src_id", "company", "industry"
    )
    return read_corrections(spark, source).override_industries(industries_df)


def replace_values(spark: SparkSession, source: str) -> DataFrame:
    """Apply the manual corrections to the raw location column."""
    return read_corrections(spark, source).repair_locations(
        _read_layoffs_raw(spark, source).selectExpr("src_id", "location")
    )


def drop_rows_all_null(spark: SparkSession, source: str) -> DataFrame:
    """Drop raw rows where both the layoff count and percentage are null."""
    return rewrites.drop_rows_all_null(_read_layoffs_raw(spark, source), rules.MEASURES)


def impute_from_peers(spark: SparkSession, source: str) -> DataFrame:
    """Impute null industries in historical events from rows with the same company and location."""
    return imputation.impute_from_peers(
        _read_layoffs_history(spark, source), rules.INDUSTRY_DONOR_KEYS, "industry"
    )


def update_where(spark: SparkSession, source: str) -> DataFrame:
    """Return historical events with the canonical industry labels used for new imports."""
    events_df = _read_layoffs_history(spark, source)
    for prefix, label in rules.INDUSTRY_PREFIXES.items():
        events_df = rewrites.update_where(
            events_df, "industry", lit(label), starts_with("industry", prefix)
        )
    return events_df


def delete_where(spark: SparkSession, source: str) -> DataFrame:
    """Filter out historical events with a negative layoff count. Rows with a null count are kept."""
    return rewrites.delete_where(
        _read_layoffs_history(spark, source), expr("total_laid_off < 0")
    )


def parse_date_iso(spark: SparkSession, source: str) -> DataFrame:
    """Return each transaction's ISO date string with its parsed date."""
    sale_date = dates.parse_date_iso("date_text").alias("sale_date")
    return _read_retail_raw(spark, source).select(
        "transaction_id", "date_text", sale_date
    )


def retype_column(spark: SparkSession, source: str) -> DataFrame:
    """Cast the transaction date column in place. Unlike strict parsing, the cast accepts a time component."""
    return schema.retype_column(_read_retail_raw(spark, source), "date_text", "date")


def bucketize(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer age and age group for each transaction."""
    return _read_retail_raw(spark, source).select(
        "transaction_id", "age", age_group().alias("age_group")
    )


def add_column(spark: SparkSession, source: str) -> DataFrame:
    """Append a parsed ``sale_date`` column to the transactions."""
    return _read_retail_raw(spark, source).withColumn(
        "sale_date", dates.parse_date_iso("date_text")
    )


def drop_columns(spark: SparkSession, source: str) -> DataFrame:
    """Drop the raw transaction columns that are not needed after preparation."""
    return schema.drop_columns(
        _read_retail_raw(spark, source), "date_text", "loaded_at"
    )


def rename_columns(spark: SparkSession, source: str) -> DataFrame:
    """Rename the transaction category column to match the reports."""
    return schema.rename_columns(
        _read_retail_raw(spark, source), {"product_category": CATEGORY}
    )
