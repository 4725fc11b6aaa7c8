"""Queries for ingesting CSV data and for cloning and staging source tables."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.jobs import ingest, staging
from tablewash.plans.layoff_cleaning import ROW_ID, standardize
from tablewash.sources import catalog
from tablewash.sources.csv_files import CsvLayout
from tablewash.sources.scratch import new_scratch_path
from tablewash.sources.store import Store
from tablewash.sources.tables import TYPED_LAYOFF_FIELDS, read_validated, read_table


def _ingest(
    spark: SparkSession, source: str, table: str, layout: CsvLayout
) -> DataFrame:
    store = Store(spark, new_scratch_path(spark))
    ingest.ingest_lines(store, read_table(spark, source, table), layout)
    return ingest.read_line_statuses(store, layout)


def ingest_layoffs_csv(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the layoff CSV lines and return each line's load status and parsed values."""
    return _ingest(spark, source, "layoffs_lines", ingest.LAYOFFS_CSV)


def ingest_retail_csv(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the retail CSV lines and return each line's load status and parsed values."""
    return _ingest(spark, source, "retail_lines", ingest.RETAIL_CSV)


def scan_table(spark: SparkSession, source: str) -> DataFrame:
    """Return the full raw layoffs table after validating its schema."""
    return read_validated(spark, source, "layoffs_raw")


def clone_table(spark: SparkSession, source: str) -> DataFrame:
    """Back up the raw retail table twice, overwriting the first copy, and return the verified backup."""
    target = new_scratch_path(spark)
    staging.back_up_table(spark, source, target, "retail_raw")
    return staging.back_up_table(spark, source, target, "retail_raw").read(
        "retail_raw_backup"
    )


def clone_like_insert(spark: SparkSession, source: str) -> DataFrame:
    """Create an empty staging table with the raw layoffs schema, then insert the source rows."""
    return staging.stage_like_source(
        spark, source, new_scratch_path(spark), "layoffs_raw"
    ).read("layoffs_raw_staging")


def insert_typed(spark: SparkSession, source: str) -> DataFrame:
    """Create a table with an explicit schema and insert the standardized layoffs by column position."""
    standardized_df = standardize(
        read_table(spark, source, "layoffs_raw").drop("loaded_at")
    )
    with Store(spark, new_scratch_path(spark)).update() as update:
        return catalog.create_and_insert(
            update,
            "layoffs_typed",
            {ROW_ID: "bigint", **TYPED_LAYOFF_FIELDS},
            standardized_df,
        )


def number_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Stage all raw layoff rows, each with its row number within its duplicate group."""
    return staging.stage_numbered(spark, source, new_scratch_path(spark)).read(
        staging.NUMBERED_TABLE
    )
