"""End-to-end runs of the layoff jobs, from source tables to persisted output."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.jobs import history, layoffs, repairs
from tablewash.plans import layoff_audits
from tablewash.plans.layoff_cleaning import clean
from tablewash.plans.layoff_reports import STANDARD_REPORTS, unpivot_reports
from tablewash.sources.scratch import new_scratch_path
from tablewash.sources.store import Store
from tablewash.sources.tables import read_table


def _read_report_metrics(store: Store) -> DataFrame:
    return unpivot_reports({name: store.read(name) for name in STANDARD_REPORTS})


def clean_layoffs(spark: SparkSession, source: str) -> DataFrame:
    """Run the cleaning job and return the cleaned table."""
    return layoffs.clean_layoffs(spark, source, new_scratch_path(spark)).read(
        layoffs.CLEAN_TABLE
    )


def clean_layoffs_resume(spark: SparkSession, source: str) -> DataFrame:
    """Stop the cleaning job after standardization, resume it and return the counts for each stage."""
    target = new_scratch_path(spark)
    layoffs.clean_in_stages(spark, source, target, stop_after="standardized")
    return layoffs.describe_stages(layoffs.clean_in_stages(spark, source, target))


def layoffs_report_job(spark: SparkSession, source: str) -> DataFrame:
    """Write the eight reports for the layoff history table and return all their metrics."""
    return _read_report_metrics(
        layoffs.report_layoffs(spark, source, new_scratch_path(spark))
    )


def layoffs_import_to_reports(spark: SparkSession, source: str) -> DataFrame:
    """Clean the raw layoffs, write the eight reports and return all their metrics."""
    return _read_report_metrics(
        layoffs.clean_and_report(spark, source, new_scratch_path(spark))
    )


def merge_layoffs_history(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the cleaned layoffs into the history table and return the result."""
    return history.merge_into(
        *history.open_history_with_import(spark, source, new_scratch_path(spark))
    )


def apply_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Return the layoff history with manual corrections applied."""
    store = history.open_history(spark, source, new_scratch_path(spark))
    return history.publish_corrections(store, layoffs.read_corrections(spark, source))


def type_percentages(spark: SparkSession, source: str) -> DataFrame:
    """Return the layoff history with percentage strings parsed as fractions of the workforce."""
    return repairs.type_percentages(spark, source, new_scratch_path(spark)).read(
        repairs.FRACTIONS_TABLE
    )


def repair_countries(spark: SparkSession, source: str) -> DataFrame:
    """Return the layoff history with each country corrected to the most frequent one for its location."""
    return repairs.repair_countries(spark, source, new_scratch_path(spark)).read(
        repairs.REPAIRED_TABLE
    )


def cleaning_change_log(spark: SparkSession, source: str) -> DataFrame:
    """Return the persisted audit trail of the cleaning job."""
    return layoffs.log_changes(spark, source, new_scratch_path(spark)).read(
        "change_log"
    )


def residual_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return the duplicates introduced by cleaning."""
    raw = read_table(spark, source, "layoffs_raw")
    return layoff_audits.residual_duplicates(
        clean(raw, layoffs.read_corrections(spark, source))
    )
