"""Queries that run each streaming job to completion by replaying a stored table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.jobs.layoffs import read_corrections
from tablewash.sources.scratch import new_scratch_path
from tablewash.streaming import layoffs, retail
from tablewash.streaming.runner import replay_table

_NUM_BATCHES = 3


def _replay_layoffs_raw(spark: SparkSession, source: str) -> DataFrame:
    return replay_table(spark, source, "layoffs_raw", _NUM_BATCHES)


def _replay_retail_raw(spark: SparkSession, source: str) -> DataFrame:
    return replay_table(spark, source, "retail_raw", _NUM_BATCHES)


def stream_standardize_layoffs(spark: SparkSession, source: str) -> DataFrame:
    """Standardize and correct layoff records as they arrive."""
    store = layoffs.standardize_stream(
        _replay_layoffs_raw(spark, source),
        new_scratch_path(spark),
        read_corrections(spark, source),
    )
    return store.read("layoffs_standardized")


def stream_dedup_layoffs(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate layoff records, regardless of how late a duplicate arrives."""
    return layoffs.unique_events(
        layoffs.deduplicate_stream(
            _replay_layoffs_raw(spark, source), new_scratch_path(spark)
        )
    )


def stream_industry_backfill(spark: SparkSession, source: str) -> DataFrame:
    """Return backfill values for missing industries, including values from late-arriving records."""
    return layoffs.industry_fills(
        layoffs.backfill_industry_stream(
            _replay_layoffs_raw(spark, source), new_scratch_path(spark)
        )
    )


def stream_layoff_share_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly layoff totals and shares, including late-arriving events."""
    return layoffs.monthly_share_stream(
        _replay_layoffs_raw(spark, source), new_scratch_path(spark)
    ).read("layoff_share_by_month")


def stream_check_product(spark: SparkSession, source: str) -> DataFrame:
    """Count checked, unchecked and mismatched totals per load date."""
    return retail.check_totals_stream(
        _replay_retail_raw(spark, source), new_scratch_path(spark)
    ).read("daily_tally")


def stream_repeat_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Return repeat buyers, counting redelivered transactions only once."""
    return retail.current_repeat_buyers(
        retail.repeat_buyers_stream(
            _replay_retail_raw(spark, source), new_scratch_path(spark)
        )
    )
