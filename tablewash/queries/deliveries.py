"""End-to-end runs of the recurring jobs, from incoming CSV lines to the persisted report."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.jobs import refresh
from tablewash.sources.scratch import new_scratch_path
from tablewash.sources.tables import read_validated
from tablewash.streaming import deliveries
from tablewash.streaming.runner import replay_table


def refresh_layoffs_from_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Return all metrics of the eight reports before and after merging incoming lines into the history table."""
    return refresh.refresh_layoffs(spark, source, new_scratch_path(spark)).read(
        refresh.MOVEMENTS_TABLE
    )


def stream_retail_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Stream retail lines in three micro-batches and return transactions, mismatches and revenue per category."""
    lines = replay_table(spark, source, "retail_lines", 3)
    existing_df = read_validated(spark, source, "retail_raw")
    return deliveries.retail_deliveries_stream(
        lines, new_scratch_path(spark), existing_df
    ).read(deliveries.REPORT_TABLE)
