"""Job that publishes the layoff and retail tables for analysts."""

from pyspark.sql import SparkSession

from tablewash.jobs.layoffs import read_corrections, write_clean
from tablewash.jobs.retail import write_prepared
from tablewash.operators.parallelism import run_concurrently
from tablewash.sources.store import Store
from tablewash.sources.tables import read_validated


def publish_tables(
    spark: SparkSession,
    source: str,
    target: str,
    date_in_key: bool = False,
    strict_dates: bool = False,
) -> Store:
    """Publish ``layoffs_clean`` and ``retail_prepared`` so that later sessions can query them by name.

    The update is atomic: a rerun replaces both tables, or neither if either write fails.
    """
    events_df = read_validated(spark, source, "layoffs_raw")
    corrections = read_corrections(spark, source)
    transactions_df = read_validated(spark, source, "retail_raw")
    store = Store(spark, target)
    with store.update() as update:
        run_concurrently(
            spark,
            lambda: write_clean(
                update, events_df, corrections, date_in_key, strict_dates
            ),
            lambda: write_prepared(update, transactions_df, strict_dates),
        )
    return store
