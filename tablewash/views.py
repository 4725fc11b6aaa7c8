"""Expose the tables of a source or target folder by name, for ``show`` and for SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.functions.quoting import identifier
from tablewash.jobs import retail
from tablewash.operators.schema import with_collation
from tablewash.sources.files import Folder
from tablewash.sources.store import Store
from tablewash.sources.tables import TABLES, read_with_inferred_schema, table_path
from tablewash.streaming import deliveries
from tablewash.streaming import layoffs as layoff_streams
from tablewash.streaming import retail as retail_streams

CURRENT_ROW_VIEWS = {
    "current_transactions": ("transaction_versions", retail.CURRENT_TRANSACTIONS.read),
    "unique_events": ("group_changes", layoff_streams.unique_events),
    "industry_fills": (layoff_streams.FILLS_TABLE, layoff_streams.industry_fills),
    "current_repeat_buyers": ("customer_changes", retail_streams.current_repeat_buyers),
    "delivered_transactions": (
        deliveries.TRANSACTIONS.name,
        deliveries.TRANSACTIONS.read,
    ),
}
"""Maps view names to (stored table, current-row reader) for tables stored as change logs or with helper columns."""


def read_table_or_view(store: Store, name: str) -> DataFrame:
    """Read a published table or a view from ``CURRENT_ROW_VIEWS``."""
    return (
        CURRENT_ROW_VIEWS[name][1](store)
        if name in CURRENT_ROW_VIEWS
        else store.read(name)
    )


def register_views(
    spark: SparkSession, folder: str, prefix: str = "", exact_text: bool = False
) -> list[str]:
    """Register a snapshot of each table in the folder as a temporary view, and return the view names.

    String columns use a case- and accent-insensitive collation. Spark does not support ``LIKE`` or regular
    expressions on such columns; set ``exact_text`` to keep plain strings.
    """
    store = Store(spark, folder)
    input_tables = [
        name for name in TABLES if Folder(spark, table_path(folder, name)).exists("")
    ]
    published = store.names + [
        name for name, (table, _) in CURRENT_ROW_VIEWS.items() if table in store.names
    ]
    views = {
        name: read_with_inferred_schema(spark, folder, name) for name in input_tables
    }
    views |= {name: read_table_or_view(store, name) for name in published}
    for name, df in views.items():
        string_columns = (
            []
            if exact_text
            else [column for column, data_type in df.dtypes if data_type == "string"]
        )
        with_collation(df, *string_columns).createOrReplaceTempView(
            identifier(prefix + name)
        )
    return sorted(prefix + name for name in views)
