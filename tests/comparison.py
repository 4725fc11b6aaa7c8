"""Helpers for comparing a query's result with its reference SQL."""

import importlib
import importlib.util
from collections import Counter

import duckdb
import pytest
from pyspark.sql import DataFrame

from tablewash.queries import Query
from tablewash.sources.tables import TABLES, table_path

# These columns are not rounded, so their values depend on floating-point summation order.
_UNROUNDED_COLUMNS = {"chi_square", "cramers_v"}


def get_reference_sql(query: Query) -> str | None:
    """Return the SQL constant named after the query from its sibling ``_sql`` module, if any."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def connect_duckdb(source: str):
    """Open an in-process DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{table_path(source, name)}')"
        )
    return connection


def assert_matches_sql(result: DataFrame, sql: str, source: str) -> int:
    """Assert that column names, types and order match, as do rows and their multiplicities. Return the row count."""
    connection = connect_duckdb(source)
    expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )

    actual_rows, expected_rows = (
        [tuple(row.values()) for row in table.to_pylist()]
        for table in (actual, expected)
    )
    if _UNROUNDED_COLUMNS & set(actual.column_names):
        assert sorted(actual_rows) == [
            pytest.approx(row) for row in sorted(expected_rows)
        ]
    else:
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        assert (extra.most_common(3), missing.most_common(3)) == ([], [])
    return len(actual_rows)
