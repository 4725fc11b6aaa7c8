"""Schema validation, inspection and column transformations.

Spark ignores unknown names when it drops or renames columns; these functions raise ``SchemaError`` instead.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tablewash.functions.dates import DATE_OR_TIMESTAMP_PATTERN
from tablewash.functions.matching import collation_sort_key
from tablewash.functions.quoting import identifier, literal

ColumnTypes = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL type strings."""

_INTEGER_WIDTHS = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8}


class SchemaError(ValueError):
    """Raised when a table does not have the columns or types that a step requires."""


def columns_to_ddl(columns: ColumnTypes) -> str:
    return ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in columns.items()
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    if missing_columns := [name for name in columns if name not in df.columns]:
        raise SchemaError(
            f"unknown columns {missing_columns}; the table has {df.columns}"
        )


def validate_columns(
    df: DataFrame, expected_types: ColumnTypes, table_name: str
) -> None:
    """Raise ``SchemaError`` listing any missing columns and type mismatches. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")


def validate_columns_by_position(
    df: DataFrame, expected_types: ColumnTypes, table_name: str
) -> None:
    """Raise ``SchemaError`` unless the column types match by position. Integer widening is allowed."""
    if len(df.columns) != len(expected_types):
        raise SchemaError(
            f"{table_name} has {len(expected_types)} columns but the rows have {len(df.columns)}"
        )
    for (name, data_type), (target_name, target_type) in zip(
        df.dtypes, expected_types.items()
    ):
        can_widen = data_type in _INTEGER_WIDTHS and _INTEGER_WIDTHS[
            data_type
        ] <= _INTEGER_WIDTHS.get(target_type, 0)
        if data_type != target_type and not can_widen:
            raise SchemaError(
                f"{table_name}: {name} {data_type} does not fit {target_name} {target_type}"
            )


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    require_columns(df, columns)
    return df.drop(*columns)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns in one step, so two columns can swap names. Raise ``SchemaError`` on duplicate names."""
    require_columns(df, new_names)
    names = [new_names.get(name, name) for name in df.columns]
    if len({name.lower() for name in names}) < len(names):
        raise SchemaError(f"renaming would repeat a column name: {names}")
    return df.toDF(*names)


def retype_column(
    df: DataFrame, name: str, data_type: str, strict: bool = False
) -> DataFrame:
    """Cast a column, keeping its position. Invalid values become null, or fail the query if ``strict``.

    A string is cast to a date only if it is a complete year-month-day, with or without a time of day.
    """
    require_columns(df, [name])
    column = identifier(name)
    cast_sql = f"try_cast({column} AS {data_type})"
    if data_type.strip().lower() == "date" and dict(df.dtypes)[name].startswith(
        "string"
    ):
        cast_sql = (
            f"if({column} RLIKE {literal(DATE_OR_TIMESTAMP_PATTERN)}, {cast_sql}, NULL)"
        )
    if strict:
        message = literal(f"{name} is not {data_type}: ")
        cast_sql = f"if({column} IS NULL, NULL, coalesce({cast_sql}, raise_error({message} || {column})))"
    return df.selectExpr(
        *[
            f"{cast_sql} AS {column}" if col == name else identifier(col)
            for col in df.columns
        ]
    )


def with_collation(df: DataFrame, *columns: str) -> DataFrame:
    """Make every later comparison, grouping, join and sort on the string columns ignore case and accents.

    Intended for ad hoc SQL. This library's operators take plain strings and use match keys, which are faster.
    """
    require_columns(df, columns)
    return df.withColumns({name: collation_sort_key(name) for name in columns})


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its 1-based ``position``, ``column_name`` and ``data_type``."""
    rows = [
        f"({position}, {literal(name)}, {literal(data_type)})"
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    ]
    return df.sparkSession.sql(
        f"VALUES {', '.join(rows)} AS columns(position, column_name, data_type)"
    )


class ParseStats(NamedTuple):
    """Counts of checked and unparseable rows, with the smallest unparseable value as an example."""

    rows_checked: int
    unreadable_rows: int
    example_text: str | None


class UnparseableTextError(SchemaError):
    """Raised when parsing a column would lose values. ``found`` holds the parse statistics."""

    def __init__(self, column: str, stats: ParseStats):
        super().__init__(
            f"{column} cannot be read in {stats.unreadable_rows} rows, such as {stats.example_text!r}"
        )
        self.found = stats


def require_parseable(df: DataFrame, column: str, parsed: Column) -> ParseStats:
    """Raise ``UnparseableTextError`` if ``parsed`` is null for any non-null value. Scans only ``column``, once."""
    unparseable_df = df.select(
        when(parsed.isNull(), F.col(identifier(column))).alias("text")
    )
    stats = ParseStats(
        *unparseable_df.selectExpr("count(*)", "count(text)", "min(text)").first()
    )
    if stats.unreadable_rows:
        raise UnparseableTextError(column, stats)
    return stats
