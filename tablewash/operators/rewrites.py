"""SQL ``UPDATE`` and ``DELETE`` semantics as DataFrame transformations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tablewash.functions.conditions import all_null
from tablewash.functions.matching import match_key
from tablewash.functions.quoting import identifier
from tablewash.operators.grouping import aggregate
from tablewash.operators.joins import lookup_join
from tablewash.operators.schema import require_columns


def update_where(
    df: DataFrame, column: str, value: Column, condition: Column
) -> DataFrame:
    """Set the column where the condition is true. Rows where it is false or null are unchanged."""
    require_columns(df, [column])
    return df.withColumn(
        column, when(condition, value).otherwise(col(identifier(column)))
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where the condition is true. Unlike a negated filter, this keeps those where it is null."""
    return df.filter(~condition.eqNullSafe(True))


def drop_rows_all_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    require_columns(df, columns)
    return df.filter(f"NOT {all_null(columns)}")


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces. Tabs and non-breaking spaces are preserved."""
    require_columns(df, columns)
    return df.withColumns({name: expr(f"trim({identifier(name)})") for name in columns})


def override_by_key(
    df: DataFrame,
    key: str,
    column: str,
    overrides_df: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Update ``column`` from an overrides table wherever the string column ``key`` has a match.

    ``overrides_df`` has three columns: an ID, the string to match ignoring case and accents, and the new,
    non-null value. Overrides are deduplicated by match key, keeping the highest ID, so the join never fans out.
    For ``like``, see ``salted_join``.
    """
    require_columns(df, [key, column])
    renamed_df = overrides_df.toDF("entry_id", "listed", "new_value")
    latest_df = aggregate(
        renamed_df,
        [match_key("listed").alias("_listed")],
        "max_by(new_value, entry_id) AS _new_value",
    )
    joined_df = lookup_join(df, latest_df, {"_listed": match_key(key)}, like=like)
    override_sql = f"coalesce(_new_value, {identifier(column)}) AS {identifier(column)}"
    return joined_df.selectExpr(
        *[override_sql if name == column else identifier(name) for name in df.columns]
    )
