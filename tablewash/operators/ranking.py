"""Global row numbers, running totals and ranks without moving the table to a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from tablewash.functions.quoting import identifier
from tablewash.operators.grouping import aggregate
from tablewash.operators.joins import lookup_join
from tablewash.sources.scratch import materialize


def number_rows(
    df: DataFrame, output_column: str, *order_by: Column | str
) -> DataFrame:
    """Add a global row number starting at 1. The ordering must have no ties.

    Rows are numbered within each range partition, then offset by the row count of the preceding partitions.
    The sorted rows are materialized because a second sort could sample different partition boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    sizes_df = aggregate(
        sorted_df, ["_range"], "count(*) AS size", "max(_serial) AS last_serial"
    )
    # The offsets hold two numbers per partition, so they are small enough to broadcast.
    offsets_df = sizes_df.selectExpr(
        "_range", "sum(size) OVER (ORDER BY _range) - last_serial AS _shift"
    ).hint("broadcast")
    row_number_sql = f"_serial + _shift AS {identifier(output_column)}"
    return sorted_df.join(offsets_df, "_range").selectExpr(
        row_number_sql, *map(identifier, df.columns)
    )


def running_total(
    df: DataFrame, column: str, output_column: str, *order_by: Column | str
) -> DataFrame:
    """Add an inclusive cumulative sum using per-partition sums and offsets. The ordering must have no ties."""
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr("*", "spark_partition_id() AS _range")
    )
    sums_df = aggregate(sorted_df, ["_range"], f"sum({identifier(column)}) AS own")
    offsets_df = sums_df.selectExpr(
        "_range", "sum(own) OVER (ORDER BY _range) - own AS _shift"
    ).hint("broadcast")
    local_sum = F.sum(identifier(column)).over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return (
        sorted_df.join(offsets_df, "_range")
        .withColumn(output_column, local_sum + col("_shift"))
        .drop("_range", "_shift")
    )


def dense_rank_desc(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add a descending dense rank starting at 1, with nulls ranked last.

    Only the distinct values are sorted. ``df`` is read more than once, so it should be materialized.
    """
    # Wrap the value in a struct to make the join null-safe.
    keyed_df = df.selectExpr(
        "*", f"named_struct('value', {identifier(column)}) AS _ranked"
    )
    ranks_df = number_rows(
        keyed_df.select("_ranked").distinct(),
        output_column,
        desc_nulls_last("_ranked.value"),
    )
    return lookup_join(keyed_df, ranks_df, ["_ranked"]).drop("_ranked")
