"""Helpers for unpivoting columns and unioning tables into labelled rows."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame

from tablewash.functions.quoting import identifier, literal


def stack_expr(fields: Mapping[str, Sequence[str]], *output_columns: str) -> str:
    """Build a SQL ``stack`` expression with one row per entry in ``fields``: its label, then its expressions."""
    args_sql = ", ".join(
        ", ".join([literal(label), *exprs]) for label, exprs in fields.items()
    )
    return f"stack({len(fields)}, {args_sql}) AS ({', '.join(output_columns)})"


def with_all_labels(df: DataFrame, **labels: Sequence[str]) -> DataFrame:
    """Ensure a small aggregate has a row for every combination of labels, even if its input was empty."""
    combinations_df = df.sparkSession.range(1, numPartitions=1)
    for name, values in labels.items():
        combinations_df = combinations_df.selectExpr(
            "*", f"explode(array({', '.join(map(literal, values))})) AS {name}"
        )
    return combinations_df.drop("id").join(df, list(labels), "left")


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames that have the same columns, adding each one's name in a leading ``label_column``."""
    labelled_dfs = [
        df.selectExpr(f"{literal(name)} AS {identifier(label_column)}", "*")
        for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def stack_reports(
    reports: Mapping[str, DataFrame],
    label_columns: Collection[str],
    output_labels: Sequence[str],
    amount_type: str,
) -> DataFrame:
    """Unpivot reports with different schemas into one table of ``report``, labels, ``measure`` and ``amount``.

    A report's ``label_columns`` map to ``output_labels`` by position, as strings; its other columns are measures.
    """
    long_dfs = {}
    for name, report_df in reports.items():
        keys = [
            identifier(column)
            for column in report_df.columns
            if column in label_columns
        ]
        measures = {
            column: [f"cast({identifier(column)} AS {amount_type})"]
            for column in report_df.columns
            if column not in label_columns
        }
        label_exprs = [
            f"cast({key} AS string) AS {label}"
            for label, key in zip_longest(output_labels, keys, fillvalue="NULL")
        ]
        long_dfs[name] = report_df.selectExpr(
            *label_exprs, stack_expr(measures, "measure", "amount")
        )
    return union_with_label(long_dfs, "report")
