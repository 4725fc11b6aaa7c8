"""Grouping and counting by text that ignores case and accents."""

import sys
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract_all,
)

from tablewash.functions.matching import (
    NON_BASIC_CHAR_PATTERN,
    collates_as_basic,
    collation_sort_key,
    match_key,
)
from tablewash.functions.quoting import identifier


class Measure(NamedTuple):
    """A SQL aggregate, and the aggregate function that combines its results for parts of a group."""

    aggregate: str
    combine: str = "sum"


ROWS = Measure("count(*)")


def total(column: str) -> Measure:
    """The sum of the non-null values; null if there are none."""
    return Measure(f"sum({identifier(column)})")


def partial_agg_exprs(measures: Mapping[str, Measure]) -> list[str]:
    return [f"{measure.aggregate} AS {name}" for name, measure in measures.items()]


def final_agg_exprs(measures: Mapping[str, Measure]) -> list[str]:
    return [
        f"{measure.combine}({name}) AS {name}" for name, measure in measures.items()
    ]


def key_of(column: str) -> str:
    """The name under which a text column's match key is kept beside it."""
    return f"_{column}_key"


def resolve_match_key(df: DataFrame, column: str) -> Column:
    """A text column's match key, which is folded only if the table does not keep it already."""
    return (
        col(identifier(key_of(column)))
        if key_of(column) in df.columns
        else match_key(column)
    )


def _match_key_columns(columns: Sequence[str]) -> list[Column]:
    return [match_key(name).alias(key_of(name)) for name in columns]


def with_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the match key of each text column beside it."""
    return df.withColumns(
        {key_of(name): resolve_match_key(df, name) for name in columns}
    )


def aggregate(
    df: DataFrame, keys: Sequence[Column | str], *aggregates: str
) -> DataFrame:
    """``groupBy`` and ``agg``, with the aggregates written in SQL."""
    columns = [identifier(key) if isinstance(key, str) else key for key in keys]
    return df.groupBy(*columns).agg(*map(expr, aggregates))


def summarize(
    df: DataFrame, text: Sequence[str], exact: Sequence[str] = (), **measures: Measure
) -> DataFrame:
    """One row per group of the ``text`` columns, ignoring case and accents, and of the ``exact`` ones.

    A text column shows the group's smallest spelling by code point, and its key is kept as ``key_of`` it.
    Rows are first reduced by exact spelling, a map-side hash aggregation that absorbs any hot value,
    so text is folded and compared once per spelling instead of once per row.
    """
    return combine_groups(
        aggregate(df, [*exact, *text], *partial_agg_exprs(measures)),
        text,
        exact,
        measures,
    )


def combine_groups(
    parts: DataFrame,
    text: Sequence[str],
    exact: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """The second half of ``summarize``: join up the partial results of each group, however it is spelled."""
    labels = [f"min({column}) AS {column}" for column in map(identifier, text)]
    return aggregate(
        parts, [*exact, *_match_key_columns(text)], *labels, *final_agg_exprs(measures)
    )


def first_flag_name(of: str, group: Sequence[str] = ()) -> str:
    """The name of the column in which ``mark_firsts`` marks the values of ``of`` within a group."""
    return "_".join(["_first", of, *sorted(group)])


def flag_first_occurrences(df: DataFrame, of: str, *orders: Sequence[str]) -> DataFrame:
    """Turn distinct counts into sums, for the groups formed by each prefix of the orders, the empty one included.

    A group's ``first_mark`` is 1 on one row for each non-null value of the column ``of``, and 0 on the others.
    That takes one shuffle by the value and a sort per order, so a hot value's rows should be reduced before.
    """
    value, marks = identifier(of), {}
    for order in orders:
        window = (
            f"OVER (PARTITION BY {value} ORDER BY {', '.join(map(identifier, order))})"
        )
        repeats = [
            f"lag({column}) {window} <=> {column}"
            for column in map(identifier, [of, *order])
        ]
        for size in range(len(order) + 1):
            is_first = (
                f"{value} IS NOT NULL AND NOT ({' AND '.join(repeats[: size + 1])})"
            )
            marks.setdefault(first_flag_name(of, order[:size]), is_first)
    return df.selectExpr(
        "*",
        *[f"int({is_first}) AS {identifier(name)}" for name, is_first in marks.items()],
    )


def distinct_count(df: DataFrame, of: str, group: Sequence[str] = ()) -> str:
    """A SQL aggregate for the distinct non-null values per group: a plain sum if the table keeps their marks."""
    mark = first_flag_name(of, group)
    return (
        f"coalesce(sum({identifier(mark)}), 0)"
        if mark in df.columns
        else f"count(DISTINCT {identifier(of)})"
    )


def with_distinct_count(
    summary: DataFrame,
    df: DataFrame,
    text: Sequence[str],
    exact: Sequence[str] = (),
    *,
    of: str,
    name: str,
) -> DataFrame:
    """Add to a summary of ``df`` each group's number of distinct non-null texts in the column ``of``.

    Distinct counts do not add up over spellings, so they take their own pass. It shuffles on group and
    value together, which spreads a large group over the cluster.
    """
    group = [*exact, *map(key_of, text)]
    count = f"{distinct_count(df, key_of(of), group)} AS {identifier(name)}"
    return join_groups(
        summary, aggregate(with_keys(df, [*text, of]), group, count), group
    )


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join two aggregates on their grouping columns, where null is a group like any other."""
    group = f"struct({', '.join(map(identifier, keys))}) AS _group"
    return (
        left.selectExpr("*", group)
        .join(right.selectExpr("*", group).drop(*keys), "_group")
        .drop("_group")
    )


def with_scalar(df: DataFrame, value: DataFrame) -> DataFrame:
    """Add the single value of a one-row, one-column aggregate to every row, as a scalar subquery."""
    return df.withColumn(value.columns[0], value.scalar())


def count_distinct_collated(keys: DataFrame, column: str, name: str) -> DataFrame:
    """One row that tells how many of a table's distinct match keys also differ under the collation.

    Sorting and hashing by the collation is slow. Keys of basic characters are just counted, unless some other
    key has a character that could make it equal to one of them.
    """
    key = col(identifier(column))
    unusual = key.rlike(NON_BASIC_CHAR_PATTERN)
    characters = keys.filter(unusual).select(
        explode(regexp_extract_all(key, lit(NON_BASIC_CHAR_PATTERN), 0)).alias("char")
    )
    # Limited to all there can be, the characters are tested once each instead of wherever they occur.
    characters = characters.distinct().limit(sys.maxunicode + 1)
    ambiguous = characters.select(count_if(collates_as_basic("char")) > 0)
    split = keys.withColumn("_collated", unusual | ambiguous.scalar())
    compared = split.filter("_collated").select(
        count_distinct(collation_sort_key(column)).alias("count")
    )
    return compared.union(split.filter("NOT _collated").groupBy().count()).select(
        F.sum("count").alias(name)
    )
