"""Case- and accent-insensitive lookups by full string or prefix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from tablewash.functions.matching import match_key
from tablewash.functions.quoting import identifier
from tablewash.operators.grouping import ROWS, key_of, summarize
from tablewash.operators.joins import lookup_join
from tablewash.operators.reshaping import union_with_label
from tablewash.sources.scratch import materialize

_ENTRY_KEY = key_of("entry")


def _explode_key_prefixes(keyed_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Explode each key into its prefixes at the lengths in ``prefixes_df``, so prefix matching is an equi-join."""
    (lengths,) = prefixes_df.selectExpr(f"collect_set(length({_ENTRY_KEY}))").first()
    exploded_df = keyed_df.withColumn(
        "_length", explode(lit(lengths).cast("array<int>"))
    )
    return (
        exploded_df.filter(f"_length <= length({_ENTRY_KEY})")
        .withColumn(_ENTRY_KEY, expr(f"left({_ENTRY_KEY}, _length)"))
        .drop("_length")
    )


def lookup_by_name_or_prefix(
    df: DataFrame, column: str, names_df: DataFrame, prefixes_df: DataFrame
) -> DataFrame:
    """Return rows where ``column`` equals a name or starts with a prefix, with the matching ``kind`` and ``entry``.

    Both lookup tables have one column and can be any size. There are no wildcards, and nothing is trimmed.
    Entries are deduplicated, keeping the smallest spelling. An unmatched entry yields one row with null data columns.
    """
    labelled_df = union_with_label(
        {"name": names_df.toDF("entry"), "prefix": prefixes_df.toDF("entry")}, "kind"
    )
    entries_df = materialize(
        summarize(labelled_df, ["entry"], ["kind"], times=ROWS).drop("times")
    )
    name_keys_df = entries_df.filter("kind = 'name'")
    prefix_keys_df = entries_df.filter("kind = 'prefix'")

    keyed_df = df.withColumn(_ENTRY_KEY, match_key(column))
    name_matches_df = lookup_join(keyed_df, name_keys_df, [_ENTRY_KEY], "inner")
    prefix_matches_df = lookup_join(
        _explode_key_prefixes(keyed_df, prefix_keys_df),
        prefix_keys_df,
        [_ENTRY_KEY],
        "inner",
    )
    matched_df = materialize(
        name_matches_df.unionByName(prefix_matches_df).select(
            "kind", "entry", *map(identifier, df.columns)
        )
    )
    unmatched_df = entries_df.drop(_ENTRY_KEY).join(
        matched_df.select("kind", "entry").distinct(), ["kind", "entry"], "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)
