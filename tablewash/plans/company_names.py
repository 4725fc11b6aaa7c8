"""Fuzzy matching of company names: prefix matches, misspellings and name clusters.

Names are compared and returned in normalized form (see ``functions.text.normalize_text``); empty names are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewash.functions.matching import collation_sort_key
from tablewash.functions.text import normalize_text
from tablewash.operators.components import connected_components
from tablewash.operators.grouping import (
    Measure,
    aggregate,
    final_agg_exprs,
    partial_agg_exprs,
    total,
)
from tablewash.operators.joins import salted_join
from tablewash.operators.ranking import number_rows
from tablewash.operators.similarity import find_one_edit_pairs, find_word_prefix_pairs
from tablewash.sources.scratch import materialize


def sorted_company_list(events: DataFrame) -> DataFrame:
    """Return all companies numbered in collation order, so that similar spellings are adjacent."""
    spellings = events.filter("company IS NOT NULL").groupBy("company").count()
    collation_key = collation_sort_key("company").alias("collated")
    companies = aggregate(
        spellings, [collation_key], "min(company) AS company", "sum(count) AS row_count"
    )
    companies = companies.selectExpr("company", "row_count")
    return number_rows(
        companies, "position", collation_sort_key("company"), "company"
    ).orderBy("position")


def build_name_profiles(
    events: DataFrame, attributes: Sequence[str] = (), exact: Sequence[str] = ()
) -> DataFrame:
    """Count rows by trimmed ``spelling``, ``attributes`` and ``exact``, then normalize ``name`` and ``attributes``."""
    projected = events.selectExpr("trim(company) AS spelling", *attributes, *exact)
    counts = aggregate(projected, projected.columns, "count(*) AS row_count")
    return counts.withColumns(
        {
            "name": normalize_text("spelling"),
            **{attr: normalize_text(attr) for attr in attributes},
        }
    )


def distinct_names(profiles: DataFrame, **measures: Measure) -> DataFrame:
    """Materialize each ``name`` with a ``name_id``, its most frequent ``spelling``, row count and extra measures."""
    measures = {"row_count": total("row_count"), **measures}
    spellings = aggregate(profiles, ["name", "spelling"], *partial_agg_exprs(measures))
    most_frequent_spelling = "min(struct(-row_count, spelling)).spelling AS spelling"
    names = aggregate(
        spellings, ["name"], most_frequent_spelling, *final_agg_exprs(measures)
    )
    return materialize(
        names.selectExpr("*", "monotonically_increasing_id() AS name_id")
    ).filter("name <> ''")


def with_shared_attributes(
    pairs: DataFrame, profiles: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add ``same_<attribute>`` to distinct (``name_a``, ``name_b``) pairs: true if they share a non-empty value.

    The name with fewer values is the probe side, and every join on a name salts its hot keys. This handles
    skew from names that have many values or appear in many pairs.
    """
    pairs = materialize(pairs)
    paired_names = pairs.selectExpr("explode(array(name_a, name_b)) AS name").distinct()
    values = profiles.join(paired_names, "name", "left_semi").unpivot(
        ["name"], list(attributes), "trait", "value"
    )
    values = materialize(values.filter("value <> ''").distinct())

    pair_keys = ["name_a", "name_b"]
    lookup_values = values.withColumnRenamed("name", "answering")
    probes = materialize(build_attribute_probes(pairs.select(*pair_keys), values))
    shared = salted_join(
        probes, lookup_values, ["answering", "trait", "value"], "left_semi"
    )
    matches = aggregate(
        shared,
        pair_keys,
        *[f"bool_or(trait = '{attr}') AS same_{attr}" for attr in attributes],
    )
    flag_exprs = [f"same_{attr} IS TRUE AS same_{attr}" for attr in attributes]
    return pairs.join(matches.hint("merge"), pair_keys, "left").selectExpr(
        *pairs.columns, *flag_exprs
    )


def build_attribute_probes(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Expand materialized pairs to one row per value of the name with fewer values; ``answering`` is the other name."""
    counts = values.groupBy("name").count()
    with_counts = pairs
    for side in "ab":
        with_counts = salted_join(
            with_counts,
            counts.toDF(f"name_{side}", f"values_{side}"),
            [f"name_{side}"],
            "inner",
            pairs,
        )
    probe_pairs = with_counts.selectExpr(
        *pairs.columns,
        "if(values_a < values_b, name_a, name_b) AS name",
        "if(values_a < values_b, name_b, name_a) AS answering",
    )
    return salted_join(values, probe_pairs, ["name"], "inner")


def lookalike_companies(events: DataFrame) -> DataFrame:
    """Return name pairs where one is a whole-word prefix of the other, with flags for shared location and industry."""
    attributes = ["location", "industry"]
    profiles = materialize(build_name_profiles(events, attributes))
    pairs = find_word_prefix_pairs(distinct_names(profiles)).selectExpr(
        "a.name AS name_a", "b.name AS name_b"
    )
    return with_shared_attributes(pairs, profiles, attributes).withColumnsRenamed(
        {"name_a": "short_name", "name_b": "long_name"}
    )


def misspelled_companies(events: DataFrame) -> DataFrame:
    """Return all name pairs that are one edit apart, with the row count of each name."""
    return find_one_edit_pairs(distinct_names(build_name_profiles(events))).selectExpr(
        "a.name AS name_a",
        "b.name AS name_b",
        "a.row_count AS rows_a",
        "b.row_count AS rows_b",
    )


def cluster_names(names: DataFrame, links: DataFrame) -> DataFrame:
    """Cluster the output of ``distinct_names`` by the connected components of ``links``, which are name id pairs.

    ``leader`` holds the name and spelling of the member with the most rows; ties go to the smallest name.
    """
    labels = connected_components(links).toDF("name_id", "cluster")
    members = materialize(names.join(labels, "name_id"))
    clusters = aggregate(
        members,
        ["cluster"],
        "min_by(struct(name, spelling), struct(-row_count, name)) AS leader",
        "count(*) AS cluster_size",
        "sum(row_count) AS cluster_rows",
    )
    linked = salted_join(members, clusters, ["cluster"]).drop("cluster")
    singletons = names.join(labels, "name_id", "left_anti")
    return linked.unionByName(
        singletons.selectExpr(
            "*",
            "struct(name, spelling) AS leader",
            "1L AS cluster_size",
            "row_count AS cluster_rows",
        )
    )


def company_name_clusters(events: DataFrame) -> DataFrame:
    """Cluster names transitively by one-edit matches, and return each with its cluster's proposed canonical name."""
    names = distinct_names(build_name_profiles(events))
    links = find_one_edit_pairs(names, spanning=True).selectExpr(
        "a.name_id", "b.name_id"
    )
    return cluster_names(names, links).selectExpr(
        "name AS company_name",
        "row_count",
        "leader.name AS proposed_name",
        "cluster_size",
        "cluster_rows",
    )
