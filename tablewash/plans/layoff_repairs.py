"""Repairs for issues in typed layoff events that cleaning does not handle: percentages, countries and company names.

All rows are preserved, including duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from tablewash.functions.fractions import fraction_status, parse_fraction
from tablewash.functions.matching import match_key
from tablewash.functions.text import normalize_text
from tablewash.operators.grouping import aggregate
from tablewash.operators.joins import lookup_join
from tablewash.sources.scratch import materialize

COUNTRY_STATUSES = ("unchecked", "ambiguous", "consistent", "repaired")
_HAS_LOCATION_AND_COUNTRY = "location <> '' AND country <> ''"


def type_percentages(events: DataFrame) -> DataFrame:
    """Add the parsed ``fraction_laid_off``, and ``percentage_status`` for how it was parsed or why parsing failed."""
    column = "percentage_laid_off"
    return events.withColumns(
        {
            "fraction_laid_off": parse_fraction(column),
            "percentage_status": fraction_status(column),
        }
    )


def _most_frequent_countries(events: DataFrame) -> DataFrame:
    """Return each location's most frequent country, as its key and most frequent spelling there. Ties are excluded.

    Each step is an aggregation, so neither a location's rows nor its countries are ever collected in one task.
    """
    pairs = aggregate(
        events.filter(_HAS_LOCATION_AND_COUNTRY),
        ["location", "country"],
        "count(*) AS row_count",
    )
    keys = [
        match_key("location").alias("_place"),
        match_key("country").alias("key"),
        "country",
    ]
    spellings = aggregate(pairs, keys, "sum(row_count) AS row_count")
    most_frequent_spelling = "min(struct(-row_count, country)).country AS spelling"
    countries = aggregate(
        spellings, ["_place", "key"], "sum(row_count) AS votes", most_frequent_spelling
    )
    tie_counts = aggregate(
        countries,
        ["_place", "votes"],
        "count(*) AS tied",
        "min(struct(key, spelling)) AS country",
    )
    top_countries = aggregate(
        tie_counts, ["_place"], "max(struct(votes, tied, country)) AS lead"
    )
    return top_countries.filter("lead.tied = 1").selectExpr(
        "_place", "lead.country AS _usual"
    )


def repair_countries(events: DataFrame) -> DataFrame:
    """Set each row's country to the most frequent one for its location, adding ``old_country`` and ``country_status``.

    A row is ``unchecked`` if its location or country is null or empty, and ``ambiguous`` if its location's top
    countries are tied. A ``consistent`` row keeps its spelling. The input is read twice, so it should be materialized.
    """
    joined = lookup_join(
        events,
        materialize(_most_frequent_countries(events)),
        {"_place": match_key("location")},
    )
    status = (
        when(expr(f"({_HAS_LOCATION_AND_COUNTRY}) IS NOT TRUE"), "unchecked")
        .when(isnull("_usual"), "ambiguous")
        .when(match_key("country") == col("_usual.key"), "consistent")
        .otherwise("repaired")
    )
    is_repaired = col("country_status") == "repaired"
    updates = {
        "old_country": when(is_repaired, col("country")),
        "country": when(is_repaired, col("_usual.spelling")).otherwise(col("country")),
    }
    repaired = joined.withColumn("country_status", status).withColumns(updates)
    return repaired.select(*events.columns, "old_country", "country_status")


def canonicalize_company_names(events: DataFrame, identities: DataFrame) -> DataFrame:
    """Replace each company with its ``canonical_name`` from materialized ``identities``, joined on normalized name.

    Null, blank and unmatched companies are left unchanged. Normalization runs once per distinct spelling.
    """
    spellings = (
        events.select("company")
        .distinct()
        .withColumn("company_name", normalize_text("company"))
    )
    names = spellings.filter("company_name <> ''").join(identities, "company_name")
    name_mapping = names.filter("company <> canonical_name").select(
        "company", "canonical_name"
    )
    joined = lookup_join(events, materialize(name_mapping), ["company"])
    return joined.withColumn("company", coalesce("canonical_name", "company")).select(
        *events.columns
    )
