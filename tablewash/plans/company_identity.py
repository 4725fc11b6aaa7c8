"""Entity resolution for company names.

Name similarity alone is weak evidence: two names that differ by one extra word are often unrelated,
even in the same city and industry. Each candidate pair is therefore scored on its name match type and on
its event attributes. A pair is linked if its score is positive and at least one attribute matches, and linked
names share an identity. A name with no such link joins only its best candidate, so it cannot merge clusters.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from tablewash.functions.quoting import literal
from tablewash.functions.text import (
    canonicalize_prefix,
    normalize_text,
    repair_mojibake,
)
from tablewash.operators.grouping import Measure, aggregate
from tablewash.operators.joins import salted_join, lookup_join
from tablewash.operators.parallelism import run_concurrently, spread
from tablewash.operators.similarity import find_one_edit_pairs, find_word_prefix_pairs
from tablewash.plans.company_names import (
    cluster_names,
    distinct_names,
    build_name_profiles,
    with_shared_attributes,
)
from tablewash.plans.layoff_cleaning import INDUSTRY_PREFIXES
from tablewash.sources.scratch import materialize

EVIDENCE_COLUMNS = ["company", "location", "industry", "funds_raised_millions"]
_MATCH_ATTRIBUTES = ["location", "industry", "funding"]

# Legal entity suffixes. Like bracketed notes, they do not distinguish one company from another.
_LEGAL_FORMS = (
    "ag",
    "co",
    "corp",
    "gmbh",
    "inc",
    "llc",
    "ltd",
    "plc",
    "sa",
    "株式会社",
)
_NAME_SUFFIX_PATTERN = rf"\A +(?:[(\[]|(?:{'|'.join(_LEGAL_FORMS)})\.?\s*\z)"


@dataclass(frozen=True)
class MatchWeights:
    """Weight of each feature in a pair's match score. An attribute missing on either side contributes zero."""

    slip: float = 2.0
    """The names are one edit apart."""
    short_slip: float = -2.0
    """The names are one edit apart, but one is shorter than ``short_name``, so a chance match is likely."""
    annotation: float = 2.0
    """The names differ only by a bracketed note or a legal suffix."""
    extension: float = -4.0
    """The names differ only by extra trailing words. Only a match on every attribute outweighs this."""
    same_location: float = 1.5
    other_location: float = -1.0
    same_industry: float = 1.0
    other_industry: float = -1.5
    same_funding: float = 2.5
    """The names share a funding amount, and all their amounts are at least ``telling_funding``."""
    close_funding: float = 1.0
    """The funding ranges are within a factor of ``funding_drift`` of each other."""
    distant_funding: float = -2.5

    short_name: int = 6
    telling_funding: int = 100
    funding_drift: float = 2.0


def _normalize_attribute_values(
    events: DataFrame, attribute: str, repaired: Column
) -> DataFrame:
    """Materialize a lookup from each distinct attribute value to its repaired, normalized ``plain_<attribute>``."""
    values = events.select(attribute).distinct().withColumn("repaired", repaired)
    return materialize(
        values.select(attribute, normalize_text("repaired").alias(f"plain_{attribute}"))
    )


def _build_profiles(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct names with their attribute summaries, and the materialized profiles they derive from."""
    locations, industries = run_concurrently(
        events.sparkSession,
        lambda: _normalize_attribute_values(
            events, "location", coalesce(repair_mojibake("location"), "location")
        ),
        lambda: _normalize_attribute_values(
            events, "industry", canonicalize_prefix("industry", INDUSTRY_PREFIXES)
        ),
    )
    with_locations = lookup_join(spread(events), locations, ["location"])
    attributes = lookup_join(
        with_locations, industries, ["industry"], like=events
    ).selectExpr(
        "company",
        "plain_location AS location",
        "plain_industry AS industry",
        "if(funds_raised_millions > 0, funds_raised_millions, NULL) AS funding",
    )
    profiles = materialize(build_name_profiles(attributes, exact=_MATCH_ATTRIBUTES))
    names = distinct_names(
        profiles,
        has_location=Measure("bool_or(location <> '')", "bool_or"),
        has_industry=Measure("bool_or(industry <> '')", "bool_or"),
        least_funds=Measure("min(int(funding))", "min"),
        most_funds=Measure("max(int(funding))", "max"),
    )
    return names, profiles.withColumn("funding", col("funding").cast("string"))


def _completeness_order_sql(side: str) -> str:
    """Return a SQL sort key that orders names by their number of populated attributes."""
    completeness = " + ".join(
        f"int({side}.{check} IS TRUE)"
        for check in ("has_location", "has_industry", "most_funds > 0")
    )
    return f"struct({completeness} AS known, {side}.row_count, {side}.name, {side}.name_id)"


def _classify_pairs(scored: DataFrame) -> DataFrame:
    """Add the ``same_company`` match decision to the materialized, scored pairs.

    A name with no attribute-supported match gets at most one link, to a name that has such a match or ranks
    higher in completeness. These fallback links form trees, each attached to a single cluster.
    """
    attribute_match = "(location = 'same' OR industry = 'same' OR funding IN ('same', 'close')) IS TRUE"
    both_directions = (
        "stack(2, standing_a, standing_b, standing_b, standing_a) AS (own, other)"
    )
    edges = scored.filter("score > 0").selectExpr(
        "id_a", "id_b", "score", f"{attribute_match} AS agreeing", both_directions
    )
    supported_names = (
        edges.filter("agreeing").selectExpr("other", "true AS backed").distinct()
    )
    eligible_edges = salted_join(edges, supported_names, ["other"]).filter(
        "backed OR other > own"
    )
    best_edge = "max(struct(score, other, id_a, id_b)) AS best"
    fallback_links = aggregate(
        eligible_edges, ["own"], best_edge, "bool_or(agreeing) AS backed"
    ).filter("NOT backed")
    fallback_links = fallback_links.selectExpr(
        "best.id_a", "best.id_b", "true AS chosen"
    )
    return scored.join(fallback_links, ["id_a", "id_b"], "left").selectExpr(
        "* EXCEPT (standing_a, standing_b, chosen)",
        f"score > 0 AND ({attribute_match} OR chosen IS TRUE) AS same_company",
    )


def _score_pairs(
    names: DataFrame, profiles: DataFrame, weights: MatchWeights
) -> DataFrame:
    one_edit_pairs = find_one_edit_pairs(names).selectExpr(
        "*",
        f"if(least(length(a.name), length(b.name)) < {weights.short_name}, 'short_slip', 'slip') AS relation",
    )
    is_annotation = (
        f"substr(b.name, length(a.name) + 1) RLIKE {literal(_NAME_SUFFIX_PATTERN)}"
    )
    prefix_pairs = find_word_prefix_pairs(names).selectExpr(
        "*", f"if({is_annotation}, 'annotation', 'extension')"
    )
    pairs = one_edit_pairs.union(prefix_pairs).selectExpr(
        "a.name AS name_a",
        "b.name AS name_b",
        "a.name_id AS id_a",
        "b.name_id AS id_b",
        f"{_completeness_order_sql('a')} AS standing_a",
        f"{_completeness_order_sql('b')} AS standing_b",
        "relation",
        "a.has_location AND b.has_location AS both_located",
        "a.has_industry AND b.has_industry AS both_labelled",
        f"least(a.least_funds, b.least_funds) >= {weights.telling_funding} AS well_funded",
        f"a.least_funds <= {weights.funding_drift} * b.most_funds"
        f" AND b.least_funds <= {weights.funding_drift} * a.most_funds AS funds_close",
    )
    features = with_shared_attributes(pairs, profiles, _MATCH_ATTRIBUTES).selectExpr(
        "name_a",
        "name_b",
        "id_a",
        "id_b",
        "standing_a",
        "standing_b",
        "relation",
        "CASE WHEN same_location THEN 'same' WHEN both_located THEN 'other' END AS location",
        "CASE WHEN same_industry THEN 'same' WHEN both_labelled THEN 'other' END AS industry",
        """CASE WHEN same_funding AND well_funded THEN 'same'
                WHEN funds_close THEN 'close' WHEN NOT funds_close THEN 'distant' END AS funding""",
    )
    weight_map = f"map({', '.join(f'{literal(name)}, double({value})' for name, value in vars(weights).items())})"
    terms = [
        f"{weight_map}[relation]",
        *[
            f"coalesce({weight_map}[{attr} || '_{attr}'], 0)"
            for attr in _MATCH_ATTRIBUTES
        ],
    ]
    return _classify_pairs(
        materialize(features.selectExpr("*", f"{' + '.join(terms)} AS score"))
    )


def match_evidence(
    events: DataFrame, weights: MatchWeights = MatchWeights()
) -> DataFrame:
    """Return every candidate name pair with its features, score and match decision, for review."""
    return _score_pairs(*_build_profiles(events), weights).drop("id_a", "id_b")


def resolve_identities(
    events: DataFrame, weights: MatchWeights = MatchWeights()
) -> DataFrame:
    """Return one row per normalized name, with its resolved company identity.

    The canonical name is the most frequent spelling of the company's most frequent normalized name.
    ``company_id`` hashes that normalized name, so it is stable across runs while that name stays most frequent.
    """
    names, profiles = _build_profiles(events)
    links = (
        _score_pairs(names, profiles, weights)
        .filter("same_company")
        .select("id_a", "id_b")
    )
    return cluster_names(names, links).selectExpr(
        "name AS company_name",
        "md5(leader.name) AS company_id",
        "leader.spelling AS canonical_name",
        "row_count",
        "cluster_size AS company_names",
        "cluster_rows AS company_rows",
    )
