"""Naive Bayes classifier that suggests an industry for unlabelled companies.

Training counts companies per feature and industry, and prediction joins to those counts, so
neither the vocabulary nor the list of industries has to fit on one machine.
"""

from pyspark.sql import DataFrame

from tablewash.functions.matching import match_key
from tablewash.functions.quoting import literal
from tablewash.models.holdout import held_out
from tablewash.operators.grouping import aggregate
from tablewash.operators.joins import lookup_join
from tablewash.operators.parallelism import run_concurrently, spread
from tablewash.sources.scratch import materialize

_CATEGORICAL_COLUMNS = ["location", "stage"]
_NUMERIC_COLUMNS = ["total_laid_off", "funds_raised_millions"]
_COMPANY_HASH = "xxhash64(company_key) AS company_hash"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Keep a feature-industry pair only if its company count meets the minimum and exceeds the expected count by
# this many standard deviations. Dropping the rest reduces noise and keeps the model sparse.
_MIN_COMPANIES = 2
_MIN_Z_SCORE = 4.0


def _label_companies(events: DataFrame, seed: int) -> DataFrame:
    """Label each company with its most frequent industry, by exact spelling, and a holdout flag."""
    label_counts = aggregate(
        events.selectExpr("company_key", "company", "nullif(industry, '') AS industry"),
        ["company_key", "industry"],
        "min(company) AS company",
        "count(industry) AS row_count",
    )
    mode_expr = "min(struct(-row_count, industry)).industry AS known_industry"
    companies = aggregate(
        label_counts, ["company_key"], "min(company) AS company", mode_expr
    )
    is_held_out = (
        f"known_industry IS NOT NULL AND {held_out('company_key', seed)} AS held_out"
    )
    return companies.selectExpr(_COMPANY_HASH, "company", "known_industry", is_held_out)


def _extract_features(events: DataFrame) -> DataFrame:
    """Extract each company's distinct features: name tokens, locations, stages and missing-value indicators.

    Companies and features are hashed to keep this table narrow. A collision would only pool their observations.
    """
    indicators = [f"'{name}=' || lower(trim({name}))" for name in _CATEGORICAL_COLUMNS]
    indicators += [
        f"if({name} IS NULL, 'no {name}', NULL)" for name in _NUMERIC_COLUMNS
    ]
    feature_expr = f"explode(split(company_key, {literal(_WORD_SEPARATOR_PATTERN)}) || array({', '.join(indicators)})) AS feature"
    features = events.selectExpr(_COMPANY_HASH, feature_expr).filter("feature <> ''")
    return features.selectExpr(
        "company_hash", "xxhash64(feature) AS feature"
    ).distinct()


def _compute_feature_weights(training: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute the log ratio of posterior to prior odds for each significant ``feature`` and ``industry`` pair.

    The posterior odds use Laplace smoothing.
    """
    counts = aggregate(training, ["feature", "industry"], "count(*) AS seen")
    counts = counts.selectExpr(
        "*", "sum(seen) OVER (PARTITION BY feature) AS shown"
    ).filter(f"seen >= {_MIN_COMPANIES}")
    return (
        lookup_join(counts, priors, ["industry"])
        .filter(
            f"seen - shown * prior > {_MIN_Z_SCORE} * sqrt(shown * prior * (1 - prior))"
        )
        .selectExpr(
            "feature",
            "industry",
            "prior",
            "ln((seen + 1) / (shown - seen + 1) * (1 - prior) / prior) AS weight",
        )
    )


def select_top_industries(weighted_features: DataFrame) -> DataFrame:
    """Return each company's top industry and its probability, given rows of ``industry``, ``prior`` and ``weight``."""
    scores = aggregate(
        weighted_features,
        ["company_hash", "industry", "prior"],
        "ln(prior) + sum(weight) AS log_odds",
    )
    # Subtract each company's maximum log odds before exponentiating to avoid overflow.
    return aggregate(
        scores.selectExpr("*", "max(log_odds) OVER (PARTITION BY company_hash) AS top"),
        ["company_hash"],
        "min(struct(-log_odds, industry)).industry AS best_industry",
        "1 / (sum(exp(log_odds - top)) + greatest(0, 1 - sum(prior)) * exp(-max(top))) AS best_confidence",
    )


def predict_industries(events: DataFrame, seed: int = 0) -> DataFrame:
    """Return one row per company with its ``known_industry``, ``predicted_industry`` and ``confidence``.

    Labels of ``held_out`` companies are excluded from training. A company with no significant feature
    falls back to the most frequent industry. Predictions are null if there are no training labels.
    """
    keyed = spread(events.filter("company IS NOT NULL")).withColumn(
        "company_key", match_key("company")
    )
    companies, features = run_concurrently(
        events.sparkSession,
        lambda: materialize(_label_companies(keyed, seed)),
        lambda: materialize(_extract_features(keyed)),
    )
    labelled = companies.filter("known_industry IS NOT NULL AND NOT held_out")
    labelled = labelled.selectExpr("company_hash", "known_industry AS industry")
    industry_counts = labelled.groupBy("industry").count()
    priors = materialize(
        industry_counts.selectExpr("industry", "count / sum(count) OVER () AS prior")
    )
    weights = materialize(
        _compute_feature_weights(
            features.join(labelled.hint("merge"), "company_hash"), priors
        )
    )

    top_industries = select_top_industries(
        lookup_join(features, weights, ["feature"], "inner")
    )
    majority_class = priors.selectExpr("min(struct(-prior, industry, prior))").scalar()
    return (
        companies.join(top_industries, "company_hash", "left")
        .withColumn("commonest", majority_class)
        .selectExpr(
            "company",
            "known_industry",
            "held_out",
            "coalesce(best_industry, commonest.industry) AS predicted_industry",
            "coalesce(best_confidence, commonest.prior) AS confidence",
        )
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: company count, accuracy and majority-class baseline accuracy."""
    label_counts = aggregate(
        predictions.filter("known_industry IS NOT NULL"),
        ["known_industry"],
        "count_if(NOT held_out) AS trained",
        "count_if(held_out) AS tested",
        "count_if(held_out AND predicted_industry = known_industry) AS hits",
    )
    return label_counts.selectExpr(
        "coalesce(sum(tested), 0) AS held_out_companies",
        "try_divide(sum(hits), sum(tested)) AS accuracy",
        "try_divide(min_by(tested, struct(-trained, known_industry)), sum(tested)) AS baseline_accuracy",
    )
