"""Logistic regression for the probability that a layoff report is missing its headcount.

If the model beats chance on held-out rows, values are not missing completely at random, and totals by stage
or industry understate some groups more than others. All features are categorical, so rows are pre-aggregated
by feature combination and training iterates over those counts instead of the full table.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim

from tablewash.functions.matching import match_key
from tablewash.models.holdout import held_out
from tablewash.operators.grouping import aggregate
from tablewash.operators.joins import lookup_join
from tablewash.operators.ranking import number_rows, running_total
from tablewash.sources.scratch import materialize, new_scratch_path

_TEXT_FEATURE_COLUMNS = ["stage", "industry", "country"]
_FEATURE_COLUMNS = [*_TEXT_FEATURE_COLUMNS, "funding"]
_FUNDING_BAND = (
    "coalesce(string(floor(log10(funds_raised_millions))), 'none') AS funding"
)
_REGULARIZATION = 0.002
_TOLERANCE = 1e-6
# Spark requires an iteration limit. The tolerance should be reached much earlier; if not, ``converged`` is false.
_MAX_ITERATIONS = 10_000


class Convergence(NamedTuple):
    iterations: int
    converged: bool


@dataclass(frozen=True)
class HeadcountFit:
    predictions: DataFrame
    """Each row's ``is_missing`` label, ``held_out`` flag and predicted ``probability``."""

    convergence: Convergence


def _with_features(counts: DataFrame) -> DataFrame:
    """One-hot encode the ``evidence`` fields, ignoring case, accents and padding. Null is its own category."""
    categories = counts.selectExpr("*", "evidence.*")
    categories = categories.withColumns(
        {
            name: coalesce(trim(match_key(name)), lit("NULL"))
            for name in _TEXT_FEATURE_COLUMNS
        }
    )
    indexed = categories = materialize(categories)
    levels = categories.unpivot([], _FEATURE_COLUMNS, "name", "value").distinct()
    levels = materialize(number_rows(levels, "number", "name", "value"))
    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in _FEATURE_COLUMNS]
        for suffix in ("number", "flags")
    )
    for name, index_col in zip(_FEATURE_COLUMNS, index_cols):
        lookup = levels.filter(col("name") == name).selectExpr(
            f"value AS {name}", f"number AS {index_col}"
        )
        indexed = lookup_join(indexed, lookup, [name], like=categories)
    indexed = materialize(indexed)
    encoded = (
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols, dropLast=False)
        .fit(indexed)
        .transform(indexed)
    )
    return VectorAssembler(inputCols=vector_cols, outputCol="features").transform(
        encoded
    )


def _fit_and_score(counts: DataFrame) -> tuple[DataFrame, Convergence]:
    """Fit on the ``missing`` and ``present`` training counts, and score each feature combination."""
    missing, present = counts.selectExpr(
        "coalesce(sum(missing), 0)", "coalesce(sum(present), 0)"
    ).first()
    if not missing or not present:
        rate = (missing + 1) / (missing + present + 2)
        return counts.selectExpr(
            "evidence", f"double({rate}) AS probability"
        ), Convergence(0, True)
    features = _with_features(counts)
    training = features.selectExpr(
        "features", "stack(2, 1D, missing, 0D, present) AS (label, weight)"
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARIZATION,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(training.filter("weight > 0"))
    iterations = model.summary.totalIterations
    path = new_scratch_path(counts.sparkSession)
    # The training summary references the session, which is not serializable once it has observed any metrics.
    # Saving and reloading the model drops the summary.
    model.save(path)
    scored = LogisticRegressionModel.load(path).transform(features)
    scored = scored.select(
        "evidence", vector_to_array(col("probability"))[1].alias("probability")
    )
    return scored, Convergence(iterations, iterations < _MAX_ITERATIONS)


def fit_missing_headcount(raw: DataFrame, seed: int = 0) -> HeadcountFit:
    """Fit the model on the training split and score all rows."""
    labelled = raw.selectExpr(
        "src_id",
        "total_laid_off IS NULL AS is_missing",
        f"{held_out('src_id', seed)} AS held_out",
        f"struct({', '.join(_TEXT_FEATURE_COLUMNS)}, {_FUNDING_BAND}) AS evidence",
    )
    counts = aggregate(
        labelled,
        ["evidence"],
        "count_if(is_missing AND NOT held_out) AS missing",
        "count_if(NOT is_missing AND NOT held_out) AS present",
    )
    scored, convergence = _fit_and_score(materialize(counts))
    return HeadcountFit(
        lookup_join(labelled, materialize(scored), ["evidence"]).drop("evidence"),
        convergence,
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: row count, ROC AUC, mean predicted probability and actual missing rate."""
    score_counts = aggregate(
        predictions.filter("held_out"),
        ["probability"],
        "count_if(is_missing) AS missing",
        "count_if(NOT is_missing) AS present",
        "sum(probability) AS expected",
    )
    return running_total(
        score_counts, "present", "present_so_far", "probability"
    ).selectExpr(
        "coalesce(sum(missing + present), 0) AS held_out_rows",
        """try_divide(sum(missing * (present_so_far - present / 2)), double(sum(missing)) * sum(present))
           AS area_under_curve""",
        "sum(expected) / sum(missing + present) AS mean_probability",
        "sum(missing) / sum(missing + present) AS missing_rate",
    )
