"""Jobs that fit models and publish their results."""

from pyspark.sql import SparkSession

from tablewash.models import headcount, industry, spend
from tablewash.plans.retail_preparation import prepare
from tablewash.sources.store import Store
from tablewash.sources.tables import read_validated


def suggest_industries(spark: SparkSession, source: str, target: str) -> Store:
    """Predict missing company industries in ``layoffs_history`` without modifying the source events."""
    events_df = read_validated(spark, source, "layoffs_history")
    store = Store(spark, target)
    with store.update() as update:
        predictions_df = update.replace(
            "industry_predictions", industry.predict_industries(events_df)
        )
        update.replace_all(
            {
                "industry_suggestions": predictions_df.filter(
                    "known_industry IS NULL"
                ).drop("known_industry", "held_out"),
                "industry_accuracy": industry.evaluate(predictions_df),
            }
        )
    return store


def model_missing_headcounts(spark: SparkSession, source: str, target: str) -> Store:
    """Predict the probability of a missing headcount for each row of ``layoffs_raw`` and evaluate the model."""
    fit = headcount.fit_missing_headcount(read_validated(spark, source, "layoffs_raw"))
    store = Store(spark, target)
    with store.update() as update:
        predictions_df = update.replace("headcount_predictions", fit.predictions)
        update.notes["headcount_fit"] = fit.convergence._asdict()
        update.replace("headcount_accuracy", headcount.evaluate(predictions_df))
    return store


def model_spend(spark: SparkSession, source: str, target: str) -> Store:
    """Fit a multiple regression of spend in ``retail_raw`` on age group, gender and category."""
    fit = spend.fit_spend(prepare(read_validated(spark, source, "retail_raw")))
    store = Store(spark, target)
    with store.update() as update:
        update.replace_all({"spend_fitted": fit.fitted, "spend_effects": fit.effects})
    return store
