"""Sketch, sampling and ML queries. These have no SQL equivalent, so tests check error bounds and accuracy."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.jobs import modelling
from tablewash.operators import sketches
from tablewash.operators.reshaping import union_with_label
from tablewash.plans import layoff_reports, retail_reports
from tablewash.plans.layoff_cleaning import EVENT_COLUMNS, ROW_ID
from tablewash.plans.retail_preparation import prepare
from tablewash.sources.scratch import new_scratch_path
from tablewash.sources.tables import read_table


def approx_company_share(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate distinct company counts and shares per country and industry."""
    return layoff_reports.approx_company_share(
        read_table(spark, source, "layoffs_history")
    )


def approx_column_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cardinality of every column in the raw tables."""
    tables = ["layoffs_raw", "retail_raw"]
    return union_with_label(
        {
            name: sketches.column_cardinality(read_table(spark, source, name))
            for name in tables
        },
        "table_name",
    )


def approx_spend_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate spend quantiles per age group and gender. These are less sensitive to bulk orders than the mean."""
    return retail_reports.spend_quantiles(
        prepare(read_table(spark, source, "retail_raw"))
    )


def approx_heavy_buyers(
    spark: SparkSession, source: str, share: float = 0.002
) -> DataFrame:
    """Estimate which customers account for at least ``share`` of the transactions that have a customer ID."""
    heavy_hitters = sketches.heavy_hitters(
        read_table(spark, source, "retail_raw"), "customer_id", share
    )
    return heavy_hitters.toDF(
        "customer_id", "approx_transactions", "total_transactions"
    )


def review_sample(
    spark: SparkSession, source: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Return a random sample of raw layoff rows, stratified by country, for manual review."""
    raw = read_table(spark, source, "layoffs_raw").selectExpr(*EVENT_COLUMNS)
    return sketches.sample_per_group(raw, "country", ROW_ID, size, seed)


def predict_missing_industry(spark: SparkSession, source: str) -> DataFrame:
    """Return the known and predicted industry for each company in the layoff history."""
    return modelling.suggest_industries(spark, source, new_scratch_path(spark)).read(
        "industry_predictions"
    )


def missing_headcount_model(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw layoff row with the predicted probability that its headcount is missing."""
    return modelling.model_missing_headcounts(
        spark, source, new_scratch_path(spark)
    ).read("headcount_predictions")


def spend_effects_model(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean and fitted spend for each combination of age group, gender and category."""
    return modelling.model_spend(spark, source, new_scratch_path(spark)).read(
        "spend_fitted"
    )
