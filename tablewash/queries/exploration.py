"""Exploratory queries: filters, derived columns, aggregations, percentages and sorting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, spark_partition_id

from tablewash.functions import dates, numbers
from tablewash.functions.labels import enum_ordinal
from tablewash.functions.matching import collation_sort_key
from tablewash.operators import schema
from tablewash.operators.grouping import (
    ROWS,
    Measure,
    aggregate,
    key_of,
    summarize,
    total,
    with_scalar,
)
from tablewash.plans.retail_audits import DIFFERENCE, EXPECTED_TOTAL
from tablewash.plans.retail_preparation import AGE_LABELS, age_group
from tablewash.sources.tables import read_table


def _read_layoffs_history(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "layoffs_history")


def _read_retail_raw(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "retail_raw")


def filter_null(spark: SparkSession, source: str) -> DataFrame:
    """Return layoff events with a null date."""
    return _read_layoffs_history(spark, source).filter("event_date IS NULL")


def filter_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return multi-item or zero-price transactions by customers aged 60 or over."""
    return _read_retail_raw(spark, source).filter(
        "age >= 60 AND (quantity > 1 OR price_per_unit = 0)"
    )


def sort_rows(spark: SparkSession, source: str) -> DataFrame:
    """Sort layoff events by date descending, then company. The partition ID spreads ties across tasks to limit skew."""
    return _read_layoffs_history(spark, source).orderBy(
        desc("event_date"), collation_sort_key("company"), spark_partition_id()
    )


def month_key(spark: SparkSession, source: str) -> DataFrame:
    """Return the year-month key of each layoff event."""
    return _read_layoffs_history(spark, source).select(
        "company", "event_date", dates.month_key("event_date").alias("the_month_year")
    )


def year_of(spark: SparkSession, source: str) -> DataFrame:
    """Return the year of each layoff event."""
    return _read_layoffs_history(spark, source).selectExpr(
        "company", "event_date", "year(event_date) AS the_year"
    )


def project(spark: SparkSession, source: str) -> DataFrame:
    """Return each transaction's recorded total and expected total (quantity times unit price)."""
    expected_total_expr = f"cast({EXPECTED_TOTAL} AS decimal(38, 2)) AS expected_total"
    return _read_retail_raw(spark, source).selectExpr(
        "transaction_id",
        "quantity",
        "price_per_unit",
        "total_amount",
        expected_total_expr,
    )


def abs_diff(spark: SparkSession, source: str) -> DataFrame:
    """Return the absolute difference between each transaction's total and its quantity times unit price."""
    return _read_retail_raw(spark, source).selectExpr(
        "transaction_id", f"cast(abs({DIFFERENCE}) AS decimal(38, 2)) AS gap"
    )


def round_exact(spark: SparkSession, source: str) -> DataFrame:
    """Round each transaction's total to the nearest integer, with ties rounded away from zero."""
    return _read_retail_raw(spark, source).selectExpr(
        "transaction_id", "total_amount", "bigint(round(total_amount)) AS rounded"
    )


def exact_ratio(spark: SparkSession, source: str) -> DataFrame:
    """Return each transaction's implied unit price (total / quantity), or null if the quantity is zero."""
    implied_price = (
        numbers.exact_ratio("total_amount", "quantity", 2)
        .cast("decimal(12, 2)")
        .alias("implied_price")
    )
    return _read_retail_raw(spark, source).select(
        "transaction_id", "price_per_unit", implied_price
    )


def count_rows(spark: SparkSession, source: str) -> DataFrame:
    """Count layoff events per funding stage."""
    return summarize(
        _read_layoffs_history(spark, source), ["stage"], num_of_events=ROWS
    ).drop(key_of("stage"))


def count_distinct(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct locations per country."""
    locations = summarize(
        _read_layoffs_history(spark, source), ["country", "location"], rows=ROWS
    )
    countries = aggregate(
        locations,
        [key_of("country")],
        "min(country) AS country",
        "count(location) AS num_of_locations",
    )
    return countries.drop(key_of("country"))


def sum_by(spark: SparkSession, source: str) -> DataFrame:
    """Sum layoffs per country. The total is null if all of a country's headcounts are null."""
    countries = summarize(
        _read_layoffs_history(spark, source),
        ["country"],
        total_layoffs=total("total_laid_off"),
    )
    return countries.drop(key_of("country"))


def value_range(spark: SparkSession, source: str) -> DataFrame:
    """Return the minimum, maximum and range of layoff headcounts."""
    min_max = _read_layoffs_history(spark, source).selectExpr(
        "min(total_laid_off) AS minimum", "max(total_laid_off) AS maximum"
    )
    return min_max.selectExpr("*", "bigint(maximum) - minimum AS spread")


def group_by(spark: SparkSession, source: str) -> DataFrame:
    """Count events and sum layoffs per year and funding stage. Undated events are grouped under a null year."""
    events = _read_layoffs_history(spark, source).selectExpr(
        "*", "year(event_date) AS the_year"
    )
    groups = summarize(
        events,
        ["stage"],
        ["the_year"],
        num_of_events=ROWS,
        total_layoffs=total("total_laid_off"),
    )
    return groups.drop(key_of("stage"))


def having(spark: SparkSession, source: str) -> DataFrame:
    """Return companies with more than one layoff event."""
    companies = summarize(
        _read_layoffs_history(spark, source), ["company"], num_of_events=ROWS
    )
    return companies.filter("num_of_events > 1").drop(key_of("company"))


def dense_rank_by(spark: SparkSession, source: str) -> DataFrame:
    """Dense-rank countries by total layoffs, highest first."""
    return sum_by(spark, source).selectExpr(
        "*", "bigint(dense_rank() OVER (ORDER BY total_layoffs DESC)) AS layoff_rank"
    )


def share_within(spark: SparkSession, source: str) -> DataFrame:
    """Return each funding stage's percentage of events within each country."""
    groups = summarize(
        _read_layoffs_history(spark, source), ["country", "stage"], num_of_events=ROWS
    )
    share = numbers.percent_of_total("num_of_events", 2, within=[key_of("country")])
    return groups.select("country", "stage", "num_of_events", share.alias("percentage"))


def scalar_total(spark: SparkSession, source: str) -> DataFrame:
    """Return each country's undated event count and its percentage of all layoff events."""
    events = _read_layoffs_history(spark, source)
    undated_counts = summarize(
        events.filter("event_date IS NULL"), ["country"], undated_events=ROWS
    )
    share = numbers.percent("undated_events", "all_events", 4).alias("percentage")
    return with_scalar(
        undated_counts, events.selectExpr("count(*) AS all_events")
    ).select("country", "undated_events", share)


def with_collation(spark: SparkSession, source: str) -> DataFrame:
    """Count layoff events per location, grouping with Spark's native collation instead of a match key."""
    variant_counts = aggregate(
        _read_layoffs_history(spark, source), ["location"], "count(*) AS events"
    )
    collated = schema.with_collation(
        variant_counts.selectExpr("*", "location AS place"), "place"
    )
    return aggregate(
        collated, ["place"], "min(location) AS location", "sum(events) AS num_of_events"
    ).drop("place")


def _category_averages(spark: SparkSession, source: str) -> DataFrame:
    measures = {
        "revenue": total("total_amount"),
        "priced": Measure("count(total_amount)"),
    }
    categories = summarize(
        _read_retail_raw(spark, source), ["product_category"], **measures
    )
    return categories.select(
        "product_category",
        numbers.exact_ratio("revenue", "priced", 2).alias("avg_spending"),
    )


def avg_by(spark: SparkSession, source: str) -> DataFrame:
    """Return the average spend per category."""
    return _category_averages(spark, source).selectExpr(
        "product_category", "double(avg_spending) AS avg_spending"
    )


def cte_chain(spark: SparkSession, source: str) -> DataFrame:
    """Return each category's average spend and its percentage of the sum of all category averages."""
    averages = _category_averages(spark, source)
    return (
        with_scalar(averages, averages.selectExpr("sum(avg_spending) AS all_averages"))
        .withColumn("percentage", numbers.percent("avg_spending", "all_averages", 2))
        .selectExpr(
            "product_category", "double(avg_spending) AS avg_spending", "percentage"
        )
    )


def join_group_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue per category and gender with the category total. The inner join drops null categories."""
    join_key = key_of("product_category")
    groups = summarize(
        _read_retail_raw(spark, source),
        ["product_category", "gender"],
        revenue=total("total_amount"),
    )
    category_totals = aggregate(
        groups, [join_key], "cast(sum(revenue) AS decimal(38, 2)) AS category_total"
    )
    return groups.join(category_totals, join_key).selectExpr(
        "product_category",
        "gender",
        "cast(revenue AS decimal(38, 2)) AS total",
        "category_total",
    )


def join_grand_total(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's revenue and share of the total. There are too many customers for an unpartitioned window."""
    retail = _read_retail_raw(spark, source)
    customers = summarize(retail, ["customer_id"], revenue=total("total_amount"))
    return (
        with_scalar(customers, retail.selectExpr("sum(total_amount) AS all_revenue"))
        .withColumn("percentage", numbers.percent("revenue", "all_revenue", 4))
        .selectExpr(
            "customer_id", "cast(revenue AS decimal(38, 2)) AS total", "percentage"
        )
    )


def sort_by_enum(spark: SparkSession, source: str) -> DataFrame:
    """Count transactions per age group, sorted from youngest to oldest."""
    groups = aggregate(
        _read_retail_raw(spark, source),
        [age_group().alias("age_group")],
        "count(*) AS num_of_transactions",
    )
    return groups.orderBy(enum_ordinal("age_group", AGE_LABELS))
