"""Reports on prepared retail transactions.

Most reports take a ``sales`` DataFrame with three additive measures: ``transactions`` (row count),
``priced`` (count of non-null totals) and ``revenue`` (sum of totals). ``with_sales_measures`` adds them at
transaction grain and ``standard_reports`` pre-aggregates them by segment, so each report works both as a
standalone query and in a job that shares one table scan across reports.

Grouping on string columns is case- and accent-insensitive, and each group is labeled with its minimum
value. Duplicate rows are counted. Column names, including the ``catagory`` misspelling, are kept for
compatibility with downstream consumers.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tablewash.functions.dates import month_key
from tablewash.functions.labels import enum_ordinal
from tablewash.functions.matching import collation_sort_key, match_key
from tablewash.functions.numbers import exact_ratio, percent_of_total
from tablewash.operators.grouping import (
    ROWS,
    aggregate,
    first_flag_name,
    join_groups,
    key_of,
    flag_first_occurrences,
    summarize,
    total,
)
from tablewash.operators.parallelism import repartition_by_key
from tablewash.operators.sketches import quantile_sketch, summarize_sketches
from tablewash.plans.retail_preparation import AGE_LABELS, CATEGORY
from tablewash.sources.scratch import materialize

_HAS_GENDER_AND_CATEGORY = f"gender IS NOT NULL AND {CATEGORY} IS NOT NULL"
_TEXT_COLUMNS = (CATEGORY, "gender")


def with_sales_measures(prepared: DataFrame) -> DataFrame:
    return prepared.selectExpr(
        "*",
        "1L AS transactions",
        "bigint(total_amount IS NOT NULL) AS priced",
        "total_amount AS revenue",
    )


def _aggregate_sales(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    text_keys = [name for name in by if name in _TEXT_COLUMNS]
    exact_keys = [name for name in by if name not in _TEXT_COLUMNS]
    return summarize(
        sales,
        text_keys,
        exact_keys,
        **{name: total(name) for name in ("transactions", "priced", "revenue")},
    )


def _compute_shares(
    grouped_df: DataFrame,
    by: Sequence[str],
    measure: str,
    scale: int,
    aliases: tuple[str, str],
) -> DataFrame:
    """Return ``measure`` and its percentage of the partition total, named by ``aliases``.

    The total is partitioned by all ``by`` columns except the last.
    """
    partition_keys = [
        key_of(name) if name in _TEXT_COLUMNS else name for name in by[:-1]
    ]
    shares_df = grouped_df.withColumn(
        aliases[1], percent_of_total(measure, scale, partition_keys)
    )
    return shares_df.selectExpr(*by, f"{measure} AS {aliases[0]}", aliases[1])


def count_shares(
    sales: DataFrame, by: Sequence[str], scale: int, aliases: tuple[str, str]
) -> DataFrame:
    """Count transactions per group, with percentages partitioned by all ``by`` columns except the last."""
    return _compute_shares(
        _aggregate_sales(sales, by), by, "transactions", scale, aliases
    )


def average_shares(
    sales: DataFrame, by: Sequence[str], scale: int, aliases: tuple[str, str]
) -> DataFrame:
    """Return average spend per group, rounded to ``scale`` decimals, and its share of the summed averages.

    This compares spend per transaction across groups. It is not a share of revenue.
    """
    averages_df = _aggregate_sales(sales, by).withColumn(
        "average", exact_ratio("revenue", "priced", scale)
    )
    return _compute_shares(averages_df, by, "average", 2, aliases).withColumn(
        aliases[0], expr(f"double({aliases[0]})")
    )


def repeat_buyers(prepared: DataFrame) -> DataFrame:
    """Return customers with multiple transactions, by descending count. Null customer IDs form one group."""
    customers_df = summarize(
        prepared, ["customer_id"], num_of_transactions=ROWS
    ).filter("num_of_transactions > 1")
    return customers_df.selectExpr("customer_id", "num_of_transactions").orderBy(
        desc("num_of_transactions"), "customer_id"
    )


def age_range(sales: DataFrame) -> DataFrame:
    """Return the minimum age, maximum age and their difference, without excluding outliers."""
    return sales.selectExpr(
        "min(age) AS minimum",
        "max(age) AS maximum",
        "bigint(max(age)) - min(age) AS age_range",
    )


def gender_share(sales: DataFrame) -> DataFrame:
    """Return transaction count and share per gender, descending. Null genders count only toward the denominator."""
    shares_df = count_shares(
        sales, ["gender"], 2, ("transactions_by_gender", "percentage_of_total")
    )
    return shares_df.filter("gender IS NOT NULL").orderBy(
        desc("transactions_by_gender")
    )


def category_gender_share_all(sales: DataFrame) -> DataFrame:
    """Return the gender distribution per category, including null genders and categories."""
    shares_df = count_shares(
        sales,
        [CATEGORY, "gender"],
        2,
        ("total_transactions", "percentage_within_category"),
    )
    return shares_df.orderBy(collation_sort_key(CATEGORY))


def category_gender_share(sales: DataFrame) -> DataFrame:
    """Return the gender distribution per category, excluding null genders and categories."""
    aliases = ("transactions_by_catagory_and_gender", "percentage_of_catagory_total")
    shares_df = count_shares(
        sales.filter(_HAS_GENDER_AND_CATEGORY), [CATEGORY, "gender"], 2, aliases
    )
    return shares_df.orderBy(collation_sort_key(CATEGORY), desc(aliases[0]))


def category_gender_avg_share(sales: DataFrame) -> DataFrame:
    """Compare average spend by gender within each category, excluding null genders and categories."""
    aliases = ("avg_by_catagory_and_gender", "percentage_of_catagory_total")
    shares_df = average_shares(
        sales.filter(_HAS_GENDER_AND_CATEGORY), [CATEGORY, "gender"], 6, aliases
    )
    return shares_df.orderBy(collation_sort_key(CATEGORY), desc(aliases[0]))


def gender_avg_share(sales: DataFrame) -> DataFrame:
    """Compare average spend by gender, excluding null genders."""
    return average_shares(
        sales.filter("gender IS NOT NULL"),
        ["gender"],
        2,
        ("avg_spending", "percentage_of_total_avg"),
    )


def age_group_share(sales: DataFrame) -> DataFrame:
    """Return transaction count and share per age group. Null ages count only toward the denominator."""
    labeled_df = sales.withColumn("age_group", expr("if(age IS NULL, NULL, age_group)"))
    shares_df = count_shares(
        labeled_df, ["age_group"], 2, ("num_of_transactions", "percentage_per_grp")
    )
    return shares_df.filter("age_group IS NOT NULL")


def age_group_avg_share(sales: DataFrame) -> DataFrame:
    """Compare average spend by age group."""
    return average_shares(
        sales, ["age_group"], 6, ("average_per_group", "percentage_of_total_avg")
    )


def age_gender_avg_share(sales: DataFrame) -> DataFrame:
    """Compare average spend by gender within each age group, youngest group first."""
    shares_df = average_shares(
        sales,
        ["age_group", "gender"],
        2,
        ("average_per_group", "percentage_of_total_avg"),
    )
    return shares_df.orderBy(
        enum_ordinal("age_group", AGE_LABELS), collation_sort_key("gender")
    )


def quantity_gender_share(sales: DataFrame) -> DataFrame:
    """Return the gender distribution for each purchase quantity."""
    shares_df = count_shares(
        sales, ["quantity", "gender"], 4, ("num_of_transactions", "percentage")
    )
    return shares_df.orderBy("quantity", desc("num_of_transactions"))


def quantity_age_group_share(sales: DataFrame) -> DataFrame:
    """Return the age group distribution for each purchase quantity."""
    shares_df = count_shares(
        sales, ["quantity", "age_group"], 4, ("num_of_transactions", "percentage")
    )
    return shares_df.orderBy("quantity", desc("num_of_transactions"))


def category_revenue_share(sales: DataFrame) -> DataFrame:
    """Return revenue per category and its share of total revenue."""
    shares_df = _compute_shares(
        _aggregate_sales(sales, [CATEGORY]),
        [CATEGORY],
        "revenue",
        2,
        ("total", "percentage"),
    )
    return shares_df.withColumn("total", expr("cast(total AS decimal(38, 2))"))


def category_revenue_by_month(sales: DataFrame) -> DataFrame:
    """Return monthly revenue per category and its share of the monthly total, excluding null sale dates."""
    with_month_df = sales.selectExpr("*", "trunc(sale_date, 'month') AS month")
    shares_df = _aggregate_sales(with_month_df, ["month", CATEGORY]).withColumns(
        {
            "the_month_year": month_key("month"),
            "percentage": percent_of_total("revenue", 2, within=["month"]),
        }
    )
    return shares_df.filter("month IS NOT NULL").selectExpr(
        "the_month_year",
        f"{CATEGORY} AS product_category",
        "transactions AS num_of_transactions",
        "cast(revenue AS decimal(38, 2)) AS total",
        "percentage",
    )


def _grouping_sets_sql(dimensions: dict[str, list[str]]) -> str:
    """Build a SQL generator expression that emits one row per grouping set, with excluded dimensions set to null."""
    structs = []
    for mask in itertools.product([True, False], repeat=len(dimensions)):
        fields = [
            f"'{''.join(itertools.compress(dimensions, mask)) or 'all'}' AS grouped_by"
        ]
        for is_included, columns in zip(mask, dimensions.values()):
            fields += [
                f"{name if is_included else 'string(NULL)'} AS {name}"
                for name in columns
            ]
        structs.append(f"struct({', '.join(fields)})")
    return f"inline(array({', '.join(structs)}))"


def _count_segment_customers(prepared: DataFrame) -> DataFrame:
    """Count distinct customers per segment and subtotal, exploding partial counts rather than customer rows."""
    category_key = key_of(CATEGORY)
    gender_key = key_of("gender")
    keys = {
        "customer": match_key("customer_id"),
        category_key: match_key(CATEGORY),
        gender_key: match_key("gender"),
    }
    customer_segments_df = repartition_by_key(
        prepared.withColumns(keys).select(*keys, "age_group").distinct(),
        "customer",
        prepared.count(),
    )

    def get_columns(codes: str) -> list[str]:
        return [
            {"c": category_key, "g": gender_key, "a": "age_group"}[code]
            for code in codes
        ]

    flagged_df = flag_first_occurrences(
        customer_segments_df,
        "customer",
        get_columns("cga"),
        get_columns("ga"),
        get_columns("ac"),
    )
    count_entries = [
        f"'{codes or 'all'}', sum({first_flag_name('customer', get_columns(codes))})"
        for codes in ("cga", "cg", "ca", "ga", "c", "g", "a", "")
    ]
    segment_counts_df = aggregate(
        flagged_df, get_columns("cga"), f"map({', '.join(count_entries)}) AS counts"
    )
    exploded_df = segment_counts_df.selectExpr(
        "counts", _grouping_sets_sql({code: get_columns(code) for code in "cga"})
    )
    return aggregate(
        exploded_df,
        ["grouped_by", *get_columns("cga")],
        "coalesce(sum(counts[grouped_by]), 0) AS num_of_customers",
    )


def segment_summary(prepared: DataFrame) -> DataFrame:
    """Aggregate transactions, customers and revenue by category (c), gender (g) and age group (a), with all subtotals.

    A naive cube would shuffle every transaction eight times. Instead, sums are rolled up from the finest
    grain, and each customer's few distinct segments are co-located once and counted within the partition.
    """
    category_key = key_of(CATEGORY)
    gender_key = key_of("gender")
    segment_keys = ["grouped_by", category_key, gender_key, "age_group"]

    segment_sales_df = _aggregate_sales(
        with_sales_measures(prepared), [CATEGORY, "gender", "age_group"]
    )
    grouping_sets_expr = _grouping_sets_sql(
        {"c": [category_key, CATEGORY], "g": [gender_key, "gender"], "a": ["age_group"]}
    )
    totals_df = aggregate(
        segment_sales_df.selectExpr("transactions", "revenue", grouping_sets_expr),
        segment_keys,
        f"min({CATEGORY}) AS product_category",
        "min(gender) AS gender",
        "sum(transactions) AS num_of_transactions",
        "cast(sum(revenue) AS decimal(38, 2)) AS total",
    )

    return (
        join_groups(totals_df, _count_segment_customers(prepared), segment_keys)
        .selectExpr(
            "grouped_by",
            "product_category",
            "gender",
            "age_group",
            "num_of_transactions",
            "num_of_customers",
            "total",
        )
        .withColumn("percentage", percent_of_total("total", 2, within=["grouped_by"]))
    )


def spend_quantiles(prepared: DataFrame) -> DataFrame:
    """Return approximate quartiles and the 99th percentile of spend per age group and gender.

    Each quantile is an observed amount, not an interpolated one.
    """
    priced_df = prepared.filter("total_amount IS NOT NULL")
    cents_sketch = quantile_sketch("bigint(total_amount * 100)")
    sketches_df = summarize_sketches(
        priced_df,
        ["gender"],
        ["age_group"],
        num_of_transactions=ROWS,
        cents=cents_sketch,
    )
    quantile_exprs = [
        f"cast(kll_sketch_get_quantile_bigint(cents, {percentile / 100}D) * 0.01 AS decimal(12, 2)) AS p{percentile}"
        for percentile in (25, 50, 75, 99)
    ]
    return sketches_df.selectExpr(
        "age_group", "gender", "num_of_transactions", *quantile_exprs
    )


SEGMENT_REPORTS = [
    age_range,
    gender_share,
    category_gender_share_all,
    category_gender_share,
    category_gender_avg_share,
    gender_avg_share,
    age_group_share,
    age_group_avg_share,
    age_gender_avg_share,
    quantity_gender_share,
    quantity_age_group_share,
    category_revenue_share,
]
STANDARD_REPORTS = [report.__name__ for report in [repeat_buyers, *SEGMENT_REPORTS]]
LABEL_COLUMNS = {"customer_id", CATEGORY, "gender", "age_group", "quantity"}
"""Dimension columns of the standard reports. All other columns are measures."""


def standard_reports(prepared: DataFrame) -> dict[str, DataFrame]:
    """Return the thirteen standard reports, keyed by name. Twelve share one small materialized aggregate."""
    segments_df = materialize(
        aggregate(
            prepared,
            [CATEGORY, "gender", "age", "age_group", "quantity"],
            "count(*) AS transactions",
            "count(total_amount) AS priced",
            "sum(total_amount) AS revenue",
        )
    )
    segment_reports = {
        report.__name__: report(segments_df) for report in SEGMENT_REPORTS
    }
    return {repeat_buyers.__name__: repeat_buyers(prepared), **segment_reports}
