"""DuckDB SQL equivalents of the retail jobs, data quality checks and reports."""

from itertools import combinations

from tablewash.queries.common_sql import (
    AGE_GROUP,
    EXPECTED_TOTAL,
    iso_date,
    key,
    percent,
    ratio,
    unpivot_reports_sql,
    union_all,
)

PREPARE_RETAIL = f"""
SELECT transaction_id, customer_id, gender, age, product_category AS product_catagory, quantity, price_per_unit,
       total_amount, {iso_date("date_text")} AS sale_date, {AGE_GROUP} AS age_group
FROM retail_raw
"""

UPSERT_RETAIL_TRANSACTIONS = """
FROM retail_raw WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY loaded_at DESC, date_text DESC NULLS LAST, customer_id DESC NULLS LAST, gender DESC NULLS LAST,
             age DESC NULLS LAST, product_category DESC NULLS LAST, quantity DESC NULLS LAST,
             price_per_unit DESC NULLS LAST, total_amount DESC NULLS LAST
) = 1
"""

ENUM_COLUMN = f"""
SELECT transaction_id, age, nullif({AGE_GROUP}, 'N/A') AS age_group,
       list_position(['Young Adult', 'Adult', 'Middle Age', 'Senior'], age_group) AS member_no
FROM retail_raw
"""

CHECK_PRODUCT = f"""
SELECT transaction_id, quantity, price_per_unit, total_amount, ({EXPECTED_TOTAL})::DECIMAL(38, 2) AS expected_total
FROM retail_raw WHERE abs(total_amount - expected_total) > 0.01
"""

_FAILED_ROWS = {
    "null_id": "count(*) - count(transaction_id)",
    "repeated_id": "count(transaction_id) - count(DISTINCT transaction_id)",
    "unreadable_date": f"count(*) - count({iso_date('date_text')})",
    "missing_gender": "count(*) - count(nullif(gender, ''))",
    "missing_category": "count(*) - count(nullif(product_category, ''))",
    "age_outside_groups": "count(*) - count(*) FILTER (age >= 18)",
    "total_unchecked": f"count(*) - count(total_amount - {EXPECTED_TOTAL})",
    "total_mismatch": f"count(*) FILTER (abs(total_amount - {EXPECTED_TOTAL}) > 0.01)",
}

RETAIL_QUALITY_SCORECARD = union_all(
    f"""SELECT '{name}' AS check_name, {failed_count_sql} AS failed_rows, count(*) AS total_rows,
               {percent("failed_rows", "total_rows", 4)} AS failed_percentage
        FROM retail_raw"""
    for name, failed_count_sql in _FAILED_ROWS.items()
)

CUSTOMER_CONFLICTS = f"""
SELECT min(customer_id) AS customer_id, count(*) AS num_of_transactions,
       count(DISTINCT {key("nullif(gender, '')")}) AS genders, min(age) AS min_age, max(age) AS max_age
FROM retail_raw WHERE customer_id IS NOT NULL GROUP BY {key("customer_id")}
HAVING genders > 1 OR max_age::BIGINT - min_age > 2
"""

REPEAT_BUYERS = f"""
SELECT min(customer_id) AS customer_id, count(*) AS num_of_transactions
FROM retail_raw GROUP BY {key("customer_id")} HAVING count(*) > 1
"""

AGE_RANGE = "SELECT min(age) AS minimum, max(age) AS maximum, max(age)::BIGINT - min(age) AS age_range FROM retail_raw"

_TOTAL_ROW_COUNT = "SELECT count(*) FROM retail_raw"
_HAS_GENDER_AND_CATEGORY = "gender IS NOT NULL AND product_catagory IS NOT NULL"
_REVENUE = "sum(total_amount)::DECIMAL(38, 2)"


def _avg_spend_sql(scale: int) -> str:
    return ratio("sum(total_amount)", "count(total_amount)", scale)


def _shares_sql(
    by: str,
    measure: str,
    select_expr: str,
    share_col: str,
    scale: int = 2,
    where: str = "true",
    whole: str = "",
) -> str:
    """Build a query for ``measure`` per group and its percentage of the denominator ``whole``.

    ``whole`` defaults to the sum of the measure, partitioned by the first grouping column if there are several.
    """
    columns = by.split()
    group_keys = [name if name == "quantity" else key(name) for name in columns]
    whole = (
        whole
        or f"sum(measure) OVER ({f'PARTITION BY {group_keys[0]}' if len(group_keys) > 1 else ''})"
    )
    return f"""
    SELECT {", ".join(columns)}, {select_expr}, {percent("measure", whole, scale)} AS {share_col}
    FROM (SELECT {", ".join(f"min({name}) AS {name}" for name in columns)}, {measure} AS measure
          FROM ({PREPARE_RETAIL}) WHERE {where} GROUP BY {", ".join(group_keys)})
    """


GENDER_SHARE = _shares_sql(
    "gender",
    "count(*)",
    "measure AS transactions_by_gender",
    "percentage_of_total",
    where="gender IS NOT NULL",
    whole=_TOTAL_ROW_COUNT,
)

CATEGORY_GENDER_SHARE_ALL = _shares_sql(
    "product_catagory gender",
    "count(*)",
    "measure AS total_transactions",
    "percentage_within_category",
)

CATEGORY_GENDER_SHARE = _shares_sql(
    "product_catagory gender",
    "count(*)",
    "measure AS transactions_by_catagory_and_gender",
    "percentage_of_catagory_total",
    where=_HAS_GENDER_AND_CATEGORY,
)

CATEGORY_GENDER_AVG_SHARE = _shares_sql(
    "product_catagory gender",
    _avg_spend_sql(6),
    "measure::DOUBLE AS avg_by_catagory_and_gender",
    "percentage_of_catagory_total",
    where=_HAS_GENDER_AND_CATEGORY,
)

GENDER_AVG_SHARE = _shares_sql(
    "gender",
    _avg_spend_sql(2),
    "measure::DOUBLE AS avg_spending",
    "percentage_of_total_avg",
    where="gender IS NOT NULL",
)

AGE_GROUP_SHARE = _shares_sql(
    "age_group",
    "count(*)",
    "measure AS num_of_transactions",
    "percentage_per_grp",
    where="age IS NOT NULL",
    whole=_TOTAL_ROW_COUNT,
)

AGE_GROUP_AVG_SHARE = _shares_sql(
    "age_group",
    _avg_spend_sql(6),
    "measure::DOUBLE AS average_per_group",
    "percentage_of_total_avg",
)

AGE_GENDER_AVG_SHARE = _shares_sql(
    "age_group gender",
    _avg_spend_sql(2),
    "measure::DOUBLE AS average_per_group",
    "percentage_of_total_avg",
)

QUANTITY_GENDER_SHARE = _shares_sql(
    "quantity gender", "count(*)", "measure AS num_of_transactions", "percentage", 4
)

QUANTITY_AGE_GROUP_SHARE = _shares_sql(
    "quantity age_group", "count(*)", "measure AS num_of_transactions", "percentage", 4
)

CATEGORY_REVENUE_SHARE = _shares_sql(
    "product_catagory", _REVENUE, "measure AS total", "percentage"
)

CATEGORY_REVENUE_BY_MONTH = f"""
SELECT *, {percent("total", "sum(total) OVER (PARTITION BY the_month_year)", 2)} AS percentage
FROM (SELECT strftime(sale_date, '%Y-%m') AS the_month_year, min(product_catagory) AS product_category,
             count(*) AS num_of_transactions, {_REVENUE} AS total
      FROM ({PREPARE_RETAIL}) WHERE sale_date IS NOT NULL GROUP BY 1, {key("product_catagory")})
"""


def _segment_summary_sql(grouping_set: str) -> str:
    columns = {"c": "product_category", "g": "gender", "a": "age_group"}
    dimension_exprs = [
        f"{f'min({name})' if code in grouping_set else 'NULL::VARCHAR'} AS {name}"
        for code, name in columns.items()
    ]
    return f"""
    SELECT '{grouping_set or "all"}' AS grouped_by, {", ".join(dimension_exprs)}, count(*) AS num_of_transactions,
           count(DISTINCT {key("customer_id")}) AS num_of_customers, {_REVENUE} AS total,
           {percent(_REVENUE, "SELECT sum(total_amount) FROM retail_raw", 2)} AS percentage
    FROM (SELECT *, {AGE_GROUP} AS age_group FROM retail_raw)
    GROUP BY {key(*[columns[code] for code in grouping_set]) or "()"} HAVING count(*) > 0
    """


RETAIL_SEGMENT_SUMMARY = union_all(
    _segment_summary_sql("".join(subset))
    for size in range(4)
    for subset in combinations("cga", size)
)

_REPORTS = {
    "repeat_buyers": (REPEAT_BUYERS, "customer_id"),
    "age_range": (AGE_RANGE, ""),
    "gender_share": (GENDER_SHARE, "gender"),
    "category_gender_share_all": (CATEGORY_GENDER_SHARE_ALL, "product_catagory gender"),
    "category_gender_share": (CATEGORY_GENDER_SHARE, "product_catagory gender"),
    "category_gender_avg_share": (CATEGORY_GENDER_AVG_SHARE, "product_catagory gender"),
    "gender_avg_share": (GENDER_AVG_SHARE, "gender"),
    "age_group_share": (AGE_GROUP_SHARE, "age_group"),
    "age_group_avg_share": (AGE_GROUP_AVG_SHARE, "age_group"),
    "age_gender_avg_share": (AGE_GENDER_AVG_SHARE, "age_group gender"),
    "quantity_gender_share": (QUANTITY_GENDER_SHARE, "quantity gender"),
    "quantity_age_group_share": (QUANTITY_AGE_GROUP_SHARE, "quantity age_group"),
    "category_revenue_share": (CATEGORY_REVENUE_SHARE, "product_catagory"),
}

RETAIL_REPORT_JOB = unpivot_reports_sql(_REPORTS, ["label_1", "label_2"], "DOUBLE")
