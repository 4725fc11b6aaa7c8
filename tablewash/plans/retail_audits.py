"""Data quality checks on retail transactions."""

from pyspark.sql import DataFrame

from tablewash.functions.dates import parse_date_iso
from tablewash.functions.matching import match_key
from tablewash.operators.grouping import aggregate
from tablewash.operators.profiling import build_quality_scorecard
from tablewash.plans.retail_preparation import NO_AGE_GROUP, age_group

# SQL expressions to check that a total equals quantity times price, to within one cent. All use exact arithmetic.
EXPECTED_TOTAL = "quantity * price_per_unit"
DIFFERENCE = f"(total_amount - {EXPECTED_TOTAL})"
UNCHECKED = "quantity IS NULL OR price_per_unit IS NULL OR total_amount IS NULL"
MISMATCHED = f"abs({DIFFERENCE}) > 0.01"


def mismatched_totals(transactions: DataFrame) -> DataFrame:
    """Return transactions whose total differs from quantity times price by more than one cent."""
    return transactions.filter(MISMATCHED).selectExpr(
        "transaction_id",
        "quantity",
        "price_per_unit",
        "total_amount",
        f"cast({EXPECTED_TOTAL} AS decimal(38, 2)) AS expected_total",
    )


def quality_scorecard(raw: DataFrame) -> DataFrame:
    """Count the raw rows that fail each data quality check. A row may fail several."""
    return build_quality_scorecard(
        raw.withColumns(
            {"sale_date": parse_date_iso("date_text"), "age_group": age_group()}
        ),
        row_checks={
            "null_id": "transaction_id IS NULL",
            "unreadable_date": "sale_date IS NULL",
            "missing_gender": "gender IS NULL OR gender = ''",
            "missing_category": "product_category IS NULL OR product_category = ''",
            "age_outside_groups": f"age_group = '{NO_AGE_GROUP}'",
            "total_unchecked": UNCHECKED,
            "total_mismatch": MISMATCHED,
        },
        table_checks={
            "repeated_id": raw.selectExpr(
                "count(transaction_id) - count(DISTINCT transaction_id)"
            )
        },
    )


def customer_conflicts(transactions: DataFrame, max_age_gap: int = 2) -> DataFrame:
    """Return customers recorded with multiple genders, or with ages more than ``max_age_gap`` years apart."""
    keyed = transactions.filter("customer_id IS NOT NULL").withColumns(
        {"customer_key": match_key("customer_id"), "gender_key": match_key("gender")}
    )
    customers = aggregate(
        keyed,
        ["customer_key"],
        "min(customer_id) AS customer_id",
        "count(*) AS num_of_transactions",
        "count(DISTINCT if(gender = '', NULL, gender_key)) AS genders",
        "min(age) AS min_age",
        "max(age) AS max_age",
    )
    return customers.filter(
        f"genders > 1 OR bigint(max_age) - min_age > {max_age_gap:d}"
    ).drop("customer_key")
