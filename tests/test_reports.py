"""Check all 21 standard reports against hand-calculated results on synthetic edge-case data."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tablewash.plans import layoff_reports, retail_reports
from tablewash.plans.retail_preparation import prepare
from tablewash.queries import discover_queries
from tablewash.sources.tables import read_table
from tests.rows import collect_multiset, make_layoff, make_sale, write_source

EVENT_FIELDS = [
    "company",
    "country",
    "industry",
    "total_laid_off",
    "event_date",
    "funds_raised_millions",
]
EVENTS = [
    ("Acme", "Norway", "Travel", 10, date(2022, 1, 5), 10),
    ("ACME", "Italy", "Retail", 30, date(2022, 1, 9), 11),
    ("Bolt", "Norway", "travel", 35, date(2023, 2, 1), 11),
    ("Cora", None, None, 5, date(2023, 3, 1), 4),
    ("Cora", "Norway", "Film", None, date(2024, 3, 1), None),
    (None, "Peru", None, 120, None, 3),
]
SALE_FIELDS = [
    "customer_id",
    "gender",
    "age",
    "product_category",
    "quantity",
    "total_amount",
]
SALES = [
    ("C1", "Female", 25, "Toys", 1, Decimal("1.00")),
    ("c1", "female", 18, "Toys", 1, Decimal("1.01")),
    ("C2", "Male", 20, "Toys", 1, Decimal("1.00")),
    (None, "Male", 60, "Books", 2, None),
    (None, None, None, "Toys", 2, Decimal("3.00")),
    ("C3", None, 17, None, None, Decimal("1.99")),
]

EXPECTED = {
    "layoffs_per_year": [(2022, 40), (2023, 40), (2024, None)],
    # The denominator is the 80 layoffs with a date, not all 200.
    "layoff_share_by_month": [
        ("2022-01", 40, 50),
        ("2023-02", 35, 44),
        ("2023-03", 5, 6),
        ("2024-03", None, None),
    ],
    "total_companies": [(3,)],
    "total_layoffs": [(200,)],
    # 62.5 and 22.5 both round up.
    "layoff_share_by_industry": [
        (None, 125, 63),
        ("Travel", 45, 23),
        ("Retail", 30, 15),
    ],
    # A company counts in each of its groups but only once in the denominator, so shares sum to over 100%.
    "company_share_by_country": [
        ("Norway", 3, 100),
        ("Italy", 1, 33),
        (None, 1, 33),
        ("Peru", 0, 0),
    ],
    "company_share_by_industry": [
        ("Travel", 2, 67),
        ("Retail", 1, 33),
        ("Film", 1, 33),
        (None, 1, 33),
    ],
    # Travel's 10.5 is rounded before ranking, so it ties with Retail.
    "industry_funding_rank": [
        ("Travel", 2, 21, 11, 1),
        ("Retail", 1, 11, 11, 1),
        (None, 1, 7, 7, 2),
        ("Film", 1, None, None, 3),
    ],
    "repeat_buyers": [("C1", 2), (None, 2)],
    "age_range": [(17, 60, 43)],
    # The denominator includes the two rows with a null gender.
    "gender_share": [("Female", 2, 33.33), ("Male", 2, 33.33)],
    "category_gender_share_all": [
        (None, None, 1, 100),
        ("Books", "Male", 1, 100),
        ("Toys", "Female", 2, 50),
        ("Toys", "Male", 1, 25),
        ("Toys", None, 1, 25),
    ],
    "category_gender_share": [
        ("Books", "Male", 1, 100),
        ("Toys", "Female", 2, 66.67),
        ("Toys", "Male", 1, 33.33),
    ],
    # At six decimal places the share is 1.005 / 2.005. At two, the average is rounded first, giving 1.01 / 2.01.
    "category_gender_avg_share": [
        ("Books", "Male", None, None),
        ("Toys", "Female", 1.005, 50.12),
        ("Toys", "Male", 1, 49.88),
    ],
    "gender_avg_share": [("Female", 1.01, 50.25), ("Male", 1, 49.75)],
    # The null age counts only toward the denominator here, but is grouped as N/A in the reports below.
    "age_group_share": [
        ("Young Adult", 3, 50),
        ("Senior", 1, 16.67),
        ("N/A", 1, 16.67),
    ],
    "age_group_avg_share": [
        ("Young Adult", 1.003333, 28.68),
        ("Senior", None, None),
        ("N/A", 2.495, 71.32),
    ],
    "age_gender_avg_share": [
        ("Young Adult", "Female", 1.01, 50.25),
        ("Young Adult", "Male", 1, 49.75),
        ("Senior", "Male", None, None),
        ("N/A", None, 2.5, 100),
    ],
    "quantity_gender_share": [
        (None, None, 1, 100),
        (1, "Female", 2, 66.6667),
        (1, "Male", 1, 33.3333),
        (2, "Male", 1, 50),
        (2, None, 1, 50),
    ],
    "quantity_age_group_share": [
        (None, "N/A", 1, 100),
        (1, "Young Adult", 3, 100),
        (2, "Senior", 1, 50),
        (2, "N/A", 1, 50),
    ],
    "category_revenue_share": [
        ("Toys", Decimal("6.01"), 75.13),
        ("Books", None, None),
        (None, Decimal("1.99"), 24.88),
    ],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(
        tmp_path_factory.mktemp("reports"),
        layoffs_history=[
            make_layoff(0, **dict(zip(EVENT_FIELDS, event))) for event in EVENTS
        ],
        retail_raw=[
            make_sale(index, **dict(zip(SALE_FIELDS, values)))
            for index, values in enumerate(SALES)
        ],
    )


@pytest.fixture(scope="module")
def from_summaries(spark, source) -> dict:
    events_df = read_table(spark, source, "layoffs_history")
    sales_df = prepare(read_table(spark, source, "retail_raw"))
    return layoff_reports.standard_reports(events_df) | retail_reports.standard_reports(
        sales_df
    )


def test_every_standard_report_has_expected_rows(from_summaries):
    assert from_summaries.keys() == EXPECTED.keys()


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows_standalone_and_in_job(
    spark, source, from_summaries, name
):
    assert collect_multiset(discover_queries()[name](spark, source)) == Counter(
        EXPECTED[name]
    )
    assert collect_multiset(from_summaries[name]) == Counter(EXPECTED[name])
