"""Tests for result ordering and the physical plan properties that determine query scalability."""

import re

import pytest

from tablewash.functions.matching import collation_sort_key
from tablewash.operators.grouping import count_distinct_collated
from tablewash.plans import layoff_reports
from tablewash.queries import discover_queries
from tablewash.queries.common_sql import key
from tablewash.settings import ROWS_PER_TASK
from tests.comparison import assert_matches_sql, connect_duckdb, get_reference_sql
from tests.rows import collect_multiset, make_sale, write_source

QUERIES = discover_queries()
_AGE_ORDER = (
    "list_position(['Young Adult', 'Adult', 'Middle Age', 'Senior', 'N/A'], age_group)"
)
_CATEGORY_ORDER = f"{key('product_catagory')} NULLS FIRST"
SORT_ORDERS = {
    "layoffs_per_year": "the_year",
    "layoff_share_by_month": "percentage DESC NULLS LAST",
    "layoff_share_by_industry": "total_layoffs DESC",
    "company_share_by_country": "num_of_companies DESC",
    "company_share_by_industry": "num_of_companies DESC",
    "repeat_buyers": "num_of_transactions DESC",
    "gender_share": "transactions_by_gender DESC",
    "category_gender_share_all": _CATEGORY_ORDER,
    "category_gender_share": f"{_CATEGORY_ORDER}, transactions_by_catagory_and_gender DESC",
    "category_gender_avg_share": f"{_CATEGORY_ORDER}, avg_by_catagory_and_gender DESC NULLS LAST",
    "age_gender_avg_share": f"{_AGE_ORDER}, {key('gender')} NULLS FIRST",
    "quantity_gender_share": "quantity NULLS FIRST, num_of_transactions DESC",
    "quantity_age_group_share": "quantity NULLS FIRST, num_of_transactions DESC",
    "distinct_pairs": f"{key('country')} NULLS FIRST",
    "sorted_company_list": "position",
    "preview": "src_id",
    "sort_by_enum": _AGE_ORDER,
    "sort_rows": f"event_date DESC NULLS LAST, {key('company')} NULLS FIRST",
}


@pytest.mark.parametrize("name", SORT_ORDERS)
def test_results_follow_expected_sort_order(spark, small_source, name):
    connection = connect_duckdb(small_source)
    ranked = connection.sql(
        f"SELECT *, rank() OVER (ORDER BY {SORT_ORDERS[name]}) FROM ({get_reference_sql(QUERIES[name])})"
    )
    rank_by_row = {row[:-1]: row[-1] for row in ranked.fetchall()}
    ranks = [
        rank_by_row[tuple(row)] for row in QUERIES[name](spark, small_source).collect()
    ]
    assert ranks == sorted(ranks)


@pytest.fixture
def plan_of(spark, small_source, capsys):
    def explain_query(name: str) -> str:
        QUERIES[name](spark, small_source).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name",
    [
        "missing_profile",
        "missing_rows",
        "missingness_dependence",
        "gender_share",
        "trim_audit",
        "approx_company_share",
    ],
)
def test_multi_column_queries_and_totals_use_single_scan(plan_of, name):
    assert plan_of(name).count("ReadSchema") == 1


def test_reports_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<gender:string>" in plan_of("gender_share")
    plan = plan_of("layoffs_per_year")
    assert (
        "ReadSchema: struct<total_laid_off:int,event_date:date>" in plan
        and "IsNotNull(event_date)" in plan
    )


def test_drop_duplicates_partially_aggregates_before_single_shuffle(plan_of):
    plan = plan_of("drop_duplicates")
    assert "partial_min_by" in plan and len(re.findall(r"\) Exchange", plan)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "company_share_by_country",
        "reconcile_counts",
        "retail_segment_summary",
        "donor_pairs",
        "garbled_locations",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python", plan_of(name))


@pytest.mark.parametrize("rows", [200, 400])
def test_segment_summary_scales_partitions_without_expanding_customers_per_subtotal(
    spark, tmp_path, capsys, rows
):
    session = spark.newSession()
    query = QUERIES["retail_segment_summary"]
    session.conf.set(ROWS_PER_TASK.key, 20)
    # Synthetic customers with purchases in multiple segments.
    sales = [
        make_sale(
            n,
            customer_id=[f"c{n % 13}", f"C{n % 17}", "WALK-IN", f"c{n}", None][n % 5],
            product_category=["Café", "CAFE", "Toys", "", None, "Books", "Toys "][
                n % 7
            ],
            gender=["Female", "Male", None][n % 3],
            age=[20, 30, 70, None][n % 4],
        )
        for n in range(rows)
    ]
    source = write_source(tmp_path, retail_raw=sales)
    summary_df = query(session, source)
    summary_df.explain()
    plan = capsys.readouterr().out
    assert re.search(rf"hashpartitioning\(customer#\d+, {rows // 20}\)", plan)
    assert not re.search(r"keys=\[customer#\d+, grouped_by", plan)
    assert_matches_sql(summary_df, get_reference_sql(query), source)


def test_company_reports_count_companies_without_extra_shuffle(spark, capsys):
    # Synthetic companies, each spanning multiple countries and industries.
    companies = ["Café", "CAFE", "Bolt", "Bolt ", "", None, "東京"]
    countries = ["Peru", "PERÚ", "Italy", "", None]
    industries = ["Film", "film", "Travel", None]
    rows = [
        (companies[n % 7], countries[n % 5], industries[n % 4], n, n % 3)
        for n in [*range(24), 0, 1]
    ]
    events_df = spark.createDataFrame(
        [*rows, (None, "Chad", "Mining", None, None)],
        "company string, country string, industry string, total_laid_off int, funds_raised_millions int",
    )
    reports = layoff_reports.company_reports(events_df)
    for name in (
        "company_share_by_country",
        "company_share_by_industry",
        "industry_funding_rank",
    ):
        reports[name].explain()
        assert not re.search(
            r"hashpartitioning\([^)]*(company|counted)", capsys.readouterr().out
        )
    for report in layoff_reports.COMPANY_REPORTS:
        assert collect_multiset(reports[report.__name__]) == collect_multiset(
            report(events_df)
        )
    rank = layoff_reports.company_layoff_rank
    assert collect_multiset(
        rank(layoff_reports.company_totals(events_df))
    ) == collect_multiset(rank(events_df))


@pytest.mark.parametrize(
    "odd", ["a’b", "ß", "é", "l·l", "a\u200b", "Ab", "a\tb", "㎏", "a😀", None]
)
def test_count_distinct_collated_matches_collation_key_count(spark, odd):
    texts = [
        "",
        " ",
        "a",
        "a ",
        "ab",
        "a'b",
        "a b",
        "e",
        "kg",
        "ll",
        "ss",
        "あ",
        "ア",
        odd,
    ]
    keys_df = spark.createDataFrame([(text,) for text in texts], "key string")
    expected = keys_df.dropna().select(collation_sort_key("key")).distinct().count()
    assert count_distinct_collated(keys_df, "key", "keys").collect() == [(expected,)]
