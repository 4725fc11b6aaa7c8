"""Test approximate aggregations and sampling against exact results."""

import math
from bisect import bisect_left, bisect_right
from statistics import mean

import pytest

from tablewash.operators.sketches import (
    column_cardinality,
    heavy_hitters,
    sample_per_group,
)
from tablewash.plans.retail_reports import spend_quantiles
from tablewash.queries import estimates
from tablewash.queries.common_sql import AGE_GROUP, key
from tablewash.sources.tables import TABLES, read_table
from tests.comparison import connect_duckdb
from tests.rows import collect_multiset


@pytest.fixture(params=["medium_source", "odd_source", "empty_source"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(source: str, sql: str) -> list[tuple]:
    connection = connect_duckdb(source)
    return connection.sql(sql).fetchall()


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_company_share_is_within_tolerance(spark, source):
    counts_sql = f"count(*), count(DISTINCT {key('company')}) FROM layoffs_history"
    queries = [
        f"SELECT '{name}', min({name}), {counts_sql} GROUP BY {key(name)}"
        for name in ("country", "industry")
    ]
    expected = run_reference_sql(
        source, " UNION ALL ".join([*queries, f"SELECT 'all', NULL, {counts_sql}"])
    )
    actual = {
        row[:2]: row for row in estimates.approx_company_share(spark, source).collect()
    }
    assert {group: row[2:4] for group, row in actual.items()} == {
        row[:2]: (row[2], approx_count(row[3])) for row in expected
    }
    total = actual["all", None].approx_companies
    for row in actual.values():
        assert row.approx_percentage == (
            pytest.approx(100 * row.approx_companies / total) if total else None
        )


def test_approx_column_cardinality_is_within_tolerance(spark, source):
    expected = {}
    for table in ("layoffs_raw", "retail_raw"):
        for name, data_type in TABLES[table].items():
            expr = key(name) if data_type == "string" else name
            [(non_null, distinct)] = run_reference_sql(
                source, f"SELECT count({name}), count(DISTINCT {expr}) FROM {table}"
            )
            expected[table, name] = (non_null, approx_count(distinct))
    assert {
        row[:2]: row[2:]
        for row in estimates.approx_column_cardinality(spark, source).collect()
    } == expected


def test_cardinality_exceeding_sketch_bucket_count(spark):
    df = spark.range(1_000_000).selectExpr("id", "string(NULL) AS nothing")
    assert column_cardinality(df).collect() == [
        ("id", 1_000_000, approx_count(1_000_000)),
        ("nothing", 0, 0),
    ]


def test_spend_quantiles_are_input_values_within_rank_tolerance(spark, source):
    sql = f"""SELECT {AGE_GROUP}, min(gender), list(total_amount ORDER BY total_amount)
              FROM retail_raw WHERE total_amount IS NOT NULL GROUP BY 1, {key("gender")}"""
    amounts_by_group = {row[:2]: row[2] for row in run_reference_sql(source, sql)}
    actual = estimates.approx_spend_quantiles(spark, source).collect()
    assert {row[:2]: row.num_of_transactions for row in actual} == {
        group: len(amounts) for group, amounts in amounts_by_group.items()
    }
    for row in actual:
        amounts, n = amounts_by_group[row[:2]], row.num_of_transactions
        assert list(row[3:]) == sorted(row[3:])
        for quantile, amount in zip((0.25, 0.5, 0.75, 0.99), row[3:]):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tol = 0.005 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tol <= quantile * n <= max_rank + tol
            )


def test_quantiles_when_input_exceeds_sketch_capacity(spark):
    amount_expr = "cast(id * 7919 % 500000 AS decimal(12, 2)) AS total_amount"
    sales_df = spark.range(500_000, numPartitions=8).selectExpr(
        "'Adult' AS age_group", "'Male' AS gender", amount_expr
    )
    actual = [float(quantile) for quantile in spend_quantiles(sales_df).first()[3:]]
    assert actual == pytest.approx(
        [125_000, 250_000, 375_000, 495_000], abs=0.001 * 500_000
    )


def test_heavy_buyers_have_exact_counts_and_meet_frequency_thresholds(spark, source):
    sql = f"""SELECT min(customer_id), count(*)
              FROM retail_raw WHERE customer_id IS NOT NULL GROUP BY {key("customer_id")}"""
    counts = dict(run_reference_sql(source, sql))
    total = sum(counts.values())
    actual = estimates.approx_heavy_buyers(spark, source).collect()
    assert {row.customer_id for row in actual} >= {
        name for name, count in counts.items() if count >= 0.002 * total
    }
    assert all(
        row[1:] == (counts[row.customer_id], total) and row[1] >= 0.001 * total
        for row in actual
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    expr = "CASE WHEN id % 500 = 0 THEN 'at the bound' WHEN id % 1500 = 1 THEN 'below half' ELSE string(id) END AS name"
    assert heavy_hitters(
        spark.range(600_000).selectExpr(expr), "name", 0.002
    ).collect() == [("at the bound", 1200, 600_000)]


def test_review_sample_is_complete_and_unbiased(spark, source):
    sql = f"SELECT list(src_id ORDER BY src_id) FROM layoffs_raw GROUP BY {key('country')}"
    groups = [ids for [ids] in run_reference_sql(source, sql)]
    sampled = {
        row.src_id: row.group_rows
        for row in estimates.review_sample(spark, source).collect()
    }
    relative_ranks = []
    for ids in groups:
        assert [sampled[src_id] for src_id in ids if src_id in sampled] == [
            len(ids)
        ] * min(10, len(ids))
        relative_ranks += [
            (rank + 0.5) / len(ids)
            for rank, src_id in enumerate(ids)
            if src_id in sampled
        ]
    assert not relative_ranks or abs(mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(relative_ranks)
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, small_source):
    raw_df = read_table(spark, small_source, "layoffs_raw")
    baseline, repartitioned, reseeded = (
        collect_multiset(sample_per_group(df, "country", "src_id", 3, seed))
        for df, seed in [(raw_df, 0), (raw_df.repartition(7), 0), (raw_df, 1)]
    )
    assert baseline == repartitioned != reseeded
