import random
from collections import Counter

import pytest
from pyspark.sql.functions import collect_list, desc, expr, lit, spark_partition_id

from tablewash.operators import schema
from tablewash.operators.components import connected_components
from tablewash.operators.duplicates import (
    drop_duplicates,
    number_duplicates,
    reconcile_counts,
)
from tablewash.operators.joins import (
    find_hot_keys,
    fits_broadcast,
    salted_join,
    lookup_join,
)
from tablewash.operators.parallelism import run_concurrently, spread
from tablewash.operators.profiling import missing_profile, missing_rows
from tablewash.operators.ranking import dense_rank_desc, number_rows
from tablewash.operators.rewrites import delete_where, update_where
from tablewash.settings import BROADCAST_BYTES
from tablewash.sources.scratch import materialize
from tests.rows import collect_multiset


def max_partition_fraction(df) -> float:
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


def make_skewed_df(session, num_rows=4000):
    """Build a skewed DataFrame in which 90% of the keys are 0 and 1% are null."""
    key_expr = "CASE WHEN id % 10 > 0 THEN 0 WHEN id % 100 > 0 THEN id END AS key"
    return session.range(num_rows, numPartitions=16).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(large_scale, how):
    df = make_skewed_df(large_scale, 500)
    lookup_df = large_scale.sql(
        "VALUES (0L, 'a'), (0L, 'b'), (10L, 'c'), (NULL, 'd') AS t(key, value)"
    )
    assert collect_multiset(
        salted_join(df, lookup_df, ["key"], how)
    ) == collect_multiset(df.join(lookup_df, "key", how))


def test_salted_join_distributes_identical_rows_across_partitions(large_scale):
    df = make_skewed_df(large_scale).drop("id")
    lookup_df = df.groupBy("key").count()
    assert max_partition_fraction(df.join(lookup_df, "key")) > 0.9
    assert max_partition_fraction(salted_join(df, lookup_df, ["key"])) < 0.5


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


def test_find_hot_keys_detects_skew_from_sample(spark):
    df = spark.range(1_200_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key")
    assert collect_multiset(
        df.filter(find_hot_keys(df, ["key"]).condition).distinct()
    ) == {(-1,): 1}
    assert find_hot_keys(df.filter("key >= 0"), ["key"]) is None


def test_lookup_join_broadcasts_only_below_size_threshold(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, 10_000)
    narrow_df, wide_df = (
        session.range(10).selectExpr("id", f"repeat('x', {width}) AS text")
        for width in (10, 10_000)
    )
    assert fits_broadcast(narrow_df) and not fits_broadcast(wide_df)
    plans = [
        lookup_join(session.range(100), df, ["id"])._jdf.queryExecution().toString()
        for df in (narrow_df, wide_df)
    ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_number_duplicates_distributes_hot_key_across_partitions(large_scale):
    df = make_skewed_df(large_scale).selectExpr("xxhash64(id) AS row_id", "key")
    numbered_df = number_duplicates(df, ["key"], "row_id")
    window = "OVER (PARTITION BY key ORDER BY row_id)"
    assert collect_multiset(numbered_df) == collect_multiset(
        df.selectExpr(f"row_number() {window}", f"min(row_id) {window}", "*")
    )
    assert max_partition_fraction(numbered_df) < 0.4


def test_reconcile_counts_detects_incorrect_deduplication(spark):
    df = spark.sql(
        "VALUES (1, 'a'), (2, 'Á'), (3, 'b'), (4, NULL), (5, NULL), (6, '') AS t(row_id, name)"
    )
    deduped_df = drop_duplicates(df, ["name"], "row_id")
    assert (
        collect_multiset(deduped_df)
        == collect_multiset(drop_duplicates(deduped_df, ["name"], "row_id"))
        == collect_multiset(df.filter("row_id IN (1, 3, 4, 6)"))
    )
    assert reconcile_counts(df, deduped_df, ["name"]).first() == (6, 2, 4, True)
    assert reconcile_counts(
        df, deduped_df.filter("name IS NOT NULL"), ["name"]
    ).first() == (6, 2, 3, False)


def test_row_numbers_and_ranks_are_global_across_partitions(large_scale):
    df = large_scale.range(1000).selectExpr("id", "nullif(id % 50, 7) AS score")
    assert collect_multiset(number_rows(df, "place", desc("id"))) == collect_multiset(
        df.selectExpr("1000 - id", "*")
    )
    expected_df = df.selectExpr(
        "*", "dense_rank() OVER (ORDER BY score DESC NULLS LAST)"
    )
    assert collect_multiset(dense_rank_desc(df, "score", "rank")) == collect_multiset(
        expected_df
    )


def test_connected_components_finds_chain_star_and_isolated_pairs(spark):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    nodes = rng.sample(range(-(10**12), 10**12), 700)
    chain = nodes[:500]
    star = nodes[500:680]
    pairs = list(zip(nodes[680::2], nodes[681::2]))
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *pairs,
        *pairs,
    ]
    rng.shuffle(edges)
    components_df = connected_components(
        session.createDataFrame(edges, "a bigint, b bigint")
    )
    actual = [
        sorted(row[1])
        for row in components_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    ]
    assert sorted(actual) == sorted(map(sorted, [chain, star, *pairs]))


def test_update_and_delete_skip_rows_with_null_condition(spark):
    df = spark.sql("VALUES (1, 'a'), (5, 'b'), (NULL, 'c') AS t(n, label)")
    assert collect_multiset(
        update_where(df, "label", lit("z"), expr("n > 2"))
    ) == Counter([(1, "a"), (5, "z"), (None, "c")])
    assert collect_multiset(delete_where(df, expr("n > 2"))) == Counter(
        [(1, "a"), (None, "c")]
    )


def test_missing_value_detection_depends_on_data_type(spark):
    df = spark.sql(
        "VALUES ('', 0, date'2020-01-01'), ('0', 1, NULL) AS t(text, number, day)"
    )
    assert {row[0] for row in missing_rows(df, df.columns).collect()} == {
        "text",
        "number",
        "day",
    }
    assert missing_rows(df, ["number"], zero_is_missing=False).isEmpty()


def test_exactly_seventy_percent_missing_is_not_sparse(spark):
    df = spark.range(10_000_000).selectExpr(
        "if(id < 7000000, NULL, 1) AS at", "if(id < 7000001, NULL, 1) AS above"
    )
    profile_df = missing_profile(df, df.columns).select(
        "column_name", "missing_percentage", "is_sparse"
    )
    assert collect_multiset(profile_df) == Counter(
        [("at", 70.0, False), ("above", 70.0, True)]
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda df: schema.drop_columns(df, "nmae"),
        lambda df: schema.rename_columns(df, {"nmae": "label"}),
        lambda df: schema.rename_columns(df, {"name": "ID"}),
        lambda df: schema.validate_columns(df, {"id": "string"}, "t"),
        lambda df: schema.validate_columns_by_position(
            df, {"a": "string", "b": "bigint"}, "t"
        ),
        lambda df: schema.validate_columns_by_position(
            df, {"a": "int", "b": "string"}, "t"
        ),
        lambda df: schema.validate_columns_by_position(df, {"a": "bigint"}, "t"),
        lambda df: missing_rows(df, ["name; DROP TABLE t"]),
    ],
)
def test_unknown_or_incompatible_columns_raise_schema_error(spark, change):
    with pytest.raises(schema.SchemaError):
        change(spark.sql("SELECT 1L AS id, 'a' AS name"))


def test_columns_with_spaces_can_be_renamed_and_cast(spark):
    df = spark.sql("SELECT '7' AS `Total Amount`, 'x' AS note")
    assert schema.rename_columns(
        df, {"Total Amount": "note", "note": "Total Amount"}
    ).columns == ["note", "Total Amount"]
    assert schema.retype_column(
        schema.retype_column(df, "Total Amount", "int"), "note", "int"
    ).first() == (7, None)
    with pytest.raises(Exception, match="note is not int: x"):
        schema.retype_column(df, "note", "int", strict=True).first()


def test_date_cast_accepts_only_complete_valid_dates(spark):
    valid_dates = [
        "2023-01-05",
        "2023-1-5",
        "2023-01-05 10:30",
        "2023-01-05T10:30:15.25",
    ]
    invalid_dates = [
        "2023",
        "2023-05",
        "2023-01-05 junk",
        "20230-01-05",
        "2023-02-30",
        "2023-01-05 25:00",
    ]
    df = spark.createDataFrame(
        [(text, text) for text in valid_dates + invalid_dates],
        "text string, day string",
    )
    actual = {
        text: str(day)
        for text, day in schema.retype_column(df, "day", "date").collect()
        if day
    }
    assert actual == dict.fromkeys(valid_dates, "2023-01-05")
    with pytest.raises(Exception, match="day is not date: 2023"):
        schema.retype_column(
            df.filter("text = '2023'"), "day", "date", strict=True
        ).collect()


def test_spread_repartitions_only_underpartitioned_input(spark):
    def make_materialized_df(num_rows, num_files):
        return materialize(
            spark.range(num_rows, numPartitions=num_files).selectExpr(
                "xxhash64(id) AS noise"
            )
        )

    tiny_df = make_materialized_df(10, 1)
    single_file_df = make_materialized_df(100_000, 1)
    multi_file_df = make_materialized_df(100_000, 4)
    assert (
        spread(single_file_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert spread(tiny_df) is tiny_df and spread(multi_file_df) is multi_file_df


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
