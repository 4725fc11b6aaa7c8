"""Tests for the built-in corpus queries against the provided tables."""

import hashlib
import os
import subprocess
import sys
from pathlib import Path

import duckdb
import pytest

import tablewash
from tablewash.llm import queries, queries_sql
from tablewash.llm.__main__ import QUERIES, main
from tablewash.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.corpus import collect_sorted, documents, sort_rows


@pytest.mark.parametrize("query", [queries.near_duplicates, queries.repeated_passages])
def test_deduplication_matches_brute_force_sql(spark, small_source, query):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{small_source}/documents.parquet'"
    )
    expected = (
        connection.sql(getattr(queries_sql, query.__name__.upper()))
        .to_arrow_table()
        .sort_by("doc_id")
    )
    actual = query(spark, small_source).toArrow().sort_by("doc_id")
    assert (
        actual.schema.types == expected.schema.types
        and actual.to_pylist() == expected.to_pylist()
    )


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_repeated_word_passages_below_byte_threshold_are_reported_but_not_removed(
    request, tmp_path, session
):
    spark = request.getfixturevalue(session)
    # Synthetic passages; only the last reaches the 400-byte threshold.
    word_counts = {"a": 55, "b": 50, "c": 49, "d": 60, "eeeeeee": 60}
    shared, at_threshold, below_threshold, duplicated, long_passage = (
        " ".join(f"{prefix}{n}" for n in range(count))
        for prefix, count in word_counts.items()
    )
    retained_rows = [
        (1, f"one {shared} two {at_threshold}", 105),
        (2, "three " + shared.replace(" ", "\n"), 55),
        (2, below_threshold, 0),
        (None, at_threshold, 50),
        (None, below_threshold, 0),
        (3, duplicated, 60),
        (3, duplicated, 60),
        (4, None, 0),
    ]
    rows = [*retained_rows, (5, long_passage), (6, long_passage)]
    documents(spark, rows).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    expected = [
        (
            doc_id,
            len(long_passage),
            len(long_passage),
            1,
            hashlib.sha256().hexdigest(),
            60,
        )
        for doc_id in (5, 6)
    ]
    for doc_id, text, repeated_word_count in retained_rows:
        text_bytes = (text or "").encode()
        expected.append(
            (
                doc_id,
                len(text_bytes),
                0,
                0,
                hashlib.sha256(text_bytes).hexdigest(),
                repeated_word_count,
            )
        )
    assert collect_sorted(queries.repeated_passages(spark, str(tmp_path))) == sort_rows(
        expected
    )


def test_language_prediction_accuracy_on_held_out_documents(spark, medium_source):
    docs_df = read_corpus_table(spark, medium_source, "documents")
    held_out_df = (
        queries.language_predictions(spark, medium_source)
        .join(docs_df, "doc_id")
        .filter("held_out")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_df = queries.toxicity_scores(spark, source).join(
        read_corpus_table(spark, source, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        scored_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.005


def test_cli_writes_query_result(spark, small_source, target):
    main(["token_counts", small_source, target])
    counts_df = spark.read.parquet(target)
    assert (
        counts_df.count() == read_corpus_table(spark, small_source, "documents").count()
    )
    assert counts_df.filter("over_limit <> (n_tokens > 512)").isEmpty()


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - {"near_duplicates", "nearest_neighbours"})
)
def test_empty_tables_return_no_rows(spark, tmp_path, name):
    for table, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{table}.parquet")
    assert QUERIES[name](spark, str(tmp_path)).collect() == []


def test_queries_run_without_package_installed_on_workers(small_source, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(tablewash.__file__).parents[1])!r})
from tablewash.llm.__main__ import main
for query in ("bpe_round_trip", "licence_scan", "packed_sequences"):
    main([query, {small_source!r}])
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=300,
    )
