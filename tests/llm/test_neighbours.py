import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tablewash.llm.neighbour_graph import build_neighbour_graph
from tablewash.llm.neighbour_search import search


def make_vectors_df(spark, rows: list[tuple]):
    conflicting_columns = [
        lit("x").alias(name)
        for name in ("id", "vector", "node", "block", "rank", "score", "query")
    ]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").select(
        "*", *conflicting_columns
    )


def test_recall_against_brute_force_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2400, 16)).astype(np.float32)
    points[::3] = points[0]
    points[1::30] = points[1] + rng.normal(0, 0.02, (80, 16))
    vectors_df = make_vectors_df(spark, list(enumerate(points.tolist())))
    graph = build_neighbour_graph(vectors_df, degree=10, block_size=400)
    neighbours = search(
        graph, vectors_df.filter("vec_id % 20 = 0"), 5, beam=16
    ).neighbours.collect()
    assert graph.blocks > 1 and graph.edges.count() == 1601

    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    similarities = (
        unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    ).round(12)
    exact_neighbours = np.argsort(-similarities, kind="stable")[:, :5]
    assert (
        len(neighbours) == 600
        and np.mean(
            [row.vec_id in exact_neighbours[row.query_id] for row in neighbours]
        )
        > 0.95
    )
    assert [row.score for row in neighbours] == pytest.approx(
        [similarities[row.query_id, row.vec_id] for row in neighbours], abs=1e-11
    )
    assert [row.vec_id for row in sorted(neighbours) if row.query_id == 0] == [
        3,
        6,
        9,
        12,
        15,
    ]

    unseen_queries = rng.normal(size=(40, 16))
    result = search(
        graph,
        make_vectors_df(spark, list(enumerate(unseen_queries.tolist(), 5000))),
        1,
        beam=2,
    )
    hits = [
        row.vec_id == (unit_vectors @ unseen_queries[row.query_id - 5000]).argmax()
        for row in result.neighbours.collect()
    ]
    assert (
        result.beam > 2
        and result.recall == pytest.approx(np.mean(hits))
        and result.recall > 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [0.0, 2.0]),
        (2, [0.0, 1e-30]),
        (1, [-3e38, 0.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    result = search(
        build_neighbour_graph(vectors_df),
        vectors_df.filter("vec_id NOT IN (1, 2, 3)"),
        5,
    )
    assert sorted(result.neighbours.collect()) == [
        (0, 1, 2, 0.0),
        (0, 2, 3, 0.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert (
        search(build_neighbour_graph(vectors_df), vectors_df, 5).neighbours.collect()
        == []
    )
