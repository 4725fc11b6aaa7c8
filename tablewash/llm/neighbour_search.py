"""Greedy beam search over a neighbour graph, batched across all queries.

Each query keeps a beam of the highest-scoring nodes visited so far. Each step scores the neighbours of newly
added nodes, and the search ends when no beam gains a node. A wider beam improves recall, and larger graphs
need one, so recall is measured by brute force on a sample and the beam is widened until it meets the target.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_and,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    xxhash64,
)

from tablewash.llm.frames import stored, materialize_with_sum
from tablewash.llm.neighbour_graph import (
    NeighbourGraph,
    group_by_block,
    dot,
    to_matrix,
    select_valid_vectors,
    with_unit_vector,
)
from tablewash.llm.ragged import Ragged, mark_run_starts
from tablewash.operators.joins import salted_join

# Expand the top few nodes first, so that the beam's score threshold has risen before the full beam is expanded.
_FIRST_EXPANDED, _EXPANSION_GROWTH = 6, 4
# Maximum rounding difference between two single-precision cosine similarities of the same vectors.
_SCORE_TOLERANCE = 1e-6


class SearchResult(NamedTuple):
    neighbours: DataFrame
    """``query_id``, 1-based ``rank``, the neighbour's id and its ``score``."""

    recall: float
    """The fraction of true nearest distinct vectors retrieved for the sampled queries."""

    beam: int


def _score_frontiers(
    frontiers: DataFrame, graph: NeighbourGraph, beam: int
) -> DataFrame:
    """Route each query to the blocks of its ``frontier`` and return their top nodes scoring above its ``floor``."""
    num_blocks = graph.blocks

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frontier = Ragged.from_arrow(batch["frontier"])
            routing_keys = frontier.rows * num_blocks + frontier.values % num_blocks
            order = np.argsort(routing_keys, kind="stable")
            starts = np.flatnonzero(mark_run_starts(routing_keys[order]))
            rows, block_ids = np.divmod(routing_keys[order[starts]], num_blocks)
            indices = Ragged(
                (frontier.values[order] // num_blocks).astype(np.int32),
                np.append(starts, len(order)),
            )
            probes = batch.select(["query", "unit", "floor"]).take(rows)
            yield probes.append_column(
                "block", pa.array(block_ids, pa.int32())
            ).append_column("places", indices.to_lists())

    def score_block(probes: pa.Table, nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        node_ids = nodes["node"].to_numpy()
        node_vectors = to_matrix(nodes["unit"])
        candidates = [(node_ids[:0], node_ids[:0], np.empty(0, np.float32))]
        requests = zip(
            Ragged.from_arrow(probes["unit"]), Ragged.from_arrow(probes["places"])
        )
        for query, threshold, (query_vector, indices) in zip(
            probes["query"].to_pylist(), probes["floor"].to_pylist(), requests
        ):
            indices = np.unique(indices[indices < len(node_ids)])
            scores = np.einsum("nd,d->n", node_vectors[indices], query_vector)
            best = np.argsort(-scores, kind="stable")[
                : min(beam, np.count_nonzero(scores > threshold))
            ]
            candidates.append(
                (np.full(len(best), query), node_ids[indices[best]], scores[best])
            )
        return pa.table(
            list(map(np.concatenate, zip(*candidates))),
            names=["query", "node", "score"],
        )

    probes = frontiers.mapInArrow(
        route_queries,
        "query bigint, unit array<float>, floor float, block int, places array<int>",
    )
    grouped_nodes = group_by_block(graph.nodes, num_blocks, "node", "unit")
    cogrouped = group_by_block(
        probes, num_blocks, "query", "unit", "floor", "places"
    ).cogroup(grouped_nodes)
    return cogrouped.applyInArrow(score_block, "query bigint, node bigint, score float")


def _expand_frontiers(
    beams: DataFrame, should_expand: Column, queries: DataFrame, graph: NeighbourGraph
) -> DataFrame:
    """Build each query's next ``frontier``: neighbours of the selected beam nodes that are not already in the beam."""
    expanded = salted_join(beams.filter(should_expand), graph.edges, ["node"], "inner")
    frontier = array_except(flatten(collect_list("others")), collect_set("node")).alias(
        "frontier"
    )
    expanded = expanded.unionByName(beams, allowMissingColumns=True).groupBy("query")
    expanded = expanded.agg(F.max("floor").alias("floor"), frontier).filter(
        size("frontier") > 0
    )
    return expanded.join(queries.select("query", "unit"), "query")


def _run_beam_search(
    queries: DataFrame, graph: NeighbourGraph, beam: int, beams: DataFrame | None
) -> DataFrame:
    """Return the final beams. Resume from narrower ``beams``, or start at arbitrary nodes and a query's ``own`` node."""
    if beams is None:
        seeds = salted_join(
            queries, graph.edges.withColumnRenamed("node", "own"), ["own"]
        )
        # Vary the entry points by query to avoid skew: otherwise the same blocks would serve every query.
        first_entry = f"pmod(xxhash64(vector), {graph.blocks})"
        entry_points = f"concat(sequence({first_entry}, {first_entry} + {beam - 1}), array_compact(array(own)), nvl(others, array()))"
        frontiers = seeds.selectExpr(
            "query", "unit", "-2F AS floor", f"{entry_points} AS frontier"
        )
    else:
        frontiers = _expand_frontiers(
            beams.withColumn("floor", expr("-2F")), lit(True), queries, graph
        )
    rank = row_number().over(Window.partitionBy("query").orderBy(desc("score"), "node"))
    threshold = expr(f"max(if(rank = {beam}, score, -2F)) OVER (PARTITION BY query)")
    is_pending = lit(False)
    for step in itertools.count():
        candidates = _score_frontiers(frontiers, graph, beam).withColumn(
            "new", lit(True)
        )
        if beams is not None:
            candidates = candidates.union(
                beams.select("query", "node", "score", is_pending)
            )
        candidates = candidates.repartition("query").groupBy("query", "node")
        candidates = candidates.agg(
            F.max("score").alias("score"), bool_and("new").alias("new")
        ).withColumn("rank", rank)
        beams, num_new = materialize_with_sum(
            candidates.filter(col("rank") <= beam).withColumn("floor", threshold),
            col("new"),
        )
        if not num_new:
            return beams
        within_limit = col("rank") <= min(
            beam, _FIRST_EXPANDED * _EXPANSION_GROWTH**step
        )
        frontiers = _expand_frontiers(beams, col("new") & within_limit, queries, graph)
        is_pending = col("new") & ~within_limit


def _first(
    df: DataFrame, n: int, partition_col: str, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows per group, with their ``rank``. Spark drops most other rows before the shuffle."""
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(partition_col).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= n)


def _compute_exact_thresholds(
    queries: DataFrame, graph: NeighbourGraph, k: int, sample_size: int
) -> DataFrame:
    """Run exact k-NN on sampled queries and return each one's neighbour count (``wanted``) and lowest score (``bar``)."""
    sample = queries.orderBy(xxhash64("vector")).limit(sample_size)
    sample = sample.selectExpr("query", "coalesce(own, -1) AS own", "unit").toArrow()
    query_ids = sample["query"].to_numpy()
    query_nodes = sample["own"].to_numpy()
    query_vectors = Ragged.from_arrow(sample["unit"]).values.reshape(
        len(sample), graph.dimensions
    )

    def compute_top_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_scores = np.empty((len(query_vectors), 0), np.float32)
        for batch in batches:
            scores = np.where(
                batch["node"].to_numpy() == query_nodes[:, None],
                -np.inf,
                query_vectors @ to_matrix(batch["unit"]).T,
            )
            top_scores = np.sort(np.hstack([top_scores, scores]))[:, -k:]
        rows, cols = np.nonzero(np.isfinite(top_scores))
        yield pa.record_batch(
            {
                "query": query_ids[rows],
                "own": query_nodes[rows],
                "score": top_scores[rows, cols],
            }
        )

    scores = graph.nodes.select("node", "unit").mapInArrow(
        compute_top_scores, "query bigint, own bigint, score float"
    )
    nearest = _first(scores, k, "query", desc("score")).groupBy("query", "own")
    return stored(nearest.agg(count("*").alias("wanted"), F.min("score").alias("bar")))


def _compute_recall(beams: DataFrame, thresholds: DataFrame) -> float:
    hits = expr(f"count_if(node <> own AND score >= bar - {_SCORE_TOLERANCE})").alias(
        "hits"
    )
    hit_counts = (
        beams.join(broadcast(thresholds), "query").groupBy("query", "wanted").agg(hits)
    )
    return hit_counts.selectExpr(
        "coalesce(sum(least(hits, wanted)) / sum(wanted), 1)"
    ).first()[0]


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    beam: int = 96,
    min_recall: float = 0.92,
    sample_size: int = 256,
) -> SearchResult:
    """Find each query's ``k`` nearest neighbours, excluding rows with the query's own id.

    ``beam`` is doubled until recall on ``sample_size`` queries reaches ``min_recall``, or the beams contain every
    reachable node. The score is the cosine similarity of the original vectors in double precision, with ties
    broken by lowest id. Queries with identical vectors are searched once, and queries that fail the graph's
    validation return no rows. An id with multiple vectors counts once, using its highest score.
    """
    valid_queries = select_valid_vectors(queries, id_col, vector_col).filter(
        size("vector") == graph.dimensions
    )
    distinct_queries = (
        valid_queries.select("vector")
        .distinct()
        .join(graph.nodes.selectExpr("vector", "node AS own"), "vector", "left")
    )
    distinct_queries = stored(
        with_unit_vector(distinct_queries).withColumn(
            "query", monotonically_increasing_id()
        )
    )
    thresholds = _compute_exact_thresholds(distinct_queries, graph, k, sample_size)
    beam = max(beam, k + 1)
    beams = _run_beam_search(distinct_queries, graph, beam, None)
    while (
        recall := _compute_recall(beams, thresholds)
    ) < min_recall and not beams.filter(col("rank") == beam).isEmpty():
        beam *= 2
        beams = _run_beam_search(distinct_queries, graph, beam, beams)

    # Among identical vectors, only the k lowest ids can be returned. Keep one extra in case the query's id is included.
    lowest_ids = _first(graph.rows.distinct(), k + 1, "vector", "id").join(
        graph.nodes, "vector"
    )
    candidates = lowest_ids.selectExpr(
        "node", "id AS answer", "vector AS other", "norm AS other_norm"
    )
    cosine = dot(col("vector"), col("other")) / (col("norm") * col("other_norm"))
    scored = salted_join(
        beams.select("query", "node"), candidates, ["node"], "inner"
    ).join(distinct_queries, "query")
    scored = scored.groupBy("query", "vector", "answer").agg(
        F.max(cosine).alias("score")
    )
    nearest = _first(scored, k + 1, "query", desc("score"), "answer").select(
        "vector", "answer", "score"
    )

    pairs = salted_join(valid_queries, nearest, ["vector"], "inner").filter(
        "id <> answer"
    )
    pairs = pairs.groupBy("id", "answer").agg(F.max("score").alias("score"))
    ranked = _first(pairs, k, "id", desc("score"), "answer")
    neighbours = ranked.select(
        col("id").alias("query_id"), "rank", col("answer").alias(id_col), "score"
    )
    return SearchResult(neighbours, recall, beam)
