"""Build an approximate k-NN graph by cosine similarity with NN-descent (Dong, Charikar and Li, WWW 2011).

NN-descent assumes that a neighbour's neighbour is likely to be a neighbour. Starting from random
neighbourhoods, each iteration joins the members of every neighbourhood to their vectors, scores them pairwise,
and keeps each node's top edges. Nodes are partitioned into blocks of bounded size, and a vector is shuffled to
a block once, however many of its neighbourhoods need it. Node ``n`` is row ``n DIV blocks`` of block ``n % blocks``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    xxhash64,
    zip_with,
)

from tablewash.llm.frames import named, stored, materialize_with_sum
from tablewash.llm.ragged import (
    Ragged,
    mark_run_starts,
    positions_in_runs,
    concat_ranges,
)

_EDGE_BATCH_SCHEMA = "block int, node array<bigint>, other array<bigint>, score array<float>, fresh array<boolean>"
_NODES_PER_BATCH = 2048
# Memory budget for the member vectors fetched by one block. Higher dimensions result in smaller blocks.
_MEMBER_BYTES = 128 << 20
# Keep only a member's top few candidates per neighbourhood, since it belongs to many neighbourhoods.
_CANDIDATES_PER_MEMBER = 4
_NEIGHBOURHOODS_PER_BATCH = 32
_MASKED_SCORE = np.float32(-4)


def _batch_by_block(columns: dict[str, np.ndarray], num_blocks: int) -> pa.Table:
    """Batch values into array rows by the ``block`` of their ``node``, since shuffle cost is mostly per row."""
    block_ids = (columns["node"] % num_blocks).astype(np.int32)
    order = np.argsort(block_ids, kind="stable")
    starts = np.flatnonzero(
        positions_in_runs(mark_run_starts(block_ids[order])) % _NODES_PER_BATCH == 0
    )
    arrays = {
        name: Ragged(values[order], np.append(starts, len(order))).to_lists()
        for name, values in columns.items()
    }
    return pa.table({"block": block_ids[order[starts]], **arrays})


class _Edges(NamedTuple):
    """Directed edges. A new edge is ``fresh`` for one iteration; pairs of stale edges have already been compared."""

    node: np.ndarray
    other: np.ndarray
    score: np.ndarray
    fresh: np.ndarray

    @classmethod
    def unpack(cls, edge_batches: pa.Table | pa.RecordBatch) -> "_Edges":
        return cls(
            *(Ragged.from_arrow(edge_batches[name]).values for name in cls._fields)
        )

    def pack(self, num_blocks: int) -> pa.Table:
        return _batch_by_block(self._asdict(), num_blocks)

    def take(self, indices: np.ndarray) -> "_Edges":
        return _Edges(*(column[indices] for column in self))

    def best(self, k: int) -> "_Edges":
        """Return each node's top ``k`` distinct edges by descending score. A rediscovered edge stays stale."""
        edges = self.take(np.lexsort((2 * self.other + self.fresh, self.node)))
        edges = edges.take(mark_run_starts(edges.node, edges.other))
        order = np.lexsort((-edges.score, edges.node))
        return edges.take(order[positions_in_runs(mark_run_starts(edges.node)) < k])


@dataclass(frozen=True)
class NeighbourGraph:
    """Materialized graph tables: every valid row's ``id`` and ``vector``, and one node per distinct vector.

    ``nodes`` has ``block``, ``node``, ``vector`` and the normalized ``unit``; ``edges`` has ``node`` and ``others``.
    """

    rows: DataFrame
    nodes: DataFrame
    edges: DataFrame
    blocks: int
    dimensions: int


def dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a.cast("double") * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def with_unit_vector(df: DataFrame) -> DataFrame:
    """Add the L2 ``norm`` of each ``vector``, and the normalized vector in single precision as ``unit``."""
    df = df.withColumn("norm", sqrt(dot(col("vector"), col("vector"))))
    return df.withColumn(
        "unit",
        expr(
            "zip_with(vector, array_repeat(norm, size(vector)), (x, n) -> float(x / n))"
        ),
    )


def select_valid_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a finite, non-zero norm."""
    df = vectors.select(named(id_col).alias("id"), named(vector_col).alias("vector"))
    squared_norm = dot(col("vector"), col("vector"))
    return df.filter(
        col("id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )


def group_by_block(df: DataFrame, num_blocks: int, *columns: str) -> GroupedData:
    """Group the given columns by ``block``. Blocks are partitioned round-robin, which has less skew than hashing."""
    # Alias the columns to avoid ambiguous references when both sides of a cogroup come from the same DataFrame.
    df = df.select(*[col(name).alias(name) for name in ("block", *columns)])
    num_partitions = min(
        num_blocks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(num_partitions, "block").groupBy("block")


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return Ragged.from_arrow(vectors).values.reshape(len(vectors), -1)


def _find_candidate_edges(
    neighbourhoods: pa.Table, members: pa.Table, degree: int
) -> _Edges:
    """Find edges within each neighbourhood that exceed the member's current score threshold (``floor``)."""
    nodes, vectors, thresholds = (
        Ragged.from_arrow(members[name]).values for name in ("node", "unit", "floor")
    )
    vectors = vectors.reshape(len(nodes), -1)
    order = np.argsort(nodes)
    adjacency = Ragged.from_arrow(neighbourhoods["others"])
    coords = adjacency.rows, concat_ranges(0, adjacency.lengths)
    member_indices = np.zeros((len(adjacency), adjacency.lengths.max()), np.int64)
    member_indices[coords] = order[nodes[order].searchsorted(adjacency.values)]
    # States: 0 = padding, 1 = stale, 2 = fresh. A pair is a candidate only if the product of its states is at least 2.
    states = np.zeros(member_indices.shape, np.int8)
    states[coords] = 1 + Ragged.from_arrow(neighbourhoods["fresh"]).values

    candidates = []
    diagonal = np.arange(member_indices.shape[1])
    for start in range(0, len(member_indices), _NEIGHBOURHOODS_PER_BATCH):
        batch, batch_states = (
            values[start : start + _NEIGHBOURHOODS_PER_BATCH]
            for values in (member_indices, states)
        )
        batch_vectors = vectors[batch]
        scores = batch_vectors @ batch_vectors.transpose(0, 2, 1)
        scores += _MASKED_SCORE * (
            batch_states[:, :, None] * batch_states[:, None, :] < 2
        )
        scores[:, diagonal, diagonal] = _MASKED_SCORE
        scores = scores.reshape(batch.size, -1)
        rows = np.arange(batch.size)
        sources = batch.ravel()
        for _ in range(_CANDIDATES_PER_MEMBER):
            best = np.arange(len(rows)), scores.argmax(axis=1)
            top_scores, scores[best] = scores[best], _MASKED_SCORE
            improved = top_scores > thresholds[sources[rows]]
            scores, rows = scores[improved], rows[improved]
            candidates.append(
                (
                    sources[rows],
                    batch[rows // len(diagonal), best[1][improved]],
                    top_scores[improved],
                )
            )
    src, dst, score = map(np.concatenate, zip(*candidates))
    return (
        _Edges(nodes[src], nodes[dst], score, np.ones(len(src), bool))
        .take(src != dst)
        .best(degree)
    )


def _join_member_vectors(
    neighbourhoods: DataFrame, nodes: DataFrame, num_blocks: int
) -> DataFrame:
    """Join the members of each block's neighbourhoods to their vectors and score thresholds, in batches."""

    def build_requests(group: pa.Table) -> pa.Table:
        requested = _batch_by_block(
            {"node": pc.unique(pc.list_flatten(group["others"])).to_numpy()}, num_blocks
        )
        return requested.append_column(
            "asking", pa.repeat(group["block"][0], len(requested))
        )

    def lookup_vectors(requests: pa.Table, block_nodes: pa.Table) -> pa.Table:
        block_nodes = block_nodes.sort_by("node")
        requested = Ragged.from_arrow(requests["node"])
        indices = block_nodes["node"].to_numpy().searchsorted(requested.values)
        vectors = to_matrix(block_nodes["unit"])[indices]
        thresholds = block_nodes["floor"].to_numpy()[indices]
        arrays = [
            requested,
            Ragged(vectors.ravel(), requested.offsets * vectors.shape[1]),
            Ragged(thresholds, requested.offsets),
        ]
        return pa.table(
            [requests["asking"], *map(Ragged.to_lists, arrays)],
            names=["block", "node", "unit", "floor"],
        )

    requests = group_by_block(neighbourhoods, num_blocks, "others").applyInArrow(
        build_requests, "block int, node array<bigint>, asking int"
    )
    grouped_nodes = group_by_block(
        nodes.join(neighbourhoods.select("node", "floor"), "node"),
        num_blocks,
        "node",
        "unit",
        "floor",
    )
    schema = "block int, node array<bigint>, unit array<float>, floor array<float>"
    return (
        group_by_block(requests, num_blocks, "node", "asking")
        .cogroup(grouped_nodes)
        .applyInArrow(lookup_vectors, schema)
    )


def _refine_graph(
    graph: DataFrame | None,
    neighbourhoods: DataFrame,
    nodes: DataFrame,
    num_blocks: int,
    degree: int,
) -> DataFrame:
    """Run one NN-descent iteration, comparing each node with its neighbours' neighbours."""

    def generate_candidates(group: pa.Table, members: pa.Table) -> pa.Table:
        return _find_candidate_edges(group.sort_by("node"), members, degree).pack(
            num_blocks
        )

    def merge_edges(edge_batches: pa.Table) -> pa.Table:
        return _Edges.unpack(edge_batches).best(degree).pack(num_blocks)

    members = group_by_block(
        _join_member_vectors(neighbourhoods, nodes, num_blocks),
        num_blocks,
        "node",
        "unit",
        "floor",
    )
    candidates = (
        group_by_block(neighbourhoods, num_blocks, "node", "others", "fresh")
        .cogroup(members)
        .applyInArrow(generate_candidates, _EDGE_BATCH_SCHEMA)
    )
    if graph is not None:
        candidates = candidates.union(
            graph.withColumn("fresh", expr("array_repeat(false, size(fresh))"))
        )
    return group_by_block(candidates, num_blocks, *_Edges._fields).applyInArrow(
        merge_edges, _EDGE_BATCH_SCHEMA
    )


def _build_neighbourhoods(graph: DataFrame, num_blocks: int, degree: int) -> DataFrame:
    """Collect each node's neighbours and closest reverse neighbours. Reverse edges are pruned before the shuffle."""

    def reverse_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for edges in (
                _Edges.unpack(batch[row : row + 1]) for row in range(len(batch))
            ):
                yield from edges._replace(node=edges.other, other=edges.node).best(
                    degree
                ).pack(num_blocks).to_batches()

    def build_adjacency_lists(edge_batches: pa.Table) -> pa.Table:
        edges = _Edges.unpack(edge_batches).best(2 * degree)
        starts = np.flatnonzero(mark_run_starts(edges.node))
        arrays = [
            Ragged(column, np.append(starts, len(column))).to_lists()
            for column in edges[1:]
        ]
        return pa.table(
            [edges.node[starts], *arrays], names=["node", "others", "scores", "fresh"]
        )

    bidirectional_edges = group_by_block(
        graph.union(graph.mapInArrow(reverse_edges, _EDGE_BATCH_SCHEMA)),
        num_blocks,
        *_Edges._fields,
    )
    schema = (
        "node bigint, others array<bigint>, scores array<float>, fresh array<boolean>"
    )
    neighbourhoods = bidirectional_edges.applyInArrow(build_adjacency_lists, schema)
    threshold_expr = f"coalesce(get(scores, {degree - 1}), -2F) AS floor"
    return neighbourhoods.selectExpr(
        f"int(node % {num_blocks}) AS block", "node", "others", "fresh", threshold_expr
    )


def _build_random_neighbourhoods(
    nodes: DataFrame, num_blocks: int, degree: int
) -> DataFrame:
    """Assign each node random neighbours, sampled from the row positions that exist in every block."""
    min_rows = nodes.groupBy("block").count().agg(F.min("count")).first()[0] or 1
    sample_expr = f"transform(sequence(1, {2 * degree - 1}), draw -> pmod(xxhash64(node, draw), {min_rows * num_blocks}))"
    neighbourhoods = nodes.selectExpr(
        "block", "node", f"array_distinct(array_prepend({sample_expr}, node)) AS others"
    )
    return neighbourhoods.selectExpr(
        "*", "array_repeat(true, size(others)) AS fresh", "-2F AS floor"
    )


def build_neighbour_graph(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    degree: int = 32,
    tolerance: float = 0.1,
    block_size: int = 4096,
) -> NeighbourGraph:
    """Build the graph, iterating until the fraction of edges replaced is at most ``tolerance``.

    Identical vectors share a node, so duplicates cannot displace other neighbours, and duplicate rows count once.
    Rows are dropped if the id or vector is null, or the vector is zero, contains a null or non-finite value, or
    does not have the most common dimension. Other columns are ignored; empty input produces an empty graph.
    """
    valid_rows = stored(select_valid_vectors(vectors, id_col, vector_col))
    most_common = (
        valid_rows.groupBy(size("vector").alias("dimensions"))
        .count()
        .orderBy(desc("count"), "dimensions")
        .first()
    )
    dimensions = most_common.dimensions if most_common else 0
    valid_rows = valid_rows.filter(size("vector") == dimensions)

    distinct_vectors, num_nodes = materialize_with_sum(
        valid_rows.select("vector").distinct(), lit(1)
    )
    block_size = min(block_size, _MEMBER_BYTES // (2 * degree * 4 * max(1, dimensions)))
    num_blocks = max(1, math.ceil(num_nodes / max(block_size, 4 * degree)))
    nodes = distinct_vectors.withColumn(
        "block", pmod(xxhash64("vector"), lit(num_blocks)).cast("int")
    )
    row_index = (
        row_number()
        .over(Window.partitionBy("block").orderBy(xxhash64("vector")))
        .cast("long")
        - 1
    )
    nodes = stored(
        with_unit_vector(
            nodes.withColumn("node", row_index * num_blocks + col("block"))
        )
    )

    graph = None
    neighbourhoods = stored(_build_random_neighbourhoods(nodes, num_blocks, degree))
    num_replaced = math.inf
    while num_replaced > tolerance * min(degree, num_nodes - 1) * num_nodes:
        graph, num_replaced = materialize_with_sum(
            _refine_graph(graph, neighbourhoods, nodes, num_blocks, degree),
            size(array_remove("fresh", False)),
        )
        neighbourhoods = stored(_build_neighbourhoods(graph, num_blocks, degree))
    return NeighbourGraph(
        valid_rows,
        nodes,
        neighbourhoods.select("node", "others"),
        num_blocks,
        dimensions,
    )
