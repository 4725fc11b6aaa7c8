"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration ranks the nodes in a new random order, replaces every node with the lowest-ranked node near it,
and drops the resulting self-loops. The graph shrinks by a constant factor per iteration regardless of its
topology, so even a long chain takes a logarithmic number of iterations.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewash.operators.grouping import aggregate
from tablewash.operators.joins import lookup_join
from tablewash.settings import EDGES_PER_TASK
from tablewash.sources.scratch import materialize


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the lowest-ranked node reachable within any single batch of edges.

    This covers all its neighbours, and usually many more nodes, without shuffling a hub's edges to one task.
    A node is ``disputed`` if its batches yield different roots; the components are final once no node is disputed.
    """
    batch_size = EDGES_PER_TASK.get(edges.sparkSession)

    def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_size:
                yield pa.Table.from_batches(buffer)
                buffer = []
        if buffer:
            yield pa.Table.from_batches(buffer)

    def find_batch_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            src, dst, src_rank, dst_rank = (
                column.to_numpy() for column in batch.columns
            )
            nodes, first_index, endpoints = np.unique(
                np.concatenate([src, dst]), return_index=True, return_inverse=True
            )
            ranks = np.concatenate([src_rank, dst_rank])[first_index]
            by_rank = np.argsort(ranks, kind="stable")
            nodes = nodes[by_rank]
            ranks = ranks[by_rank]
            endpoints = np.argsort(by_rank)[endpoints].reshape(2, -1)
            # Union-find: link each edge's higher root to its lower root, then apply path compression.
            parent = np.arange(len(nodes))
            while (parent[endpoints[0]] != parent[endpoints[1]]).any():
                np.minimum.at(
                    parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pa.record_batch(
                {"node": nodes, "root": nodes[parent], "root_rank": ranks[parent]}
            )

    edges = edges.coalesce(max(1, math.ceil(edges.count() / batch_size)))
    ranked = edges.selectExpr(
        "src",
        "dst",
        f"xxhash64({seed}, src) AS src_rank",
        f"xxhash64({seed}, dst) AS dst_rank",
    )
    roots = ranked.mapInArrow(
        find_batch_roots, "node bigint, root bigint, root_rank bigint"
    )
    return aggregate(
        roots,
        ["node"],
        "min_by(root, root_rank) AS component",
        "min(root) <> max(root) AS disputed",
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    joined = lookup_join(df, labels.toDF(column, "_label"), [column])
    return joined.selectExpr(
        *[
            f"coalesce(_label, {name}) AS {name}" if name == column else name
            for name in df.columns
        ]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative node.

    ``edges`` must have two bigint columns. Each iteration is materialized to truncate the lineage, so losing
    an executor recomputes at most one iteration.
    """
    edges = materialize(edges.toDF("src", "dst"))
    mappings = []
    for seed in itertools.count():
        nodes = materialize(_find_representatives(edges, seed))
        mappings.append(nodes.drop("disputed"))
        if nodes.filter("disputed").isEmpty():
            break
        contracted = _relabel(
            _relabel(edges, "src", mappings[-1]), "dst", mappings[-1]
        ).filter("src <> dst")
        edges = materialize(
            contracted.selectExpr(
                "least(src, dst) AS src", "greatest(src, dst) AS dst"
            ).distinct()
        )
    # Later mappings are smaller, so composing them in reverse costs little more than the first iteration.
    labels = mappings.pop()
    while mappings:
        labels = materialize(_relabel(mappings.pop(), "component", labels))
    return labels
