"""Near-duplicate detection using min-max hashing, with every edge verified against the full shingle sets.

Documents with identical shingle sets share a node, and nodes are assigned to LSH buckets by signature band.
Overlapping buckets are merged into candidate pools. To avoid materializing all pairs, each pool is partitioned
into cells of bounded size and processed in rounds:

1. Each node selects a few candidates from small cells. This connects most of each near-duplicate cluster.
2. In pools that still have multiple components, each node outside the largest is compared with all others.
   Sketches prune pairs that cannot meet the threshold, and the node keeps its top remaining candidates. If no
   node reaches the candidate limit, every possible edge has been checked.
3. Pools containing a node that reached the limit fall back to exact comparison within each cell.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from tablewash.llm.frames import (
    select_keyed_rows,
    select_keyed_texts,
    map_blocks,
    map_sorted_groups,
    deduplicate_by_key,
    stored,
    materialize_with_sum,
)
from tablewash.llm.ragged import Ragged, mark_run_starts, positions_in_runs
from tablewash.llm.shingles import (
    MinMaxHasher,
    SimilarityConfig,
    intersection_sizes,
    hamming_distances,
    parity_sketch,
)
from tablewash.operators.components import connected_components
from tablewash.operators.joins import salted_join, lookup_join

_FIRST_CELL_NODES = 64
_FIRST_DEALS = 2
_FIRST_NOMINATIONS = 3
_CELL_NODES, _NOMINATIONS = 512, 16
# Similarity bounds are capped at this margin above the threshold, with ties broken by lowest node id. Always picking
# the most similar candidates would fragment a large cluster into many small cliques.
_SAFE_MARGIN = 0.02
# Shingle budget per cell, so cells with long documents hold fewer nodes.
_CELL_SHINGLES = 1 << 20
_BLOCK_BYTES = 4 << 20


def _compute_signature(text: Column, similarity: SimilarityConfig) -> Column:
    """Return a struct of the shingle set's ``digest``, ``size``, ``buckets`` and ``sketch``."""
    bands = similarity.bands
    hasher = MinMaxHasher(bands * similarity.band_width)

    def compute_block_signatures(texts: pa.Array) -> pa.Array:
        shingle_sets = [similarity.hashes(text) for text in texts.to_pylist()]
        columns = [
            pa.array([xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets]),
            pa.array([len(hashes) for hashes in shingle_sets]),
            Ragged.from_arrays(
                [hasher.buckets(hashes, bands) for hashes in shingle_sets], np.int64
            ).to_lists(),
            pa.array([parity_sketch(hashes) for hashes in shingle_sets]),
        ]
        return pa.StructArray.from_arrays(
            columns, ["digest", "size", "buckets", "sketch"]
        )

    schema = "digest binary, size bigint, buckets array<bigint>, sketch binary"
    return map_blocks(
        compute_block_signatures, text.cast("binary"), schema, _BLOCK_BYTES
    )


def _build_candidate_pools(nodes: DataFrame) -> DataFrame:
    """Return one row per ``pool`` and ``node``, merging multi-node buckets that have the same minimum node id.

    A near-duplicate cluster produces a bucket in every band, but only a few pools.
    """
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("nodes"), F.min("node").alias("pool"))
        .filter("nodes > 1")
    )
    return stored(
        salted_join(members, shared_buckets, ["bucket"], "inner")
        .select("pool", "node", "size")
        .distinct()
    )


def _build_initial_cells(members: DataFrame) -> DataFrame:
    """Build small cells in which every node is both a query (``asks``) and a target (``answers``).

    Pools too large for one cell are hash-partitioned twice, with a different salt each time.
    """
    large_pools = (
        members.groupBy("pool")
        .agg(ceil(count("*") / _FIRST_CELL_NODES).alias("parts"))
        .filter("parts > 1")
    )
    salts = explode(sequence(lit(1), when(isnull("parts"), 1).otherwise(_FIRST_DEALS)))
    replicated = salted_join(members, large_pools, ["pool"]).withColumn("deal", salts)
    cell_expr = "xxhash64(pool, deal, pmod(xxhash64(pool, deal, node), parts)) AS cell"
    return replicated.selectExpr(
        cell_expr, "node", "node AS component", "true AS asks", "true AS answers"
    )


def _build_covering_cells(members: DataFrame) -> DataFrame:
    """Build cells that pair each node outside its pool's largest component with every node in the pool.

    Query and target nodes are hash-partitioned separately, and each cell combines one partition from each side.
    """
    aggregates = [count("*").alias("nodes"), F.sum("size").alias("shingles")]
    component_sizes = members.groupBy("pool", "component").agg(*aggregates)
    load = greatest(col("nodes") / _CELL_NODES, col("shingles") / _CELL_SHINGLES)
    pools = component_sizes.groupBy("pool").agg(
        count("*").alias("components"),
        F.max(struct(load, "component"))["component"].alias("largest"),
        ceil(F.sum(load) - F.max(load)).alias("asking_parts"),
        ceil(F.sum(load)).alias("answering_parts"),
    )
    unresolved = salted_join(
        members, stored(pools.filter("components > 1")), ["pool"], "inner"
    )

    with_roles = unresolved.withColumn(
        "asks",
        expr("explode(if(component = largest, array(false), array(false, true)))"),
    )
    partitioned = with_roles.selectExpr(
        "*",
        "pmod(xxhash64(pool, node), if(asks, asking_parts, answering_parts)) AS own_part",
        "explode(sequence(0, if(asks, answering_parts, asking_parts) - 1)) AS other_part",
    )
    cell_expr = "if(asks, xxhash64(pool, own_part, other_part), xxhash64(pool, other_part, own_part)) AS cell"
    return partitioned.selectExpr(
        cell_expr, "node", "component", "asks", "NOT asks AS answers"
    )


def _iter_candidate_pairs(
    table: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each cell's row slice and the query and target indices of its candidate pairs within that slice.

    A candidate pair must span two components and have set sizes close enough to meet the threshold.
    """
    cell, component, size, is_query, is_target = (
        table[name].to_numpy()
        for name in ("cell", "component", "size", "asks", "answers")
    )
    for start, end in pairwise(
        [*np.flatnonzero(mark_run_starts(cell)).tolist(), len(cell)]
    ):
        rows = slice(start, end)
        queries = np.flatnonzero(is_query[rows])
        targets = np.flatnonzero(is_target[rows])
        query_sizes = size[rows][queries, None]
        target_sizes = size[rows][targets]
        size_mask = similarity.is_met(
            np.minimum(query_sizes, target_sizes), np.maximum(query_sizes, target_sizes)
        )
        left, right = np.nonzero(
            size_mask & (component[rows][queries, None] != component[rows][targets])
        )
        if len(left):
            yield rows, queries[left], targets[right]


def _rank_candidates(
    cells: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, top_k: int
) -> DataFrame:
    """Return the ``top_k`` candidates and their ``rank`` for each query ``node``, after pruning by sketch."""

    def select_top_candidates(table: pa.Table) -> Iterator[pa.RecordBatch]:
        node = table["node"].to_numpy()
        size = table["size"].to_numpy()
        sketches = table["sketch"].to_pylist()
        candidates = []
        for rows, left, right in _iter_candidate_pairs(table, similarity):
            total_size = size[rows][left] + size[rows][right]
            distance = hamming_distances(sketches[rows], left, right)
            bound = np.minimum(
                (total_size - distance) / (total_size + distance),
                similarity.threshold + _SAFE_MARGIN,
            )
            eligible = np.flatnonzero(
                similarity.is_met(total_size - distance, total_size + distance)
            )
            ranked = eligible[
                np.lexsort(
                    (node[rows][right[eligible]], -bound[eligible], left[eligible])
                )
            ]
            ranked = ranked[positions_in_runs(mark_run_starts(left[ranked])) < top_k]
            candidates.append(
                (node[rows][left[ranked]], node[rows][right[ranked]], bound[ranked])
            )
        if candidates:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*candidates))),
                names=["node", "partner", "bound"],
            )

    with_sketches = cells.join(nodes.select("node", "size", "sketch"), "node")
    pairs = map_sorted_groups(
        with_sketches,
        "cell",
        select_top_candidates,
        "node bigint, partner bigint, bound double",
    )
    rank = dense_rank().over(
        Window.partitionBy("node").orderBy(desc("bound"), "partner")
    )
    return (
        pairs.select("node", "partner", rank.alias("rank"))
        .filter(col("rank") <= top_k)
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose full texts meet the similarity threshold."""

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [similarity.confirms(a.as_py(), b.as_py()) for a, b in zip(left, right)],
            pa.bool_(),
        )

    with_text = pairs.join(nodes.select("node", "text"), "node")
    text_pairs = salted_join(
        with_text,
        nodes.selectExpr("node AS partner", "text AS other"),
        ["partner"],
        "inner",
        like=pairs,
    )
    return text_pairs.filter(is_similar.asNondeterministic()("text", "other")).select(
        "node", "partner"
    )


def _find_spanning_edges(
    cells: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare full shingle sets within each cell and return only the edges needed to merge matching components."""

    def merge_components(table: pa.Table) -> Iterator[pa.RecordBatch]:
        component = table["component"].to_numpy()
        size = table["size"].to_numpy()
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while node in parent:
                parent[node] = node = parent.get(parent[node], parent[node])
            return node

        for rows, left, right in _iter_candidate_pairs(table, similarity):
            overlap = intersection_sizes(
                list(map(similarity.hashes, table["text"][rows].to_pylist()))
            )[left, right]
            is_similar = similarity.is_met(
                overlap, size[rows][left] + size[rows][right] - overlap
            )
            for src, dst in zip(
                component[rows][left[is_similar]].tolist(),
                component[rows][right[is_similar]].tolist(),
            ):
                if find_root(src) != find_root(dst):
                    parent[find_root(src)] = find_root(dst)
        if parent:
            yield pa.record_batch(
                {"node": list(parent), "partner": list(parent.values())}
            )

    with_texts = cells.join(nodes.select("node", "size", "text"), "node")
    return map_sorted_groups(
        with_texts, "cell", merge_components, "node bigint, partner bigint"
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node`` and materialize the result. An isolated node is its own component."""
    return stored(
        rows.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )


def _find_components(
    members: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` with at least one edge.

    ``nodes`` must contain the size, sketch and text of every pool member.
    """
    pairs = stored(
        _rank_candidates(
            _build_initial_cells(members), nodes, similarity, _FIRST_NOMINATIONS
        )
    )
    components = connected_components(stored(_verify_pairs(pairs, nodes, similarity)))

    labelled = _with_components(members, components)
    candidates = _rank_candidates(
        _build_covering_cells(labelled), nodes, similarity, _NOMINATIONS
    )
    pairs, num_nodes_at_limit = materialize_with_sum(
        candidates, col("rank") == _NOMINATIONS
    )
    edges, num_edges = materialize_with_sum(
        _verify_pairs(pairs, nodes, similarity), lit(1)
    )
    if num_edges:
        components = connected_components(edges.union(components))
    if not num_nodes_at_limit:
        return components

    # Only pools with a node that reached the candidate limit can still contain unchecked pairs.
    unresolved_pools = (
        members.join(pairs.filter(col("rank") == _NOMINATIONS), "node", "left_semi")
        .select("pool")
        .distinct()
    )
    remaining = _with_components(
        salted_join(members, unresolved_pools, ["pool"], "left_semi"), components
    )
    return connected_components(
        _find_spanning_edges(_build_covering_cells(remaining), nodes, similarity).union(
            components
        )
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``keeper`` (the lowest key in its component)."""
    texts = select_keyed_texts(docs, id_col, text_col)
    rows = stored(
        texts.select(
            "key", _compute_signature(col("text"), similarity).alias("set")
        ).select("key", "set.*")
    )
    sort_key = struct(col("key.id").isNull().alias("without_id"), "key")
    signature_aggs = [first(name).alias(name) for name in ("size", "buckets", "sketch")]
    nodes = (
        rows.filter("size > 0")
        .groupBy("digest")
        .agg(F.min(sort_key).alias("lowest"), *signature_aggs)
    )
    nodes = stored(nodes.withColumn("node", monotonically_increasing_id()))

    members = _build_candidate_pools(nodes)
    member_keys = stored(
        nodes.join(members, "node", "left_semi").select("lowest.key", "node")
    )
    member_texts = lookup_join(
        deduplicate_by_key(texts, rows), member_keys, ["key"], "inner"
    ).select("node", col("text").cast("binary"))
    components = _find_components(
        members,
        stored(member_texts.join(nodes.select("node", "size", "sketch"), "node")),
        similarity,
    )

    labelled = _with_components(nodes.select("node", "digest", "lowest"), components)
    canonical_keys = labelled.groupBy("component").agg(
        F.min("lowest")["key"].alias("keeper")
    )
    canonical_by_digest = salted_join(labelled, canonical_keys, ["component"]).select(
        "digest", "keeper"
    )
    clustered = salted_join(rows, canonical_by_digest, ["digest"])
    return clustered.selectExpr(
        "key", "size AS n_shingles", "coalesce(keeper, key) AS keeper"
    )


def find_near_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the lowest id in its cluster) and ``kept`` flag.

    Null texts and texts without words never match, and long texts are shingled without truncation. Duplicate
    rows get the same result, and rows that share an id are clustered by their own texts. ``component_id`` is null
    only if every id in the cluster is null. Other columns are ignored, and empty input returns no rows.
    """
    is_canonical = col("key.id").eqNullSafe(col("keeper.id"))
    return _cluster_documents(docs, similarity, id_col, text_col).select(
        col("key.id").alias(id_col),
        "n_shingles",
        col("keeper.id").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the lowest-id row, with all its columns, from each cluster found by ``find_near_duplicate_clusters``.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    clustered = stored(_cluster_documents(docs, similarity, id_col, text_col))
    rows = deduplicate_by_key(select_keyed_rows(docs, id_col, text_col), clustered)
    duplicate_keys = clustered.filter("key <> keeper").select("key").distinct()
    return lookup_join(rows, duplicate_keys, ["key"], "left_anti").select("row.*")
