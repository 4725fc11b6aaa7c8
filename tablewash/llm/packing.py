"""Pack documents into training sequences using hierarchical best-fit bin packing.

Chunks are hash-partitioned into groups of bounded size, and each group is packed by best-fit decreasing. Nearly
full bins are final. The others become the items of the next round, which has fewer groups, until one group is left.
"""

import bisect
import itertools
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tablewash.llm.frames import (
    map_blocks,
    named,
    cache_per_worker,
    stored,
    materialize_with_sum,
    sanitize_text,
)
from tablewash.llm.ragged import Ragged, lengths_to_offsets
from tablewash.llm.vocabulary import TOKENIZED_BLOCK_BYTES, Vocabulary
from tablewash.operators.parallelism import spread

_ID_BYTES = 4
_PLACEMENT_SCHEMA = "item bigint, bin bigint, offset bigint, fill bigint"
# Packing has stalled if more than this fraction of a round's items remain: the bins do not fit together.
_STALL_RATIO = 0.9


def chunk_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int,
    eos_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it if it exceeds ``capacity``, with the remainder chunk first.

    Returns one row per chunk: the id, ``piece``, ``start``, ``length`` and ``ids`` as little-endian 32-bit integers.
    A null or empty text produces only the EOS token. Duplicate rows and rows with null or duplicate ids are
    chunked independently. Other columns are ignored, and empty input returns no rows.
    """
    get_encoder = cache_per_worker(Vocabulary.read(tokenizer).library_encoder)

    def tokenize_and_chunk(texts: pa.Array) -> pa.Array:
        encoded = get_encoder().encode(texts)
        chunk_counts = encoded.lengths // capacity + 1
        doc_offsets = lengths_to_offsets(chunk_counts)
        lengths = np.full(doc_offsets[-1], capacity)
        lengths[doc_offsets[:-1]] = encoded.lengths % capacity + 1
        chunks = Ragged.from_lengths(
            np.insert(encoded.values, encoded.offsets[1:], eos_id), lengths
        )
        starts = chunks.offsets[:-1] - np.repeat(
            chunks.offsets[doc_offsets[:-1]], chunk_counts
        )
        return Ragged(
            pa.StructArray.from_arrays([starts, chunks.to_binary()], ["start", "ids"]),
            doc_offsets,
        ).to_lists()

    chunks = map_blocks(
        tokenize_and_chunk,
        sanitize_text(text_col),
        "array<struct<start bigint, ids binary>>",
        TOKENIZED_BLOCK_BYTES,
    )
    chunked_docs = spread(docs).select(
        named(id_col).alias("id"), chunks.alias("pieces")
    )
    return chunked_docs.select(
        "id", posexplode("pieces").alias("piece", "part")
    ).select(
        col("id").alias(id_col),
        "piece",
        "part.start",
        expr(f"octet_length(part.ids) DIV {_ID_BYTES}").alias("length"),
        "part.ids",
    )


def _pack_best_fit(items: pa.Table, capacity: int) -> pa.Table:
    """Pack items by best-fit decreasing. Each bin is identified by the id of its first item."""
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    lengths = items["length"].to_numpy()
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    bins, offsets = [], []
    for item_index, length in enumerate(lengths.tolist()):
        best_fit_index = bisect.bisect_left(free_sizes, length)
        if best_fit_index == len(free_sizes):
            bin_index, free_size = item_index, capacity
        else:
            free_size = free_sizes[best_fit_index]
            bin_index = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_index]
        bins.append(bin_index)
        offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - length]:
            bisect.insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_index)
    bin_loads = np.bincount(bins, lengths).astype(np.int64)[bins]
    return pa.table(
        {
            "item": items["item"],
            "bin": items["item"].take(bins),
            "offset": offsets,
            "fill": bin_loads,
        }
    )


def _run_packing_rounds(
    items: DataFrame, num_items: int, capacity: int, nearly_full: float, group_size: int
) -> list[DataFrame]:
    """Pack the items, repeatedly repacking underfull bins, and return each round's materialized placements."""
    is_underfull = (col("item") == col("bin")) & (col("fill") < nearly_full * capacity)
    rounds = []
    for seed in itertools.count():
        num_groups = max(1, math.ceil(num_items / group_size))
        grouped = items.groupBy(pmod(xxhash64(lit(seed), "item"), lit(num_groups)))
        packed = grouped.applyInArrow(
            lambda group: _pack_best_fit(group, capacity), _PLACEMENT_SCHEMA
        )
        placements, num_underfull = materialize_with_sum(packed, is_underfull)
        rounds.append(placements)
        if (
            num_groups == 1
            or num_underfull < 2
            or (seed and num_underfull > _STALL_RATIO * num_items)
        ):
            return rounds
        items = placements.filter(is_underfull).selectExpr(
            "bin AS item", "fill AS length"
        )
        num_items = num_underfull


def _remap_placements(placements: DataFrame, later_placements: DataFrame) -> DataFrame:
    """Update the bin and offset of items whose bin was repacked in a later round."""
    bin_mapping = later_placements.selectExpr(
        "item AS bin", "bin AS later_bin", "offset AS later_offset"
    )
    updates = {
        "bin": coalesce("later_bin", "bin"),
        "offset": expr("offset + coalesce(later_offset, 0)"),
    }
    return (
        placements.join(bin_mapping, "bin", "left")
        .withColumns(updates)
        .select(*placements.columns)
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    nearly_full: float = 0.99,
    group_size: int = 40_000,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, overwriting those columns if present.

    No sequence exceeds ``capacity``, and offsets are contiguous from 0. Each task packs about ``group_size``
    items. Duplicate rows are placed independently, and ties are broken by input order. Both columns are null for
    rows whose length is null, negative or above the capacity. Empty input returns no rows.
    """
    indexed = chunks.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("item"),
        col("length").cast("long"),
        struct("*").alias("row"),
    )
    is_partial = col("length").between(0, capacity - 1)
    indexed, num_partial = materialize_with_sum(indexed, is_partial)
    rounds = _run_packing_rounds(
        indexed.filter(is_partial).select("item", "length"),
        num_partial,
        capacity,
        nearly_full,
        group_size,
    )

    # Later rounds are smaller, so join them first. Each row starts in its own bin.
    placements = rounds.pop()
    for earlier_placements in reversed(
        [indexed.selectExpr("row", "length", "item AS bin", "0L AS offset"), *rounds]
    ):
        placements = _remap_placements(earlier_placements, placements)
    is_valid = col("length").between(0, capacity)
    return placements.select(
        "row.*",
        when(is_valid, col("bin")).alias("sequence_id"),
        when(is_valid, col("offset")).alias("offset"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its total ``length`` and its chunks' ``ids`` concatenated in offset order."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    token_ids = aggregate(
        sorted_chunks, lit(b""), lambda acc, chunk: concat(acc, chunk["ids"])
    )
    sequences = packed_chunks.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return sequences.agg(F.sum("length").alias("length"), token_ids.alias("ids"))
