"""Exact substring deduplication across a corpus, using a depth-limited radix sort of suffixes.

Shuffling every suffix would move many times the corpus size, so suffixes are first bucketed by anchor (a
minimizer, see ``suffixes``), with one small row per fragment. An anchor that occurs only once in the corpus has
no repeated window. In the remaining buckets, identical fragments are counted and deduplicated, their tokens are
fetched, and their suffixes are sorted by the first ``width`` tokens. The ties are exactly the repeated windows.

A bucket with too many distinct fragments is recursively split using longer anchors. The final anchor is the
whole window, so no task sorts an unbounded bucket, however common a passage is.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    sort_array,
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
    sanitize_text,
)
from tablewash.llm.ragged import (
    Ragged,
    block_bounds,
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
)
from tablewash.llm.suffixes import Fragments, find_matching_suffixes, fragments
from tablewash.operators.joins import salted_join, lookup_join
from tablewash.operators.parallelism import spread

_BLOCK_BYTES = 4 << 20
_SUFFIXES_PER_BATCH = 1 << 16
_SLACK_DIVISOR = 17
_BUCKET_SIZE = 4096
_RUNS_SCHEMA = "array<struct<start bigint, count bigint>>"


@dataclass(frozen=True)
class TokenUnit:
    """The unit of window width: how to convert text to integer tokens and token indices to byte offsets."""

    token_bytes: int
    tokens: Callable[[bytes], np.ndarray]
    byte_positions: Callable[[bytes, np.ndarray], np.ndarray]


def _fixed_width_unit(token_bytes: int) -> TokenUnit:
    return TokenUnit(
        token_bytes,
        lambda data: np.frombuffer(data, f"<u{token_bytes}"),
        lambda _, i: i * token_bytes,
    )


BYTES = _fixed_width_unit(1)
WORDS = TokenUnit(
    8,
    lambda text: np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), "<u8"),
    lambda text, i: np.array(
        [*(word.start() for word in re.finditer(rb"\S+", text)), len(text)]
    )[i],
)
"""Words split on ASCII whitespace and compared by 64-bit hash. A word is removed with its trailing whitespace."""


def _extract_fragments(data: Column, unit: TokenUnit, width: int, slack: int) -> Column:
    """Return the ``Fragments`` of each text as an array of structs, each with a ``content`` hash."""

    def extract_block(texts: pa.Array) -> pa.Array:
        chunks = [Fragments(*np.empty((3, 0), np.int64), np.empty(0, bool))]
        hashes, offsets = [], [0]
        for tokens in map(unit.tokens, texts.to_pylist()):
            for chunk in fragments(tokens, width, slack):
                bounds = zip(
                    chunk.start.tolist(),
                    (chunk.start + chunk.count + width - 1).tolist(),
                )
                hashes += [
                    xxhash.xxh3_64_intdigest(tokens[start:end]) for start, end in bounds
                ]
                chunks.append(chunk)
            offsets.append(len(hashes))
        columns = [
            *map(np.concatenate, zip(*chunks)),
            np.array(hashes, np.uint64).view(np.int64),
        ]
        return pa.ListArray.from_arrays(
            offsets,
            pa.StructArray.from_arrays(columns, [*Fragments._fields, "content"]),
        )

    schema = "array<struct<anchor bigint, start bigint, count bigint, recurs boolean, content bigint>>"
    return map_blocks(extract_block, data, schema, _BLOCK_BYTES)


def _fetch_fragment_tokens(
    texts: DataFrame, unique_fragments: DataFrame, unit: TokenUnit, width: int
) -> DataFrame:
    """Return each distinct fragment with its tokens as ``data``, read from the text identified by its ``key``."""
    passthrough_cols = ["anchor", "content", "copies", "crowded"]

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_start, block_end in block_bounds(
                Ragged.from_arrow(batch["data"]).offsets, _BLOCK_BYTES
            ):
                block = batch[block_start:block_end]
                requests, counts = (
                    block["wanted"].flatten(),
                    block["wanted"].value_lengths().to_numpy(),
                )
                starts = requests.field("start").to_numpy()
                bounds = np.column_stack(
                    [starts, starts + requests.field("count").to_numpy() + width - 1]
                )
                by_text = zip(
                    map(unit.tokens, block["data"].to_pylist()),
                    Ragged.from_lengths(bounds, counts),
                )
                data = [
                    tokens[start:stop].tobytes()
                    for tokens, spans in by_text
                    for start, stop in spans.tolist()
                ]
                yield pa.record_batch(
                    {name: requests.field(name) for name in passthrough_cols}
                    | {"data": data}
                )

    requests_by_key = stored(
        unique_fragments.groupBy("key").agg(
            collect_list(struct("start", "count", *passthrough_cols)).alias("wanted")
        )
    )
    schema = (
        "anchor bigint, content bigint, copies bigint, crowded boolean, data binary"
    )
    sources = lookup_join(
        texts, requests_by_key.select("key"), ["key"], "left_semi"
    ).join(requests_by_key.hint("merge"), "key")
    return sources.select("data", "wanted").mapInArrow(fetch_tokens, schema)


def _find_runs_by_suffix_sort(
    unique_fragments: DataFrame, token_bytes: int, width: int
) -> DataFrame:
    """Sort the suffixes in each bucket and return the ``runs`` of repeated windows for each distinct fragment."""

    def sort_buckets(table: pa.Table) -> pa.RecordBatch:
        data = Ragged.from_arrow(table["data"])
        anchors = table["anchor"].to_numpy()
        counts = data.lengths // token_bytes - width + 1
        row_ids = np.repeat(np.arange(len(data)), counts)
        windows = concat_ranges(0, counts)
        suffixes = data.offsets[row_ids] + windows * token_bytes
        has_match = np.zeros(len(data.values), bool)
        has_match[
            find_matching_suffixes(
                data.values,
                suffixes,
                mark_run_starts(anchors[row_ids]),
                width * token_bytes,
            )
        ] = True
        # Fragments are deduplicated, so an unmatched suffix is still repeated if its fragment has multiple copies.
        is_repeated = has_match[suffixes] | (table["copies"].to_numpy() > 1)[row_ids]

        bounds = np.flatnonzero(mark_run_starts(row_ids, is_repeated))
        lengths = np.diff(bounds, append=len(row_ids))[is_repeated[bounds]]
        starts = bounds[is_repeated[bounds]]
        runs = pa.StructArray.from_arrays(
            [windows[starts], lengths], ["start", "count"]
        )
        runs = Ragged.from_rows(runs, row_ids[starts], len(data))
        result = pa.record_batch(
            {
                "anchor": anchors,
                "content": table["content"].to_numpy(),
                "runs": runs.to_lists(),
            }
        )
        return result.filter(runs.lengths > 0)

    def sort_in_batches(table: pa.Table) -> Iterator[pa.RecordBatch]:
        bucket_offsets = np.append(
            np.flatnonzero(mark_run_starts(table["anchor"].to_numpy())), len(table)
        )
        suffix_offsets = lengths_to_offsets(
            Ragged.from_arrow(table["data"]).lengths // token_bytes - width + 1
        )
        for start, end in block_bounds(
            suffix_offsets[bucket_offsets], _SUFFIXES_PER_BATCH
        ):
            yield sort_buckets(table[bucket_offsets[start] : bucket_offsets[end]])

    return map_sorted_groups(
        unique_fragments,
        "anchor",
        sort_in_batches,
        f"anchor bigint, content bigint, runs {_RUNS_SCHEMA}",
    )


def _find_repeated_runs(
    texts: DataFrame, unit: TokenUnit, width: int, slack: int, bucket_size: int
) -> DataFrame:
    """Return the ``runs`` of repeated windows per ``key``. Each row's ``data`` counts as ``copies`` occurrences."""
    fragmented = stored(
        texts.select(
            "key",
            "copies",
            _extract_fragments(col("data"), unit, width, slack).alias("fragments"),
        )
    )
    candidates = fragmented.select("key", "copies", inline("fragments"))
    repeated_anchors = (
        candidates.groupBy("anchor")
        .agg(expr("sum(copies + int(recurs)) AS uses"))
        .filter("uses > 1")
    )
    candidates = stored(
        salted_join(
            candidates.drop("recurs"),
            repeated_anchors.select("anchor"),
            ["anchor"],
            "left_semi",
        )
    )

    representative = F.min(struct("key", "start", "count")).alias("example")
    unique_fragments = candidates.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"), representative
    )
    unique_fragments = stored(
        unique_fragments.select("anchor", "content", "copies", "example.*")
    )
    oversized = (
        unique_fragments.groupBy("anchor")
        .count()
        .filter(lit(slack > 0) & (col("count") > bucket_size))
    )
    oversized, n_oversized = materialize_with_sum(
        oversized.select("anchor", lit(True).alias("crowded")), lit(1)
    )
    unique_fragments = _fetch_fragment_tokens(
        deduplicate_by_key(texts, fragmented),
        lookup_join(unique_fragments, oversized, ["anchor"]),
        unit,
        width,
    )

    if n_oversized:
        unique_fragments = stored(unique_fragments)
        to_split = unique_fragments.filter("crowded").select(
            struct("anchor", "content").alias("key"), "data", "copies"
        )
        runs = _find_repeated_runs(
            to_split,
            _fixed_width_unit(unit.token_bytes),
            width,
            slack // _SLACK_DIVISOR,
            bucket_size,
        )
        runs = runs.select("key.*", "runs").union(
            _find_runs_by_suffix_sort(
                unique_fragments.filter("crowded IS NULL"), unit.token_bytes, width
            )
        )
    else:
        runs = _find_runs_by_suffix_sort(unique_fragments, unit.token_bytes, width)
    matches = salted_join(candidates, runs, ["anchor", "content"], "inner").withColumn(
        "run", explode("runs")
    )
    return matches.groupBy("key").agg(
        expr("collect_set(struct(start + run.start AS start, run.count)) AS runs")
    )


def _merge_runs_into_spans(runs: Column, width: int) -> Column:
    """Merge runs of windows into maximal token spans, returned as a flat array of alternating starts and ends."""

    @arrow_udf("array<bigint>")
    def merge_runs(rows: pa.Array) -> pa.Array:
        flat_runs = rows.flatten()
        counts = rows.value_lengths().to_numpy()
        row_ids = np.repeat(np.arange(len(rows)), counts)
        starts = flat_runs.field("start").to_numpy()
        ends = starts + flat_runs.field("count").to_numpy() + width - 1
        is_span_start = mark_run_starts(row_ids) | (starts > np.roll(ends, 1))
        bounds = np.column_stack(
            [starts[is_span_start], ends[np.roll(is_span_start, -1)]]
        ).ravel()
        return Ragged.from_rows(
            bounds, np.repeat(row_ids[is_span_start], 2), len(rows)
        ).to_lists()

    return merge_runs(sort_array(runs))


def _find_repeated_spans(
    texts: DataFrame, unit: TokenUnit, width: int, bucket_size: int
) -> DataFrame:
    """Return the token spans ``covered`` by repeated windows, for each ``key`` whose ``text`` has any."""
    if width < 1:
        raise ValueError("a window needs at least one token")
    texts = texts.select(
        "key",
        col("text").cast("binary").alias("data"),
        lit(1).cast("long").alias("copies"),
    )
    runs = _find_repeated_runs(texts, unit, width, 2 * width // 3, bucket_size)
    return runs.select(
        "key", _merge_runs_into_spans(col("runs"), width).alias("covered")
    )


def _remove_spans(data: Column, covered: Column, unit: TokenUnit) -> Column:
    """Remove the ``covered`` token spans and return a struct of the removed byte ``spans`` and the ``kept`` bytes."""
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})

    @arrow_udf("spans array<struct<start bigint, end bigint>>, kept binary")
    def remove_spans_udf(texts: pa.Array, token_spans: pa.Array) -> pa.Array:
        rows = []
        for text, bounds in zip(texts.to_pylist(), token_spans.to_pylist()):
            offsets = (
                unit.byte_positions(text, np.array(bounds)).tolist() if bounds else []
            )
            kept = bounds and b"".join(
                text[start:end]
                for start, end in zip([0, *offsets[1::2]], [*offsets[::2], None])
            )
            rows.append((list(zip(offsets[::2], offsets[1::2])), kept))
        return pa.array(
            rows, pa.struct({"spans": pa.list_(span_type), "kept": pa.binary()})
        )

    # Pass null for texts with nothing to remove, to avoid serializing them to the Python worker.
    return remove_spans_udf.asNondeterministic()(
        when(covered.isNotNull(), data), covered
    )


def remove_repeats(
    docs: DataFrame,
    width: int,
    unit: TokenUnit = BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_size: int = _BUCKET_SIZE,
) -> DataFrame:
    """Remove every window of ``width`` tokens that occurs more than once, within or across documents.

    For each input row, returns the ``document`` as a struct of all its columns, the maximal removed ``spans`` as
    byte offsets, and the ``kept`` bytes. With ``BYTES``, a span may split a multi-byte character. Windows may
    overlap, never cross documents, and are matched against the original input. ``bucket_size`` limits how many
    fragments are sorted together and does not affect the result. Fragments are treated as duplicates if both
    their anchor and content hashes (64 bits each) match.

    Null text is treated as empty, and texts shorter than a window are unchanged. Duplicate rows match each other,
    so the text is removed from all of them. Ids may be null or non-unique. Empty input returns no rows.
    """
    repeated_spans = stored(
        _find_repeated_spans(
            select_keyed_texts(docs, id_col, text_col), unit, width, bucket_size
        )
    )
    rows = select_keyed_rows(spread(docs), id_col, text_col)
    data = sanitize_text(col("row")[text_col]).cast("binary")
    cleaned = lookup_join(rows, repeated_spans, ["key"]).select(
        "row", _remove_spans(data, col("covered"), unit).alias("cut")
    )
    return cleaned.select(
        col("row").alias("document"),
        "cut.spans",
        coalesce("cut.kept", data).alias("kept"),
    )


def count_repeats(
    docs: DataFrame,
    width: int,
    unit: TokenUnit = BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_size: int = _BUCKET_SIZE,
) -> DataFrame:
    """Count the tokens that ``remove_repeats`` would remove, without modifying any text.

    Returns a materialized DataFrame of ``key`` (see ``frames.document_key``) and ``n_repeated``. Documents with
    no repeated window are omitted, and duplicate rows share one output row.
    """
    repeated_spans = _find_repeated_spans(
        select_keyed_texts(docs, id_col, text_col), unit, width, bucket_size
    )
    total_length = "aggregate(sequence(1, size(covered), 2), 0L, (total, at) -> total + covered[at] - covered[at - 1])"
    return stored(repeated_spans.select("key", expr(total_length).alias("n_repeated")))
