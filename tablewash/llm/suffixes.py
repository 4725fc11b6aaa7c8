"""Task-local suffix operations: bucketing suffixes so that equal windows are co-located, and sorting each bucket.

A window is the first ``width`` tokens of a suffix. Its anchor is the minimum hash of its substrings of
``width - slack`` tokens (a minimizer; Roberts et al., 2004). Equal windows have equal anchors, and adjacent
windows usually share one, so a run of them can be shuffled as a single fragment of text.
"""

from typing import NamedTuple

import numpy as np

from tablewash.llm.ragged import mark_run_starts, mix64, concat_ranges

_WINDOWS_PER_BATCH = 1 << 18
_DIGIT_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Fragments(NamedTuple):
    """Runs of ``count`` windows from ``start`` sharing an ``anchor``. ``recurs`` flags anchors repeated in the text."""

    anchor: np.ndarray
    start: np.ndarray
    count: np.ndarray
    recurs: np.ndarray


def _rolling_reduce(combine, values: np.ndarray, length: int) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by doubling. The two halves may overlap in the last step."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * _HASH_MULTIPLIER
    hashes ^= hashes >> 29
    hashes += right
    return hashes


def _split_chunk_into_fragments(
    tokens: np.ndarray, offset: int, width: int, slack: int
) -> Fragments:
    hashes = _rolling_reduce(
        _hash_pair, mix64(tokens + np.uint64(1)), width - slack
    ).view(np.int64)
    anchors = _rolling_reduce(np.minimum, hashes, slack + 1)
    # Only periodic text keeps an anchor for more than slack + 1 windows. Split such runs to bound fragment size.
    run_starts = np.flatnonzero(mark_run_starts(anchors))
    fragments_per_run = -(-np.diff(run_starts, append=len(anchors)) // (slack + 1))
    starts = np.repeat(run_starts, fragments_per_run) + concat_ranges(
        0, fragments_per_run
    ) * (slack + 1)

    padding = np.full(slack, np.iinfo(np.int64).min)
    minimizers = np.sort(
        hashes[
            hashes
            == _rolling_reduce(
                np.maximum, np.concatenate([padding, anchors, padding]), slack + 1
            )
        ]
    )
    recurs = (
        minimizers.searchsorted(anchors[starts], "right")
        - minimizers.searchsorted(anchors[starts])
        > 1
    )
    return Fragments(
        anchors[starts], starts + offset, np.diff(starts, append=len(anchors)), recurs
    )


def fragments(tokens: np.ndarray, width: int, slack: int) -> list[Fragments]:
    """Split a text into fragments, with each window in exactly one. Long texts are processed in bounded chunks."""
    return [
        _split_chunk_into_fragments(
            tokens[offset : offset + _WINDOWS_PER_BATCH + width - 1],
            offset,
            width,
            slack,
        )
        for offset in range(0, len(tokens) - width + 1, _WINDOWS_PER_BATCH)
    ]


def find_matching_suffixes(
    data: np.ndarray, suffixes: np.ndarray, is_start: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes whose first ``depth`` bytes match another suffix in the same bucket, in sorted order.

    ``suffixes`` are byte offsets into ``data``, and ``is_start`` marks the first suffix of each bucket. This is a
    most-significant-digit radix sort limited to ``depth`` bytes. Each pass reads one eight-byte digit, sorts the
    groups that differ in that digit, and discards singleton groups.
    """
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    digits_by_offset = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    suffixes = suffixes.copy()
    is_start = is_start.copy()
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = digits_by_offset[offset:][suffixes] >> 8 * max(
            0, offset + _DIGIT_BYTES - depth
        )
        mismatches = np.flatnonzero(mark_run_starts(digits) & ~is_start)
        if len(mismatches):
            bounds = np.append(np.flatnonzero(is_start), len(is_start))
            groups = bounds.searchsorted(mismatches) - 1
            groups = groups[mark_run_starts(groups)]
            sizes = bounds[groups + 1] - bounds[groups]
            indices = concat_ranges(bounds[groups], sizes)
            order = indices[np.lexsort((digits[indices], np.repeat(groups, sizes)))]
            suffixes[indices], digits[indices] = suffixes[order], digits[order]
            is_start |= mark_run_starts(digits)
        has_match = ~(is_start & np.append(is_start[1:], True))
        suffixes = suffixes[has_match]
        is_start = is_start[has_match]
        if not len(suffixes):
            break
    return suffixes
