"""Task-local operations on word shingle sets: min-max hash signatures, overlap bounds and exact intersection sizes."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash

from tablewash.llm.ragged import mark_run_starts, mix64

_SHINGLES_PER_BATCH = 2048
_SKETCH_BITS_PER_SHINGLE = 3
_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: sets of ``words``-word shingles with a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``words`` words
    is a single shingle, and a text with no words has no shingles and never matches. Signatures use enough LSH
    bands that a pair exactly at the threshold is missed with probability at most ``miss_rate``.
    """

    words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    band_width: int = 6

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold < 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands. Always even: half hold minima and half hold maxima of the same permutations."""
        return 2 * math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-(self.threshold**self.band_width))
            / 2
        )

    def is_met(self, intersection_size, union_size):
        """Return whether the Jaccard similarity meets the threshold, using integer math. Accepts scalars or arrays."""
        threshold = Fraction(str(self.threshold)).limit_denominator()
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the text's distinct shingles."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.words, len(word_hashes))):
            hashes = mix64(hashes[:-1]) + word_hashes[offset:]
        hashes.sort()
        return hashes[mark_run_starts(hashes)]

    def confirms(self, left: bytes, right: bytes) -> bool:
        """Return whether two texts are near-duplicates, comparing the actual shingles rather than their hashes."""

        def extract_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(
                zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
            )

        left_set = extract_shingles(left)
        right_set = extract_shingles(right)
        n_shared = len(left_set & right_set)
        return n_shared > 0 and self.is_met(
            n_shared, len(left_set) + len(right_set) - n_shared
        )


class MinMaxHasher:
    """Min-max hashing (Ji et al., ICDM 2013): each permutation contributes both its minimum and its maximum.

    Each value matches between two sets with probability equal to their Jaccard similarity, so a signature needs
    half as many permutations as MinHash. The two values are sampled without replacement, which lowers the variance.
    """

    def __init__(self, length: int):
        # An affine map with an odd multiplier is a permutation of the 32-bit integers.
        constants = (
            mix64(np.arange(1, length + 1, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(2, -1, 1)
        )
        self._factors = constants[0] | 1
        self._shifts = constants[1]
        self._places = np.arange(length, dtype=np.uint64) << 32

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the signature of a non-empty set: all minima followed by all maxima."""
        minima = np.uint32(2**32 - 1)
        maxima = np.uint32(0)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            permuted = self._factors * hashes[
                start : start + _SHINGLES_PER_BATCH
            ].astype(np.uint32)
            permuted += self._shifts
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.concatenate([minima, maxima])

    def buckets(self, hashes: np.ndarray, bands: int) -> np.ndarray:
        """Return one LSH bucket key per band, or no keys for an empty set."""
        if not len(hashes):
            return np.empty(0, np.int64)
        return (
            mix64(self._places | self.signature(hashes))
            .reshape(bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )


def parity_sketch(hashes: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit, so shared shingles cancel when two sketches are XORed.

    The size is a few bits per shingle, rounded up to a power of two.
    """
    n_bits = max(64, 1 << (_SKETCH_BITS_PER_SHINGLE * len(hashes)).bit_length())
    return np.packbits(
        np.bincount(hashes.view(np.int64) & (n_bits - 1), minlength=n_bits) & 1
    ).tobytes()


def hamming_distances(
    sketches: Sequence[bytes], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each sketch pair's Hamming distance, a lower bound on the size of the sets' symmetric difference."""
    widths = np.array([len(sketch) // 8 for sketch in sketches])
    pair_widths = np.minimum(widths[left], widths[right])
    distances = np.empty(len(left), np.int64)
    for width in set(widths.tolist()):
        pairs = np.flatnonzero(pair_widths == width)
        is_used = (
            np.bincount(
                np.concatenate([left[pairs], right[pairs]]), minlength=len(sketches)
            )
            > 0
        )
        # XOR-folding a sketch is equivalent to building it at the narrower width.
        segmented = (
            np.frombuffer(sketches[i], np.uint64).reshape(-1, width)
            for i in np.flatnonzero(is_used)
        )
        folded = np.array([np.bitwise_xor.reduce(segments) for segments in segmented])
        row_ids = np.cumsum(is_used) - 1
        batch_size = max(1, _CELLS_PER_BATCH // width)
        for batch in (
            pairs[start : start + batch_size]
            for start in range(0, len(pairs), batch_size)
        ):
            distances[batch] = np.bitwise_count(
                folded[row_ids[left[batch]]] ^ folded[row_ids[right[batch]]]
            ).sum(axis=1)
    return distances


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as a matrix product over the hashes that occur in more than one set.

    Only the off-diagonal entries are valid.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
    _, hash_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[hash_ids] > 1
    set_ids = set_ids[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[hash_ids[is_shared]]
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    batch_size = _CELLS_PER_BATCH // len(sets)
    for start in range(0, np.count_nonzero(counts > 1), batch_size):
        in_batch = (columns >= start) & (columns < start + batch_size)
        membership = np.zeros(
            (len(sets), columns[in_batch].max() - start + 1), np.float32
        )
        membership[set_ids[in_batch], columns[in_batch] - start] = 1
        sizes += (membership @ membership.T).astype(np.int64)
    return sizes
