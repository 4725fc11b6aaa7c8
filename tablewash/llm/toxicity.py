"""Toxicity scoring with character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Spark computes the document frequency of each hashed n-gram in toxic and clean texts. The most discriminative
n-grams are scaled by their log-count ratio and used as features for logistic regression.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from tablewash.llm.frames import map_blocks, named, materialize_with_sum, sanitize_text
from tablewash.llm.logistic import LinearModel, softmax
from tablewash.llm.ragged import Ragged
from tablewash.llm.sampling import sample_by_label

_SHORTEST, _LONGEST = 4, 8
_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_PER_BATCH = 1 << 17
_BLOCK_BYTES = 4 << 20
_COUNTING_TASKS, _SHARD_SLOTS = 8, 1 << 16
_SHARD_SCHEMA = "first_slot bigint, counts binary, totals array<bigint>"
_SMOOTHING = 2.0
_LEAST_Z_SCORE = 3.5
_LEAST_G_SCORE = 20.0
_LARGE_RATIO = 2.5
_CHANCE_DISCOUNT = 20
# Map every non-alphanumeric ASCII character to a space.
_ASCII_FOLD = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield the hash slots of all n-grams in the lowercased text, in bounded chunks. Slots may repeat."""
    normalized = f" {text.lower()} ".encode().translate(_ASCII_FOLD).decode()
    for start in range(0, len(normalized), _CHARACTERS_PER_BATCH):
        codes = np.frombuffer(
            normalized[start : start + _CHARACTERS_PER_BATCH + _LONGEST].encode(
                "utf-32-le"
            ),
            "<u4",
        )
        hashes = codes * _HASH_MULTIPLIER
        ngram_hashes = []
        for length in range(2, _LONGEST + 1):
            hashes = (hashes[:-1] ^ codes[length - 1 :]) * _HASH_MULTIPLIER
            if length >= _SHORTEST:
                ngram_hashes.append(hashes)
        yield np.concatenate(ngram_hashes) >> (32 - _HASH_BITS)


@dataclass(frozen=True)
class _NgramFeatures:
    """The selected n-gram features, each with its log-count ratio and its rate per character of clean text."""

    slots: np.ndarray
    ratios: np.ndarray
    clean_rates: np.ndarray

    @property
    def number_type(self) -> np.dtype:
        """The smallest dtype that holds every feature index and -1."""
        return np.min_scalar_type(-max(1, len(self.slots)))

    @cached_property
    def number_of_slot(self) -> np.ndarray:
        """Lookup table from hash slot to feature index, or -1. Built in each task to avoid serializing megabytes."""
        indices = np.full(1 << _HASH_BITS, -1, self.number_type)
        indices[self.slots] = np.arange(len(self.slots))
        return indices

    def of(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the distinct feature indices of each text and their values.

        Each value is the log-count ratio times the square root of the count. The count is discounted by the
        n-gram's expected frequency in a clean text of the same length, so long texts down-weight ambiguous n-grams
        without masking clearly toxic ones.
        """
        rows, weights = [], [np.empty(0)]
        for text in texts.to_pylist():
            chunks = map(self.number_of_slot.take, _hash_ngrams(text))
            counts = sum(
                np.bincount(indices[indices >= 0], minlength=len(self.ratios))
                for indices in chunks
            )
            nonzero = np.flatnonzero(counts)
            rows.append(nonzero)
            weights.append(
                np.sqrt(
                    counts[nonzero]
                    / (1 + _CHANCE_DISCOUNT * len(text) * self.clean_rates[nonzero])
                )
            )
        features = Ragged.from_arrays(rows, np.int64)
        return features, self.ratios[features.values] * np.concatenate(weights)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each slot's document frequency by label within a task. Every output shard includes the label totals."""
    counts = np.zeros((2, 1 << _HASH_BITS), "<i4")
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), batch["text"], strict=True):
            chunks = _hash_ngrams(text.as_py())
            slots = next(chunks)
            for chunk in chunks:
                slots = np.union1d(slots, chunk)
            # NumPy fancy indexing increments a duplicate index only once.
            counts[label][slots] += 1
    totals = counts.sum(axis=1).tolist()
    for first_slot in range(0, counts.shape[1], _SHARD_SLOTS):
        shard = counts[:, first_slot : first_slot + _SHARD_SLOTS].tobytes()
        yield pa.record_batch(
            {"first_slot": [first_slot], "counts": [shard], "totals": [totals]}
        )


def _is_significant(
    counts: np.ndarray, totals: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Return a mask of slots whose ratio is statistically significant by z-score or, for large ratios, by G-test.

    The z-score alone fails for slots with a zero count under one label: it would need dozens under the other.
    """
    z_scores = np.abs(ratios) / np.sqrt((1 / (counts + 1)).sum(axis=0))
    expected = counts.sum(axis=0) * totals / totals.sum()
    g_scores = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    return (z_scores >= _LEAST_Z_SCORE) | (
        (np.abs(ratios) >= _LARGE_RATIO) & (g_scores >= _LEAST_G_SCORE)
    )


def _log_count_ratios(shard: pa.Table) -> pa.Table:
    """Sum the per-task counts for one shard and return the slots with a significant log-count ratio."""
    counts = sum(
        np.frombuffer(part.as_py(), "<i4") for part in shard["counts"]
    ).reshape(2, -1)
    totals = np.sum(shard["totals"].to_pylist(), axis=0)[:, None] + 1.0
    candidates = np.flatnonzero(counts.sum(axis=0) > 1)
    # Smoothing in proportion to the totals gives an unseen slot a ratio of zero, regardless of class imbalance.
    clean, toxic = np.log(counts[:, candidates] / totals + _SMOOTHING / totals.sum())
    significant = _is_significant(counts[:, candidates], totals, toxic - clean)
    slots = shard["first_slot"][0].as_py() + candidates
    return pa.table(
        {"slot": slots, "ratio": toxic - clean, "clean_texts": counts[0, candidates]}
    ).filter(significant)


def _select_features(
    labelled: DataFrame, n_clean_chars: int, max_features: int
) -> _NgramFeatures:
    """Select the n-grams with the largest absolute log-count ratios, breaking ties by lowest slot.

    Only the selected n-grams are collected to the driver.
    """
    shards = labelled.coalesce(_COUNTING_TASKS).mapInArrow(
        _count_document_frequencies, _SHARD_SCHEMA
    )
    ratios = shards.groupBy("first_slot").applyInArrow(
        _log_count_ratios, "slot bigint, ratio double, clean_texts int"
    )
    top_ngrams = (
        ratios.orderBy(F.abs("ratio").desc(), "slot").limit(max_features).toArrow()
    )
    clean_rates = top_ngrams["clean_texts"].to_numpy() / max(1, n_clean_chars)
    return _NgramFeatures(
        top_ngrams["slot"].to_numpy(), top_ngrams["ratio"].to_numpy(), clean_rates
    )


@dataclass(frozen=True)
class ToxicityModel:
    features: _NgramFeatures
    classifier: LinearModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic.

        Null and empty texts have no n-grams and get the baseline score. The score depends only on the text, so
        duplicate rows get the same score.
        """

        def score_block(texts: pa.Array) -> pa.Array:
            return pa.array(
                softmax(self.classifier.logits(*self.features.of(texts)))[1]
            )

        return map_blocks(score_block, sanitize_text(text), "double", _BLOCK_BYTES)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 20_000,
    max_features: int = 4096,
    penalty: float = 20.0,
    toxic_weight: float = 2.0,
) -> ToxicityModel:
    """Train on the full texts of at most ``max_rows`` labelled ids, half of them toxic if enough are available.

    An id with multiple labels is toxic if any is 1, and an id with multiple texts uses the one that sorts last.
    Null ids, labels other than 0 and 1, and labels with no matching document are excluded. Duplicate rows count
    once, and other columns are ignored. One empty text is always added as a clean example, so with empty input
    every score is below 0.5. ``toxic_weight`` is the cost of a false negative relative to a false positive.
    """
    id_labels = labels.select(
        named(id_col).alias("id"), named(label_col).cast("int").alias("label")
    )
    id_labels = (
        id_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sample, full_counts = sample_by_label(id_labels, max_rows)
    texts = docs.select(named(id_col).alias("id"), named(text_col).alias("text")).join(
        broadcast(sample), "id"
    )
    texts = texts.groupBy("id", "label").agg(F.max("text").alias("text"))
    labelled = texts.select("label", sanitize_text("text").alias("text")).distinct()
    labelled, n_clean_chars = materialize_with_sum(
        labelled, expr("if(label = 0, length(text), 0)")
    )
    vectorizer = _select_features(labelled, n_clean_chars, max_features)

    # The sample is collected to the driver for fitting, so use the smallest sufficient dtypes.
    dtypes = vectorizer.number_type, np.dtype(np.float16)

    def vectorize_block(block: pa.Array) -> pa.Array:
        indices, values = vectorizer.of(block)
        columns = [
            indices.values,
            values.clip(np.finfo(dtypes[1]).min, np.finfo(dtypes[1]).max),
        ]
        packed = [
            Ragged(column.astype(dtype), indices.offsets).to_binary()
            for column, dtype in zip(columns, dtypes)
        ]
        return pa.StructArray.from_arrays(packed, ["features", "values"])

    vector = map_blocks(
        vectorize_block, col("text"), "features binary, values binary", _BLOCK_BYTES
    )
    examples = labelled.union(docs.sparkSession.sql("SELECT 0, ''"))
    rows = examples.select(
        "label", xxhash64("label", "text").alias("order"), vector.alias("vector")
    )
    table = rows.select("label", "order", "vector.*").toArrow().sort_by("order")
    classes = table["label"].to_numpy()
    parts = zip(map(Ragged.from_arrow, table.columns[2:]), dtypes)
    features, values = (
        Ragged(part.values.view(dtype), part.offsets // dtype.itemsize)
        for part, dtype in parts
    )
    # Weight each class by its downsampling factor to restore the base rate.
    downsampling_factors = np.array(
        [max(1, 2 * full_counts.get(label, 0) / max_rows) for label in (0, 1)]
    )
    weights = (downsampling_factors / downsampling_factors.min() * [1, toxic_weight])[
        classes
    ]
    classifier = LinearModel.fit(
        features, values.values, classes, (2, len(vectorizer.slots)), penalty, weights
    )
    return ToxicityModel(vectorizer, classifier)
