"""Language identification by mean-pooling the per-byte predictions of a recurrent network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    substr,
    xxhash64,
)

from tablewash.llm.frames import map_blocks, named, sanitize_text
from tablewash.llm.gru import PAD, BiGru
from tablewash.llm.logistic import Adam
from tablewash.llm.ragged import Ragged, concat_ranges
from tablewash.llm.sampling import sample_by_label

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# Texts are split into fixed-size windows that overlap by a margin, so they can be batched regardless of length.
_WINDOW, _MARGIN, _WINDOWS_AT_ONCE = 240, 8, 768
_BLOCK_BYTES = 4 << 20
_EXCERPTS, _EXCERPT_BYTES = 4, 256
_TRAINING_WINDOW = 32
_TRAINING_BATCH = 128
_TRAINING_RATE = 0.05


def _extract_windows(
    texts: Ragged, rows: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return byte windows at ``starts`` with shape (position, window), padding positions outside each row."""
    positions = starts + np.arange(length)[:, None]
    in_bounds = (positions >= 0) & (
        positions < texts.offsets[rows + 1] - texts.offsets[rows]
    )
    return np.where(
        in_bounds,
        texts.values.take(positions + texts.offsets[rows], mode="clip"),
        np.int16(PAD),
    )


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: BiGru

    def _pooled(self, texts: Ragged) -> np.ndarray:
        """Return probabilities averaged over all bytes of each text, with shape (text, language)."""
        counts = -(-texts.lengths // _WINDOW)
        rows = np.repeat(np.arange(len(texts)), counts)
        starts = concat_ranges(0, counts) * _WINDOW - _MARGIN
        sums = np.zeros((len(texts), len(self.languages)))
        interior = slice(_MARGIN, -_MARGIN)
        for batch_start in range(0, len(rows), _WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            windows = _extract_windows(
                texts, rows[batch], starts[batch], _WINDOW + 2 * _MARGIN
            )
            probabilities = self.network.probabilities(windows)[:, interior] * (
                windows[interior] != PAD
            )
            np.add.at(sums, rows[batch], probabilities.sum(axis=1).T)
        return sums / np.maximum(texts.lengths, 1)[:, None]

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``lang`` for the full text and its mean probability as ``score``.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
        languages. Ties go to the language that sorts first. Predictions depend only on the text, so duplicate
        rows get the same result.
        """

        def predict_block(texts: pa.Array) -> pa.Array:
            labels = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            if self.languages:
                valid_rows = np.flatnonzero(
                    [
                        bool(regex.search(LETTER_PATTERN, value))
                        for value in texts.to_pylist()
                    ]
                )
                probabilities = self._pooled(Ragged.from_arrow(texts.take(valid_rows)))
                labels[valid_rows] = np.array(self.languages, object)[
                    probabilities.argmax(axis=1)
                ]
                scores[valid_rows] = probabilities.max(axis=1).clip(0, 1)
            return pa.StructArray.from_arrays(
                [pa.array(labels, pa.string()), scores], ["lang", "score"]
            )

        return map_blocks(
            predict_block,
            sanitize_text(text),
            "lang string, score double",
            _BLOCK_BYTES,
        )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_rows: int = 8000,
    units: int = 8,
    steps: int = 400,
) -> LanguageModel:
    """Train on a language-balanced sample of at most ``max_rows`` documents, using 1 KB of excerpts from each.

    Rows with a null label or no letters are skipped, duplicate rows count once, and other columns are ignored.
    Empty input produces a model with no languages. ``units`` is the hidden size per direction: increase it,
    along with ``steps``, for more than a handful of languages.
    """
    labelled = docs.select(
        named(label_col).cast("string").alias("label"), named(text_col).alias("text")
    )
    sample, _ = sample_by_label(labelled, max_rows)
    num_offsets = greatest(octet_length("text") - _EXCERPT_BYTES, lit(0)) + 1
    starts = [
        pmod(xxhash64(lit(i), "text"), num_offsets).cast("int") + 1
        for i in range(_EXCERPTS)
    ]
    slices = array(
        *[
            substr(col("text").cast("binary"), start, lit(_EXCERPT_BYTES))
            for start in starts
        ]
    )
    table = (
        sample.filter(col("text").rlike(LETTER_PATTERN))
        .select("label", explode(slices).alias("excerpt"))
        .toArrow()
    )
    table = table.sort_by([("label", "ascending"), ("excerpt", "ascending")])

    excerpts = Ragged.from_arrow(table["excerpt"])
    languages, label_offsets, counts = np.unique(
        table["label"].to_numpy(), return_index=True, return_counts=True
    )
    rng = np.random.default_rng(0)
    network = BiGru.random(units, len(languages), rng)
    optimizer = Adam(network.parameters, _TRAINING_RATE, steps)
    for _ in range(steps if len(languages) > 1 else 0):
        labels = rng.integers(len(languages), size=_TRAINING_BATCH)
        rows = label_offsets[labels] + rng.integers(counts[labels])
        starts = rng.integers(excerpts.lengths[rows]) - _TRAINING_WINDOW // 2
        optimizer.step(
            network.gradients(
                _extract_windows(excerpts, rows, starts, _TRAINING_WINDOW), labels
            )
        )
    return LanguageModel(languages.tolist(), network)
