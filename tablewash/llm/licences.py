"""Paragraph-level detection of licence notices.

Logistic regression over word n-grams classifies each paragraph as a licence family or ``unknown``. It is trained
on augmented templates, with non-licence paragraphs from the corpus as negative examples. Its temperature and the
``unknown`` bias are calibrated on a holdout set. A prediction is confirmed if the paragraph also matches a
template of that family. Each line is treated as a paragraph, so training includes excerpts of wrapped passages.
"""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_sort,
    coalesce,
    col,
    lit,
    split,
    struct,
    transform,
)

from tablewash.llm.frames import map_blocks, named, sanitize_text
from tablewash.llm.licence_texts import TEMPLATES, UNKNOWN_LICENCE_NAMES, build_notices
from tablewash.llm.logistic import LinearModel, softmax
from tablewash.llm.ragged import Ragged, mark_run_starts
from tablewash.llm.sampling import sample_by_label
from tablewash.operators.parallelism import spread

UNKNOWN = "unknown"

_MAX_NGRAM_LENGTH = 3
_BLOCK_BYTES = 2 << 20
_NUM_VARIANTS = 3
_EXCERPT_WORDS = 9
_HOLDOUT_FRACTION = 0.2
_REGULARIZATION = 0.2
# A weighted n-gram overlap this large counts as a full match, regardless of the template's length.
_QUOTED_WEIGHT = 24.0
# Byte lookup table that lowercases ASCII letters and maps non-alphanumeric ASCII characters to a space.
_ASCII_FOLD = np.array(
    [
        c if c > 127 else ord(chr(c).lower() if chr(c).isalnum() else " ")
        for c in range(256)
    ],
    np.uint8,
)
_FINDINGS_SCHEMA = "array<struct<paragraph bigint, family string, probability double, similarity double, confirmed boolean>>"


def _words(paragraphs: pa.Array) -> pa.Array:
    data = Ragged.from_arrow(paragraphs)
    normalized = (
        Ragged(_ASCII_FOLD[data.values], data.offsets).to_binary().view(pa.string())
    )
    return pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.replace_substring(normalized, "licenc", "licens"))
    )


class _NgramVocabulary:
    """Maps the templates' word n-grams to feature ids. Out-of-vocabulary n-grams are ignored."""

    def __init__(self, templates: pa.Array):
        self._words = pc.unique(_words(templates).flatten())
        self._codes = np.unique(self._coded(templates)[1])

    def __len__(self) -> int:
        return len(self._codes)

    def _coded(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _words(paragraphs)
        word_ids = pc.index_in(words.flatten(), self._words).fill_null(
            -1
        ).to_numpy() + np.int64(1)
        rows = words.value_parent_indices().to_numpy()
        starts = np.flatnonzero(word_ids)
        word_ids, rows, codes, ngrams = (
            np.append(word_ids, 0),
            np.append(rows, -1),
            word_ids[starts],
            [],
        )
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            ngrams.append((rows[starts], codes))
            can_extend = (word_ids[starts + length] > 0) & (
                rows[starts + length] == rows[starts]
            )
            starts = starts[can_extend]
            codes = (
                codes[can_extend] * (len(self._words) + 1) + word_ids[starts + length]
            )
        return tuple(map(np.concatenate, zip(*ngrams)))

    def features(self, paragraphs: pa.Array) -> Ragged:
        """Return the feature ids of the distinct n-grams in each paragraph."""
        rows, codes = self._coded(paragraphs)
        ngram_ids = self._codes.searchsorted(codes)
        flat_indices = np.sort(
            (rows * len(self) + ngram_ids)[
                self._codes.take(ngram_ids, mode="clip") == codes
            ]
        )
        rows, ngram_ids = np.divmod(
            flat_indices[mark_run_starts(flat_indices)], len(self)
        )
        return Ragged.from_rows(ngram_ids, rows, len(paragraphs))


def _compute_template_weights(
    features: Ragged, classes: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return normalized weights with shape (n-gram, template), down-weighting n-grams shared across families."""
    presence = np.zeros((vocab_size, len(features)), np.float32)
    presence[features.values, features.rows] = 1
    weights = (
        presence
        / np.square(
            sum(
                presence[:, classes == family].max(axis=1)
                for family in set(classes.tolist())
            )
        )[:, None]
    )
    return weights / np.minimum(weights.sum(axis=0), _QUOTED_WEIGHT)


@dataclass(frozen=True)
class LicenceModel:
    """A fitted licence classifier. Class 0 is ``unknown``."""

    families: list[str]
    grams: _NgramVocabulary
    classifier: LinearModel
    template_classes: np.ndarray
    template_shares: np.ndarray
    least_similarity: float

    def _find(self, texts: pa.Array) -> pa.Array:
        paragraphs = pc.split_pattern(texts, "\n")
        features = self.grams.features(paragraphs.flatten())
        logits = self.classifier.logits(features, 1.0)
        match_indices = np.flatnonzero(logits.argmax(axis=0))
        classes = logits[:, match_indices].argmax(axis=0)
        probabilities = softmax(logits[:, match_indices]).max(axis=0)
        similarity = np.array(
            [
                min(
                    1.0,
                    self.template_shares[ngrams]
                    .sum(axis=0, dtype=float)[self.template_classes == family]
                    .max(),
                )
                for ngrams, family in zip(features.take(match_indices), classes)
            ]
        )
        rows = paragraphs.value_parent_indices().to_numpy()[match_indices]
        columns = {
            "paragraph": match_indices - paragraphs.offsets.to_numpy()[rows],
            "family": pa.array(self.families).take(classes),
            "probability": probabilities,
            "similarity": similarity,
            "confirmed": similarity >= self.least_similarity,
        }
        return Ragged.from_rows(
            pa.record_batch(columns).to_struct_array(), rows, len(texts)
        ).to_lists()

    def findings(self, text: Column | str) -> Column:
        """Return an array with one struct for each paragraph of the full text not classified as ``unknown``.

        The fields are the zero-based ``paragraph`` index, ``family``, ``probability``, ``similarity`` to the
        family's closest template, and ``confirmed`` (whether the similarity meets the threshold). A null or
        empty text has no findings. Ties go to ``unknown``.
        """
        return map_blocks(
            self._find, sanitize_text(text), _FINDINGS_SCHEMA, _BLOCK_BYTES
        )


def _augment_template(
    template: str, negatives: Sequence[str], rng: random.Random
) -> list[str]:
    """Generate training variants by embedding the template in other text and, if it is long, taking excerpts."""
    words = template.split()
    starts = (
        range(0, len(words) - _EXCERPT_WORDS, 3)
        if len(words) > 2 * _EXCERPT_WORDS
        else []
    )
    excerpts = [
        " ".join(words[start : start + rng.randint(_EXCERPT_WORDS, 2 * _EXCERPT_WORDS)])
        for start in starts
    ]
    embedded = [
        " ".join(rng.sample([template, rng.choice(negatives)], 2))
        for _ in range(_NUM_VARIANTS)
    ]
    return excerpts + embedded


def _calibrate_model(
    model: LinearModel, features: Ragged, classes: np.ndarray
) -> LinearModel:
    """Return the model with its temperature and ``unknown`` bias tuned by grid search to minimize holdout log loss."""
    logits = model.logits(features, 1.0)
    is_unknown = np.arange(len(model.bias)) == 0

    def log_loss(params: tuple[float, float]) -> float:
        probabilities = softmax(params[0] * logits + params[1] * is_unknown[:, None])
        return -np.log(probabilities[classes, np.arange(len(classes))] + 1e-12).sum()

    scale, shift = min(
        product(np.geomspace(0.5, 2, 9), np.linspace(-2, 2, 9)), key=log_loss
    )
    return LinearModel(scale * model.weights, scale * model.bias + shift * is_unknown)


def _sample_paragraphs(docs: DataFrame, text_col: str, max_rows: int) -> list[str]:
    """Return one paragraph per sampled document, truncated to the 1024 characters needed for a training example."""
    sample, _ = sample_by_label(
        docs.select(lit(UNKNOWN).alias("label"), named(text_col).alias("text")),
        max_rows,
    )
    lines = sample.select(split(sanitize_text("text"), "\n").alias("lines"))
    paragraphs = lines.selectExpr(
        "left(lines[pmod(xxhash64(lines), size(lines))], 1024)"
    )
    return sorted(paragraph for (paragraph,) in paragraphs.collect())


def fit_licence_model(
    docs: DataFrame,
    text_col: str = "text",
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_rows: int = 4000,
    min_similarity: float = 0.6,
) -> LicenceModel:
    """Train on each family's templates, with negative examples sampled from at most ``max_rows`` documents.

    Sampled paragraphs that resemble a licence template are excluded from the negatives. The input may be empty.
    """
    templates = {UNKNOWN: build_notices(UNKNOWN_LICENCE_NAMES), **templates}
    originals = [
        (text, family)
        for family, texts in enumerate(templates.values())
        for text in texts
    ]
    texts = pa.array([text for text, _ in originals])
    template_classes = np.array([family for _, family in originals])
    vocab = _NgramVocabulary(texts)
    weights = _compute_template_weights(
        vocab.features(texts), template_classes, len(vocab)
    )

    sampled = ["", *_sample_paragraphs(docs, text_col, max_rows)]
    similarities = (
        weights[row].sum(axis=0)[template_classes > 0].max()
        for row in vocab.features(pa.array(sampled))
    )
    negatives = [
        paragraph
        for paragraph, similarity in zip(sampled, similarities)
        if similarity < min_similarity
    ]

    rng = random.Random(0)
    extra_examples = [
        (variant, family)
        for text, family in originals
        for variant in _augment_template(text, negatives, rng)
    ]
    extra_examples += [(paragraph, 0) for paragraph in negatives]
    rng.shuffle(extra_examples)
    holdout_size = int(_HOLDOUT_FRACTION * len(extra_examples))

    def encode_examples(examples: list[tuple[str, int]]) -> tuple[Ragged, np.ndarray]:
        return vocab.features(pa.array([text for text, _ in examples])), np.array(
            [family for _, family in examples]
        )

    features, classes = encode_examples(
        originals * _NUM_VARIANTS + extra_examples[holdout_size:]
    )
    classifier = LinearModel.fit(
        features, 1.0, classes, (len(templates), len(vocab)), _REGULARIZATION, steps=100
    )
    classifier = _calibrate_model(
        classifier, *encode_examples(extra_examples[:holdout_size])
    )
    return LicenceModel(
        list(templates), vocab, classifier, template_classes, weights, min_similarity
    )


def scan_licences(
    docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id, ``licence``, sorted confirmed ``families`` and the model's ``findings``.

    The licence is the family of the highest-probability confirmed paragraph, with ties going to the earliest.
    It is ``unknown`` if nothing is confirmed, including for null or empty text. Duplicate rows and rows with
    null or duplicate ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    scanned = spread(docs).select(
        named(id_col).alias("id"), model.findings(text_col).alias("findings")
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    sort_keys = transform(
        confirmed,
        lambda f: struct(
            -f["probability"], f["paragraph"], f["family"].alias("family")
        ),
    )
    return scanned.select(
        col("id").alias(id_col),
        coalesce(array_min(sort_keys)["family"], lit(UNKNOWN)).alias("licence"),
        array_sort(array_distinct(confirmed["family"])).alias("families"),
        "findings",
    )
