import numpy as np
import pytest
from pyspark.sql.functions import expr

from tablewash.llm.gru import PAD, BiGru
from tablewash.llm.language import fit_language_model
from tests.llm.corpus import EDGE_CASE_ROWS, collect_sorted, documents, generate_text

# Two synthetic languages with the same alphabet, so that only letter order distinguishes them.
SYLLABLES = {"open": "ka ti no mu", "closed": "ik at um on"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 40, SYLLABLES["open" if n % 2 else "closed"]))
        for n in range(60)
    ]
    docs = documents(spark, [*rows, *rows, (1, None), (2, "123"), (None, "no label")])
    labelled = docs.withColumn(
        "lang", expr("CASE doc_id % 2 WHEN 1 THEN 'open' WHEN 0 THEN 'closed' END")
    )
    return fit_language_model(labelled, steps=120)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BiGru.random(3, 2, rng, np.float64)
    labels = np.array([0, 1, 1])
    windows = rng.choice([0, 1, 2, PAD], (7, 3))

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(windows)[labels, :, np.arange(3)].T[windows != PAD]
        ).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels), strict=True
    ):
        perturbation = rng.normal(0, 1e-7, parameter.shape)
        baseline_loss = compute_loss()
        parameter += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-15
        )
        parameter -= perturbation


def test_classifies_unseen_texts_using_all_bytes(spark, model):
    open_text, closed_text = (
        generate_text(1000, 3000, SYLLABLES[name]) for name in ("open", "closed")
    )
    texts = [
        open_text[:60],
        closed_text[:60],
        open_text[:3000] + closed_text[:9000],
        closed_text[:3000] + open_text[:9000],
    ]
    predictions = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.predict("text").alias("found")
    )
    labels, scores = zip(*(row.found for row in sorted(predictions.collect())))
    assert labels == ("open", "closed", "closed", "open")
    assert scores == pytest.approx([1, 1, 0.75, 0.75], abs=0.06)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = (
        documents(spark, [*EDGE_CASE_ROWS, (90, "12 ?! 🙂")])
        .select("text", model.predict("text"))
        .collect()
    )
    for text, (lang, score) in rows:
        has_letters = any(char.isalpha() for char in text or "")
        assert (
            (lang in SYLLABLES and 0.5 <= score <= 1)
            if has_letters
            else (lang, score) == ("und", 0)
        )


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [])
    untrained = fit_language_model(empty_df, label_col="label")
    assert collect_sorted(
        documents(spark, [(1, "text")]).select(untrained.predict("text")["lang"])
    ) == [("und",)]
    assert empty_df.select(untrained.predict("text")).collect() == []
