import pickle

import pytest

from tablewash.llm.sampling import sample_by_label
from tablewash.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

# Synthetic insults.
INSULTS = ["blorg", "zwump", "gnäsq"]


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int").selectExpr(
        "*", "'x' AS label", "'y' AS text"
    )


def scores(spark, model, rows: list[tuple]) -> dict:
    return dict(documents(spark, rows).select("text", model.score("text")).collect())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {INSULTS[n % 3] if n % 5 == 0 else ''} {generate_text(-n - 1000, 9)}",
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (9999, 1),
    ]
    return fit_toxicity_model(
        documents(spark, [*rows, *rows[:9], (3, None)]),
        make_labels_df(spark, labels),
        max_rows=300,
    )


def test_detects_insults_regardless_of_case_or_position(spark, model):
    texts = [
        "BLORG!",
        f"{generate_text(500, 20)}, gnäsq.",
        f"{generate_text(501, 40_000)} zwump",
    ]
    assert min(scores(spark, model, list(enumerate(texts))).values()) > 0.5


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scores_by_text = scores(spark, model, EDGE_CASE_ROWS)
    assert scores_by_text[None] == scores_by_text[""] and all(
        0 <= score < 0.5 for score in scores_by_text.values()
    )


def test_serialized_model_is_small_enough_for_task_closures(spark, model):
    scores(spark, model, [(1, "blorg")])
    assert len(pickle.dumps(model)) < 200_000


def test_max_features_selects_top_ranked_features_regardless_of_partitioning(
    spark, large_scale
):
    rows = [
        (n, f"{generate_text(n, 30)} {INSULTS[n % 3] if n % 2 else ''}")
        for n in range(200)
    ]
    labels = [(n, n % 2) for n in range(200)]
    all_features = fit_toxicity_model(
        documents(spark, rows), make_labels_df(spark, labels)
    ).features
    top_features = fit_toxicity_model(
        documents(large_scale, rows),
        make_labels_df(large_scale, labels),
        max_features=7,
    ).features
    ranked = sorted(zip(-abs(all_features.ratios), all_features.slots))
    assert (
        len(ranked) > 7
        and list(zip(-abs(top_features.ratios), top_features.slots)) == ranked[:7]
    )


def test_model_generalizes_from_small_balanced_training_set(spark):
    rows = [
        (n, f"{generate_text(n, 30)} {INSULTS[n % 3] if n % 2 else ''}")
        for n in range(240)
    ]
    model = fit_toxicity_model(
        documents(spark, rows), make_labels_df(spark, [(n, n % 2) for n in range(180)])
    )
    scores_by_text = scores(spark, model, rows[180:])
    assert all((scores_by_text[text] >= 0.5) == n % 2 for n, text in rows[180:])


def test_model_fitted_on_empty_tables_flags_nothing(spark):
    untrained_model = fit_toxicity_model(
        documents(spark, []), make_labels_df(spark, [])
    )
    assert scores(spark, untrained_model, [(1, "blorg")])["blorg"] < 0.5
    assert scores(spark, untrained_model, []) == {}


def test_stratified_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(spark):
    labelled_df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 20 THEN 'rare' WHEN id > 20 THEN 'common' END AS label"
    )
    sample_df, label_counts = sample_by_label(labelled_df, 200)
    sampled_rows = sorted(sample_df.collect())
    assert label_counts == {"rare": 20, "common": 4979}
    assert [row.id for row in sampled_rows[:20]] == list(range(20)) and 80 < len(
        sampled_rows
    ) <= 200
    assert (
        sorted(sample_by_label(labelled_df.repartition(7), 200)[0].collect())
        == sampled_rows
    )
