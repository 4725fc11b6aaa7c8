import pytest
from pyspark.sql.functions import char_length, expr, lit

import corpus_pipeline
from tablewash.llm import stages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_sorted,
    documents,
    sort_rows,
    generate_text,
)

# A synthetic insult, and a passage just long enough to be removed when repeated.
INSULT, PASSAGE = "blorg", generate_text(900, 50)
CLEAN_DOCS = {n: generate_text(n, 60) for n in range(100, 220)}
TOXIC_DOCS = {
    n: f"{generate_text(n, 30)} {INSULT} {generate_text(n + 5000, 30)}"
    for n in range(300, 340)
}


def corpus(spark, rows: list[tuple]):
    columns = {
        "lang": expr("if(doc_id % 7 = 0, NULL, 'en')"),
        "source": lit(None).cast("string"),
    }
    return documents(spark, rows).withColumns(
        {**columns, "n_chars": char_length("text").cast("long")}
    )


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory: pytest.TempPathFactory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in [*CLEAN_DOCS, *TOXIC_DOCS]
        if doc_id % 5
    ]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, source):
    non_alphabetic_docs = {1: None, 2: "", 3: "12 34"}
    duplicate_docs = {400: CLEAN_DOCS[100], 401: CLEAN_DOCS[101].upper() + " more"}
    shared_passage_docs = {
        n: f"{generate_text(n, 79)} a{n} {PASSAGE} z{n}" for n in (500, 501)
    } | {502: PASSAGE}
    docs_df = corpus(
        spark,
        list(
            (
                non_alphabetic_docs
                | CLEAN_DOCS
                | TOXIC_DOCS
                | duplicate_docs
                | shared_passage_docs
            ).items()
        ),
    )
    docs_df.write.parquet(f"{source}/documents.parquet")
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, df, source):
            assert (
                df.dtypes == docs_df.dtypes
                and df.filter("n_chars <> char_length(text)").isEmpty()
            )
            stage_inputs.append(dict(df.select("doc_id", "text").collect()))
            return stage(spark, df, source)

        return wrapper

    packed_df = stages.run_stages(
        spark,
        source,
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    assert stage_inputs[1:4] == [
        CLEAN_DOCS | TOXIC_DOCS | duplicate_docs | shared_passage_docs,
        CLEAN_DOCS | duplicate_docs | shared_passage_docs,
        CLEAN_DOCS | shared_passage_docs,
    ]
    assert stage_inputs[4] == CLEAN_DOCS | {
        n: f"{generate_text(n, 79)} a{n} z{n}" for n in (500, 501)
    }
    assert sorted(row.doc_id for row in packed_df.collect()) == sorted(stage_inputs[4])


def exclude_duplicate_texts(rows: list[tuple]) -> list[tuple]:
    return [
        row
        for row in rows
        if row[1] not in (generate_text(3, 120), generate_text(4, 120))
    ]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (
            stages.keep_known_languages,
            [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()],
        ),
        (stages.drop_toxic, EDGE_CASE_ROWS),
        (
            stages.drop_near_copies,
            [
                *exclude_duplicate_texts(EDGE_CASE_ROWS),
                (50, generate_text(3, 120)),
                (-(2**63), generate_text(4, 120)),
            ],
        ),
        (stages.cut_repeated_passages, exclude_duplicate_texts(EDGE_CASE_ROWS)),
    ],
    ids=["language", "toxicity", "near copies", "passages"],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, source, stage, kept):
    assert collect_sorted(
        stage(spark, corpus(spark, EDGE_CASE_ROWS), source).select("doc_id", "text")
    ) == sort_rows(kept)
    assert stage(spark, corpus(spark, []), source).collect() == []


def test_language_filter_keeps_any_text_with_letters_when_labels_are_missing(
    spark, source
):
    filtered_df = stages.keep_known_languages(
        spark, corpus(spark, [(0, "word"), (7, "123")]), source
    )
    assert collect_sorted(filtered_df.select("text")) == [("word",)]
