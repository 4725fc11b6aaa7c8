"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the source folder. All but the last preserve every
input column, regardless of name, and empty input produces empty output. Texts are never truncated for
evaluation. Nulls in columns other than ``text`` never cause a document to be dropped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, size, when

from tablewash.llm.frames import stored
from tablewash.llm.language import LETTER_PATTERN, fit_language_model
from tablewash.llm.near_duplicates import drop_near_duplicates
from tablewash.llm.queries import REPEATED_WORDS, TOXIC_FROM, packing_plan
from tablewash.llm.repeats import WORDS, remove_repeats
from tablewash.llm.shingles import SimilarityConfig
from tablewash.llm.tables import read_corpus_table
from tablewash.llm.toxicity import fit_toxicity_model
from tablewash.operators.parallelism import spread

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Below 0.5 so that bilingual documents are kept.
MIN_LANGUAGE_SCORE = 0.4
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(words=5, threshold=0.8)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Drop documents that have no letters or score below the threshold for every language labelled in the corpus.

    Null and empty texts are dropped, and duplicate rows are kept or dropped together. If no row has a ``lang``,
    any document containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(LETTER_PATTERN))
    return spread(docs).filter(model.predict("text")["score"] >= MIN_LANGUAGE_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the source's ``labels`` table.

    A score equal to the threshold counts as toxic. Null text is scored as empty, and duplicate rows are kept or
    dropped together.
    """
    model = fit_toxicity_model(docs, read_corpus_table(spark, source, "labels"))
    return spread(docs).filter(model.score("text") < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near-duplicates.

    Duplicate rows are reduced to one. Null and empty texts never match another document, so they are kept.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Remove repeated passages of 50 words or more, and drop documents left with no words as a result.

    Every occurrence is removed, so long duplicate rows are all dropped. Null, empty and shorter texts are
    unchanged, and ``n_chars`` is recomputed for modified texts.
    """
    cleaned = remove_repeats(docs, REPEATED_WORDS, WORDS).withColumn(
        "text", col("kept").cast("string")
    )
    updated_doc = col("document").withField("text", col("text"))
    updated_doc = updated_doc.withField(
        "n_chars", char_length("text").cast(docs.schema["n_chars"].dataType)
    )
    is_unchanged = size("spans") == 0
    filtered = cleaned.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered.select(
        when(is_unchanged, col("document")).otherwise(updated_doc).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Assign the chunks of every document to training sequences.

    A null or empty text becomes a single end-of-text token, and duplicate rows are packed separately.
    """
    return packing_plan(docs)


def run_stages(
    spark: SparkSession, source: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Apply the stages to the source's documents. Each result is written as Parquet and read by the next stage."""
    docs = read_corpus_table(spark, source, "documents")
    for _, stage in stages:
        docs = stored(stage(spark, docs, source))
    return docs
