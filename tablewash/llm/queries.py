"""Queries that run each corpus operator on a full table from a source directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from tablewash.llm.bpe import BytePairCodec
from tablewash.llm.frames import document_key, stored
from tablewash.llm.language import fit_language_model
from tablewash.llm.licences import fit_licence_model, scan_licences
from tablewash.llm.near_duplicates import find_near_duplicate_clusters
from tablewash.llm.neighbour_graph import build_neighbour_graph
from tablewash.llm.neighbour_search import search
from tablewash.llm.packing import chunk_documents, pack_chunks
from tablewash.llm.repeats import WORDS, count_repeats, remove_repeats
from tablewash.llm.shingles import SimilarityConfig
from tablewash.llm.tables import read_corpus_table
from tablewash.llm.token_counts import count_tokens
from tablewash.llm.toxicity import fit_toxicity_model
from tablewash.llm.vocabulary import get_tokenizer_path
from tablewash.operators.joins import lookup_join
from tablewash.operators.parallelism import spread
from tablewash.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
QUERY_EVERY, NEIGHBOURS = 50, 5
TOXIC_FROM = 0.5
SEQUENCE_TOKENS, END_ID = 1024, 2
NEAR_COPIES = SimilarityConfig(words=3, threshold=0.85)
REPEATED_BYTES, REPEATED_WORDS = 400, 50


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def token_counts(
    spark: SparkSession, source: str, cache: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the limit. Create a new cache if none is given."""
    docs = read_corpus_table(spark, source, "documents")
    counts = count_tokens(
        docs, get_tokenizer_path(BYTE_TOKENIZER), cache or new_scratch_path(spark)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is a multiple of 50."""
    vectors = read_corpus_table(spark, source, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return search(build_neighbour_graph(vectors), queries, NEIGHBOURS).neighbours


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` from training."""
    docs = read_corpus_table(spark, source, "documents")
    held_out = _in_fold(1, 3)
    model = fit_language_model(docs.filter(~held_out))
    predictions = spread(docs).select(
        "doc_id", held_out, model.predict("text").alias("prediction")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "prediction.lang AS lang_pred", "prediction.score"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity. The labels of one fifth of the documents are ``held_out`` from training."""
    docs = read_corpus_table(spark, source, "documents")
    held_out = _in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, source, "labels").filter(~held_out)
    )
    scored = spread(docs).select("doc_id", held_out, model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= TOXIC_FROM).cast("int"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document chunk's placement in the training sequences, with a checksum of its token ids."""
    chunks = chunk_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Return the packing plan for all documents."""
    return packing_plan(read_corpus_table(spark, source, "documents"))


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return find_near_duplicate_clusters(
        read_corpus_table(spark, source, "documents"), NEAR_COPIES
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much of each document is covered by long duplicate substrings, and hash the remaining text.

    A passage of many words may be too short in bytes to be removed, or differ in whitespace between occurrences.
    ``n_repeated_words`` therefore counts the words in duplicate passages of at least 50 words, removed or not.
    """
    docs = read_corpus_table(spark, source, "documents")
    deduplicated = remove_repeats(docs, REPEATED_BYTES).select(
        "document.doc_id", "document.text", "spans", "kept"
    )
    digests = deduplicated.withColumn("key", document_key("doc_id", "text")).selectExpr(
        "key",
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    with_counts = lookup_join(
        stored(digests), count_repeats(docs, REPEATED_WORDS, WORDS), ["key"]
    )
    return with_counts.withColumn(
        "n_repeated_words", coalesce("n_repeated", lit(0))
    ).drop("key", "n_repeated")


def bpe_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and of the decoded text."""
    docs = spread(read_corpus_table(spark, source, "documents"))
    codec = BytePairCodec(get_tokenizer_path(WORD_TOKENIZER))
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).selectExpr(
        "doc_id",
        "octet_length(coded.ids) DIV 4 AS n_tokens",
        "sha2(coded.ids, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def licence_scan(spark: SparkSession, source: str) -> DataFrame:
    """Detect each document's licence, with its confirmed families and the number of paragraphs that need review."""
    docs = read_corpus_table(spark, source, "documents")
    return scan_licences(docs, fit_licence_model(docs)).selectExpr(
        "doc_id",
        "licence",
        "array_join(families, ',') AS families",
        "array_max(filter(findings, finding -> finding.confirmed).probability) AS probability",
        "size(filter(findings, finding -> finding.confirmed)) AS n_confirmed",
        "size(filter(findings, finding -> NOT finding.confirmed)) AS n_unconfirmed",
    )
