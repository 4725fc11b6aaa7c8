"""Token counting with a persistent cache, so that no content is tokenized twice within or across runs."""

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, unhex

from tablewash.llm.frames import (
    select_keyed_texts,
    map_blocks,
    deduplicate_by_key,
    cache_per_worker,
    stored,
)
from tablewash.llm.vocabulary import TOKENIZED_BLOCK_BYTES, Vocabulary
from tablewash.operators.joins import salted_join, lookup_join
from tablewash.sources.files import Folder

_CACHE_SCHEMA = "content binary, n_tokens bigint, tokenizer string"


def read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    """Read cached ``n_tokens``, keyed by ``content`` and ``tokenizer`` digest. Concurrent runs may write duplicates."""
    if Folder(spark, cache_path).exists(""):
        return spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{_CACHE_SCHEMA}>").alias("row"))
        .select("row.*")
    )


def _content_digest(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the SHA-256 of the text after applying the tokenizer's own normalizer.

    Any other normalization could change the token count.
    """
    spec = vocabulary.spec()
    if not spec or not spec["normalizer"]:
        return unhex(sha2(text, 256))
    get_normalizer = cache_per_worker(lambda: vocabulary.tokenizer().normalizer)
    special_token_re = re.compile(
        "|".join(re.escape(token["content"]) for token in spec["added_tokens"])
        or "(?!)"
    )

    def digest(value: str) -> bytes:
        # Special tokens are matched before normalization, so texts that contain one must be hashed unnormalized.
        content = (
            f"raw {value}"
            if special_token_re.search(value)
            else f"normal {get_normalizer().normalize_str(value)}"
        )
        return hashlib.sha256(content.encode()).digest()

    return map_blocks(
        lambda texts: pa.array(map(digest, texts.to_pylist())),
        text,
        "binary",
        TOKENIZED_BLOCK_BYTES,
    )


def _token_count(text: Column, vocabulary: Vocabulary) -> Column:
    get_encoder = cache_per_worker(vocabulary.library_encoder)
    return map_blocks(
        lambda texts: pa.array(get_encoder().encode(texts).lengths),
        text,
        "bigint",
        TOKENIZED_BLOCK_BYTES,
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    cache_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_bytes``, ``n_tokens`` and whether the count was already ``cached``.

    Counts are looked up by content digest and tokenizer file digest in the Parquet table at ``cache_path``, which
    need not exist yet. For each cache miss, one text is tokenized and its count appended. Cache entries are
    independent of each other, so an interrupted run leaves a valid cache.

    Null text is treated as empty, and texts are never truncated. Duplicate rows and rows with null or duplicate
    ids are all preserved. Other columns are ignored, and empty input returns no rows.
    """
    vocabulary = Vocabulary.read(tokenizer)
    texts = select_keyed_texts(docs, id_col, text_col)
    digest = _content_digest(col("text"), vocabulary).alias("content")
    rows = stored(
        texts.select("key", octet_length("text").cast("long").alias("n_bytes"), digest)
    )

    cached = read_cache(docs.sparkSession, cache_path).filter(
        col("tokenizer") == vocabulary.version
    )
    joined = (
        rows.groupBy("content")
        .agg(F.min("key").alias("key"))
        .join(cached, "content", "left")
    )
    lookups = stored(
        joined.groupBy("content", "key").agg(F.max("n_tokens").alias("n_tokens"))
    )
    counts = lookups.filter("n_tokens IS NOT NULL").select(
        "content", "n_tokens", lit(True).alias("cached")
    )

    cache_misses = lookups.filter("n_tokens IS NULL").select("key")
    if not cache_misses.isEmpty():
        uncached_texts = lookup_join(
            deduplicate_by_key(texts, rows), cache_misses, ["key"], "left_semi"
        )
        new_counts = stored(
            uncached_texts.select(
                digest, _token_count(col("text"), vocabulary).alias("n_tokens")
            )
        )
        entries = new_counts.hint("rebalance").withColumn(
            "tokenizer", lit(vocabulary.version)
        )
        entries.write.partitionBy("tokenizer").mode("append").parquet(cache_path)
        counts = counts.unionByName(new_counts.withColumn("cached", lit(False)))
    return salted_join(rows, counts, ["content"]).select(
        col("key.id").alias(id_col), "n_bytes", "n_tokens", "cached"
    )
