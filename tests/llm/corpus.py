"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row id content item bin length node score label n_tokens ids start spans lanes group a.b".split()


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "th he in er an re on at en nd ti es or te of ed is it al ar",
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "two  words ",
    "It's <|endoftext|>they'LL<|startoftext|> <|ENDOFTEXT|>, 12345.6 x'y !'s",
    "Ünï cöde\u0301 İstanbul ΟΔΟΣ ß\u00a0 \u2003 x\u2029 y\u0085 z\x1c w\x00v é\n\né 日本語 🙂🙂 \ufeff한국어",
    "a" * 5000,
    "ab" * 3000,
    generate_text(1, 2000).replace(" ", ""),
    generate_text(2, 40_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, generate_text(3, 120)),
    (50, generate_text(3, 120)),
    (50, generate_text(4, 120)),
    (None, generate_text(5, 120)),
    (None, None),
    (-(2**63), generate_text(4, 120)),
    (2**63 - 1, generate_text(6, 120)),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    ids, texts = ([row[i] for row in rows] for i in range(2))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .select("*", *[lit("x").alias(name) for name in CONFLICTING_COLUMNS])
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)
