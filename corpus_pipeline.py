"""Corpus pipeline that filters and deduplicates raw documents, then packs them into training sequences."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.llm import stages

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("toxicity", stages.drop_toxic),
    ("minhash_near_dedup", stages.drop_near_copies),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the sequence packing plan."""
    return stages.run_stages(spark, sf_dir, STAGES)
