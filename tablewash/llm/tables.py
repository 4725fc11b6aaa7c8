"""Schemas and reader for the corpus tables in a source folder, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tablewash.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a corpus table using the schema of its files, which may have columns beyond those in ``SCHEMAS``."""
    return spark.read.parquet(table_path(source, name))
