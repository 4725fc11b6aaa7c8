"""Scratch space for intermediate tables, in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from tablewash.sources.files import Folder


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _get_scratch_root(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).temporary_subfolder("tablewash")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path whose contents are deleted when the application exits."""
    return f"{_get_scratch_root(spark, _get_shared_folder(spark))}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space as Parquet and read it back.

    This truncates the lineage and survives executor loss. Unlike a cache or an RDD checkpoint, it allows
    downstream column pruning and gives Spark accurate size statistics for join planning.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_split(df: DataFrame, condition: Column) -> DataFrame:
    """Like ``materialize``, but partition the output files by ``condition``.

    Downstream filters on the condition or its negation can then skip data using Parquet statistics.
    """
    path = new_scratch_path(df.sparkSession)
    df.withColumn("_apart", condition).write.partitionBy("_apart").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(
        path, recursiveFileLookup=True
    )
