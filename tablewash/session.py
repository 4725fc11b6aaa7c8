"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Jobs compile more stages than fit in the default 100-entry codegen cache, and reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return config for one shuffle partition per core instead of 200, if unset in a local session."""
    key = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    use_local_default = (
        sc.master.startswith("local") and spark.conf.get(key, None) is None
    )
    return {key: str(sc.defaultParallelism)} if use_local_default else {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tablewash").config(
        map={**_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in get_local_defaults(spark).items():
        spark.conf.set(key, value)
    return spark
