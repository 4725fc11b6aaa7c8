"""Tuning settings read from the Spark session config. They affect how work is distributed, never the results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_BYTES = Setting("spark.tablewash.broadcastBytes", 64 * 1024 * 1024)
"""Maximum measured size, in bytes, for broadcasting a lookup table."""

HOT_KEY_ROWS = Setting("spark.tablewash.hotKeyRows", 25_000)
"""Approximate row count at which a join key or duplicate group is treated as skewed and split across tasks."""

EDGES_PER_TASK = Setting("spark.tablewash.edgesPerTask", 250_000)
"""Target number of edges a task processes at a time during graph contraction."""

ROWS_PER_TASK = Setting("spark.tablewash.rowsPerTask", 500_000)
"""Target number of rows for a task that sorts its input multiple times."""
