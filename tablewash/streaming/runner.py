"""Read source tables as streams and publish each micro-batch exactly once."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablewash.operators.schema import columns_to_ddl
from tablewash.session import get_local_defaults
from tablewash.sources.files import Folder
from tablewash.sources.scratch import new_scratch_path
from tablewash.sources.store import Store, Update
from tablewash.sources.tables import TABLES, read_table, table_path, table_paths

# Rows can arrive arbitrarily late, so state is never evicted and must be stored on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


def read_folder_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a folder recursively, using the table's declared schema."""
    reader = spark.readStream.schema(columns_to_ddl(TABLES[table_name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def read_table_stream(
    spark: SparkSession, source: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream the files that arrive in a source table's folder."""
    return read_folder_stream(
        spark, table_path(source, table_name), table_name, files_per_batch
    )


def replay_table(
    spark: SparkSession, source: str, table_name: str, num_batches: int
) -> DataFrame:
    """Replay a stored table as a stream of approximately ``num_batches`` micro-batches.

    Unless the table is a single folder with enough files, it is first repartitioned into a scratch folder.
    """
    df = read_table(spark, source, table_name)
    num_files = len(df.inputFiles())
    if num_files < max(num_batches, 2) or table_paths(spark, source, table_name) != [
        table_path(source, table_name)
    ]:
        source = new_scratch_path(spark)
        num_files = num_batches * spark.sparkContext.defaultParallelism
        df.repartition(num_files).write.parquet(table_path(source, table_name))
    return read_table_stream(
        spark, source, table_name, math.ceil(num_files / num_batches)
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_stream(
    stream: DataFrame,
    target: str,
    write_batch: Callable[[Update, DataFrame], object],
    output_mode: str = "append",
    interval: str | None = None,
) -> Store:
    """Publish micro-batches until the available data is processed, or indefinitely at an ``interval`` like "1 minute".

    All tables of a batch are published atomically with its batch id, so a batch that Spark replays after a
    restart is either rewritten or skipped entirely. Spark's checkpoint is stored in the target.
    """
    spark = stream.sparkSession
    store = Store(spark, target)
    if "last_batch" in store.notes and not Folder(spark, target).exists("checkpoint"):
        raise RuntimeError(
            f"{target} has published batches but no checkpoint; start again with a new target"
        )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("last_batch", -1):
            # An already published batch must still be executed, or its state would not be saved.
            batch.write.format("noop").mode("append").save()
            return
        with store.update() as update:
            write_batch(update, batch)
            update.compact()
            update.notes["last_batch"] = batch_id

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{target}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _apply_default_settings(spark, _STATE_SETTINGS | get_local_defaults(spark)):
        query = writer.foreachBatch(publish_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return store
