"""Run a streaming job on a source table, whether its data arrives as files or as published loads."""

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from tablewash.functions.quoting import literal
from tablewash.sources.files import Folder
from tablewash.sources.store import Store
from tablewash.streaming.runner import read_folder_stream, read_table_stream

_STAGING_FOLDER = "feed"


def _stage_new_rows(
    spark: SparkSession, source: str, table_name: str, target: str
) -> None:
    """Copy the rows loaded since the last call into the target's staging folder.

    A stream cannot read the published folders directly, because they include incomplete loads and
    compacted copies of other loads. Each staged copy is published atomically and named after its highest ``src_id``.
    """
    folder = Folder(spark, target)
    df = Store(spark, source).read(table_name)
    if folder.exists("checkpoint") and not folder.exists(_STAGING_FOLDER):
        raise RuntimeError(
            f"{target} followed {table_name} before loads published it; start again with a new target"
        )
    if staged_ids := [
        int(child)
        for child in folder.names_in(_STAGING_FOLDER)
        if not child.startswith("_")
    ]:
        df = df.filter(f"src_id > {max(staged_ids)}")
    row_count, max_src_id = df.selectExpr(
        "count(*)", "coalesce(max(src_id), 0)"
    ).first()
    if row_count or not staged_ids:
        # Spark's readers ignore names that start with an underscore.
        temp_path = f"{_STAGING_FOLDER}/_{uuid.uuid4().hex}"
        df.write.parquet(f"{folder.path}/{temp_path}")
        folder.publish(temp_path, f"{_STAGING_FOLDER}/{max_src_id}")


def run_table_stream(
    spark: SparkSession,
    source: str,
    table_name: str,
    target: str,
    job: Callable[..., Store],
    files_per_batch: int,
    interval: str | None = None,
) -> Store:
    """Run a streaming job once on the table's available rows, or indefinitely at an ``interval`` like "1 minute"."""
    if table_name not in Store(spark, source).names:
        return job(
            read_table_stream(spark, source, table_name, files_per_batch),
            target,
            interval=interval,
        )
    while True:
        _stage_new_rows(spark, source, table_name, target)
        store = job(
            read_folder_stream(
                spark, f"{target}/{_STAGING_FOLDER}", table_name, files_per_batch
            ),
            target,
        )
        if interval is None:
            return store
        time.sleep(
            spark.sql(f"SELECT INTERVAL {literal(interval)}").first()[0].total_seconds()
        )
