"""Atomic publishing of a job's tables to a target directory.

Overwriting a Parquet directory deletes it first, so an interrupted write loses the table, and a job cannot
overwrite its own input. Instead, every write goes to a new directory, and a small manifest lists
the current directories (parts) of each table::

    TARGET/data/TABLE-ID/part-*.parquet
    TARGET/data/TABLE-ID/partition=VALUE/part-*.parquet
    TARGET/manifests/0000000007.json

Readers see the previous snapshot until the next manifest is committed. Data is never deleted. Only one
job may write to a target at a time.
"""

import bisect
import copy
import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewash.operators.parallelism import run_concurrently
from tablewash.sources.files import Folder

_PARTITION = "partition"


def _parse_partition_value(folder: str) -> str | None:
    name, _, value = folder.rpartition("/")[2].partition("=")
    return value if name == _PARTITION else None


class _ManifestTables:
    """Read access to the tables and job metadata recorded in a manifest."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict[str, Any]):
        self._spark = spark
        self._folder = folder
        self._manifest = manifest

    @property
    def names(self) -> list[str]:
        return list(self._manifest["tables"])

    @property
    def notes(self) -> dict[str, Any]:
        """Job metadata stored with the tables, such as row counts, completed stages and the last batch."""
        return self._manifest["notes"]

    def paths(self, name: str) -> list[str]:
        """Return the table's data directories, for tools that read Parquet directly."""
        if name not in self.names:
            raise KeyError(
                f"no table {name!r} in {self._folder.path}; it has {self.names}"
            )
        return [f"{self._folder.path}/{part}" for part in self._parts(name)]

    def partitions(self, name: str) -> list[str | None]:
        """Return the partition value of each of the table's parts, or None for unpartitioned parts."""
        return list(map(_parse_partition_value, self._parts(name)))

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given partitions. Pruned directories are never listed."""
        paths = [
            path
            for path in self.paths(name)
            if partitions is None or _parse_partition_value(path) in partitions
        ]
        return self._spark.read.schema(self._schema(name)).parquet(*paths)

    def _parts(self, name: str) -> list[str]:
        return self._manifest["tables"][name]["parts"] if name in self.names else []

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._manifest["tables"][name]["schema"])


class Update(_ManifestTables):
    """Staged changes that are written but not yet committed. Reads through this object include them."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self._write(name, df, kept=[])

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite independent tables concurrently, so that small writes do not leave the cluster idle."""
        run_concurrently(
            self._spark,
            *[partial(self.replace, name, df) for name, df in tables.items()],
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the appended rows read back from storage."""
        return self._write(name, df, kept=self._parts(name))

    def append_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Append to independent tables concurrently and return the rows appended to each."""
        return run_concurrently(
            self._spark,
            *[partial(self.append, name, df) for name, df in tables.items()],
        )

    def write_partitions(
        self,
        name: str,
        df: DataFrame,
        by: Column,
        replacing: Collection[str | None] = (),
    ) -> None:
        """Append ``df`` partitioned by ``by``, dropping the existing partitions in ``replacing`` from the manifest.

        Partition values must be short, plain strings.
        """
        data_dir = f"data/{name}-{uuid.uuid4().hex}"
        partitioned_df = df.withColumn(_PARTITION, by).hint("rebalance", _PARTITION)
        partitioned_df.write.partitionBy(_PARTITION).parquet(
            f"{self._folder.path}/{data_dir}"
        )
        parts = [
            part
            for part in self._parts(name)
            if _parse_partition_value(part) not in replacing
        ]
        parts += [
            f"{data_dir}/{child}"
            for child in sorted(self._folder.names_in(data_dir))
            if _parse_partition_value(child)
        ]
        self._manifest["tables"][name] = {
            "schema": df.schema.jsonValue(),
            "parts": parts,
        }

    def new_location(
        self, name: str, schema: StructType, kept: list[str] | None = None
    ) -> str:
        """Register a new part alongside the ``kept`` parts and return its path for the caller to write to."""
        part = f"data/{name}-{uuid.uuid4().hex}"
        self._manifest["tables"][name] = {
            "schema": schema.jsonValue(),
            "parts": [*(kept or []), part],
        }
        return f"{self._folder.path}/{part}"

    def merge(self, table: "MergedTable", df: DataFrame) -> DataFrame:
        """Append ``df``, which must already be merged to one row per key, and return the rows of the new part.

        Once the table has ``max_parts`` parts, its newest parts are also compacted into the new one.
        """
        retained_parts = self._parts(table.name)
        if len(retained_parts) >= table.max_parts:
            retained_parts, recent_df = self._split_off_newest(
                table.name, table.max_parts
            )
            df = table.merge(recent_df.unionByName(df))
        return self._write(table.name, df, retained_parts)

    def compact(self, max_parts: int = 64) -> None:
        """Compact the newest parts of each unpartitioned table that has more than ``max_parts`` parts."""
        for name in self.names:
            if len(self._parts(name)) > max_parts and not any(self.partitions(name)):
                retained_parts, recent_df = self._split_off_newest(name, max_parts)
                self._write(name, recent_df, retained_parts)

    def _split_off_newest(
        self, name: str, max_parts: int
    ) -> tuple[list[str], DataFrame]:
        """Return the older parts to retain (fewer than ``max_parts``) and the rows of the newer parts to compact.

        An older part is compacted only once the newer parts total at least half its size, so a small load
        never rewrites a large table.
        """
        parts = self._parts(name)
        num_retained = max_parts - 1
        sizes = [self._folder.bytes_in(part) for part in parts]
        while num_retained and sizes[num_retained - 1] <= 2 * sum(sizes[num_retained:]):
            num_retained -= 1
        return parts[:num_retained], self._spark.read.schema(
            self._schema(name)
        ).parquet(*self.paths(name)[num_retained:])

    def _write(self, name: str, df: DataFrame, kept: list[str]) -> DataFrame:
        if kept and df.schema.simpleString() != self._schema(name).simpleString():
            raise ValueError(
                f"{name} holds {self._schema(name).simpleString()}, not {df.schema.simpleString()}"
            )
        path = self.new_location(name, df.schema, kept)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


class Store(_ManifestTables):
    """A snapshot of a target directory's published tables, as of when the store was opened or last updated."""

    def __init__(self, spark: SparkSession, target: str):
        folder = Folder(spark, target)
        self._version = self._latest_version(folder)
        manifest = (
            json.loads(folder.read_text(self._manifest_name(self._version)))
            if self._version
            else {}
        )
        super().__init__(spark, folder, {"tables": {}, "notes": {}, **manifest})

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Stage changes and commit them atomically on exit, unless the block raises."""
        manifest = copy.deepcopy(self._manifest)
        yield Update(self._spark, self._folder, manifest)
        self._folder.create_text(
            self._manifest_name(self._version + 1), json.dumps(manifest)
        )
        self._version, self._manifest = self._version + 1, manifest

    def superseded(self) -> list[str]:
        """List unreferenced data directories, for a retention policy to delete while no job is running."""
        active_paths = {path for name in self.names for path in self.paths(name)}
        return sorted(
            {
                f"{self._folder.path}/data/{name}"
                for name in self._folder.names_in("data")
            }
            - active_paths
        )

    @classmethod
    def _latest_version(cls, folder: Folder) -> int:
        """Find the latest manifest version by exponential search. Relies on versions being contiguous from 1."""
        upper_bound = 1
        while folder.exists(cls._manifest_name(upper_bound)):
            upper_bound *= 2
        return bisect.bisect(
            range(1, upper_bound),
            False,
            key=lambda n: not folder.exists(cls._manifest_name(n)),
        )

    @staticmethod
    def _manifest_name(version: int) -> str:
        return f"manifests/{version:010d}.json"


@dataclass(frozen=True)
class MergedTable:
    """A keyed merge-on-read table, stored as deltas so that write cost scales with load size, not table size.

    ``merge`` reduces rows to one per key, preserving the schema, and must give the same result regardless of
    how they are batched. With ``max_parts=1`` every load rewrites the table, which suits small tables.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]
    max_parts: int = 16

    def read(self, store: Store) -> DataFrame:
        """Return the current row for each key. A table with a single part is already merged."""
        df = store.read(self.name)
        return self.merge(df) if len(store.paths(self.name)) > 1 else df
