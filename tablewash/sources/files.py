"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _get_hadoop_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_file_system(spark: SparkSession, path):
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def file_bytes(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, given its URI as reported by Spark."""
    path = _get_hadoop_path_class(spark)(unquote(uri))
    return _get_file_system(spark, path).getFileStatus(path).getLen()


class Folder:
    """A directory that may not exist yet. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = _get_hadoop_path_class(spark)
        self._fs = _get_file_system(spark, self._new_path(path))
        self.path: str = self._fs.makeQualified(self._new_path(path)).toString()

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(name))
        ]

    def bytes_in(self, name: str) -> int:
        return self._fs.getContentSummary(self._child(name)).getLength()

    def stamp(self) -> tuple[str, int, int]:
        """Return a (path, size, modification time) fingerprint for detecting rewrites."""
        return (
            self.path,
            self.bytes_in(""),
            self._fs.getFileStatus(self._child("")).getModificationTime(),
        )

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        with closing(self._fs.create(self._child(temp_name), False)) as stream:
            stream.write(text.encode())
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written temporary path to its final name, failing if the destination exists."""
        if self.exists(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()
