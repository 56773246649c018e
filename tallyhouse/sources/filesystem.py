"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import re
import uuid

from pyspark.sql import SparkSession

from tallyhouse.errors import StorageError


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._hadoop_path(self.path))

    def holds_file(self, suffix: str | tuple[str, ...]) -> bool:
        """Return whether any lowercased file name at or under this path ends in ``suffix``."""
        file_iterator = self._files.listFiles(self._hadoop_path(self.path), True)
        while file_iterator.hasNext():
            if file_iterator.next().getPath().getName().lower().endswith(suffix):
                return True
        return False

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob ``pattern``, in ascending order."""
        return [entry.getPath().getName() for entry in self._entries(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of :meth:`names`, if any, without fetching the others from the JVM."""
        entries = self._entries(pattern)
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically, raising ``StorageError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise StorageError(f"another writer created {self.path}/{name} first")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _entries(self, pattern: str):
        return self._files.globStatus(
            self._hadoop_path(f"{glob_literal(self.path)}/{pattern}")
        )


def glob_literal(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the existing files and directories that match ``pattern``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [match.getPath().toString() for match in matches or ()]
