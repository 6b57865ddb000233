"""Minimal file operations for publishing results on any Hadoop-compatible file system.

Existing paths are never overwritten. Only a :class:`ScratchFolder`, which generates a unique name, can be deleted.
"""

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def __truediv__(self, name: str) -> "Location":
        child = Location(self._spark, f"{self.path}/{name}")
        child._filesystem = self._filesystem
        return child

    @cached_property
    def _filesystem(self):
        """The Hadoop FileSystem, shared with child paths because resolving it copies the entire session config."""
        return self._hadoop_path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def url(self) -> str:
        """The fully qualified URI, which is the same regardless of how the path was specified."""
        return self._filesystem.makeQualified(self._hadoop_path).toString()

    def sibling(self, name: str) -> "Location":
        """Return the location named ``name`` in the same parent directory."""
        parent = self._filesystem.makeQualified(self._hadoop_path).getParent()
        return Location(self._spark, f"{parent.toString().rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._filesystem.exists(self._hadoop_path)

    def children(self) -> list[str]:
        """List the entry names in sorted order. Intended for small directories."""
        return sorted(
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._hadoop_path)
        )

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._filesystem.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, along with any missing parent directories."""
        stream = self._filesystem.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_as(self, target: "Location") -> None:
        """Rename this fully written file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists.")
        if not self._filesystem.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not rename {self.path} to {target.path}.")


class ScratchFolder(Location):
    """A uniquely named temporary directory under ``parent``, deleted on release or application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._filesystem.mkdirs(self._hadoop_path)
        self._filesystem.deleteOnExit(self._hadoop_path)

    def release(self) -> None:
        """Recursively delete the directory."""
        self._filesystem.delete(self._hadoop_path, True)
        self._filesystem.cancelDeleteOnExit(self._hadoop_path)
