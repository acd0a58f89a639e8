"""Directory operations on the cluster's file system, using Spark's Hadoop FileSystem client."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory path that may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM. Fetching names individually would cost several Py4J calls per table commit.
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._file_system.mkdirs(self._hadoop_path)

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file to the directory and return its path."""
        target = self / name
        stream = self._file_system.create(target._hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        return target.path

    def read_file(self, name: str) -> bytes:
        """Read a small file from the directory."""
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def rename_to(self, target: Folder) -> bool:
        """Rename the directory atomically, so readers never see partial data. Return False if `target` exists."""
        renamed = not target.exists() and self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        )
        # If the target was created concurrently, Hadoop moves the directory into it and still reports success.
        return renamed and not (target / self._hadoop_path.getName()).exists()

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
