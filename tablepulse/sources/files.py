"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self.hadoop()
        return fs.isFile(path)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getLength()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_text(self) -> str:
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a text file to this directory, failing if the file already exists."""
        fs, temp_path = (self / f"{uuid4().hex}.draft").hadoop()
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        _, target_path = (self / name).hadoop()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(f"{(self / name).path} was written by another run")
