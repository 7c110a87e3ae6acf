"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a mounted disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(self / name))

    def names(self) -> list[str]:
        """Return the sorted names of this directory's immediate children."""
        dir_path = self._path(self.location)
        if not self._fs.exists(dir_path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(dir_path)
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(self / f"{name}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path(self / name)):
            raise OSError(f"could not publish {self / name}")
