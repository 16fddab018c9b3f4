"""File utilities built on the Hadoop FileSystem API, so that they work on any file system Spark can write to."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def last_name(self, suffix: str) -> str | None:
        """Return the entry name with this suffix that sorts last, without fetching the full listing from the JVM."""
        sorted_statuses = self._files.globStatus(
            self._path_class(self._path, f"*{suffix}")
        )
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file in the folder."""
        stream = self._files.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a small text file atomically. Return False if it already exists."""
        temp_path = self._path_class(self._path, f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._path_class(self._path, name)
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )


class TemporaryFolder(Folder):
    """A new folder with a random name, deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/linkframe-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
