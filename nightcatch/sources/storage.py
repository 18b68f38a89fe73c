"""Lightweight file operations on any Hadoop-compatible file system accessible to Spark."""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

# Inputs with more files than this are treated as large without checking each file's size.
_MAX_FILES_TO_MEASURE = 1000


def input_size_exceeds(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the input files are too many to measure or exceed ``max_bytes`` in total. Runs no Spark job."""
    spark, files = df.sparkSession, df.inputFiles()
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    as_uri = spark._jvm.java.net.URI
    paths = (as_path(as_uri(file)) for file in files)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    running_totals = accumulate(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )
    return len(files) > _MAX_FILES_TO_MEASURE or any(
        total > max_bytes for total in running_totals
    )


class Storage:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._files.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names of a small folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(folder))
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            self._files.delete(temp_path, False)
            raise FileExistsError(path)

    def create_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._files.mkdirs(self._path(path))

    def new_folder(self, parent: str, prefix: str) -> OwnedFolder:
        """Return a uniquely named folder under ``parent`` without creating it."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        return OwnedFolder(path, self._files, self._path(path))


class OwnedFolder:
    """A uniquely named folder owned by this run. The library never deletes any other folder."""

    def __init__(self, path: str, file_system, hadoop_path):
        self.path = path
        self._files = file_system
        self._hadoop_path = hadoop_path

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._hadoop_path, True)

    def discard_at_exit(self) -> None:
        """Create the folder and register it for deletion when the Spark application exits."""
        self._files.mkdirs(self._hadoop_path)
        self._files.deleteOnExit(self._hadoop_path)
