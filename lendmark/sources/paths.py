"""Path and marker file utilities for whichever file system Spark resolves a path to."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from lendmark.session import scratch_path


class HadoopPath:
    """Wraps a Hadoop path. Paths without a scheme resolve to the cluster's default file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def has_entries(self, name_glob: str) -> bool:
        """Return whether the glob matches a direct child's name or, for a file, its own name."""
        if not self.exists():
            return False
        return (
            len(self._files.listStatus(self._path, self._hadoop.GlobFilter(name_glob)))
            > 0
        )

    def modified_at(self) -> int | None:
        """Return the modification time in epoch milliseconds, or None if the path is missing."""
        if not self.exists():
            return None
        return self._files.getFileStatus(self._path).getModificationTime()

    def is_empty(self) -> bool:
        """Return whether the path is a zero-byte file."""
        return self.is_file() and self._files.getFileStatus(self._path).getLen() == 0

    def names(self, glob: str) -> list[str]:
        """List the paths that match a glob, relative to this folder."""
        depth = glob.count("/") + 1
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._path.toString())
        matches = (
            self._files.globStatus(self._hadoop.Path(f"{escaped_path}/{glob}")) or []
        )
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        ]

    def move_to(self, destination: "HadoopPath") -> None:
        """Move this file or folder to ``destination``, which must not already exist."""
        self._files.mkdirs(destination._path.getParent())
        if not self._files.rename(self._path, destination._path):
            raise OSError(f"cannot move {self.uri()} to {destination.uri()}")

    def write_text(self, text: str) -> None:
        """Write a small text file at the path, overwriting any existing file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder under the shared scratch folder and delete it on exit."""
    path = scratch_path(spark, "temporary")
    folder = HadoopPath(spark, path)
    folder._files.mkdirs(folder._path)
    try:
        yield path
    finally:
        folder._files.delete(folder._path, True)
