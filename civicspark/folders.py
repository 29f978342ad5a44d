"""Work with folders on shared storage. PySpark has no calls for this, so they go to Hadoop."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class Folders:
    """Wrapper around the Hadoop ``FileSystem`` for ``root``. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path(path))

    def names_in(self, path: str) -> set[str]:
        """Return the names of a directory's immediate children."""
        return {
            status.getPath().getName()
            for status in self._files.listStatus(self._path(path))
        }

    def matching(self, path: str, pattern: str) -> list[str]:
        """Return glob matches relative to ``path``, or an empty list if it doesn't exist."""
        statuses = (
            self._files.globStatus(self._path(f"{escape_glob(path)}/{pattern}")) or ()
        )
        depth = len(pattern.split("/"))
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def mark(self, path: str) -> None:
        """Create an empty marker file, which is atomic on any file system."""
        self._files.create(self._path(path), False).close()

    def hand_over(self, source: str, target: str) -> None:
        """Move a completed file to its final path, which must not already exist."""
        self._files.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"couldn't move {source} to {target}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Hadoop and Spark treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
