"""Directory listing and marker file utilities for any Hadoop filesystem configured in Spark."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_files(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map the full path of each file matching a glob pattern to its modification time in epoch milliseconds."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    )
    return {
        status.getPath().toString(): status.getModificationTime()
        for status in statuses
        if status.isFile()
    }


class Folder:
    """A directory accessed with Spark's Hadoop filesystem configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._files.makeQualified(self._path(path)).toString()

    def child(self, name: str) -> str:
        """Return the full path of an entry in this directory."""
        return f"{self.uri}/{name}"

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path(self.uri))

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._path(self.child(name)))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        statuses = (
            self._files.globStatus(self._path(f"{escape_glob(self.uri)}/{pattern}"))
            or []
        )
        return sorted(
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        )

    def walk(self) -> dict[str, int]:
        """List files recursively, mapping each relative path to its modification time in epoch milliseconds.

        Like Spark's readers, this skips names that start with a dot or an underscore.
        """
        statuses = self._files.listFiles(self._path(self.uri), True)
        mtimes = {}
        while statuses.hasNext():
            status = statuses.next()
            mtimes[status.getPath().toString().removeprefix(f"{self.uri}/")] = (
                status.getModificationTime()
            )
        return {
            name: mtime
            for name, mtime in sorted(mtimes.items())
            if not re.search(r"(^|/)[._]", name)
        }

    def size(self, name: str) -> int:
        """Return the size of a file or subdirectory in bytes."""
        return self._files.getContentSummary(self._path(self.child(name))).getLength()

    def touch(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self._path(self.child(name)))

    def write(self, name: str, content: bytes) -> None:
        """Write a small file atomically. Raises ``FileExistsError`` if it already exists."""
        target_path = self._path(self.child(name))
        temp_path = self._path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, target_path):
            self._files.delete(temp_path, False)
            raise FileExistsError(self.child(name))

    def remove_own(self, name: str) -> None:
        """Recursively delete a file or subdirectory. Use only for paths the caller named and wrote in this run."""
        self._files.delete(self._path(self.child(name)), True)

    def remove_own_at_exit(self, name: str) -> None:
        """Like ``remove_own``, but deferred until the application exits."""
        self._files.deleteOnExit(self._path(self.child(name)))
