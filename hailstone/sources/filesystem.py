"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def omit_checksum_files(self) -> None:
        """Disable checksum sidecar files for subsequent writes by this process."""
        self._hadoop.setWriteChecksum(False)

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, so non-Spark readers resolve the same location."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        statuses = self._hadoop.listStatus(self._path(folder))
        return sorted(status.getPath().getName() for status in statuses)

    def matches(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths, relative to ``folder``, that match a glob such as ``day=*/*``."""
        escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
        statuses = (
            self._hadoop.globStatus(self._path(f"{escaped_folder}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def fingerprint(self, path: str) -> str:
        """Return a size and modification time fingerprint, which changes when ``path`` is rewritten."""
        return f"{self.size(path)}@{self._hadoop.getFileStatus(self._path(path)).getModificationTime()}"

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_file(path, text.encode())

    def create_file(self, path: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, path: str, destination: str) -> None:
        """Rename a file or folder. An existing destination is never overwritten."""
        if self.exists(destination):
            raise FileExistsError(destination)
        self._hadoop.mkdirs(self._path(destination).getParent())
        if not self._hadoop.rename(self._path(path), self._path(destination)):
            raise OSError(f"could not move {path} to {destination}")

    def make_scratch_folder(self, parent: str) -> tuple[str, Callable[[], None]]:
        """Create a delete-on-exit folder in ``parent``; return its path and a callback to delete it early."""
        folder = f"{parent}/scratch-{uuid4().hex}"
        hadoop_path = self._path(folder)
        self._hadoop.mkdirs(hadoop_path)
        self._hadoop.deleteOnExit(hadoop_path)

        def cleanup() -> None:
            self._hadoop.delete(hadoop_path, True)
            self._hadoop.cancelDeleteOnExit(hadoop_path)

        return folder, cleanup
