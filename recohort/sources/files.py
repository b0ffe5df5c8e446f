"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, independent of session and working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isFile()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or [] if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"Another writer created {path} first")

    def new_folder(self, parent: str, prefix: str) -> OwnedFolder:
        """Create a uniquely named folder under ``parent``."""
        path = f"{parent}/{prefix}{uuid4().hex}"
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"Cannot create {path}")
        return OwnedFolder(self._system, self._path(path), path)


class OwnedFolder:
    """Handle to a folder created by this run. The library deletes data only via these handles."""

    def __init__(self, filesystem, hadoop_path, path: str) -> None:
        self._system = filesystem
        self._handle = hadoop_path
        self.path = path

    def remove(self) -> None:
        self._system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._handle)
