"""Directory operations on any Spark-accessible storage, using the Hadoop FileSystem API."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on cluster storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(path)
        self._storage = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _below(self, relative_path: str):
        return (
            self._new_path(self._root, relative_path) if relative_path else self._root
        )

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the scheme and a trailing slash."""
        return self._storage.makeQualified(self._root).toString().rstrip("/") + "/"

    def exists(self, relative_path: str = "") -> bool:
        """Return whether the directory, or the given path under it, exists."""
        return self._storage.exists(self._below(relative_path))

    def names(self, relative_path: str = "") -> list[str]:
        """List the sorted entry names of the directory or a subdirectory; empty if it is missing."""
        if not self.exists(relative_path):
            return []
        entries = self._storage.listStatus(self._below(relative_path))
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self, relative_path: str = "") -> None:
        """Create the directory or a subdirectory."""
        self._storage.mkdirs(self._below(relative_path))

    def write_text(self, relative_path: str, text: str) -> None:
        """Create or overwrite a small text file."""
        with closing(self._storage.create(self._below(relative_path))) as file:
            file.write(text.encode())

    def read_text(self, relative_path: str) -> str:
        """Read the contents of a small text file."""
        with closing(self._storage.open(self._below(relative_path))) as file:
            return file.readAllBytes().decode()

    def move(self, source: str, destination: str) -> None:
        """Move a file or subdirectory. Both paths are relative to this directory."""
        if not self._storage.rename(self._below(source), self._below(destination)):
            raise OSError(
                f"Could not move {self._below(source).toString()} to {destination}"
            )


class TemporaryFolder(Folder):
    """A new, empty temporary directory. This is the only kind of directory the library deletes.

    It is removed when its ``with`` block exits, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        super().__init__(spark, f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._storage.deleteOnExit(self._root)

    def discard(self, path: str) -> None:
        """Recursively delete a path under this directory ahead of the final cleanup."""
        target = self._new_path(path)
        if not target.toString().startswith(f"{self._root.toString()}/"):
            raise ValueError(f"{path} is not below the temporary folder {self.path}")
        self._storage.delete(target, True)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._storage.delete(self._root, True)
