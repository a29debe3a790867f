"""Basic file operations on any file system that Spark can read."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def input_bytes(df: DataFrame) -> int:
    """Return the input size in bytes of a plain file scan."""
    return df._jdf.queryExecution().analyzed().stats().sizeInBytes()


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The absolute path with its scheme, such as `hdfs://host/data`."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it doesn't exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically. It must not already exist."""
        temp_path = self._to_path(self._path.getParent(), f".pending-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.qualified)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def new_temporary_folder(self) -> TemporaryFolder:
        """Create a uniquely named subfolder that is deleted when Spark exits."""
        path = self._fs.makeQualified(
            self._to_path(self._path, f"pitchdex-{uuid4().hex}")
        )
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)
        return TemporaryFolder(self._fs, self._to_path, path.toString())


class TemporaryFolder:
    """A temporary folder for this run. It allocates paths and deletes only those it allocated."""

    def __init__(self, fs, to_path, root: str):
        self._fs = fs
        self._to_path = to_path
        self._root = root
        self._issued: set[str] = set()

    def new_path(self, name: str) -> str:
        path = f"{self._root}/{name}-{uuid4().hex}"
        self._issued.add(path)
        return path

    def release(self, path: str) -> None:
        if path in self._issued:
            self._issued.remove(path)
            self._fs.delete(self._to_path(path), True)
