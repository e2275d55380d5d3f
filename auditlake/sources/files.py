"""Small-file I/O and directory listings on any file system configured in Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system. Its `path` is always absolute."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._to_path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._to_path(path)
        self._files = self._folder.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path = path if self._folder.isAbsolute() else self.uri

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._folder).toString()

    def create(self) -> None:
        self._files.mkdirs(self._folder)

    def remove(self) -> None:
        """Delete the directory. Use only for temporary directories the caller just created."""
        self._files.delete(self._folder, True)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def file_sizes(self, limit: int) -> list[int]:
        """List file sizes in bytes recursively, stopping after `limit` files."""
        sizes = []
        file_iter = self._files.listFiles(self._folder, True)
        while len(sizes) < limit and file_iter.hasNext():
            sizes.append(file_iter.next().getLen())
        return sizes

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write `text` to a new file atomically."""
        staging_name = self.draft_name()
        stream = self._files.create(self._child(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or directory to `name`, failing if it already exists."""
        if self.has(name) or not self._files.rename(
            self._child(staging_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    @staticmethod
    def draft_name() -> str:
        """Return a unique staging name, prefixed with an underscore so Spark readers skip it."""
        return f"_draft-{uuid.uuid4().hex}"

    def _child(self, name: str):
        return self._to_path(self._folder, name)
