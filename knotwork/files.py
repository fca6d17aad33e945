"""Utilities for directories and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFiles:
    """File system operations that use the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName())[0] not in "._"
        )

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def address(self, path: str) -> str:
        """Return the fully qualified URI of a path, so that it resolves the same way on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def require_absent(self, path: str) -> None:
        if self.exists(path):
            raise FileExistsError(f"{path} already exists")

    def move(self, source: str, target: str) -> None:
        self.require_absent(target)
        fs, hadoop_path = self._locate(source)
        if not fs.rename(hadoop_path, self._new_path(target)):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a unique temporary path under `parent` and delete it recursively on exit."""
        path = f"{parent}/{prefix}-{uuid4().hex}"
        try:
            yield path
        finally:
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)

    @contextmanager
    def creating(self, output_dir: str) -> Iterator[str]:
        """Yield a hidden staging directory and rename it to `output_dir` if the block succeeds.

        Readers never see partial output, and a failed write leaves nothing behind to block a retry.
        """
        self.require_absent(output_dir)
        fs, hadoop_path = self._locate(output_dir)
        parent = fs.makeQualified(hadoop_path).getParent().toString().rstrip("/")
        with self.temporary_folder(parent, "_draft") as staging_dir:
            yield staging_dir
            self.move(staging_dir, output_dir)
