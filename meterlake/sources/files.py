"""File and metadata operations on any storage Spark supports. Never handles row data."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the session's Hadoop file systems, resolved by path or URI."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, as required by the catalog."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def glob(self, pattern: str) -> Iterator[str]:
        """Return the paths that match ``pattern``, sorted by name."""
        fs, hadoop_path = self._locate(pattern)
        matches = fs.globStatus(hadoop_path) or ()
        return (matches[index].getPath().toString() for index in range(len(matches)))

    def data_files(self, folder: str) -> Iterator[str]:
        """List the files in ``folder`` that Spark reads, excluding markers and hidden files."""
        return self.glob(f"{folder}/[^_.]*")

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_text_if_there(self, path: str) -> str | None:
        """Read a text file, or return ``None`` if it is missing or was deleted concurrently."""
        try:
            return self.read_text(path)
        except Py4JJavaError:
            if self.exists(path):
                raise
            return None

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Could not move {source} to {target}")

    @contextmanager
    def own_folder(self, parent: str, keep_marker: str | None = None) -> Iterator[str]:
        """Create a uniquely named temporary directory under ``parent`` and delete it on exit.

        The directory is kept if it contains a file named ``keep_marker`` on exit. This is the only
        place where the library deletes anything directly.
        """
        temp_dir = f"{parent}/{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield temp_dir
        finally:
            if not (keep_marker and self.exists(f"{temp_dir}/{keep_marker}")):
                fs.delete(hadoop_path, True)
