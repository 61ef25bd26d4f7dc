"""A minimal Hadoop FileSystem wrapper that works on any file system accessible to Spark."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small file as text, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        with closing(self._files.open(self._path)) as file:
            return file.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        with closing(self._files.create(self._path)) as file:
            file.write(content)

    def names(self) -> list[str]:
        """List the directory's entry names, returning an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        # Concatenate the paths in the JVM so that a large listing is transferred in a single Py4J call.
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return re.findall(r"/([^/,]+)(?:,|}\Z)", listing)

    def rename(self, path: str) -> None:
        if not self._files.rename(
            self._path, self._jvm.org.apache.hadoop.fs.Path(path)
        ):
            raise OSError(f"could not rename {self._path} to {path}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def create_until_exit(self) -> None:
        """Create the directory and mark it for deletion when the application exits."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
