"""Listing, renaming and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on HDFS, object storage or local disk, accessed with session credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._make_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(root)
        self.path: str = self._root.toString()

    def path_of(self, name: str) -> str:
        """Return an entry's fully qualified path, for Spark readers and writers."""
        return f"{self.path}/{name}"

    def contains(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._fs.exists(self._entry(name))

    def is_file(self, name: str) -> bool:
        """Return whether the entry exists and is a file."""
        return self._fs.isFile(self._entry(name))

    def names(self, subdir: str = ".") -> list[str]:
        """List sorted entry names, skipping those Spark hides. Empty if ``subdir`` is missing."""
        if not self.contains(subdir):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(subdir))
        )
        return sorted(name for name in entries if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file, without overwriting an existing one."""
        temp_name = f".draft-{uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry without overwriting, creating parent directories as needed."""
        target = self._entry(new_name)
        if self._fs.exists(target):
            raise FileExistsError(self.path_of(new_name))
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._entry(name), target):
            raise OSError(
                f"could not rename {self.path_of(name)} to {self.path_of(new_name)}"
            )

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._entry(name))
        self._fs.deleteOnExit(self._entry(name))
        return self.path_of(name)

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        name = uuid4().hex
        self._fs.mkdirs(self._entry(name))
        try:
            yield self.path_of(name)
        finally:
            self._fs.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._make_path(self._root, name)
