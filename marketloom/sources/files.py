"""Helpers for small metadata files stored on the same file system as the data."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _list(self, name: str):
        return self._fs.listStatus(self._child(name)) if self.exists(name) else []

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._child("")).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._fs.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.isFile(self._child(""))

    def size(self, name: str = "") -> int:
        """Return the total size of the directory or the named entry, in bytes."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def modified(self) -> int:
        """Return the path's last modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._child("")).getModificationTime()

    def names(self, name: str = "") -> list[str]:
        """List the sorted entries of the directory or a subdirectory, skipping hidden ones."""
        entries = (status.getPath().getName() for status in self._list(name))
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def count(self, name: str = "") -> int:
        """Count entries, including hidden ones. Much faster than `names` for large directories."""
        return len(self._list(name))

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file by writing a temporary file and renaming it."""
        temp_name = f"_{uuid.uuid4().hex}.json"
        self.write_text(temp_name, json.dumps(content))
        self.move(temp_name, name)

    def write_text(self, name: str, text: str) -> None:
        """Write text to a file, overwriting it if it exists."""
        stream = self._fs.create(self._child(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield the name of a temporary subdirectory, hidden from Spark and deleted on exit."""
        name = f"_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._fs.delete(self._child(name), True)

    def move_over(self, name: str, new_name: str) -> None:
        """Rename a file in a single operation, overwriting the target if it exists."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        source, target = (
            self._fs.makeQualified(self._child(n)) for n in (name, new_name)
        )
        file_context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(source, target, options)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, raising `FileExistsError` if the target exists."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target):
            raise FileExistsError(
                f"{self.path}/{new_name} was already written by another run"
            )
        if not self._fs.rename(self._child(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")
