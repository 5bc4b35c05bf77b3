"""File utilities for any file system that Spark supports."""

import json
import re
import uuid
from bisect import bisect_left
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory in HDFS, an object store or the local file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, including the scheme, in the form Spark uses to report file paths."""
        return self._fs.makeQualified(self._at("")).toString()

    @property
    def mounted_path(self) -> str | None:
        """The local file system path, or ``None`` for HDFS and object stores."""
        uri = self._fs.makeQualified(self._at("")).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def create(self, subfolder: str = "") -> None:
        self._fs.mkdirs(self._at(subfolder))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of entries Spark treats as data, or an empty list if the directory is missing."""
        if not self.exists(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(subfolder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def glob(self, pattern: str) -> set[str]:
        """Return the relative paths matching a glob pattern such as ``*/part-*``."""
        escaped_path = re.sub(r"[][*?{}\\]", r"\\\g<0>", self.path)
        statuses = (
            self._fs.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or []
        )
        return {
            "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])
            for status in statuses
        }

    def set_aside(self, name: str) -> None:
        """Archive a file or directory under ``_superseded``, which Spark readers ignore."""
        target = f"_superseded/{uuid.uuid4().hex[:12]}/{name}"
        self.create(target.rpartition("/")[0])
        self.rename(name, target)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(f"{self.path}/{target}")
        if not self._fs.rename(self._at(source), self._at(target)):
            raise OSError(f"Could not rename {source} to {target} in {self.path}")

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Atomically write ``content`` as JSON, serializing datetimes as ISO 8601 strings."""
        self.publish(name, json.dumps(content, default=datetime.isoformat).encode())

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)


class TemporaryFolder(Folder):
    """A uniquely named subdirectory of ``parent``. Only the subdirectory is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/temporary-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._at(""))


class Journal:
    """An append-only log of JSON files numbered consecutively from 1. The latest entry is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.number = self._count_entries()
        self.latest = (
            self._folder.read_json(f"{self.number}.json") if self.number else {}
        )

    def add(self, entry: dict) -> None:
        """Append ``entry``, failing if another writer has appended since this journal was opened."""
        self._folder.publish_json(f"{self.number + 1}.json", entry)
        self.number += 1
        self.latest = self._folder.read_json(f"{self.number}.json")

    def _count_entries(self) -> int:
        """Count entries by binary search instead of listing, since a stream adds one per micro-batch."""

        def is_upper_bound(count: int) -> bool:
            return not self._folder.exists(f"{count + 1}.json")

        upper_bound = 0
        while not is_upper_bound(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, key=is_upper_bound)
