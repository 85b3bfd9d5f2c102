"""Paths and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed through the Hadoop FileSystem API. Use ``/`` to build a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rpartition("/")[0])

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._handle).isFile()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._handle)

    def names(self) -> list[str]:
        """List the folder's entries, excluding marker and checksum files. Return an empty list if it is missing."""
        if not self.exists():
            return []
        # Fetch all paths as a single string to avoid several JVM round trips per entry.
        jvm = self.spark._jvm
        file_statuses = self._file_system.listStatus(self._handle)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(file_statuses)
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def discard(self) -> None:
        """Recursively delete this file or folder. Only use this on paths that the caller created."""
        self._file_system.delete(self._handle, True)

    def read_text(self) -> str:
        stream = self._file_system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, content: str | bytes) -> None:
        """Create the file atomically, failing if it already exists."""
        temp_file = self.parent / f".{uuid.uuid4().hex}.draft"
        stream = temp_file._file_system.create(temp_file._handle, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_file.move_to(self)


class Journal:
    """A small versioned JSON document. A change is committed by writing the next numbered version."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._seen = 0
        self._last_read = 0, "{}"

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"

    def edition(self) -> int:
        """Return the latest version number, or 0 if there is none. Uses exponential search to avoid listing files."""
        latest, step = self._seen, 1
        while self._file(latest + step).exists():
            latest, step = latest + step, 2 * step
        candidates = range(latest + 1, latest + step)
        self._seen = latest = latest + bisect_left(
            candidates, True, key=lambda v: not self._file(v).exists()
        )
        return latest

    def read(self, version: int | None = None) -> dict:
        """Read the given version, defaulting to the latest. Return an empty dict before the first commit."""
        version = self.edition() if version is None else version
        cached_version, text = self._last_read
        if cached_version != version:
            text = self._file(version).read_text() if version else "{}"
            self._last_read = version, text
        return json.loads(text)

    def write(self, document: dict, after: int | None = None) -> int:
        """Commit a new version and return its number. Fails if another writer has committed since version ``after``."""
        version = (self.edition() if after is None else after) + 1
        self._file(version).write_new(json.dumps(document))
        return version
