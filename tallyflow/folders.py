"""Directory operations on any file system that Spark supports.

Sinks commit by renaming a staging folder, so they require a file system with atomic renames, such
as HDFS, ABFS, NFS or a local disk.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

_METADATA_FILE = "_notes.json"


class Folder:
    """A directory path bound to the Spark session used to access it. The path need not exist yet."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self._made_here = False

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        """The absolute path including its scheme, matching the file paths that Spark reports."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def names(self) -> list[str]:
        """List entry names in ascending order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        # Join the paths in the JVM to avoid one Py4J call per path.
        statuses = self._file_system.listStatus(self._location)
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def is_empty(self) -> bool:
        return not self.names()

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._location).getLength()

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file to this folder, failing if the file already exists."""
        stream = self._file_system.create((self / name)._location, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_notes(self, metadata: dict[str, Any]) -> None:
        """Write metadata to a hidden JSON sidecar file in this folder."""
        self.write_file(_METADATA_FILE, json.dumps(metadata).encode())

    def read_notes(self) -> dict[str, Any]:
        metadata_file = self / _METADATA_FILE
        if not metadata_file.exists():
            return {}
        stream = self._file_system.open(metadata_file._location)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def make_child(self, prefix: str) -> Folder:
        """Create an empty subfolder with a unique name."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        if not self._file_system.mkdirs(child._location):
            raise OSError(f"cannot create {child.path}")
        child._made_here = True
        return child

    @contextmanager
    def publishing(self) -> Iterator[Folder]:
        """Yield a hidden staging folder and atomically rename it to this path on success.

        Nothing is published if the block discards the staging folder.
        """
        parent = Folder(self.spark, self.qualified_path.rpartition("/")[0])
        staging = parent.make_child("_draft")
        try:
            yield staging
            if not staging._made_here:
                return
            if self.exists() or not self._file_system.rename(
                staging._location, self._location
            ):
                raise FileExistsError(f"another writer has published {self.path}")
        except Exception:
            staging.discard()
            raise
        self._made_here = True

    def discard(self, subpath: str | None = None) -> None:
        """Delete this folder or a ``subpath`` of it. Only the instance that created it may do so."""
        if not self._made_here:
            raise PermissionError(f"{self.path} was not created by this run")
        self._file_system.delete((self / subpath if subpath else self)._location, True)
        self._made_here = bool(subpath)
