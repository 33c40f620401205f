"""Version history for mutable tables, stored as numbered, labelled folders."""

from collections.abc import Container
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tallyflow.folders import Folder
from tallyflow.operators.frames import Schema


@dataclass(frozen=True)
class Version:
    number: int
    label: str
    folder: Folder

    def read(self, schema: Schema) -> DataFrame:
        return self.folder.spark.read.schema(schema).parquet(self.folder.path)


class VersionStore:
    """A single-writer store with one ``<number>-<label>`` subfolder per version."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._added: list[Version] = []

    def all(self) -> list[Version]:
        """List all versions from oldest to newest."""
        versions = []
        for name in self._folder.names():
            number, _, label = name.partition("-")
            versions.append(Version(int(number), label, self._folder / name))
        return versions

    def newest(self) -> Version | None:
        versions = self.all()
        return versions[-1] if versions else None

    def add(
        self, label: str, rows: DataFrame | None = None, **metadata: Any
    ) -> Version:
        """Atomically commit ``rows`` and ``metadata`` as the next version."""
        latest = self.newest()
        number = latest.number + 1 if latest else 0
        version = Version(number, label, self._folder / f"{number:012d}-{label}")
        with version.folder.publishing() as staging:
            if rows is not None:
                rows.write.parquet(staging.path, "append")
            if metadata:
                staging.write_notes(metadata)
        self._added.append(version)
        return version

    def discard_before(self, number: int) -> None:
        """Delete this instance's versions before ``number``, retaining those from earlier runs."""
        self.keep_only(
            {version.number for version in self._added if version.number >= number}
        )

    def keep_only(self, numbers: Container[int]) -> None:
        """Delete the versions added by this instance that are not in ``numbers``."""
        for version in [
            version for version in self._added if version.number not in numbers
        ]:
            version.folder.discard()
            self._added.remove(version)
