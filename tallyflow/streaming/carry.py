"""Short-lived stage state, stored as a table so that it can be processed in parallel."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyflow.folders import Folder
from tallyflow.operators.frames import (
    Schema,
    as_struct,
    conform_to_schema,
    empty_dataframe,
)
from tallyflow.sinks.versions import Version, VersionStore


class BatchStateStore:
    """Persists rows and metadata from one micro-batch to the next.

    The state is rewritten on every batch, so it suits open windows and summaries. State that grows
    with the number of keys belongs in Spark's state store.
    """

    def __init__(self, folder: Folder, schema: Schema = StructType()):
        self._spark = folder.spark
        self._schema = as_struct(schema)
        self._versions = VersionStore(folder)

    def _before(self, label: str | None) -> Version | None:
        return next(
            (
                version
                for version in reversed(self._versions.all())
                if version.label != label
            ),
            None,
        )

    def notes(self, label: str | None = None) -> dict[str, Any]:
        """Like :meth:`load`, but return only the metadata."""
        version = self._before(label)
        return version.folder.read_notes() if version else {}

    def load(self, label: str | None = None) -> tuple[DataFrame, dict[str, Any]]:
        """Return the state before micro-batch ``label``, even on replay. Defaults to the latest."""
        if version := self._before(label):
            return version.read(self._schema), version.folder.read_notes()
        return empty_dataframe(self._spark, self._schema), {}

    def save(self, df: DataFrame | None, label: str, **metadata: Any) -> None:
        latest_version = self._versions.newest()
        if latest_version is None or latest_version.label != label:
            new_version = self._versions.add(
                label, df and conform_to_schema(df, self._schema), **metadata
            )
            self._versions.discard_before(new_version.number - 1)
