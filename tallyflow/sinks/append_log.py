"""An append-only table with one atomically committed batch folder per label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyflow.folders import Folder
from tallyflow.operators.frames import (
    Schema,
    as_struct,
    conform_to_schema,
    empty_dataframe,
)
from tallyflow.sources.tables import ANY_FILE_AGE

_BATCH_PREFIX = "batch="
# An empty write produces at most one footer-only file, which is smaller than this.
_NON_EMPTY_THRESHOLD_BYTES = 8 * 2**10


class AppendLog:
    """Stores batches in ``<folder>/batch=<label>/``. Multiple jobs may append concurrently."""

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.folder = folder
        self.schema = as_struct(schema)
        self._partition_by = list(partition_by)
        self._format = file_format

    def batch_folder(self, label: str) -> Folder:
        return self.folder / f"{_BATCH_PREFIX}{label}"

    def labels(self) -> list[str]:
        return [name.removeprefix(_BATCH_PREFIX) for name in self.folder.names()]

    def holds(self, label: str) -> bool:
        return self.batch_folder(label).exists()

    def append(self, df: DataFrame, label: str) -> Folder | None:
        """Atomically append ``df`` as a new batch and return its folder.

        If ``label`` is already committed or ``df`` is empty, append nothing and return ``None``.
        """
        batch_folder = self.batch_folder(label)
        if batch_folder.exists():
            return None
        with batch_folder.publishing() as staging:
            writer = conform_to_schema(df, self.schema).write
            writer.save(staging.path, self._format, "append", self._partition_by)
            if self._has_no_rows(staging):
                staging.discard()
                return None
        return batch_folder

    def _has_no_rows(self, folder: Folder) -> bool:
        names = folder.names()
        if (
            self._partition_by
            or len(names) != 1
            or folder.size() > _NON_EMPTY_THRESHOLD_BYTES
        ):
            return not names
        return folder.spark.read.load(
            (folder / names[0]).path, self._format, self.schema
        ).isEmpty()

    def read(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Read all batches, or only ``labels``. Use ``label/column=value`` for one partition."""
        spark = self.folder.spark
        committed = set(self.labels())
        if labels is None:
            paths = [self.folder.path] if committed else []
        else:
            matched_labels = (
                label for label in labels if label.partition("/")[0] in committed
            )
            paths = [self.batch_folder(label).path for label in matched_labels]
        if not paths:
            return empty_dataframe(spark, self.schema)
        options = {
            "basePath": self.folder.path,
            "recursiveFileLookup": not self._partition_by,
        }
        df = spark.read.load(paths, self._format, self.schema, **options)
        return self._as_written(df).select(*self.schema.names)

    def _as_written(self, df: DataFrame) -> DataFrame:
        """Hook for subclasses to restore values altered by the file reader."""
        return df

    def stream(self, partition: str | None = None) -> DataFrame:
        """Stream the log, or one ``column=value`` partition. Partition columns are omitted."""
        batch_glob = self.batch_folder("*")
        source = batch_glob if partition is None else batch_glob / partition
        schema = StructType(
            [col for col in self.schema if col.name not in self._partition_by]
        )
        reader = self.folder.spark.readStream.options(
            recursiveFileLookup=True, **ANY_FILE_AGE
        )
        return self._as_written(reader.load(source.path, self._format, schema))
