"""Text sinks. Values are written verbatim as UTF-8 plus a line feed; nulls become empty lines.

The reader splits on LF, CR and CRLF, so a multiline value is read back as several rows. Spark
strips a byte order mark (BOM) at the start of a file. Values are therefore partitioned by their
number of leading BOMs (``marks=N``), so that a stripped BOM can be restored on read.
"""

import math
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.times import DAY, HOUR, utc_date
from tallyflow.operators.frames import as_struct
from tallyflow.scratch import create_scratch_folder
from tallyflow.sinks.append_log import AppendLog
from tallyflow.sources.files import BYTE_ORDER_MARK, restore_bom

_MERGED_PREFIX = "merged-"
_CODEC = "gzip"
_CODEC_SAMPLE_FILES = 16
_MIN_TARGET_SIZE_RATIO = 0.75


def _with_bom_count(df: DataFrame) -> DataFrame:
    """Split BOM-prefixed values into lines and add each line's leading BOM count as ``marks``."""
    line = F.col("line")
    split_lines = F.when(
        line.startswith(BYTE_ORDER_MARK), F.split(line, r"\n|\r(?!\n|\z)")
    )
    lines = df.withColumn("line", F.explode(split_lines.otherwise(F.array(line))))
    n_boms = F.length(line) - F.length(F.ltrim(line, F.lit(BYTE_ORDER_MARK)))
    return lines.withColumn(
        "marks", F.when(line.startswith(BYTE_ORDER_MARK), n_boms).otherwise(0)
    )


class TextLog(AppendLog):
    """An append-only log of ``line`` values, with optional ``partitions`` given as column DDL."""

    def __init__(self, folder: Folder, partitions: Sequence[str] = ()):
        schema = as_struct(", ".join(["line string", *partitions, "marks int"]))
        super().__init__(folder, schema, schema.names[1:], "text")

    def append(self, df: DataFrame, label: str) -> Folder | None:
        return super().append(_with_bom_count(df), label)

    def read(self, labels: Sequence[str] | None = None) -> DataFrame:
        return super().read(labels).drop("marks")

    def _as_written(self, df: DataFrame) -> DataFrame:
        return df.withColumn("line", restore_bom("line"))


def _epoch_hour() -> Column:
    return F.unix_date("date") * 24 + F.col("hour")


@dataclass
class _CompactionCandidates:
    """Data eligible for compaction in one hourly partition."""

    compressed_bytes: float = 0
    has_new_lines: bool = False
    small_files: list[str] = field(default_factory=list)


class TextArchive:
    """Text lines partitioned by UTC arrival hour.

    Compaction atomically commits its output with a manifest of the batches and files it replaces,
    so readers see each line exactly once even if the job is interrupted.
    """

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._log = TextLog(folder, ["date date", "hour int"])
        self._written: dict[str, Folder] = {}
        self._notes = cache(lambda label: self._log.batch_folder(label).read_notes())
        self._merged_away = self._replaced_by(self._log.labels())

    def append(self, lines: DataFrame, label: str) -> None:
        """Append rows of ``line`` and ``arrived_at``, unless ``label`` is already archived."""
        if label in self._merged_away:
            return
        arrived_at = F.col("arrived_at")
        hour = F.floor(F.pmod(F.unix_seconds(arrived_at), F.lit(DAY)) / HOUR)
        output_df = lines.withColumns({"date": utc_date(arrived_at), "hour": hour})
        if batch_folder := self._log.append(output_df, label):
            self._written[label] = batch_folder

    def read(self) -> DataFrame:
        """Return one row per line, with the ``hour_start`` of its partition."""
        batches, compacted_files = self._live()
        hour_start = F.timestamp_seconds(_epoch_hour().cast("long") * HOUR).alias(
            "hour_start"
        )
        return self._log.read([*batches, *compacted_files]).select(hour_start, "line")

    def compact(self, target_bytes: int) -> None:
        """Compact new batches and undersized compacted files into files of about ``target_bytes``.

        Superseded files written by this instance are deleted. Those from other runs are no longer
        read; :meth:`superseded` lists them for external cleanup.
        """
        batches, compacted_files = self._live()
        candidates_by_hour = self._new_hours(batches)
        for path, (hour_no, size) in compacted_files.items():
            if size < _MIN_TARGET_SIZE_RATIO * target_bytes:
                candidates_by_hour[hour_no].compressed_bytes += size
                candidates_by_hour[hour_no].small_files.append(path)

        file_counts, input_paths = {}, list(batches)
        for hour_no, candidates in candidates_by_hour.items():
            n_files = math.ceil(candidates.compressed_bytes / target_bytes)
            if candidates.has_new_lines or n_files < len(candidates.small_files):
                file_counts[hour_no] = n_files
                input_paths += candidates.small_files
        if input_paths:
            self._merge(input_paths, file_counts)

    def superseded(self) -> list[str]:
        """List the folders and files that were replaced by compaction but not yet deleted."""
        replaced = map(
            self._log.batch_folder, sorted(self._replaced_by(self._log.labels()))
        )
        return [entry.path for entry in replaced if entry.exists()]

    def _replaced_by(self, labels: list[str]) -> set[str]:
        compacted_labels = (
            label for label in labels if label.startswith(_MERGED_PREFIX)
        )
        return {
            path
            for label in compacted_labels
            for path in self._notes(label)["replaces"]
        }

    def _live(self) -> tuple[list[str], dict[str, tuple[int, int]]]:
        """Return uncompacted batch labels, and the hour and size of each active compacted file."""
        # List only once, so a concurrent compaction is either fully visible or not visible at all.
        labels = self._log.labels()
        replaced = self._replaced_by(labels)
        compacted_labels = {
            label for label in labels if label.startswith(_MERGED_PREFIX)
        }
        files = {
            f"{label}/{path}": (hour_no, size)
            for label in sorted(compacted_labels)
            for path, hour_no, size in self._notes(label)["files"]
        }
        active_files = {
            path: stats for path, stats in files.items() if path not in replaced
        }
        return sorted(set(labels) - compacted_labels - replaced), active_files

    def _new_hours(self, batches: list[str]) -> defaultdict[int, _CompactionCandidates]:
        candidates = defaultdict(_CompactionCandidates)
        if batches:
            paths = [self._log.batch_folder(label).path for label in batches]
            files = self._spark.read.load(
                paths, "binaryFile", basePath=self._log.folder.path
            )
            ratio = self._compressed_share(files)
            for hour_no, text_bytes in (
                files.groupBy(_epoch_hour()).sum("length").collect()
            ):
                candidates[hour_no] = _CompactionCandidates(
                    text_bytes * ratio, has_new_lines=True
                )
        return candidates

    def _merge(self, input_paths: list[str], file_counts: dict[int, int]) -> None:
        label = f"{_MERGED_PREFIX}{uuid.uuid4().hex}"
        output_folder = self._log.batch_folder(label)
        lines = _with_bom_count(
            self._spread_over_files(self._log.read(input_paths), file_counts)
        )
        with output_folder.publishing() as staging:
            partition_columns = self._log.schema.names[1:]
            lines.write.save(
                staging.path, "text", "append", partition_columns, compression=_CODEC
            )
            date_paths = [(staging / name).path for name in staging.names()]
            files = self._spark.read.load(
                date_paths, "binaryFile", basePath=staging.path
            )
            name = F.substr("path", F.lit(len(staging.qualified_path) + 2))
            output_files = files.select(name, _epoch_hour(), "length").collect()
            staging.write_notes({"replaces": input_paths, "files": output_files})
        self._written[label] = output_folder
        self._merged_away.update(input_paths)
        for batch, _, subpath in (name.partition("/") for name in input_paths):
            if batch in self._written:
                (self._written[batch] if subpath else self._written.pop(batch)).discard(
                    subpath
                )

    def _spread_over_files(
        self, lines: DataFrame, file_counts: dict[int, int]
    ) -> DataFrame:
        """Repartition each hour's lines into one partition per output file."""
        counts = list(file_counts.values())
        offsets = list(accumulate(counts, initial=0))
        plan = pa.table(
            {"hour_no": list(file_counts), "first": offsets[:-1], "count": counts}
        )
        # The plan is small enough to broadcast: one row per hour being compacted.
        plan = F.broadcast(self._spark.createDataFrame(plan))
        file_no = F.col("first") + F.pmod(
            F.hash(F.monotonically_increasing_id()), "count"
        )
        assigned_df = lines.join(plan, _epoch_hour() == plan.hour_no)
        assigned_df = assigned_df.withColumn("file_no", file_no.cast("int"))
        return assigned_df.repartitionById(offsets[-1], "file_no").select(
            *lines.columns
        )

    def _compressed_share(self, files: DataFrame) -> float:
        """Estimate the ratio of compressed to uncompressed size from a sample of files."""
        sample = (
            files.select("path", "length")
            .orderBy(F.hash("path"))
            .take(_CODEC_SAMPLE_FILES)
        )
        folder = create_scratch_folder(self._spark, "codec-trial")
        try:
            sample_df = self._spark.read.text([file.path for file in sample])
            sample_df.write.save(folder.path, "text", "append", compression=_CODEC)
            return folder.size() / sum(file.length for file in sample)
        finally:
            folder.discard()
