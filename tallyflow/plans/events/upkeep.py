"""Event table maintenance: deduplicate retried writes and archive old rows."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.functions.times import month_text, year_text
from tallyflow.operators.frames import union_by_name
from tallyflow.plans.events.messages import EVENT_COLUMNS, KEY_COLUMNS
from tallyflow.plans.events.reports import created_at
from tallyflow.scratch import create_scratch_folder
from tallyflow.sinks.append_log import AppendLog
from tallyflow.sinks.tables import SnapshotTable
from tallyflow.sources.tables import SCHEMAS, read_table

RETENTION = timedelta(days=30)
_EVENT_SCHEMA = SCHEMAS["stored_events"]
_PARTITION_COLUMNS = ["year_text", "month_text"]


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only by id, keeping the lowest id and an ``n_removed`` count.

    Rows with a null ``create_at`` are all kept, because a duplicate would be indistinguishable from
    a later emission of the same total.
    """
    dedup_columns = [name for name in EVENT_COLUMNS if name != "id"]
    undated_row_id = F.when(F.col("create_at").isNull(), F.col("id"))
    deduplicated = events.groupBy(*dedup_columns, undated_row_id).agg(
        F.min("id").alias("id"), (F.count("*") - 1).alias("n_removed")
    )
    return deduplicated.select(*EVENT_COLUMNS, "n_removed")


class EventRetentionStore:
    """A live event table and its archive, which is partitioned by year and month.

    Archive batches are labelled with the live table version they came from, and are committed only
    once that version has been replaced. If the job fails between the two writes, readers still see
    every row exactly once, and the next run completes the move.
    """

    def __init__(self, folder: Folder):
        self.live = SnapshotTable(folder / "live", _EVENT_SCHEMA)
        archive_schema = f"{_EVENT_SCHEMA}, year_text string, month_text string"
        self._archive = AppendLog(
            folder / "archive", archive_schema, partition_by=_PARTITION_COLUMNS
        )

    def archive_before(self, cutoff: datetime) -> None:
        """Archive rows created before ``cutoff``, except for the latest row of each key."""
        self._complete_move()
        events = self.live.read()
        latest_ids = events.groupBy(*KEY_COLUMNS).agg(F.max("id").alias("id"))
        expired = events.filter(created_at() < F.lit(cutoff)).join(
            latest_ids, "id", "left_anti"
        )
        partition_values = {
            "year_text": year_text(created_at()),
            "month_text": month_text(created_at()),
        }
        label = f"{self.live.version()}-before-{cutoff.timestamp():f}"
        self._archive.append(expired.withColumns(partition_values), label)
        self._complete_move()

    def _unfinished(self) -> list[str]:
        version_prefix = f"{self.live.version()}-"
        return [
            label
            for label in self._archive.labels()
            if label.startswith(version_prefix)
        ]

    def _complete_move(self) -> None:
        pending_rows = self._archive.read(self._unfinished())
        if not pending_rows.isEmpty():
            self.live.replace(self.live.read().join(pending_rows, "id", "left_anti"))

    def archived(self) -> DataFrame:
        committed_labels = set(self._archive.labels()) - set(self._unfinished())
        return self._archive.read(sorted(committed_labels))

    def read(self) -> DataFrame:
        """Return all rows, with a ``place`` column set to ``live`` or ``archive``."""
        return union_by_name(
            self.live.read().withColumn("place", F.lit("live")),
            self.archived().withColumn("place", F.lit("archive")),
        )


def event_history_cleanup(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate a copy of the stored events and return the result."""
    work_dir = create_scratch_folder(spark, "event-cleanup")
    table = SnapshotTable(work_dir, f"{_EVENT_SCHEMA}, n_removed bigint")
    table.seed(read_table(spark, tables, "stored_events"))
    table.replace(deduplicate_events(table.read()))
    return table.read()


def event_history_retention(
    spark: SparkSession,
    tables: str,
    as_of: datetime = datetime(2024, 12, 31, tzinfo=UTC),
) -> DataFrame:
    """Apply 30-day retention to a copy of the stored events and return live and archived rows."""
    store = EventRetentionStore(create_scratch_folder(spark, "event-retention"))
    store.live.seed(read_table(spark, tables, "stored_events"))
    store.archive_before(as_of - RETENTION)
    return store.read().select(
        "id", *KEY_COLUMNS, "times", "place", *_PARTITION_COLUMNS
    )
