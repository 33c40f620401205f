import json
import os
import shutil
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyflow import catch_up, run_live
from tallyflow.functions.times import DAY, time_of_reading
from tallyflow.plans.archive.topics import ArchiveJob
from tallyflow.plans.monitoring.history import WarningCountJob, warning_count_history
from tallyflow.plans.monitoring.records import land_warnings
from tallyflow.plans.monitoring.sql import WARNING_COUNT_HISTORY_SQL
from tallyflow.plans.monitoring.totals import ResumableTotals
from tallyflow.sinks.append_log import AppendLog
from tallyflow.sources.tables import SCHEMAS, stream_table
from tallyflow.streaming.stages import Stage
from tests.awkward_rows import array, at, warning
from tests.comparing import assert_matches_sql, assert_rows_equal, create_df


class Topic:
    """Fake topic backed by an append log. Each character in ``devices`` is a warning's device ID."""

    def __init__(self, folder):
        self.log = AppendLog(folder, SCHEMAS["topic_records"])

    def send(self, seconds: float, devices: str = "", payload: str | None = None):
        offset = len(self.log.labels())
        payload = payload or array(*(warning(did=device) for device in devices))
        record = ("test", 0, offset, None, payload, None, at(seconds))
        records_df = create_df(
            self.log.folder.spark, SCHEMAS["topic_records"], [record]
        )
        self.log.append(records_df, str(offset))


@pytest.fixture
def topic(work) -> Topic:
    return Topic(work / "topic")


@contextmanager
def running(run):
    """Call ``run(stop=...)`` in a background thread, stop it on exit and propagate any error."""
    stop_event = threading.Event()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(run, stop=stop_event)
        try:
            yield future.done
        finally:
            stop_event.set()
        future.result()


def wait_until(condition, timeout_seconds: float = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.2)


def test_history_has_one_row_per_key_and_batch_with_unique_id(spark, tables):
    events_df = warning_count_history(spark, tables)
    assert_matches_sql(events_df.drop("id"), WARNING_COUNT_HISTORY_SQL, tables)
    assert_rows_equal(
        events_df.select("id"), [(i + 1,) for i in range(events_df.count())]
    )


def test_counts_files_with_old_modification_time(spark, topic, work):
    table_path = Path(work.path, "topic_records.parquet")
    table_path.mkdir()
    for run_no, age_days in enumerate([0, 8]):
        topic.send(run_no, "a")
        for path in Path(topic.log.batch_folder(str(run_no)).path).glob("part-*"):
            os.utime(path, (time.time() - age_days * DAY,) * 2)
            shutil.copy2(path, table_path)
        streams = {
            "log": topic.log.stream(),
            "table": stream_table(spark, work.path, table_path.stem),
        }
        for name, stream in streams.items():
            totals = ResumableTotals(work / name, work / f"{name}-saved")
            totals.run(stream, run_no)
            assert_rows_equal(totals.changes_since(0).select("times"), [(run_no + 1,)])


def test_resumed_run_emits_only_updated_keys_and_new_checkpoint_resets_state(
    topic, work
):
    for run_no, devices in enumerate(["aab", "ac"]):
        topic.send(run_no, devices)
        totals = ResumableTotals(work / "emitted", work / "saved")
        totals.run(topic.log.stream(), run_no)
    changes_df = totals.changes_since(0).drop("tid", "mid")
    assert_rows_equal(
        changes_df, [("a", 2, 3, True), ("b", 1, 1, False), ("c", 0, 1, True)]
    )

    fresh_totals = ResumableTotals(work / "emitted", work / "elsewhere")
    fresh_totals.run(topic.log.stream(), run_no=2)
    changes_df = fresh_totals.changes_since(1).drop("tid", "mid")
    assert_rows_equal(
        changes_df, [("a", 3, 3, True), ("b", 1, 1, True), ("c", 1, 1, True)]
    )


def test_idle_time_does_not_close_window_with_recorded_arrival_times(topic, work):
    job = WarningCountJob(topic.log.stream(), work, work / "saved")
    with running(partial(run_live, *job.stages, interval_seconds=0.2)) as is_done:
        topic.send(1, "a")
        wait_until(lambda: is_done() or (work / "saved" / "count" / "commits").names())
        time.sleep(2)
        topic.send(2, "a")
        topic.send(21, "b")
        wait_until(lambda: is_done() or not job.events.read().isEmpty())
    stored_df = job.events.read().select("did", "times", "create_at")
    assert_rows_equal(stored_df, [("a", 2, "2024-12-31 22:00:20")])


def test_wall_clock_closes_processing_time_window(topic, work):
    records_df = topic.log.stream().drop("arrived_at").select("*", time_of_reading())
    job = WarningCountJob(records_df, work, work / "saved", interval_seconds=1)
    with running(partial(run_live, *job.stages, interval_seconds=0.5)) as is_done:
        topic.send(1, "aa")
        wait_until(lambda: is_done() or not job.events.read().isEmpty())
    assert_rows_equal(job.events.read().select("did", "times"), [("a", 2)])


def test_acknowledgement_keeps_log_sizes_bounded(topic, work):
    job = WarningCountJob(topic.log.stream(), work, work / "saved", acknowledge=True)
    for i in range(5):
        topic.send(20 * i, "a")
        catch_up(*job.stages)
    assert_rows_equal(
        job.events.read().select("did", "times"), [("a", n) for n in range(1, 5)]
    )
    log_dirs = work / "saved" / "count" / "relay", work / "queues", work / "quarantine"
    assert [len(log_dir.names()) for log_dir in log_dirs] == [2, 2, 0]


def test_live_archive_ingests_records_arriving_after_startup(topic, work):
    job = ArchiveJob(
        topic.log.stream(), work / "archive", work / "saved", interval_seconds=0.2
    )
    with running(job.run_until) as is_done:
        for count, payload in enumerate(["one", "two"], start=1):
            topic.send(count, payload=payload)
            wait_until(lambda: is_done() or job.archive.read().count() == count)
    assert_rows_equal(job.archive.read().select("line"), [("one",), ("two",)])


def test_stop_waits_for_running_batch(topic, work):
    topic.send(1, "a")
    stop_event, row_counts = threading.Event(), []

    def process_batch_slowly(batch):
        stop_event.set()
        time.sleep(1)
        row_counts.append(batch.rows.count())

    stage = Stage(topic.log.stream(), process_batch_slowly, work / "saved")
    run_live(stage, interval_seconds=0.1, stop=stop_event)
    assert row_counts == [1]
    catch_up(stage)
    assert row_counts == [1]


def test_stage_failure_terminates_live_job(spark, topic, work):
    topic.send(1, "a")
    failing_stage = Stage(topic.log.stream(), lambda batch: 1 / 0, work / "failing")
    healthy_stage = Stage(topic.log.stream(), lambda batch: None, work / "healthy")
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_live(
            healthy_stage, failing_stage, interval_seconds=0.1, stop=threading.Event()
        )
    assert spark.streams.active == []


def test_reloading_date_overwrites_only_that_partition(topic, work):
    topic.send(0, "a")
    topic.send(7200, "b")
    initial_df = land_warnings(topic.log.read(), work / "landed")
    topic.send(7201, "cc")
    reloaded_df = land_warnings(topic.log.read(["2"]), work / "landed")
    assert_rows_equal(reloaded_df.select("did"), [("a",), ("c",), ("c",)])
    assert_rows_equal(initial_df.select("did"), [("a",), ("b",)])
    assert_rows_equal(
        reloaded_df.select("arrival_date").distinct(),
        [(at(0).date(),), (at(7200).date(),)],
    )
