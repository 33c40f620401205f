"""Tests for job side outputs. All malformed messages in these tests are synthetic."""

from tallyflow import catch_up
from tallyflow.plans.events.store import open_event_table, store_stage
from tallyflow.plans.monitoring.summaries import DistinctDeviceSketches
from tallyflow.plans.monitoring.timing import SendTimeCounts, find_bursts
from tallyflow.plans.persons.registry import NameCountConsumer
from tallyflow.plans.topics.consumers import count_words
from tallyflow.sinks.append_log import AppendLog
from tallyflow.sinks.quarantine import Quarantine
from tests.awkward_rows import array, at, warning
from tests.comparing import assert_rows_equal, create_df
from tests.feeding import run_with_simulated_crashes

RECORDS_SCHEMA = "payload string, arrived_at timestamp"


def create_stream(work, schema, rows, label="first"):
    log = AppendLog(work / "input", schema)
    log.append(create_df(work.spark, schema, rows), label)
    return log.stream()


def test_side_output_preserves_records_with_late_or_invalid_timestamps(work):
    records = [
        ("on time", at(0), at(120)),
        ("late", at(0), at(121)),
        ("unstamped", None, at(0)),
    ]
    stream = create_stream(
        work, "payload string, sent_at timestamp, arrived_at timestamp", records
    )
    job = SendTimeCounts(stream, work, work / "saved")
    catch_up(job.stage)
    assert_rows_equal(
        job.irregular.read(), [(*records[1], "late"), (*records[2], "bad_clock")]
    )


def test_queue_consumers_quarantine_invalid_messages(spark, work):
    bodies = ["[]", '{"id":"new","count":1}', '{"times":1.5,"count":1}', "{}"]
    stream = create_stream(work, "message_id long, body string", enumerate(bodies))

    quarantine = Quarantine(work / "rejected")
    catch_up(
        store_stage(
            stream, open_event_table(work / "event"), quarantine, work / "listener"
        )
    )
    assert_rows_equal(
        quarantine.read().drop("origin"),
        zip(["not_object", "bad_id", "bad_times"], bodies),
    )

    consumer = NameCountConsumer(
        stream, create_df(spark, "name string", []), work, work / "follower"
    )
    catch_up(consumer.stage)
    assert_rows_equal(
        consumer.quarantine.read(),
        [
            ('{"message_id":0}', "not_object", "[]"),
            ('{"message_id":3}', "bad_count", "{}"),
        ],
    )


def test_merges_device_sketches_across_runs(spark, work):
    sketches = DistinctDeviceSketches(work)
    for label, devices in {"first": "ab", "second": "bc"}.items():
        record = (array(*(warning(did=device) for device in devices)), at(0))
        sketches.add(create_df(spark, RECORDS_SCHEMA, [record]), label)
    assert_rows_equal(sketches.estimates(), [("t", at(0), 4, 3), ("t", None, 4, 3)])


def test_counts_row_ten_minutes_out_of_order_in_its_window(work):
    for label, seconds in enumerate([1, 600, 601, 0]):
        stream = create_stream(
            work, RECORDS_SCHEMA, [("word", at(seconds))], str(label)
        )
        counts = count_words(stream, work / "counts", work / "saved")
        catch_up(counts.stage)
    assert_rows_equal(counts.read(), [(at(10), "word", 2), (at(610), "word", 2)])


def test_late_rows_go_to_side_output_and_merge_adjacent_sessions(work):
    for label, arrival_seconds in enumerate([(0, 100, 700), (50, 50, 300, 690)]):
        records = [(array(warning()), at(seconds)) for seconds in arrival_seconds]
        bursts = find_bursts(
            create_stream(work, RECORDS_SCHEMA, records, str(label)),
            work,
            work / "saved",
        )
        run_with_simulated_crashes(lambda: catch_up(bursts.stage))
    assert_rows_equal(
        bursts.late().select("arrived_at", "n"), [(at(50), 2), (at(300), 1)]
    )
    expected = [(at(0), at(100), 4), (at(300), at(300), 1), (at(690), at(700), 2)]
    assert_rows_equal(bursts.read().select("first_at", "last_at", "n"), expected)
