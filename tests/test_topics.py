from collections import defaultdict
from itertools import count
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from tallyflow.plans.topics.mirror import keyed_topic_publish
from tallyflow.sinks.topics import TopicLog, to_kafka_columns
from tallyflow.sources.topics import from_kafka_columns
from tests import brute_force
from tests.awkward_rows import SPECIAL_CHARS_TEXT, at
from tests.comparing import assert_rows_equal, create_df, collect_rows
from tests.feeding import run_with_simulated_crashes

RECORDS_SCHEMA = "topic string, partition_no long, record_key string, payload string, source_position long"


def test_mirror_preserves_records_and_order(spark, tables):
    rows = collect_rows(keyed_topic_publish(spark, tables))
    get_mirrored_fields = itemgetter(
        "partition_no", "offset_no", "record_key", "payload"
    )
    records = brute_force.table_rows(tables, "topic_records")
    expected = {
        (f"mirror-{record['topic']}", *get_mirrored_fields(record))
        for record in records
    }
    assert_rows_equal([(*row[:3], *row[5:]) for row in rows], expected)

    offsets = defaultdict(list)
    source_offsets = defaultdict(list)
    partition_by_key = {}
    for topic, source_partition, source_offset, partition, offset, key, _ in sorted(
        rows, key=lambda r: r[4]
    ):
        assert partition in range(8)
        if topic == "mirror-words":
            assert partition == source_partition % 8
        elif key is not None:
            assert partition == partition_by_key.setdefault((topic, key), partition)
        offsets[topic, partition].append(offset)
        source_offsets[topic, partition, source_partition].append(source_offset)
    assert all(actual == list(range(len(actual))) for actual in offsets.values())
    assert all(actual == sorted(actual) for actual in source_offsets.values())


def test_offsets_continue_across_runs(spark, work):
    for label, start in (("a", 0), ("a", 0), ("b", 100)):
        records = [
            ("t", 3, None, str(position), position)
            for position in range(start, start + 100)
        ]
        TopicLog(work).publish(create_df(spark, RECORDS_SCHEMA, records), label)
    published = TopicLog(work).read().select("partition_no", "offset_no", "payload")
    assert_rows_equal(published, [(3, offset, str(offset)) for offset in range(200)])


def test_offsets_stay_contiguous_when_interrupted_write_is_not_retried(spark, work):
    labels = count()
    records = create_df(spark, RECORDS_SCHEMA, [("t", 0, None, "", 0)])
    run_with_simulated_crashes(
        lambda: TopicLog(work).publish(records, str(next(labels)))
    )
    offsets = collect_rows(TopicLog(work).read().select("offset_no"))
    assert len(offsets) > 1
    assert_rows_equal(offsets, [(offset,) for offset in range(len(offsets))])


def test_publish_rejects_nonexistent_partition(spark, work):
    with pytest.raises(Exception, match="there is no partition 8"):
        TopicLog(work, partitions=8).publish(
            create_df(spark, RECORDS_SCHEMA, [("t", 8, None, "", 0)]), "a"
        )


def test_records_round_trip_through_kafka_columns(spark):
    records = [
        ("t", None, None, SPECIAL_CHARS_TEXT),
        ("t", None, "", None),
        ("t", 2, SPECIAL_CHARS_TEXT, ""),
    ]
    sent = to_kafka_columns(
        create_df(spark, RECORDS_SCHEMA, [(*record, 0) for record in records])
    )
    assert dict(sent.dtypes) == dict(
        topic="string", partition="int", key="binary", value="binary"
    )
    received = from_kafka_columns(
        sent.withColumns({"offset": F.lit(5), "timestamp": F.lit(at(0))})
    )
    assert_rows_equal(
        received.select("topic", "partition_no", "record_key", "payload"), records
    )
