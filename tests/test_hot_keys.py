"""Operators that split hot keys across partitions must exactly match single-pass results."""

import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyflow.operators.hot_keys import find_hot_keys
from tallyflow.operators.intervals import count_preceding
from tallyflow.operators.joins import lookup_join
from tallyflow.operators.ordering import (
    PrecedingLastValue,
    LeadValue,
    PrecedingSum,
    with_row_number,
    with_ordered_scans,
)
from tallyflow.session import overriding
from tests.awkward_rows import at
from tests.comparing import assert_rows_equal, create_df, collect_rows

SCANS = {
    "sum": PrecedingSum("value"),
    "last": PrecedingLastValue("value"),
    "next": LeadValue("position"),
}
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def compute_expected_scans(rows):
    sorted_rows = sorted(rows, key=lambda row: (repr(row[0]), row[1]))
    for _, group in groupby(sorted_rows, lambda row: row[0]):
        group, total, last_value = list(group), 0, None
        for row, next_row in zip(group, [*group[1:], (None, None)]):
            yield (*row, total, last_value, next_row[1])
            if row[2] is not None:
                total, last_value = total + row[2], row[2]


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    seed=st.integers(),
    size=st.sampled_from([600, 90, 5]),
    filled=st.sampled_from([0.01, 0.9]),
)
def test_ordered_scans_match_single_pass_reference(spark, seed, size, filled):
    rng = random.Random(seed)
    rows = [
        (
            rng.choice([None, None, "hot", "hot", "hot", str(rng.randrange(30))]),
            position,
            rng.randint(-5, 5) if rng.random() < filled else None,
        )
        for position in rng.sample(range(-(2**61), 2**61), size)
    ]
    df = create_df(spark, "key string, position long, value int", rows)
    assert_rows_equal(
        with_ordered_scans(df, ["key"], ["position"], SCANS),
        compute_expected_scans(rows),
    )


def test_global_row_number_orders_by_string_and_timestamp(spark):
    rows = [
        (text, at(index / 1e6))
        for text in (None, "", "é", "～", "🔔")
        for index in range(80)
    ]
    df = create_df(spark, "text string, at timestamp", reversed(rows))
    numbered_df = with_row_number(df, [], ["text", "at"], "number")
    assert_rows_equal(
        numbered_df, [(*row, row_number) for row_number, row in enumerate(rows)]
    )


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 != 0, F.col("id") % 1000)
    return spark.range(60_000).withColumn("key", key)


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        partition_id
        for partition_id, *_ in collect_rows(df.select(F.spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_only_hot_key_is_split(skewed):
    (hot_key,) = find_hot_keys(skewed, ["key"], ["id"])
    assert len(hot_key.cuts) >= 5


def test_row_number_spreads_hot_key_across_partitions(spark, skewed):
    with overriding(spark, NO_AQE_OR_BROADCAST_CONF):
        assert (
            largest_task_share(with_row_number(skewed, ["key"], ["id"], "number"))
            < 0.25
        )


def test_row_number_is_correct_with_thousands_of_slices(spark, monkeypatch):
    monkeypatch.setattr("tallyflow.operators.hot_keys.MIN_SLICES", 5000)
    numbered_df = with_row_number(spark.range(200_000), [], ["id"], "number")
    assert numbered_df.filter("number = id").count() == 200_000


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = create_df(spark, "key long, label string", [(None, "hot"), (1, "one")])
    with overriding(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = lookup_join(skewed, lookup_df, ["key"])
        assert largest_task_share(joined_df) < 0.25
        assert_rows_equal(
            joined_df.groupBy("label").count(),
            [("hot", 20_000), ("one", 40), (None, 39_960)],
        )
        assert lookup_join(skewed, lookup_df, ["key"], "left_anti").count() == 39_960


def test_count_preceding_matches_brute_force_range_join(spark):
    rng = random.Random(2)

    def sample_key_and_timestamp():
        return rng.choice([None, None, None, "a", "b"]), at(rng.randrange(200))

    events = [(*sample_key_and_timestamp(), rng.randint(1, 3)) for _ in range(150)]
    probes = [(probe_id, *sample_key_and_timestamp()) for probe_id in range(150)]
    expected = []
    for probe_id, key, window_end in probes:
        window_events = [
            e
            for e in events
            if e[0] == key and 0 <= (window_end - e[1]).total_seconds() <= 5
        ]
        latest_timestamp = max((event[1] for event in window_events), default=None)
        expected.append(
            (
                probe_id,
                key,
                window_end,
                sum(event[2] for event in window_events),
                latest_timestamp,
            )
        )

    counts_df = count_preceding(
        create_df(spark, "number int, key string, arrived_at timestamp", probes),
        create_df(spark, "key string, arrived_at timestamp, n long", events),
        ["key"],
        seconds=5,
    )
    assert_rows_equal(counts_df, expected)
