"""Streaming results are independent of batch boundaries and restarts.

Each job is recreated for every input chunk, so it can rely only on persisted state.
"""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyflow import catch_up
from tallyflow.plans.archive.sql import TOPIC_TEXT_ARCHIVE_SQL
from tallyflow.plans.archive.topics import ArchiveJob
from tallyflow.plans.events import store
from tallyflow.plans.events.messages import EVENT_COLUMNS, KEY_COLUMNS
from tallyflow.plans.events.sql import EVENT_QUEUE_STORE_SQL
from tallyflow.plans.monitoring import alerts, timing, totals
from tallyflow.plans.monitoring import sql as monitoring_sql
from tallyflow.plans.monitoring.history import WarningCountJob
from tallyflow.plans.monitoring.matching import WarningMatcher
from tallyflow.plans.monitoring.summaries import HeavyHitterTracker
from tallyflow.plans.persons import counts, registry
from tallyflow.plans.persons import sql as persons_sql
from tallyflow.plans.persons.questions import BatchQuery
from tallyflow.plans.persons.summaries import NameCountSketch, name_count_summary
from tallyflow.plans.tenants import replay
from tallyflow.plans.tenants.sql import TENANT_REPLAY_NEW_EVENTS_SQL
from tallyflow.plans.terms.counts import TermCounts
from tallyflow.plans.topics import consumers
from tallyflow.plans.topics import sql as topics_sql
from tallyflow.sinks.append_log import AppendLog
from tallyflow.sinks.quarantine import Quarantine
from tallyflow.sinks.topics import TopicLog
from tallyflow.sources.tables import SCHEMAS, read_table
from tallyflow.sources.topics import subscribe
from tallyflow.streaming.stages import make_sink_handler
from tests import brute_force
from tests.awkward_rows import END_SECONDS, at
from tests.comparing import (
    assert_heavy_hitters,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    collect_rows,
    query_rows,
)
from tests.feeding import IncrementalFeed, run_with_simulated_crashes

# Many duplicates of one record arrive at this timestamp, so a batch boundary here splits a
# window, a burst and a group of duplicates all at once.
CUT_BETWEEN_DUPLICATES = at(700)


@pytest.fixture
def records(tables, work):
    feed = IncrementalFeed(tables, "topic_records", work, cuts=[CUT_BETWEEN_DUPLICATES])
    return (subscribe(stream, "test") for stream in feed)


@pytest.fixture
def lines(tables, work):
    return IncrementalFeed(tables, "person_lines", work, cuts=[at(1010)])


@pytest.fixture
def quarantine(work):
    return Quarantine(work / "quarantine")


def run_stage(streams, build_stage):
    """Process each stream in order, simulating a crash after every commit."""
    for stream in streams:
        run_with_simulated_crashes(lambda: catch_up(build_stage(stream)))
    if build_stage(stream).drain:
        run_with_simulated_crashes(lambda: catch_up(build_stage(stream), drain=True))
    return stream


def run_job(streams, build_job, work):
    build_job = partial(
        build_job, output=work / "output", checkpoint=work / "checkpoint"
    )
    return build_job(run_stage(streams, lambda stream: build_job(stream).stage))


def assert_single_source(checkpoint):
    """Assert that all stream branches share one source, so none can get ahead of another."""
    assert (checkpoint / "follower" / "sources").names() == ["0"]


def test_count_history(records, tables, work):
    def run(stream, drain=False):
        job = WarningCountJob(stream, work, work / "checkpoint")
        catch_up(*job.stages, drain=drain)
        return job

    for stream in records:
        run_with_simulated_crashes(partial(run, stream))
    job = run_with_simulated_crashes(partial(run, stream, drain=True))

    events = job.events.read()
    expected = monitoring_sql.WARNING_COUNT_HISTORY_SQL
    assert_matches_sql(events.select(*EVENT_COLUMNS).drop("id"), expected, tables)
    assert events.select("id").dropna().distinct().count() == events.count()
    count_delta = F.col("times") - F.lag("times").over(
        Window.partitionBy(*KEY_COLUMNS).orderBy("id")
    )
    assert events.select(count_delta.alias("rise")).filter("rise <= 0").isEmpty()
    statuses = [
        (row[2],) for row in query_rows(monitoring_sql.MESSAGE_TRIAGE_SQL, tables)
    ]
    malformed = [
        status for status in statuses if status not in [("valid",), ("empty",)]
    ]
    assert_rows_equal(job.quarantine.read().select("flaw"), malformed)
    assert_single_source(work / "checkpoint" / "count")


@pytest.mark.parametrize(
    ("build", "expected"),
    [
        (totals.MultiSinkTotals, monitoring_sql.WARNING_TOTALS_TO_MANY_SINKS_SQL),
        (
            totals.DistinctMessageTotals,
            monitoring_sql.WARNING_TOTALS_WITHOUT_REPEATS_SQL,
        ),
        (timing.SendTimeCounts, monitoring_sql.WARNING_COUNTS_BY_SEND_TIME_SQL),
        (timing.find_bursts, monitoring_sql.WARNING_BURSTS_SQL),
        (consumers.BatchPreview, topics_sql.BATCH_PREVIEW_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_warning_topic_job_matches_sql(records, tables, work, build, expected):
    assert_matches_sql(run_job(records, build, work).read(), expected, tables)


def test_reads_open_bursts_from_state_store_on_cluster(
    records, tables, work, monkeypatch
):
    monkeypatch.setattr(
        "tallyflow.streaming.stages.runs_in_one_process", lambda spark: False
    )
    bursts = run_job(records, timing.find_bursts, work)
    assert (
        "1.changelog"
        in (work / "checkpoint" / "follower" / "state" / "0" / "0").names()
    )
    assert_matches_sql(bursts.read(), monitoring_sql.WARNING_BURSTS_SQL, tables)


def test_totals_bootstrapped_from_history(spark, records, tables, work):
    build_job = partial(
        totals.BootstrappedTotals, history=read_table(spark, tables, "stored_events")
    )
    expected = monitoring_sql.WARNING_TOTALS_FROM_HISTORY_SQL
    assert_matches_sql(run_job(records, build_job, work).read(), expected, tables)


def test_detects_new_keys(spark, records, tables, work):
    build_job = partial(
        alerts.NewKeyDetector, history=read_table(spark, tables, "stored_events")
    )
    expected = monitoring_sql.NEW_WARNING_KEYS_SQL
    assert_matches_sql(run_job(records, build_job, work).read(), expected, tables)


def test_evicts_idle_keys_from_state(records, tables, work):
    job = run_job(records, timing.ExpiringTotals, work)
    assert_matches_sql(
        job.read(), monitoring_sql.WARNING_TOTALS_WITH_EXPIRY_SQL, tables
    )
    is_expired = F.col("last_at") <= F.lit(at(END_SECONDS - 3600 - 60))
    assert job.sessions.open().filter(is_expired).isEmpty()
    assert job.sessions.ended().filter(~is_expired).isEmpty()


def test_reports_ongoing_inactivity(tables, work):
    reported = []
    for stream in IncrementalFeed(
        tables, "topic_records", work, cuts=[at(2100), at(7200)]
    ):
        monitor = consumers.InactivityMonitor(
            subscribe(stream, "test"), work / "out", work / "checkpoint"
        )
        catch_up(monitor.stage)
        reported.append(("gw-burst", at(280)) in collect_rows(monitor.reported()))
    assert reported[1:] == [True, True]
    assert_matches_sql(monitor.read(), topics_sql.SILENT_SENDERS_SQL, tables)


def test_heavy_hitters_with_far_fewer_counters_than_keys(tables, work):
    feed = IncrementalFeed(
        tables, "topic_records", work, cuts=[at(0), CUT_BETWEEN_DUPLICATES, at(9000)]
    )
    build_job = partial(HeavyHitterTracker, checkpoint=work / "checkpoint", one_in=10)
    streams = (subscribe(stream, "test") for stream in feed)
    job = build_job(run_stage(streams, lambda stream: build_job(stream).stage))
    assert_heavy_hitters(
        collect_rows(job.read()),
        Counter(brute_force.iter_warning_keys(tables)),
        one_in=10,
    )


@pytest.mark.parametrize("turns", ["mmwwmw", "wwmwmm"])
def test_warning_match_is_independent_of_stream_arrival_order(tables, work, turns):
    messages = IncrementalFeed(
        tables, "queue_messages", work, cuts=[at(400), CUT_BETWEEN_DUPLICATES]
    )
    warnings = IncrementalFeed(
        tables, "topic_records", work, cuts=[at(160), CUT_BETWEEN_DUPLICATES]
    )
    feeds = {"m": iter(messages), "w": iter(warnings)}
    for feed_key in turns:
        next(feeds[feed_key])
        events = messages.stream().filter("queue_name = 'event'")
        records = subscribe(warnings.stream(), "test")
        job = WarningMatcher(events, records, work / "out", work / "saved")
        catch_up(job.stage)
    assert_matches_sql(
        job.read(), monitoring_sql.EVENT_MESSAGE_WARNING_MATCH_SQL, tables
    )


def test_event_store(spark, tables, work, quarantine):
    def build_stage(stream):
        events = store.open_event_table(work / "event")
        events.seed(read_table(spark, tables, "stored_events"))
        queue = stream.filter("queue_name = 'event'")
        return store.store_stage(queue, events, quarantine, work / "saved")

    run_stage(
        IncrementalFeed(tables, "queue_messages", work, order=["message_id"]),
        build_stage,
    )
    result = store.read_events_with_lineage(store.open_event_table(work / "event"))
    sql_without_id = f"SELECT * EXCLUDE (id) FROM ({EVENT_QUEUE_STORE_SQL})"
    assert_matches_sql(result.drop("id"), sql_without_id, tables)
    assert result.select("id").distinct().count() == result.count()


def test_name_count_consumer_keeps_highest_message_id(spark, tables, work):
    feed = IncrementalFeed(tables, "queue_messages", work, cuts=[at(-0.5)])
    streams = (stream.filter("queue_name = 'name_count'") for stream in feed)
    build_job = partial(
        registry.NameCountConsumer,
        stored=read_table(spark, tables, "stored_name_counts"),
    )
    expected = persons_sql.NAME_COUNT_QUEUE_UPSERT_SQL
    assert_matches_sql(run_job(streams, build_job, work).read(), expected, tables)


def test_sliding_counts(lines, tables, work):
    result = run_job(lines, counts.sliding_counts, work).read()
    assert_matches_sql(result, persons_sql.NAME_SLIDING_COUNTS_SQL, tables)


def test_late_data_updates_name_and_word_windows(spark, work):
    logs = [
        AppendLog(work / name, SCHEMAS[name])
        for name in ("person_lines", "topic_records")
    ]

    def run(label: str, *seconds: int) -> TermCounts:
        schema = "arrived_at timestamp, line_text string, topic string, payload string"
        df = create_df(
            spark, schema, [(at(second), "[{}]", "words", "a,a,") for second in seconds]
        )
        for log in logs:
            log.append(df, label)
        job = TermCounts(
            *(log.stream() for log in logs), work / "counts", work / "saved"
        )
        run_with_simulated_crashes(lambda: catch_up(*job.stages))
        return job

    initial_snapshot = run("punctual", 20, 9000).snapshot()
    name_counts = {20: (0, 1), 40: (1, 2), 60: (1, 2)} | dict.fromkeys(
        [80, 9020, 9040, 9060], (1, 1)
    )
    word_counts = {20: (0, 2), 30: (2, 2), 9010: (2, 2)}
    assert_rows_equal(
        run("held-up", 19).compared_with(initial_snapshot),
        [("names", at(end), None, *n) for end, n in name_counts.items()]
        + [("words", at(end), "a", *n) for end, n in word_counts.items()],
    )


def test_queries_only_complete_batches(lines, tables, work):
    build_job = partial(BatchQuery, statement="SELECT COUNT(*) AS n FROM person")
    all_persons_sql = persons_sql.PERSON_BATCH_SQL_VIEW_SQL
    batch_sizes_sql = (
        f"SELECT batch_end, count(*) AS n FROM ({all_persons_sql}) GROUP BY batch_end"
    )
    assert_matches_sql(run_job(lines, build_job, work).read(), batch_sizes_sql, tables)


def test_name_sketch(spark, lines, tables, work):
    stream = run_stage(
        lines, lambda stream: NameCountSketch(stream, work / "saved").stage
    )
    persons_df = read_table(spark, tables, "stored_persons")
    estimates = NameCountSketch(stream, work / "saved").estimate(persons_df)
    assert_rows_equal(estimates, collect_rows(name_count_summary(spark, tables)))


def test_archive_with_compaction_after_every_batch(records, tables, work):
    job = run_job(records, partial(ArchiveJob, compact_every=1), work)
    assert_matches_sql(
        job.archive.read().select("line"), TOPIC_TEXT_ARCHIVE_SQL, tables
    )


def test_consumer_keeps_starting_offsets_on_rejoin(spark, tables, work):
    backlog = read_table(spark, tables, "topic_records")
    received = AppendLog(
        work / "received", backlog.drop("sent_at", "arrived_at").schema
    )
    for stream, joined_at in zip(
        IncrementalFeed(tables, "topic_records", work), [at(3600), at(9000)]
    ):
        handler = make_sink_handler(received.append)
        checkpoint = work / "saved"
        catch_up(
            consumers.consumer_stage(
                stream, backlog, "test,edge", joined_at, handler, checkpoint
            )
        )
    assert_matches_sql(received.read(), topics_sql.TOPIC_LIST_SUBSCRIPTION_SQL, tables)


def test_publishes_tenant_events_exactly_once(tables, work, quarantine):
    feed = IncrementalFeed(
        tables, "tenant_files", work, order=["modified_at", "file_path"]
    )
    topics = TopicLog(work / "topics")
    checkpoint = work / "saved"
    run_stage(
        feed,
        lambda stream: replay.new_events_stage(stream, topics, quarantine, checkpoint),
    )
    result = replay.read_published_events(topics).drop(
        "record_key", "payload", "n_fields"
    )
    assert_matches_sql(result, TENANT_REPLAY_NEW_EVENTS_SQL, tables)
    assert_single_source(checkpoint)
