"""CLI command handlers. Each function's name is the command name and its docstring is the help text."""

import signal
import threading
import uuid
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.catalog import table_queries
from tallyflow.folders import Folder
from tallyflow.operators.routing import Router
from tallyflow.plans.archive.topics import ArchiveJob
from tallyflow.plans.events import export
from tallyflow.plans.events.messages import EVENT_QUEUE
from tallyflow.plans.events.store import (
    open_database_event_table,
    open_event_table,
    store_stage,
)
from tallyflow.plans.exchanges.delivery import delivery_stage
from tallyflow.plans.monitoring.history import WarningCountJob, count_stage
from tallyflow.plans.monitoring.recovery import WarningRecovery
from tallyflow.plans.persons import counts as name_counts
from tallyflow.plans.persons import registry
from tallyflow.plans.persons.questions import caller_sql
from tallyflow.plans.posts.forwarding import PostsToEventsJob
from tallyflow.plans.students.table import flat_students, student_table, upsert_stage
from tallyflow.plans.tenants.replay import new_events_stage, replay_folder
from tallyflow.plans.topics.consumers import BatchPreview, count_words
from tallyflow.sinks.entities import EntityStore
from tallyflow.sinks.quarantine import Quarantine
from tallyflow.sinks.queues import AmqpQueues, QueuePublisher, Queues
from tallyflow.sinks.text import TextArchive
from tallyflow.sinks.topics import KafkaTopics, TopicLog, TopicPublisher
from tallyflow.sources.database import Database
from tallyflow.sources.files import (
    stream_folder_lines,
    stream_socket_lines,
    stream_whole_files,
)
from tallyflow.sources.tables import read_table, stream_table
from tallyflow.sources.topics import stream_kafka, subscribe
from tallyflow.streaming.stages import Stage, catch_up, with_preview, run_live
from tallyflow.streaming.windows import WindowCounts

_ARRIVAL_ORDER_COLUMNS = (
    "line_no",
    "message_id",
    "post_id",
    "upsert_id",
    "partition_no",
    "offset_no",
)


def _create_stop_event() -> threading.Event:
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def _run_stages(stages: Sequence[Stage], options: Namespace) -> None:
    if options.preview:
        sort_columns = [
            name for name in _ARRIVAL_ORDER_COLUMNS if name in stages[0].stream.columns
        ]
        stages = [with_preview(stages[0], options.preview, sort_columns), *stages[1:]]
    if options.live:
        run_live(*stages, interval_seconds=options.interval, stop=_create_stop_event())
    else:
        catch_up(*stages, drain=options.drain)


def _get_job_folders(spark: SparkSession, options: Namespace) -> tuple[Folder, Folder]:
    return Folder(spark, options.output), Folder(spark, options.checkpoint)


def _table_stream(
    spark: SparkSession, options: Namespace, table_name: str
) -> DataFrame:
    return stream_table(spark, options.tables, table_name, options.files_per_batch)


def _record_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.kafka:
        return stream_kafka(
            spark, options.kafka, options.topics, dict(options.kafka_option)
        )
    return _table_stream(spark, options, "topic_records")


def _line_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.socket:
        host, _, port = options.socket.rpartition(":")
        return stream_socket_lines(spark, host, int(port))
    if options.text_folder:
        return stream_folder_lines(Folder(spark, options.text_folder))
    return _table_stream(spark, options, "person_lines")


def _create_queue_publisher(output: Folder, options: Namespace) -> QueuePublisher:
    return AmqpQueues(options.amqp) if options.amqp else Queues(output / "queues")


def _topics(output: Folder, options: Namespace) -> TopicPublisher:
    if options.kafka:
        return KafkaTopics(options.kafka, dict(options.kafka_option))
    return TopicLog(output / "topics")


def _create_event_store(output: Folder, options: Namespace) -> EntityStore:
    if options.jdbc:
        return open_database_event_table(Database(output.spark, options.jdbc))
    return open_event_table(output / "event")


def _create_quarantine(output: Folder, options: Namespace) -> Quarantine:
    return Quarantine(output / "quarantine", options.on_error)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=80)


def warning_counts(spark: SparkSession, options: Namespace) -> None:
    """Count warnings per key, publish the changed totals and store them as event history."""
    output, checkpoint = _get_job_folders(spark, options)
    records = _record_stream(spark, options)
    event_store = _create_event_store(output, options)
    settings = options.topics, options.interval, options.on_error
    job = WarningCountJob(
        records, output, checkpoint, *settings, event_store, options.acknowledge
    )
    _run_stages(job.stages, options)


def publish_totals(spark: SparkSession, options: Namespace) -> None:
    """Count warnings and publish the changed totals without writing to the event table."""
    output, checkpoint = _get_job_folders(spark, options)
    records = subscribe(_record_stream(spark, options), options.topics)
    sinks = _create_queue_publisher(output, options), _create_quarantine(
        output, options
    )
    _run_stages([count_stage(records, *sinks, checkpoint, options.interval)], options)


def store_events(spark: SparkSession, options: Namespace) -> None:
    """Write messages from the event queue to the event table."""
    output, checkpoint = _get_job_folders(spark, options)
    if options.queues:
        messages = Queues(Folder(spark, options.queues)).stream(EVENT_QUEUE)
    else:
        all_messages = _table_stream(spark, options, "queue_messages")
        messages = all_messages.filter(all_messages["queue_name"] == EVENT_QUEUE)
    sinks = _create_event_store(output, options), _create_quarantine(output, options)
    _run_stages([store_stage(messages, *sinks, checkpoint)], options)


def recover_warnings(spark: SparkSession, options: Namespace) -> None:
    """Recover intact warnings from quarantined messages and republish them as valid messages."""
    output, checkpoint = _get_job_folders(spark, options)
    source_and_sink = Quarantine(Folder(spark, options.quarantine)), _topics(
        output, options
    )
    job = WarningRecovery(
        *source_and_sink, output, checkpoint, options.topics, options.target_topic
    )
    _run_stages([job.stage], options)


def export_events(spark: SparkSession, options: Namespace) -> None:
    """Export the event table from a database to Parquet files."""
    database = Database(spark, options.jdbc, connections=options.connections)
    export.export_events(database, Folder(spark, options.output))


def posts(spark: SparkSession, options: Namespace) -> None:
    """Process HTTP posts through the topic, count and queue stages into the event table."""
    http_posts = _table_stream(spark, options, "http_posts")
    job = PostsToEventsJob(
        http_posts,
        *_get_job_folders(spark, options),
        options.interval,
        options.on_error,
    )
    _run_stages(job.stages, options)


def persons(spark: SparkSession, options: Namespace) -> None:
    """Register the first person seen with each name, and store and publish running counts per name."""
    output, checkpoint = _get_job_folders(spark, options)
    if options.jdbc:
        tables = registry.database_tables(Database(spark, options.jdbc))
    else:
        tables = (
            registry.person_table(
                Folder(spark, options.person_table or f"{output.path}/person")
            ),
            registry.count_table(
                Folder(spark, options.count_table or f"{output.path}/counts")
            ),
        )
    sinks = (
        *tables,
        _create_queue_publisher(output, options),
        _create_quarantine(output, options),
    )
    _run_stages(
        [registry.registry_stage(_line_stream(spark, options), *sinks, checkpoint)],
        options,
    )


def append_persons(spark: SparkSession, options: Namespace) -> None:
    """Append every person with a valid age to a database's person table."""
    output, checkpoint = _get_job_folders(spark, options)
    sinks = registry.person_log(Database(spark, options.jdbc)), _create_quarantine(
        output, options
    )
    _run_stages(
        [registry.append_stage(_line_stream(spark, options), *sinks, checkpoint)],
        options,
    )


def _show_window_counts(counts: WindowCounts, options: Namespace) -> None:
    _run_stages([counts.stage], options)
    counts.read().orderBy(F.desc("window_end"), F.desc("n")).show(truncate=80)


def sliding_counts(spark: SparkSession, options: Namespace) -> None:
    """Count each name over a sliding window, and print the latest counts on completion."""
    durations = options.window, options.interval
    lines = _line_stream(spark, options)
    _show_window_counts(
        name_counts.sliding_counts(
            lines, *_get_job_folders(spark, options), *durations
        ),
        options,
    )


def word_counts(spark: SparkSession, options: Namespace) -> None:
    """Count comma-separated words per batch, and print the latest counts on completion."""
    records = subscribe(_record_stream(spark, options), options.topics)
    _show_window_counts(
        count_words(records, *_get_job_folders(spark, options), options.interval),
        options,
    )


def upsert_students(spark: SparkSession, options: Namespace) -> None:
    """Apply pending upserts to a student table seeded from the input students table."""
    output, checkpoint = _get_job_folders(spark, options)
    table = student_table(
        Folder(spark, options.student_table or f"{output.path}/student")
    )
    table.seed(read_table(spark, options.tables, "students"))
    upserts = _table_stream(spark, options, "student_upserts")
    _run_stages(
        [upsert_stage(upserts, table, _create_quarantine(output, options), checkpoint)],
        options,
    )


def students(spark: SparkSession, options: Namespace) -> None:
    """Select all rows of a student table, flattening column families into top-level columns."""
    _write_or_show(
        flat_students(student_table(Folder(spark, options.table)).read()), options
    )


def archive(spark: SparkSession, options: Namespace) -> None:
    """Archive every message from the given topics to text files."""
    job = ArchiveJob(
        _record_stream(spark, options),
        *_get_job_folders(spark, options),
        topics=options.topics,
        interval_seconds=options.interval,
        compact_every=options.compact_every,
        target_bytes=options.target_bytes,
    )
    _run_stages([job.stage], options)


def compact_archive(spark: SparkSession, options: Namespace) -> None:
    """Compact an archive's small files and print the superseded paths."""
    text_archive = TextArchive(Folder(spark, options.archive))
    text_archive.compact(options.target_bytes)
    for path in text_archive.superseded():
        print(path)


def preview(spark: SparkSession, options: Namespace) -> None:
    """Print the first messages of each batch from the given topics."""
    records = subscribe(_record_stream(spark, options), options.topics)
    _run_stages(
        [
            BatchPreview(
                records, *_get_job_folders(spark, options), options.interval, show=True
            ).stage
        ],
        options,
    )


def replay_files(spark: SparkSession, options: Namespace) -> None:
    """Publish every event in a folder of JSON files to its tenant's topic."""
    input_folder = Folder(spark, options.input)
    output = Folder(spark, options.output)
    sinks = _topics(output, options), _create_quarantine(output, options)
    replay_folder(
        input_folder, *sinks, options.label or uuid.uuid4().hex, options.topic_prefix
    )


def replay_new_events(spark: SparkSession, options: Namespace) -> None:
    """Stream JSON files from a folder and publish only the first occurrence of each event."""
    output, checkpoint = _get_job_folders(spark, options)
    files = stream_whole_files(Folder(spark, options.input))
    sinks = _topics(output, options), _create_quarantine(output, options)
    _run_stages(
        [new_events_stage(files, *sinks, checkpoint, options.topic_prefix)], options
    )


def deliver(spark: SparkSession, options: Namespace) -> None:
    """Route exchange messages to the queues bound to their routing keys."""
    output, checkpoint = _get_job_folders(spark, options)
    messages = _table_stream(spark, options, "exchange_messages")
    router = Router(read_table(spark, options.tables, "queue_bindings"))
    _run_stages(
        [
            delivery_stage(
                messages, router, _create_queue_publisher(output, options), checkpoint
            )
        ],
        options,
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement against the event, person and person_count tables."""
    _write_or_show(caller_sql(spark, options.tables, options.statement), options)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a job or report by name against the full input tables."""
    _write_or_show(table_queries()[options.name](spark, options.tables), options)
