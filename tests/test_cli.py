import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tallyflow.cli.options import build_parser
from tallyflow.plans.archive.sql import TOPIC_TEXT_ARCHIVE_SQL
from tallyflow.plans.events.store import open_event_table
from tallyflow.plans.monitoring.recovery import (
    quarantine_recovery,
    trace_recovered_warnings,
)
from tallyflow.plans.persons import registry
from tallyflow.plans.persons.sql import PERSON_TABLES_RECONCILE_SQL
from tallyflow.plans.students.sql import STUDENT_UPSERT_AND_SELECT_SQL
from tallyflow.plans.topics.sql import WORD_COUNTS_PER_BATCH_SQL
from tallyflow.session import overriding
from tallyflow.sinks.tables import SnapshotTable
from tallyflow.sinks.text import TextArchive
from tallyflow.sinks.topics import TopicLog
from tests.awkward_rows import array
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.feeding import IncrementalFeed


@pytest.fixture
def run(spark, tables, work):
    def run_command(command: str) -> None:
        folder_args = f"--output {work.path}/out --checkpoint {work.path}/saved"
        argv = command.format(
            tables=f"--tables {tables}", folders=folder_args, work=work.path
        ).split()
        options = build_parser().parse_args(argv)
        options.run(spark, options)

    return run_command


def write_input(work, text: str) -> None:
    Path(work.path, "in").mkdir()
    Path(work.path, "in", "input.txt").write_text(text)


def test_warning_counts_accepts_topics_and_interval(run, work):
    run("warning-counts {tables} {folders} --topics edge,Test --interval 3600 --drain")
    events_df = open_event_table(work / "out" / "event").read().filter("tid = 't'")
    expected = [(1, "2024-12-31 23:00:00"), (3, "2025-01-01 00:00:00")]
    assert_rows_equal(events_df.select("times", "create_at"), expected)


def test_persons_reads_a_text_folder(run, work):
    write_input(work, '[{"name":"ann","age":30},{"name":"ann","age":31}]\n1\n')
    run(
        "persons --text-folder {work}/in {folders} --person-table {work}/p --count-table {work}/c"
    )
    assert_rows_equal(registry.person_table(work / "p").read(), [("ann", None, 30)])
    assert_rows_equal(registry.count_table(work / "c").read(), [("ann", 2)])


def test_persons_keeps_first_record_by_file_split_and_line_order(run, spark, work):
    def build_input_text(first_age: int) -> str:
        first_line = array(
            {"name": "x", "age": 1}, {"name": "ann", "sex": "F", "age": first_age}
        )
        duplicate_lines = (
            array({"name": "ann", "sex": "M", "age": 99}) for _ in range(3)
        )
        bulk_lines = (
            array({"name": str(n // 2), "age": first_age + n}) for n in range(200)
        )
        return "\n".join([first_line, *duplicate_lines, *bulk_lines])

    write_input(work, build_input_text(30))
    Path(work.path, "in", "later.txt").write_text(build_input_text(1000))
    for path in Path(work.path, "in").iterdir():
        os.utime(path, (1e9, 1e9))
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        run("persons --text-folder {work}/in {folders}")
    expected = [
        ("x", None, 1),
        ("ann", "F", 30),
        *((str(n), None, 30 + 2 * n) for n in range(100)),
    ]
    assert_rows_equal(registry.person_table(work / "out" / "person").read(), expected)


def test_recovers_warnings_quarantined_by_count_job(run, spark, tables, work):
    run("publish-totals {tables} {folders}")
    folder_args = "--output {work}/again --checkpoint {work}/recovery"
    run(
        f"recover-warnings --quarantine {{work}}/out/quarantine {folder_args} --target-topic mended"
    )
    published_df = TopicLog(work / "again" / "topics").read().filter("topic = 'mended'")
    assert_rows_equal(
        trace_recovered_warnings(published_df),
        collect_rows(quarantine_recovery(spark, tables)),
    )


def test_kafka_options_are_passed_to_reader_and_writer(run, work, monkeypatch):
    def raise_with_options(self, **options):
        raise ConnectionError(options)

    write_input(work, "[{}]")
    # Dummy credentials for testing.
    kafka_args = "--kafka k:1 --kafka-option kafka.acks=1 --kafka-option kafka.sasl.jaas.config=user=me"
    expected_options = {
        "kafka.bootstrap.servers": "k:1",
        "kafka.acks": "1",
        "kafka.sasl.jaas.config": "user=me",
    }
    for io_class, command in {
        DataStreamReader: "word-counts {folders}",
        DataFrameWriter: "replay-files --input {work}/in --output {work}/out --on-error drop",
    }.items():
        monkeypatch.setattr(io_class, "options", raise_with_options)
        with pytest.raises(ConnectionError) as exc_info:
            run(f"{command} {kafka_args}")
        assert exc_info.value.args[0].items() >= expected_options.items()


def test_sliding_counts_resumes_from_checkpoint_and_prints_preview(run, work, capsys):
    Path(work.path, "in").mkdir()
    for name in ("one.txt", "two.txt"):
        Path(work.path, "in", name).write_text('[{"name":"ann"}]')
        os.utime(Path(work.path, "in", name), (1e9, 1e9))
        run("sliding-counts --text-folder {work}/in {folders} --window 40 --preview 3")
    output = capsys.readouterr().out.replace(" ", "")
    # Each run previews its input line in two windows, then prints the counts for those windows.
    assert [
        output.count(substring)
        for substring in ("one.txt", "|ann|1|", "two.txt", "|ann|2|")
    ] == [2] * 4


def test_word_counts_does_not_reprocess_input(run, spark, tables, work):
    for _ in range(2):
        run("word-counts {tables} {folders}")
    counts_df = (
        spark.read.parquet(f"{work.path}/out")
        .drop("batch")
        .toDF("batch_end", "word", "n")
    )
    assert_matches_sql(counts_df, WORD_COUNTS_PER_BATCH_SQL, tables)


def test_upserts_into_caller_managed_table(run, spark, tables, work):
    feed_dir = Path(work.path, "feed")
    for _ in IncrementalFeed(tables, "student_upserts", work, order=["upsert_id"]):
        shutil.copy(Path(tables, "students.parquet"), feed_dir)
        run(
            f"upsert-students --tables {feed_dir} {{folders}} --student-table {{work}}/kept"
        )
    run("students {work}/kept --output {work}/flat")
    flattened_df = spark.read.parquet(f"{work.path}/flat")
    assert_matches_sql(flattened_df, STUDENT_UPSERT_AND_SELECT_SQL, tables)


def test_compact_archive_command_compacts_existing_archive(run, tables, work, capsys):
    run("archive {tables} {folders}")
    run("compact-archive {work}/out")
    assert capsys.readouterr().out.startswith(f"{work.path}/out/batch=")
    lines_df = TextArchive(work / "out").read().select("line")
    assert_matches_sql(lines_df, TOPIC_TEXT_ARCHIVE_SQL, tables)


@pytest.mark.parametrize(
    ("command", "copies"),
    [("replay-files --output {work}/out", 2), ("replay-new-events {folders}", 1)],
)
def test_replay_commands_accept_input_folder_and_topic_prefix(
    run, work, command, copies
):
    write_input(work, '[{"tenantId":1,"eventId":"e"},{"tenantId":1,"eventId":"e"}]')
    run(command + " --input {work}/in --topic-prefix to-")
    assert_rows_equal(
        TopicLog(work / "out" / "topics").read().select("topic"), [("to-1",)] * copies
    )


def test_preview_and_sql_print_rows(run, capsys):
    run("preview {tables} {folders}")
    assert "restarted" in capsys.readouterr().out
    run("sql {tables} TABLE`person`")
    assert "twice" in capsys.readouterr().out


def test_runs_query_by_name(run, spark, tables, work):
    run("query person_tables_reconcile {tables} --output {work}/out")
    assert_matches_sql(
        spark.read.parquet(f"{work.path}/out"), PERSON_TABLES_RECONCILE_SQL, tables
    )
