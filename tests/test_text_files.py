import os
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from tallyflow import catch_up
from tallyflow.plans.archive.lines import LineCounter, append_message_bodies
from tallyflow.sinks.text import TextArchive, TextLog
from tests.awkward_rows import SPECIAL_CHARS_TEXT, at
from tests.comparing import assert_rows_equal, create_df, collect_rows

LINES_SCHEMA = "line string, arrived_at timestamp"


def files(folder, pattern: str) -> list[Path]:
    return list(Path(folder.path).rglob(pattern))


def test_compaction_preserves_hourly_partitions_and_removes_own_small_files(
    spark, work
):
    archive = TextArchive(work)
    batch = [
        (SPECIAL_CHARS_TEXT, at(0)),
        (None, at(1)),
        ("a\r\nb\rc\n", at(3600)),
        ("next day", at(7200)),
    ]
    for label in "abc":
        archive.append(create_df(spark, LINES_SCHEMA, batch), label)
    expected = [(at(0), SPECIAL_CHARS_TEXT), (at(0), ""), (at(7200), "next day")]
    expected += [(at(3600), line) for line in ("a", "b", "c", "")]
    assert_rows_equal(archive.read(), expected * 3)

    for _ in range(2):
        archive.compact(target_bytes=2**20)
        assert_rows_equal(archive.read(), expected * 3)
        assert (len(files(work, "part-*.txt")), len(files(work, "part-*.gz"))) == (0, 3)
    archive.append(create_df(spark, LINES_SCHEMA, batch), "c")
    assert_rows_equal(archive.read(), expected * 3)


def test_preserves_byte_order_marks_regardless_of_line_position(spark, work):
    templates = ["^1", "^1", "^^b", "^", "^c\r\nd\r^e\r", "f\n^g"]
    values = [template.replace("^", "\ufeff") for template in templates]
    lines = [line for value in values for line in f"{value}\n".splitlines()]
    batch = create_df(spark, LINES_SCHEMA, [(value, at(0)) for value in values])
    archive = TextArchive(work / "archive")
    log = TextLog(work / "log")
    for n_files in (1, 6):
        archive.append(batch.repartition(n_files), str(n_files))
        log.append(batch.repartition(n_files), str(n_files))
    assert_rows_equal(log.read(), zip(lines * 2))
    assert_rows_equal(archive.read().select("line"), zip(lines * 2))
    archive.compact(target_bytes=2**20)
    assert_rows_equal(archive.read().select("line"), zip(lines * 2))

    line_counter = LineCounter(log.folder, work / "copies", work / "saved")
    catch_up(line_counter.stage)
    assert_rows_equal(line_counter.read(), Counter(lines * 2).items())


def test_repeated_compaction_merges_small_files_to_target_size(spark, work):
    line = F.sha1(F.col("id").cast("string"))
    lines = spark.range(8000).withColumns({"line": line, "arrived_at": F.lit(at(0))})
    archive = TextArchive(work)
    for batch_id in range(8):
        archive.append(lines.filter(F.col("id") % 8 == batch_id), str(batch_id))
        archive.compact(target_bytes=100_000)
    sizes = [path.stat().st_size for path in files(work, "part-*")]
    assert len(sizes) == 2
    assert 75_000 < min(sizes) <= max(sizes) < 115_000
    assert_rows_equal(
        TextArchive(work).read().select("line"), collect_rows(lines.select("line"))
    )


def test_compaction_supersedes_files_from_other_runs_without_deleting_them(spark, work):
    TextArchive(work).append(create_df(spark, LINES_SCHEMA, [("a", at(0))]), "earlier")
    archive = TextArchive(work)
    archive.compact(target_bytes=2**20)
    assert archive.superseded() == [f"{work.path}/batch=earlier"]
    assert_rows_equal(archive.read(), [(at(0), "a")])


def test_compacted_files_are_close_to_target_size(spark, work):
    line = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.sha1(F.col("id").cast("string"))
    )
    archive = TextArchive(work)
    archive.append(
        spark.range(60_000).withColumns({"line": line, "arrived_at": F.lit(at(0))}), "a"
    )
    original_rows = collect_rows(archive.read())
    archive.compact(target_bytes=100_000)
    assert_rows_equal(archive.read(), original_rows)
    sizes = [path.stat().st_size for path in files(work, "part-*.gz")]
    assert len(sizes) > 5
    assert 75_000 < min(sizes) <= max(sizes) < 115_000


def test_append_does_not_modify_existing_files(spark, work):
    dataset = work / "not" / "there"
    append_message_bodies(create_df(spark, "body string", [("one",)]), dataset, "first")
    original_contents = {path: path.read_bytes() for path in files(dataset, "part-*")}
    assert b"".join(original_contents.values()) == b"one\n"
    append_message_bodies(
        create_df(spark, "body string", [("one",), ("",)]), dataset, "second"
    )
    assert {path: path.read_bytes() for path in original_contents} == original_contents
    assert_rows_equal(TextLog(dataset).read(), [("one",), ("one",), ("",)])


def test_reads_new_files_once_and_drops_marker_lines(work):
    os.mkdir(inbox := Path(work.path, "inbox"))
    for name, content in {"a.txt": b"1\n1 \r\n01\r\n", "b.txt": b"01\r\r1\r"}.items():
        (inbox / name).write_bytes(content)
        line_counter = LineCounter(work / "inbox", work / "copies", work / "saved")
        catch_up(line_counter.stage)
    assert_rows_equal(line_counter.read(), [("1 ", 1), ("01", 2), ("", 1)])
