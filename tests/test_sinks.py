from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.scratch import create_scratch_folder, spooled
from tallyflow.sinks import tables
from tallyflow.sinks.append_log import AppendLog
from tallyflow.sinks.entities import EntityTable
from tallyflow.sinks.quarantine import InvalidInputError, Quarantine
from tests.comparing import assert_rows_equal, create_df

PAIRS_SCHEMA = "key string, n bigint"


def test_cannot_discard_folder_not_created_by_current_run(work):
    child = work.make_child("own")
    with pytest.raises(PermissionError):
        Folder(work.spark, child.path).discard()
    child.discard()
    assert work.is_empty()


def test_spool_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with spooled(spark.range(3)) as df:
        path = Path(df.inputFiles()[0].removeprefix("file://"))
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not path.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )


def test_log_append_is_atomic_and_idempotent_per_label(spark, work):
    log = AppendLog(work / "deep" / "log", "id long")
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(Exception, match="is not true"):
        log.append(failing_df, "a")
    assert_rows_equal(log.read(), [])
    for label in ("a", "a", "b"):
        log.append(spark.range(1), label)
    assert_rows_equal(log.read(), [(0,), (0,)])


def test_reader_keeps_snapshot_when_table_is_replaced(spark, work):
    table = tables.SnapshotTable(work, "id long")
    table.seed(spark.range(2))
    table.seed(spark.range(9))
    old_snapshot = table.read()
    table.replace(old_snapshot.select((F.col("id") + 10).alias("id")))
    assert_rows_equal(old_snapshot, [(0,), (1,)])
    assert_rows_equal(table.read(), [(10,), (11,)])


def test_cleanup_removes_only_versions_from_current_run(spark, work):
    tables.SnapshotTable(work, "id long").seed(spark.range(1))
    table = tables.SnapshotTable(work, "id long")
    for _ in range(4):
        table.replace(spark.range(1))
    assert [int(name[:12]) for name in work.names()] == [0, 3, 4]


@pytest.mark.parametrize(
    ("rule", "stored", "expected"),
    [
        (tables.keep_latest, [("a", 9)], [("a", 1), (None, 7), ("b", None)]),
        (tables.add_up, [("a", 9)], [("a", 15), (None, 13), ("b", 2)]),
        (
            tables.keep_first,
            [("a", 9), ("a", 8)],
            [("a", 9), ("a", 8), (None, 6), ("b", 2)],
        ),
        (
            tables.overwrite_matches,
            [("a", 9)] * 2,
            [("a", 1), ("a", 1), (None, 7), ("b", None)],
        ),
    ],
)
@pytest.mark.parametrize("fold_every", [2, 99])
def test_merge_rules_hold_across_compactions_and_replays(
    spark, work, rule, stored, expected, fold_every
):
    table = tables.KeyedTable(work, PAIRS_SCHEMA, rule(["key"]), fold_every=fold_every)
    table.seed(create_df(spark, PAIRS_SCHEMA, [*stored, ("untouched", 0)]))
    batches = [
        [("a", 5), (None, 6)],
        [("b", 2)],
        [(None, 7)],
        [("a", 1)],
        [("b", None)],
    ]
    for batch_id, changes in enumerate(batches):
        table.write(create_df(spark, PAIRS_SCHEMA, changes), str(batch_id))
        table.write(create_df(spark, PAIRS_SCHEMA, changes), str(batch_id))
    assert_rows_equal(table.read(), [*expected, ("untouched", 0)])


def test_small_updates_do_not_rewrite_large_table(spark, work):
    table = tables.KeyedTable(
        work, PAIRS_SCHEMA, tables.keep_latest(["key"]), fold_every=2
    )
    table.seed(spark.range(20_000).selectExpr("sha1(string(id)) AS key", "-1 AS n"))
    for batch_id in range(13):
        table.write(
            create_df(spark, PAIRS_SCHEMA, [("a", batch_id), (f"only {batch_id}", 0)]),
            str(batch_id),
        )
    assert_rows_equal(
        table.read().filter("n >= 0"),
        [("a", 12), *((f"only {n}", 0) for n in range(13))],
    )
    assert [name for name in work.names() if "snapshot" in name] == [
        "000000000000-snapshot"
    ]
    assert len(work.names()) < 8


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_empty_write_leaves_no_files(spark, work, partition_by):
    log = AppendLog(work, PAIRS_SCHEMA, partition_by)
    assert log.append(create_df(spark, PAIRS_SCHEMA, []), "a") is None
    assert list(Path(work.path).iterdir()) == []


def test_ignores_stale_update_after_compaction(spark, work):
    table = tables.KeyedTable(
        work, PAIRS_SCHEMA, tables.overwrite_matches(["key"], "n"), fold_every=1
    )
    for version in (2, 1):
        table.write(create_df(spark, PAIRS_SCHEMA, [("a", version)]), str(version))
    assert_rows_equal(table.read(), [("a", 2)])


def test_entity_table_upserts_by_stored_or_generated_id(spark, work):
    schema = "id long, text string, turn int"
    table = EntityTable(work, schema, provenance=["turn"])
    table.seed(create_df(spark, "id long, text string", [(7, "old"), (50, "stays")]))
    first_batch = [
        (7, "once", 0),
        (99, "unknown", 1),
        (None, "no id", 2),
        (7, "twice", 3),
    ]
    for label, rows in (("a", first_batch), ("a", first_batch), ("b", [(51, None, 4)])):
        table.save(create_df(spark, schema, rows), ["turn"], label)
    expected_seeded = [(7, "twice", None, "replaced"), (50, "stays", None, "kept")]
    assert_rows_equal(
        table.read(),
        [*expected_seeded, (51, None, 1, "added"), (52, "no id", 2, "added")],
    )


def test_append_only_table_ignores_incoming_ids(spark, work):
    table = EntityTable(work, "id long", append_only=True)
    for label in "ab":
        table.save(create_df(spark, "turn int, id long", [(0, 1)]), ["turn"], label)
    assert_rows_equal(table.read(), [(1, "added"), (2, "added")])


def test_id_overflow_raises(spark, work):
    table = EntityTable(work, "id long")
    table.seed(create_df(spark, "id long", [(2**63 - 1,)]))
    with pytest.raises(OverflowError):
        table.save(create_df(spark, "turn int, id long", [(0, None)]), ["turn"], "a")


def test_invalid_rows_follow_quarantine_drop_or_fail_policy(spark, work):
    flagged_rows = [(1, None, None), (2, "unreadable", "[")]
    df = create_df(spark, "line_no int, flaw string, flawed_text string", flagged_rows)
    for policy, expected in {
        "quarantine": [('{"line_no":2}', "unreadable", "[")],
        "drop": [],
    }.items():
        quarantine = Quarantine(work / policy, policy)
        assert_rows_equal(quarantine.screen(df, ["line_no"], "a"), [(1,)])
        assert_rows_equal(quarantine.read(), expected)
    strict = Quarantine(work / "strict", "fail")
    assert_rows_equal(strict.screen(df.filter("line_no = 1"), ["line_no"], "a"), [(1,)])
    with pytest.raises(InvalidInputError, match='unreadable input at {"line_no":2}'):
        strict.screen(df, ["line_no"], "a")
