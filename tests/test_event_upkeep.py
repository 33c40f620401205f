from datetime import UTC, datetime

import pytest

from tallyflow.plans.events.sql import EVENT_HISTORY_RETENTION_SQL
from tallyflow.plans.events.upkeep import EventRetentionStore, deduplicate_events
from tallyflow.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.feeding import run_with_simulated_crashes

CUTOFF = datetime(2024, 12, 1, tzinfo=UTC)


@pytest.fixture
def stored(spark, tables):
    return read_table(spark, tables, "stored_events")


def test_interrupted_archiving_never_loses_or_duplicates_rows(stored, tables, work):
    EventRetentionStore(work).live.seed(stored)

    def check_and_archive():
        store = EventRetentionStore(work)
        assert_rows_equal(store.read().select(*stored.columns), collect_rows(stored))
        store.archive_before(CUTOFF)
        return store

    store = run_with_simulated_crashes(check_and_archive)
    result_df = store.read().drop("create_at", "update_at")
    assert_matches_sql(result_df, EVENT_HISTORY_RETENTION_SQL, tables)
    assert all(
        "/year_text=2024/month_text=" in path for path in store.archived().inputFiles()
    )

    version = store.live.version()
    store.archive_before(CUTOFF)
    assert store.live.version() == version


def test_deduplication_is_idempotent(stored):
    deduplicated_df = deduplicate_events(stored).drop("n_removed")
    assert_rows_equal(
        deduplicate_events(deduplicated_df),
        [(*row, 0) for row in collect_rows(deduplicated_df)],
    )
