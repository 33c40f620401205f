"""Tests for physical plan properties that affect job scalability."""

import pytest

from tallyflow.catalog import table_queries
from tallyflow.operators.messages import explode_messages_with_errors
from tallyflow.operators.routing import Router
from tallyflow.plans.events.messages import decode_events
from tallyflow.plans.monitoring.records import (
    KEY_SCHEMA,
    read_warning_records,
    explode_warnings,
)
from tallyflow.plans.persons.lines import parse_and_validate_persons
from tallyflow.sources.tables import read_table
from tallyflow.streaming import stages


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_warning_scan_prunes_columns_and_pushes_down_topic_filter(
    spark, tables, plan_of
):
    plan = plan_of(
        explode_warnings(read_warning_records(spark, tables)).groupBy("tid").count()
    )
    assert "EqualTo(topic,test)" in plan
    assert "ReadSchema: struct<topic:string,payload:string>" in plan
    assert "partial_count" in plan


def test_message_parsing_does_not_shuffle(spark, large_tables, plan_of):
    assert "Exchange" not in plan_of(
        explode_warnings(read_warning_records(spark, large_tables))
    )


def test_valid_messages_are_parsed_once(spark, tables, plan_of):
    records_df = read_warning_records(spark, tables)
    validated_df = explode_messages_with_errors(records_df, "payload", KEY_SCHEMA)
    persons_df = parse_and_validate_persons(read_table(spark, tables, "person_lines"))
    for df in (
        explode_warnings(records_df).dropna(),
        validated_df.filter("position IS NOT NULL"),
        persons_df,
    ):
        assert plan_of(df).count("from_json(ArrayType(StructType") == 1
    events_df = decode_events(read_table(spark, tables, "queue_messages"))
    assert plan_of(events_df).count("from_json") == 1


def test_routing_with_few_bindings_avoids_shuffle_and_join(spark, tables, plan_of):
    router = Router(read_table(spark, tables, "queue_bindings"))
    plan = plan_of(router.deliver(read_table(spark, tables, "exchange_messages")))
    assert "Exchange" not in plan
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name", ["top_devices_per_tenant", "trending_names", "batch_preview"]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, tables, plan_of, name):
    plan = plan_of(table_queries()[name](spark, tables))
    assert "WindowGroupLimit" in plan
    assert ", Partial" in plan


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("warning_count_history", "topic_records"),
        ("warning_threshold_alerts", "topic_records"),
        ("warning_totals_without_repeats", "topic_records"),
        ("posts_to_event_table", "http_posts"),
        ("tenant_replay_new_events", "tenant_files"),
    ],
)
def test_stateful_job_reads_each_message_once(spark, tables, monkeypatch, name, table):
    started_queries = []
    original_start = stages._start

    def start_and_track_query(stage, **trigger):
        started_queries.append(original_start(stage, **trigger))
        return started_queries[-1]

    monkeypatch.setattr(stages, "_start", start_and_track_query)
    table_queries()[name](spark, tables)
    n_input_rows = sum(
        progress.numInputRows for progress in started_queries[0].recentProgress
    )
    assert 0 < n_input_rows <= read_table(spark, tables, table).count()
