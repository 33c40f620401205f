import pytest

from tallyflow.operators.routing import Router
from tallyflow.plans.exchanges import sql
from tallyflow.plans.exchanges.delivery import (
    dead_letters,
    count_dead_letters_by_route,
    compute_binding_usage,
)
from tallyflow.sources.tables import SCHEMAS, read_table
from tests.comparing import assert_matches_sql, assert_rows_equal, create_df


@pytest.mark.parametrize("inline_limit", [0, 100])
def test_delivers_once_per_queue_when_multiple_bindings_match(spark, inline_limit):
    bindings = [
        ("topics", "topic", "bind.test", "exact"),
        ("topics", "topic", "bind.#", "all"),
        ("topics", "topic", "bind.*", "all"),
        ("everyone", "fanout", "ignored", "all"),
    ]
    queues_by_route = {
        ("topics", "bind.test"): ["exact", "all"],
        ("topics", "bind"): ["all"],
        ("topics", "bind" + ".word" * 20_000): ["all"],
        ("topics", "binder.test"): [],
        ("everyone", ""): ["all"],
        ("nobody", "bind"): [],
    }
    router = Router(
        create_df(spark, SCHEMAS["queue_bindings"], bindings * 2), inline_limit
    )
    messages = create_df(
        spark, "exchange_name string, routing_key string", [*queues_by_route] * 2
    )
    expected = [
        (*route, queue) for route, queues in queues_by_route.items() for queue in queues
    ]
    assert_rows_equal(router.deliver(messages), expected * 2)


def test_reports_match_sql_when_bindings_exceed_inline_limit(spark, tables):
    router = Router(read_table(spark, tables, "queue_bindings"), inline_limit=3)
    messages = read_table(spark, tables, "exchange_messages")
    assert_matches_sql(
        compute_binding_usage(messages, router), sql.BINDING_USAGE_SQL, tables
    )
    dead_letter_counts = count_dead_letters_by_route(dead_letters(messages, router))
    assert_matches_sql(dead_letter_counts, sql.UNROUTABLE_MESSAGES_SQL, tables)
