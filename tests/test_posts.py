import json
import re
from collections import Counter
from datetime import timedelta
from decimal import Decimal

from tallyflow import catch_up
from tallyflow.plans.posts.forwarding import (
    PostsToEventsJob,
    post_ingest,
    posts_to_event_table,
)
from tests import brute_force
from tests.awkward_rows import at
from tests.comparing import assert_rows_equal, collect_rows
from tests.feeding import IncrementalFeed, run_with_simulated_crashes


def get_expected_outcome(post: dict) -> tuple:
    value = brute_force.parse_json(post["body"])
    match post["endpoint"], value:
        case "/kafka/producer", list():
            return "topic", "test", len(value), value
        case "/sendMsg", dict():
            return "queue", "event", None, value
        case (("/kafka/producer" | "/sendMsg"), _):
            return "bad_body", None, None, None
    return "unknown_endpoint", None, None, None


def is_integer_or_null(text: str | None) -> bool:
    return (
        text is None
        or bool(re.fullmatch("-?[0-9]+", text))
        and -(2**63) <= int(text) < 2**63
    )


def direct_events(posts: list[dict]):
    for post in posts:
        outcome, *_, value = get_expected_outcome(post)
        if outcome != "queue":
            continue
        fields = {
            re.sub("[_-]", "", k).lower(): brute_force.as_text(v)
            for k, v in value.items()
        }
        if is_integer_or_null(fields.get("id")) and is_integer_or_null(
            fields.get("times")
        ):
            timestamps = fields.get("createat"), fields.get("updateat")
            times = int(fields.get("times") or 0)
            yield "direct", post["post_id"], *brute_force.key_of(
                fields
            ), times, *timestamps


def counted_events(posts: list[dict]):
    running_totals = Counter()
    totals_at_window_end = {}
    for post in sorted(posts, key=lambda post: post["arrived_at"]):
        window_end = brute_force.get_window_start(post["arrived_at"], 20) + timedelta(
            seconds=20
        )
        if post["endpoint"] == "/kafka/producer":
            for key in map(
                brute_force.key_of, brute_force.parse_json_objects(post["body"])
            ):
                running_totals[key] += 1
                totals_at_window_end[key, f"{window_end:%Y-%m-%d %H:%M:%S}"] = (
                    running_totals[key]
                )
    for (key, timestamp), times in totals_at_window_end.items():
        yield "counted", None, *key, times, timestamp, timestamp


def expected_events(tables: str) -> list[tuple]:
    posts = brute_force.table_rows(tables, "http_posts")
    return [*direct_events(posts), *counted_events(posts)]


def test_accepted_posts_are_normalized_to_equivalent_standard_json(spark, tables):
    rows = collect_rows(post_ingest(spark, tables))
    posts_by_id = {
        post["post_id"]: post for post in brute_force.table_rows(tables, "http_posts")
    }
    assert sorted(row[0] for row in rows) == sorted(posts_by_id)
    for post_id, *outcome, message in rows:
        assert not re.search("[\r\n]", message or "")
        value = message and json.loads(message, parse_float=Decimal)
        assert (*outcome, value) == get_expected_outcome(posts_by_id[post_id])


def test_posts_are_written_to_event_table(spark, tables):
    assert_rows_equal(posts_to_event_table(spark, tables), expected_events(tables))


def test_stages_resume_independently(tables, work):
    for stream in IncrementalFeed(tables, "http_posts", work, cuts=[at(39)]):
        job = PostsToEventsJob(stream, work, work / "saved")
        forward_stage, count_stage, store_stage = job.stages
        run_with_simulated_crashes(lambda: catch_up(forward_stage))
        catch_up(store_stage, count_stage)
    catch_up(count_stage, store_stage, drain=True)
    assert_rows_equal(job.read(), expected_events(tables))
