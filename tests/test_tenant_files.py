"""All export files in these tests, including the malformed one, are synthetic."""

import json
import os
from decimal import Decimal
from pathlib import Path

import pytest

from tallyflow import catch_up
from tallyflow.plans.tenants.events import profile_fields, load_folder
from tallyflow.plans.tenants.replay import (
    new_events_stage,
    read_published_events,
    replay_folder,
)
from tallyflow.sinks.quarantine import Quarantine
from tallyflow.sinks.topics import TopicLog
from tallyflow.sources.files import read_whole_files, stream_whole_files
from tests import brute_force
from tests.awkward_rows import at
from tests.comparing import assert_rows_equal, collect_rows

EVENTS = """[\r
  {"tenantId": 7, "eventId": "e1", "amount": 1234567890123456.785, "voucher": 9223372036854775807,
   "occurredAt": "2024-12-31T22:00:00Z",
   "profile": {"name": "x", "name": "Kim", "tags": [1, null]}},
  {'tenantId': 'x', tenantId: '7', note: "two\\nlines", gone: null},
  {}
]"""


@pytest.fixture
def export(work):
    def write(name: str, text: str, seconds: int = 0) -> None:
        path = Path(work.path, "in box", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        os.utime(path, (at(seconds).timestamp(),) * 2)

    for name, text in {
        "day=1/a é.json": EVENTS,
        "none.json": "",
        "cut.json": EVENTS[:30],
    }.items():
        write(name, text)
    return write


@pytest.fixture
def inbox(work, export):
    return work / "in box"


@pytest.fixture
def quarantine(work):
    return Quarantine(work / "quarantine")


def test_publishes_events_intact_and_in_order(inbox, work, quarantine):
    topics = TopicLog(work / "topics")
    replay_folder(inbox, topics, quarantine, "first", prefix="to-")
    published = read_published_events(topics).orderBy("position")
    assert collect_rows(published.drop("payload", "event_type")) == [
        ("day=1/a é.json", 0, "to-7", "key", "e1", 6),
        ("day=1/a é.json", 1, "to-7", "key", None, 2),
        ("day=1/a é.json", 2, "to-null", "key", None, 0),
    ]
    payloads = [payload for (payload,) in collect_rows(published.select("payload"))]
    values = [json.loads(text, parse_float=Decimal) for text in payloads]
    assert values == brute_force.parse_json_objects(EVENTS)
    assert "\n" not in "".join(payloads)
    assert_rows_equal(
        topics.read().select("source_position", "offset_no"), [(0, 0), (1, 1), (2, 0)]
    )
    assert_rows_equal(
        quarantine.read(), [('{"source":"cut.json"}', "unreadable", EVENTS[:30])]
    )


def test_deduplicates_events_across_files_unless_id_is_null(
    inbox, export, work, quarantine
):
    topics = TopicLog(work / "topics")
    catch_up(
        new_events_stage(stream_whole_files(inbox), topics, quarantine, work / "saved")
    )
    overlapping_events = '[{"tenantId":"7","eventId":"e1"},{"tenantId":8,"eventId":"e1"},{"eventId":null}]'
    export("later.json", overlapping_events, seconds=-30 * 24 * 3600)
    catch_up(
        new_events_stage(stream_whole_files(inbox), topics, quarantine, work / "saved")
    )
    initial_rows = [("day=1/a é.json", position) for position in range(3)]
    published = read_published_events(topics).select("file_path", "position")
    assert_rows_equal(published, [*initial_rows, ("later.json", 1), ("later.json", 2)])


def test_loads_events_with_declared_schema(inbox, work, quarantine):
    loaded = load_folder(inbox, work / "events", quarantine, "first")
    assert_rows_equal(
        loaded.select("position", "tenant_id", "profile_name", "occurred_at", "amount"),
        [
            (0, "7", "Kim", at(0), Decimal("1234567890123456.79")),
            (1, "7", None, None, None),
            (2, None, None, None, None),
        ],
    )
    assert quarantine.read().count() == 1


def test_profiles_duplicate_field_once(inbox):
    profile = profile_fields(read_whole_files(inbox)).filter("field_name = 'tenantId'")
    assert_rows_equal(
        profile.select("tenant_id", "json_type", "n_events", "share"),
        [("7", "number", 1, 0.5), ("7", "string", 1, 0.5)],
    )
