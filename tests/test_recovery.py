"""All malformed messages in these tests are synthetic."""

import json
from contextlib import suppress
from itertools import accumulate

from tallyflow import catch_up
from tallyflow.operators.rescue import recover_json_objects
from tallyflow.plans.monitoring.records import triage, explode_warnings
from tallyflow.plans.monitoring.recovery import WarningRecovery, quarantine_recovery
from tallyflow.sinks.quarantine import Quarantine
from tallyflow.sinks.topics import TopicLog
from tests.awkward_rows import EDGE_CASE_NUMBERS, SPECIAL_CHARS_TEXT
from tests.brute_force import (
    UNPARSEABLE,
    key_of,
    parse_json_objects,
    parse_json,
    table_rows,
)
from tests.comparing import assert_rows_equal, create_df, collect_rows
from tests.feeding import run_with_simulated_crashes

ELEMENTS = [
    '{"tid":"a"}',
    json.dumps({"tid": SPECIAL_CHARS_TEXT, "note": '}, {"tid":"inside a string"}]'}),
    *("null", "-12.5e+3", " true ", "false", '"{}"', '[{"tid":"nested"}]', "{}"),
    '\r\n{ "via" : {"tid":"deep", "list":[[], {}, 0]} , "did" : "d\U0001f514" }',
    "{tid : 'it\\'s \"', 'mid':7}",
    f"{{{EDGE_CASE_NUMBERS}}}",
]


def run_recovery(spark, texts) -> dict:
    rows = collect_rows(
        recover_json_objects(create_df(spark, "text string", zip(texts)), "text")
    )
    return {
        text: error_type
        and (error_type, dict(zip(positions, parse_json(recovered), strict=True)))
        for text, error_type, positions, recovered in rows
    }


def index_objects_by_position(elements) -> dict[int, dict]:
    return {
        position: value
        for position, value in enumerate(elements)
        if isinstance(value, dict)
    }


def test_recovers_complete_objects_from_array_truncated_at_any_offset(spark):
    payload = f" [{','.join(ELEMENTS)}]"
    end_offsets = list(
        accumulate((len(element) + 1 for element in ELEMENTS), initial=1)
    )[1:]
    expected = {
        payload: ("mixed_array", index_objects_by_position(map(parse_json, ELEMENTS)))
    }
    for length in range(len(payload)):
        complete = index_objects_by_position(
            parse_json(e) for e, end in zip(ELEMENTS, end_offsets) if end <= length
        )
        expected[payload[:length]] = ("cut_array", complete) if complete else None
    assert run_recovery(spark, expected) == expected


def test_recovers_bare_object_only_if_complete(spark):
    payload = ELEMENTS[-3]
    expected = dict.fromkeys(payload[:length] for length in range(len(payload)))
    expected[payload] = "bare_object", {0: parse_json(payload)}
    assert run_recovery(spark, expected) == expected


def test_recovers_nothing_from_invalid_syntax_or_non_recoverable_json(spark):
    suffixes = [
        " {",
        ",,",
        ",oops",
        ",01",
        ",1 2",
        ",tr ",
        ",1. ",
        "}",
        ":",
        ',"a" "',
        ',"\\x',
    ]
    suffixes += [
        ',"\n',
        ',{"a" 1',
        ',{"a",',
        ",{]",
        ",[}",
        ',{"a":b',
        ',{"a":1 "b',
        ",]",
    ]
    other_texts = [
        None,
        "",
        "null",
        "[]",
        "1",
        '"{}"',
        "[{}]",
        "[1]",
        "log: [{}",
        "[INFO] {}",
        "{},{}",
    ]
    texts = [*other_texts, *("[{}" + suffix for suffix in suffixes)]
    assert run_recovery(spark, texts) == dict.fromkeys(texts)


def test_recovers_large_truncated_array(spark):
    text = "[" + '{"tid":"t\\n"},' * 50_000 + '{"tid":"' + "\\n" * 50_000
    assert run_recovery(spark, [text])[text] == (
        "cut_array",
        index_objects_by_position([{"tid": "t\n"}] * 50_000),
    )


def get_expected_recovery(payload: str | None) -> tuple[str, dict[int, dict]]:
    value = parse_json(payload)
    if isinstance(value, dict):
        return "bare_object", {0: value}
    if isinstance(value, list) and not parse_json_objects(payload):
        return "mixed_array", index_objects_by_position(value)
    elements, remaining = [], (payload or "").lstrip()
    with suppress(ValueError):
        while value is UNPARSEABLE and remaining.startswith("," if elements else "["):
            element, end = json.JSONDecoder().raw_decode(
                remaining := remaining[1:].lstrip()
            )
            elements.append(element)
            remaining = remaining[end:].lstrip()
    return "cut_array", index_objects_by_position(elements)


def test_recovery_matches_python_reference(spark, data_dir):
    tables, expected = str(data_dir / "sf0.01"), set()
    for record in table_rows(tables, "topic_records"):
        error_type, warnings = get_expected_recovery(
            record["payload"] if record["topic"] == "test" else None
        )
        source = record["partition_no"], record["offset_no"]
        expected |= {
            (*source, position, error_type, *key_of(warning))
            for position, warning in warnings.items()
        }
    assert len({row[3] for row in expected}) == 3
    assert_rows_equal(quarantine_recovery(spark, tables), expected)


def test_recovery_publishes_exactly_once_and_separates_unrecoverable_records(
    spark, work
):
    quarantine = Quarantine(work / "quarantine")
    topics = TopicLog(work / "topics")

    def run(checkpoint: str) -> WarningRecovery:
        job = WarningRecovery(quarantine, topics, work, work / checkpoint)
        catch_up(job.stage)
        return job

    schema = "topic string, partition_no long, offset_no long, payload string"
    first_batch = [
        ("test", 0, 1, '[{"tid":"a"},{"ti'),
        ("test", 0, 2, " prose "),
        ("edge", 0, 3, "{}"),
    ]
    triage(create_df(spark, schema, first_batch * 2), quarantine, "a")
    run_with_simulated_crashes(lambda: run("saved"))
    triage(
        create_df(spark, schema, [*first_batch, ("test", 1, 1, '{"tid":"b"}')]),
        quarantine,
        "b",
    )
    run("saved")
    job = run("begun-afresh")
    assert_rows_equal(explode_warnings(topics.read()).select("tid"), [("a",), ("b",)])
    assert_rows_equal(job.unrecoverable().select("flawed_text"), [(" prose ",)])
