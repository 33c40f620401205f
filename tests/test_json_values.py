"""JSON parsing and type coercion tests. The malformed messages are synthetic."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyflow.functions import json_values
from tallyflow.operators.messages import (
    decode_objects,
    batch_into_messages,
    parse_arrays,
    explode_messages,
    explode_messages_with_errors,
)
from tests import brute_force
from tests.awkward_rows import SPECIAL_CHARS_TEXT
from tests.comparing import assert_rows_equal, create_df, collect_rows


def get_expected_flaw(text: str) -> str | None:
    value = brute_force.parse_json(text)
    if value is None or not text.strip(" \t\r\n"):
        return None
    if value is brute_force.UNPARSEABLE:
        return "unreadable"
    if not isinstance(value, list):
        return "not_array"
    return (
        None if all(isinstance(element, dict) for element in value) else "bad_element"
    )


@pytest.mark.parametrize("fields", ["tid string", "tid variant", None])
def test_malformed_message_classification_matches_reference_parser(spark, fields):
    valid_json = '[{"tid":"a\\"],","n":[1,{"tid":2}]}, {"via":{"x":null},"tid":-7.5},{"tid":true}]'
    truncated_texts = [valid_json[:end] for end in range(len(valid_json) + 1)]
    missing_char_texts = [
        valid_json[:index] + valid_json[index + 1 :]
        for index in range(1, len(valid_json))
    ]
    messages_df = create_df(
        spark, "text string", [(text,) for text in truncated_texts + missing_char_texts]
    )
    parsed_df = parse_arrays(messages_df, "text", fields, keep=["text"])
    assert_rows_equal(
        parsed_df.select("text", "flaw", F.zeroifnull(F.array_size("elements"))),
        [
            (text, get_expected_flaw(text), len(brute_force.parse_json_objects(text)))
            for text in truncated_texts + missing_char_texts
        ],
    )


def test_parses_lenient_json_and_keeps_last_duplicate_field(spark):
    texts = [
        "[{'tid':'a'}]",
        '[{tid:"b"}]',
        '[{"tid":"x","tid":"c"}]',
        '[{"tid":"x","tid":null}]',
    ]
    messages_df = create_df(
        spark, "text string", [(text,) for text in [*texts, '[{"tid":NaN}]']]
    )
    expected = [("a",), ("b",), ("c",), (None,)]
    assert_rows_equal(
        explode_messages(messages_df, "text", "tid string").select("tid"), expected
    )
    elements_df = explode_messages(messages_df, "text", None)
    assert_rows_equal(
        elements_df.select(F.col("element")["tid"].cast("string")), expected
    )


def test_malformed_message_yields_one_error_row_and_empty_message_yields_no_rows(spark):
    texts = ['[{"a":1},{}]', '[{"a":1},null]', "[]", None]
    messages_df = create_df(spark, "no int, text string", enumerate(texts))
    assert_rows_equal(
        explode_messages_with_errors(messages_df, "text", "a string", keep=["no"]),
        [
            (0, None, None, 0, "1"),
            (0, None, None, 1, None),
            (1, "bad_element", texts[1], None, None),
        ],
    )


def test_loose_names_ignore_case_and_separators(spark):
    texts = [
        '{"create_at":"first","CREATE-AT":"last"}',
        '{"createAt":5}',
        '{"create at":1}',
        "[]",
    ]
    messages_df = create_df(spark, "text string", [(text,) for text in texts])
    loose_match_df = decode_objects(
        messages_df, "text", ["create_at"], loose_names=True
    ).drop("text")
    assert_rows_equal(
        loose_match_df, [(True, "last"), (True, "5"), (True, None), (False, None)]
    )
    exact_match_df = decode_objects(messages_df, "text", ["create_at"]).drop("text")
    assert_rows_equal(
        exact_match_df, [(True, "first"), (True, None), (True, None), (False, None)]
    )


def test_numbers_and_strings_use_different_coercion_rules(spark):
    cases = [
        ("34.75", "number", 34, Decimal("34.75")),
        ('"34.755"', "string", None, Decimal("34.76")),
        ("1e2", "number", 100, Decimal("100.00")),
        ('"1e2"', "string", None, None),
        ('"-25"', "string", -25, Decimal("-25.00")),
        ("-2147483648.9", "number", -(2**31), Decimal("-2147483648.90")),
        ("9999999999999999.994", "number", None, Decimal("9999999999999999.99")),
        ("9999999999999999.995", "number", None, None),
        ("true", "boolean", None, None),
        ("null", "null", None, None),
        ("[1]", "array", None, None),
        ('{"a":1}', "object", None, None),
    ]
    value = F.parse_json("text")
    coerced_df = create_df(spark, "text string", [case[:1] for case in cases]).select(
        "text",
        json_values.json_type(value),
        json_values.variant_to_integer(value),
        json_values.variant_to_decimal(value, "decimal(18, 2)"),
    )
    assert_rows_equal(coerced_df, cases)


def test_batch_and_explode_round_trip_preserves_rows_and_order(spark):
    choose = random.Random(1).choice
    rows = [
        (id_, choose(["hot", "hot", None]), choose([SPECIAL_CHARS_TEXT, "", None]))
        for id_ in range(500)
    ]
    df = create_df(spark, "id long, key string, text string", rows)
    batched_df = batch_into_messages(df, ["key"], "id", ["text"], size=7)

    for key, message_no, first_id, last_id, n_elements, payload in collect_rows(
        batched_df
    ):
        batch_rows = [row for row in rows if row[1] == key][7 * message_no :][:7]
        assert (first_id, last_id, n_elements) == (
            batch_rows[0][0],
            batch_rows[-1][0],
            len(batch_rows),
        )
        assert [element.get("text") for element in json.loads(payload)] == [
            row[2] for row in batch_rows
        ]
    exploded_df = explode_messages(
        batched_df, "payload", "text string", keep=["key"]
    ).drop("position")
    assert_rows_equal(exploded_df, [row[1:] for row in rows])
