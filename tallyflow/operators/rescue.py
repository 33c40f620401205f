"""Recovery of intact JSON objects from messages that are not valid arrays of objects.

A truncated array is completed with a placeholder and closing brackets, so the JSON parser can
validate everything before the truncation. The artificially completed element is then discarded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions import json_values

_STRING = r"""(?s:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
# Matches everything through the last bracket, comma or colon outside a string.
_COMPLETE_PREFIX = rf"""\A(?:(?:{_STRING}|[^"'\[\]{{}},:]++)*+[\[\]{{}},:])*+"""
_NON_BRACKET_TEXT = rf"""(?:{_STRING}|[^"'\[\]{{}}]++)++"""

# Patterns for JSON tokens, either complete or truncated at any position.
_WHITESPACE = r"[ \t\r\n]*+"
_PARTIAL_STRINGS = [
    rf"""{quote}(?:[^{quote}\\\x00-\x1f]++|\\["'\\/bfnrt]|\\u\p{{XDigit}}{{4}})*+"""
    rf"(?:{quote}{_WHITESPACE}|\\(?:u\p{{XDigit}}{{0,3}})?)?"
    for quote in "\"'"
]
_PARTIAL_NUMBER = (
    rf"-?(?:0|[1-9]\d*+|\z)(?:\.(?:\d++|\z))?(?:[eE][-+]?(?:\d++|\z))?{_WHITESPACE}"
)
_PARTIAL_LITERALS = ["t", "tr", "tru", "f", "fa", "fal", "fals", "n", "nu", "nul"]
_PARTIAL_VALUES = [
    *_PARTIAL_STRINGS,
    _PARTIAL_NUMBER,
    *_PARTIAL_LITERALS,
    f"(?:true|false|null){_WHITESPACE}",
]
_PARTIAL_FIELD_NAMES = [
    *_PARTIAL_STRINGS,
    rf"\p{{javaJavaIdentifierPart}}++{_WHITESPACE}",
]


def _missing_brackets(array_text: Column) -> Column:
    """Return the brackets needed to close the text's leading array, innermost first."""

    def update_stack(stack: Column, bracket: Column) -> Column:
        return (
            F.when(stack == "", stack)
            .when(
                bracket.isin("[", "{"),
                F.concat(F.translate(bracket, "[{", "]}"), stack),
            )
            .otherwise(F.substr(stack, F.lit(2)))
        )

    brackets = F.substr(F.regexp_replace(array_text, _NON_BRACKET_TEXT, ""), F.lit(2))
    return F.aggregate(
        F.regexp_extract_all(brackets, F.lit("."), 0), F.lit("]"), update_stack
    )


def _truncated_token_placeholder(
    prefix: Column, tail: Column, closing_brackets: Column
) -> Column:
    """Return a placeholder for the truncated token, or null if ``tail`` cannot be valid there."""

    def tail_matches(*patterns: str) -> Column:
        return tail.rlike(rf"\A{_WHITESPACE}(?:{'|'.join(patterns)})?\z")

    last_delimiter = F.right(prefix, F.lit(1))
    expects_name = (last_delimiter != ":") & closing_brackets.startswith("}")
    return (
        F.when(last_delimiter.isin("]", "}"), F.when(tail_matches(), ""))
        .when(expects_name, F.when(tail_matches(*_PARTIAL_FIELD_NAMES), '"":0'))
        .otherwise(F.when(tail_matches(*_PARTIAL_VALUES), "0"))
    )


def recover_json_objects(messages: DataFrame, json_col: str) -> DataFrame:
    """Add ``rescued``, a valid JSON array of recovered objects, and their original ``positions``.

    ``damage`` is ``bare_object`` for an object outside an array, ``mixed_array`` for an array that
    also contains non-objects, and ``cut_array`` for a truncated array. All three columns are null
    if the message is valid or nothing can be recovered. Incomplete objects are never repaired, and
    nested objects are not extracted from other elements. Numbers keep their original formatting.
    """
    json_values.allow_duplicate_json_keys(messages.sparkSession)
    body = F.col(json_col)
    prefix = F.col("_settled")
    closing_brackets = F.col("_missing")
    is_object, is_array = (
        json_values.starts_with_bracket(body, bracket) for bracket in "{["
    )
    tail = F.substr(body, F.length(prefix) + 1)
    repaired_json = (
        F.when(is_object, F.concat(F.lit("["), body, F.lit("]")))
        .when(closing_brackets == "", body)
        .otherwise(
            F.concat(
                prefix,
                _truncated_token_placeholder(prefix, tail, closing_brackets),
                closing_brackets,
            )
        )
    )
    values = json_values.parse_json_lossless(F.col("_closed"), "array<variant>")

    elements = F.col("_elements")
    n_elements = F.array_size("_elements")
    n_complete = n_elements - F.when(F.length(closing_brackets) > 1, 1).otherwise(0)
    positions = F.transform(
        elements, lambda x, i: F.when(x.startswith("{") & (i < n_complete), i)
    )
    error_type = (
        F.when(is_object, F.when(n_elements == 1, "bare_object"))
        .when(closing_brackets != "", "cut_array")
        .when(F.array_size("_places") < n_elements, "mixed_array")
    )
    objects = F.array_join(F.transform("_places", lambda i: elements[i]), ",")
    is_recovered = F.col("damage").isNotNull()
    return (
        messages.withColumn(
            "_settled", F.regexp_extract(F.when(is_array, body), _COMPLETE_PREFIX, 0)
        )
        .withColumn("_missing", _missing_brackets(prefix))
        .withColumn("_closed", repaired_json)
        .withColumn("_elements", F.transform(values, json_values.write_exactly))
        .withColumn("_places", F.array_compact(positions))
        .withColumn("damage", F.when(F.array_size("_places") > 0, error_type))
        .select(
            *messages.columns,
            "damage",
            F.when(is_recovered, F.col("_places")).alias("positions"),
            F.when(is_recovered, F.concat(F.lit("["), objects, F.lit("]"))).alias(
                "rescued"
            ),
        )
    )
