"""JSON parsing with strict structure validation and lenient syntax.

By default, ``from_json`` wraps a single object in an array, turns a null element into a row of
nulls and returns null for both empty and malformed input. These expressions distinguish those cases.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import parse_integer

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "allowNonNumericNumbers": "false",
}
_WHITESPACE = " \t\r\n"
_EMPTY_JSON_PATTERN = r"\A[ \t\r\n]*+(null|\[[ \t\r\n]*+\])?[ \t\r\n]*+\z"

# Parsers round long numbers and reformat decimals. To preserve the original literal, such numbers
# are wrapped in a string before parsing, prefixed with a random tag that producers cannot guess.
_NUMBER_TAG = f"number{uuid.uuid4().hex}"
_LOSSY_NUMBER_PATTERN = (
    r"(?!(?:0|-?[1-9][0-9]{0,17})\s*+[,\]}])"
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?(?=\s*+[,\]}])"
)
_OTHER_TOKENS = (
    r'"(?:[^"\\]++|\\.)*+"',
    r"[\s,:\[\]{}]++",
    r"'(?:[^'\\]++|\\.)*+'",
    rf"""(?!{_LOSSY_NUMBER_PATTERN})[^"'\s,:\[\]{{}}]++""",
)
_NEXT_LOSSY_NUMBER_PATTERN = (
    rf"\G((?:{'|'.join(_OTHER_TOKENS)})*+)({_LOSSY_NUMBER_PATTERN})"
)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make variants keep the last value of a duplicate key, as structs do, instead of failing.

    Spark only exposes this as a session config and reads it at execution time, so it is left set.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_lenient_json(text: Column, schema: str) -> Column:
    """Parse JSON, allowing single quotes and unquoted field names."""
    return F.from_json(text, schema, _JSON_OPTIONS)


def starts_with_bracket(text: Column, bracket: str) -> Column:
    return F.ltrim(text, F.lit(_WHITESPACE)).startswith(bracket)


def _null_if_any_null(elements: Column) -> Column:
    # The lambda binds the parsed array once; when(...) would parse it twice.
    return F.get(
        F.filter(F.array(elements), lambda parsed: ~F.exists(parsed, F.isnull)), 0
    )


def parse_object_array(text: Column, fields: str) -> Column:
    """Parse a JSON array of objects into structs of ``fields``; return null for any other input."""
    parsed = F.when(
        starts_with_bracket(text, "["),
        parse_lenient_json(text, f"array<struct<{fields}>>"),
    )
    return _null_if_any_null(parsed)


def parse_json_lossless(text: Column, schema: str) -> Column:
    """Parse JSON into variants, preserving number literals for :func:`write_exactly`."""
    tagged_json = F.regexp_replace(
        text, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_TAG}$2"'
    )
    return parse_lenient_json(tagged_json, schema)


def _strip_number_tags(json_text: Column) -> Column:
    return F.regexp_replace(json_text, f'"{_NUMBER_TAG}([^"]*+)"', "$1")


def write_exactly(value: Column) -> Column:
    """Serialize all or part of a :func:`parse_json_lossless` result as standard single-line JSON."""
    return _strip_number_tags(F.to_json(value))


def parse_object_array_lossless(text: Column) -> Column:
    """Losslessly parse a JSON array of objects into maps; return null for any other input."""
    values = parse_json_lossless(text, "array<variant>")
    return _null_if_any_null(values.try_cast("array<map<string, variant>>"))


def get_field_text(field_map: Column, name: str) -> Column:
    """Return a field of a :func:`parse_object_array_lossless` element as text, with numbers verbatim."""
    text = F.try_element_at(field_map, F.lit(name)).try_cast("string")
    return F.replace(_strip_number_tags(text), F.lit(_NUMBER_TAG))


def get_array_error(text: Column) -> Column:
    """Return the error code for input that is not an array of objects, or null if it is empty."""
    values = parse_lenient_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    return F.when(
        ~text.rlike(_EMPTY_JSON_PATTERN),
        F.when(parse_lenient_json(text, "array<string>").isNotNull(), "bad_element")
        .when(F.array_size(values) == 1, "not_array")
        .otherwise("unreadable"),
    )


def parse_object_fields(text: Column) -> Column:
    """Parse a JSON object into a map of field names to strings; return null for any other input."""
    return parse_lenient_json(text, "map<string, string>")


def loose_name(name: Column) -> Column:
    """Normalize a field name by lowercasing it and removing ``_`` and ``-``."""
    return F.lower(F.replace(F.replace(name, F.lit("_")), F.lit("-")))


def get_last_value(names: Column, values: Column, name: Column) -> Column:
    """Return the value for the last occurrence of ``name`` in ``names``, or null if absent."""
    position_from_end = F.array_position(F.reverse(names), name).cast("int")
    return F.get(values, F.array_size(values) - position_from_end)


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant; a missing value is reported as ``null``."""
    first_character = F.coalesce(F.left(write_exactly(value), F.lit(1)), F.lit("n"))
    return (
        F.when(first_character == '"', "string")
        .when(first_character == "{", "object")
        .when(first_character == "[", "array")
        .when(first_character == "n", "null")
        .when(first_character.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _is_number(value: Column) -> Column:
    return F.to_json(value).rlike(r"\A[-0-9]")


def variant_to_integer(value: Column) -> Column:
    """Cast a number (truncated) or an integer string to a 32-bit int; otherwise return null."""
    from_text = parse_integer(value.try_cast("string"), "int")
    return F.when(_is_number(value), value.try_cast("int")).otherwise(from_text)


def variant_to_decimal(value: Column, sql_type: str) -> Column:
    """Cast a number or plain decimal string, rounding half away from zero; otherwise return null."""
    text = value.try_cast("string")
    is_decimal = text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z") | _is_number(value)
    return F.when(is_decimal, text.try_cast(sql_type))


def json_object(fields: Mapping[str, Column], keep_nulls: bool = False) -> Column:
    """Serialize ``fields`` as a single-line JSON object, preserving their order."""
    struct_col = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.to_json(struct_col, {"ignoreNullFields": str(not keep_nulls).lower()})
