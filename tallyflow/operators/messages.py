"""Conversions between JSON messages and rows. All except message batching support streaming.

Operators that report malformed input flag it instead of dropping it: ``flaw`` holds the error code
and ``flawed_text`` holds the raw input. Both are null for valid rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions import json_values
from tallyflow.operators.ordering import with_row_number


def _elements(messages: DataFrame, json_col: str, fields: str | None) -> Column:
    if fields is None or "variant" in fields:
        json_values.allow_duplicate_json_keys(messages.sparkSession)
    if fields is None:
        return json_values.parse_object_array_lossless(F.col(json_col))
    return json_values.parse_object_array(F.col(json_col), fields)


def _flatten(df: DataFrame, fields: str | None) -> DataFrame:
    return df if fields is None else df.select("*", "element.*").drop("element")


def mark_errors(df: DataFrame, error: Column, raw_text: Column) -> DataFrame:
    """Store ``error`` in ``flaw`` and, where it is not null, ``raw_text`` in ``flawed_text``."""
    flagged_df = df.withColumn("flaw", error)
    return flagged_df.withColumn(
        "flawed_text", F.when(F.col("flaw").isNotNull(), raw_text)
    )


def explode_messages(
    messages: DataFrame, json_col: str, fields: str | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode JSON arrays of objects into one row per element, skipping all other messages.

    Each row has the ``keep`` columns, the element's zero-based ``position`` and one column per
    field in ``fields``. If ``fields`` is None, it has the whole ``element`` as a map of variants.
    """
    elements = F.posexplode(_elements(messages, json_col, fields)).alias(
        "position", "element"
    )
    return _flatten(messages.select(*keep, elements), fields)


def parse_arrays(
    messages: DataFrame, json_col: str, fields: str | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per message with its ``elements`` or its error, or neither if it is empty."""
    parsed_df = messages.withColumn("elements", _elements(messages, json_col, fields))
    error = F.when(
        F.col("elements").isNull(), json_values.get_array_error(F.col(json_col))
    )
    return mark_errors(parsed_df, error, F.col(json_col)).select(
        *keep, "elements", "flaw", "flawed_text"
    )


def explode_messages_with_errors(
    messages: DataFrame, json_col: str, fields: str | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`explode_messages`, plus one error row (null position) per malformed message."""
    elements = F.posexplode_outer("elements").alias("position", "element")
    df = parse_arrays(messages, json_col, fields, keep).select(
        *keep, "flaw", "flawed_text", elements
    )
    return _flatten(df.filter("position IS NOT NULL OR flaw IS NOT NULL"), fields)


def decode_objects(
    messages: DataFrame, json_col: str, fields: Sequence[str], loose_names: bool = False
) -> DataFrame:
    """Parse each message as a JSON object, adding ``is_object`` and one string column per field.

    With ``loose_names``, field matching ignores case, ``_`` and ``-``. If several keys match,
    the last one is used.
    """
    normalize = json_values.loose_name if loose_names else lambda name: name
    parsed_df = messages.withColumn(
        "_object", json_values.parse_object_fields(F.col(json_col))
    )
    entries_df = parsed_df.withColumns(
        {
            "_names": F.transform(F.map_keys("_object"), normalize),
            "_values": F.map_values("_object"),
        }
    )
    names, values = F.col("_names"), F.col("_values")
    field_cols = {
        name: json_values.get_last_value(names, values, normalize(F.lit(name)))
        for name in fields
    }
    decoded_df = entries_df.withColumns({"is_object": names.isNotNull(), **field_cols})
    return decoded_df.drop("_object", "_names", "_values")


def batch_into_messages(
    df: DataFrame, keys: Sequence[str], order_by: str, fields: Sequence[str], size: int
) -> DataFrame:
    """Batch each key's rows, sorted by ``order_by``, into JSON arrays of up to ``size`` objects.

    The result has the keys, a zero-based ``message_no``, ``first_<order_by>``, ``last_<order_by>``,
    ``n_elements`` and ``payload``. Each object contains the row's non-null ``fields``.
    """
    numbered_df = with_row_number(df, keys, [order_by], "_row_no").select(
        *keys,
        order_by,
        F.expr(f"_row_no DIV {size:d}").alias("message_no"),
        json_values.json_object({name: F.col(name) for name in fields}).alias(
            "element"
        ),
    )
    sorted_elements = F.sort_array(F.collect_list(F.struct(order_by, "element")))[
        "element"
    ]
    return numbered_df.groupBy(*keys, "message_no").agg(
        F.min(order_by).alias(f"first_{order_by}"),
        F.max(order_by).alias(f"last_{order_by}"),
        F.count("*").cast("int").alias("n_elements"),
        F.concat(F.lit("["), F.array_join(sorted_elements, ","), F.lit("]")).alias(
            "payload"
        ),
    )
