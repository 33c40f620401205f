"""Expressions for matching routing keys against queue binding patterns.

Keys and patterns are dot-separated words. Each word is prefixed with a dot so that a regular
expression can match it as a unit, even when it is empty. An empty string has no words.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ONE_WORD = r"\.[^.]*+"
_ANY_WORDS = r"(?:\..*)?"


def normalize_routing_key(routing_key: Column) -> Column:
    """Normalize a routing key for matching against :func:`binding_regex`."""
    return F.when(routing_key == "", "").otherwise(F.concat(F.lit("."), routing_key))


def _word_regex(word: Column) -> Column:
    literal_regex = F.concat(
        F.lit(r"\."), F.regexp_replace(word, r"\p{Punct}", r"\\$0")
    )
    return (
        F.when(word == "*", _ONE_WORD)
        .when(word == "#", _ANY_WORDS)
        .otherwise(literal_regex)
    )


def binding_regex(exchange_type: Column, pattern: Column) -> Column:
    """Return the regular expression for a binding, or null for an unsupported exchange type.

    A ``fanout`` binding matches every key. In a ``topic`` binding, ``*`` matches exactly one word,
    ``#`` matches zero or more, and any other word is matched literally.
    """
    words_regex = F.array_join(F.transform(F.split(pattern, r"\."), _word_regex), "")
    anchored_regex = F.concat(
        F.lit(r"(?s)\A"), F.when(pattern == "", "").otherwise(words_regex), F.lit(r"\z")
    )
    return F.when(exchange_type == "fanout", r"\A").when(
        exchange_type == "topic", anchored_regex
    )
