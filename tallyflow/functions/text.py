"""Column expressions for parsing and normalizing strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(text: Column) -> Column:
    """Split on commas without trimming whitespace, and drop trailing empty tokens.

    A string of only commas yields no tokens, while an empty string yields one empty token.
    """
    trimmed = F.rtrim(text, F.lit(","))
    only_commas = (trimmed == "") & (text != "")
    return F.when(only_commas, F.array()).otherwise(F.split(trimmed, ","))


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse digits with an optional minus sign; return null on invalid input or overflow."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(sql_type))


def normalize_for_collation(text: Column) -> Column:
    """Normalize text to match a database collation that ignores case and trailing spaces."""
    return F.lower(F.rtrim(text))
