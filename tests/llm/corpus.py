"""Synthetic test documents, including deliberate edge cases."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import create_df

Document = tuple[int | None, str | None]

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_NAMES = (
    *(
        "row_no",
        "place",
        "item",
        "salt",
        "score",
        "n_words",
        "kept",
        "failure_bits",
        "survivors",
    ),
    *(
        "n_lines",
        "new_text",
        "length",
        "ids",
        "piece",
        "carried_1",
        "seed",
        "a.b",
        "c d",
    ),
)


def prose(seed: int, n_words: int) -> list[str]:
    choices = random.Random(seed).choices
    return [
        "".join(choices("abcdefghiklmnoprstuvé", k=3 + i % 5)) for i in range(n_words)
    ]


def replace_random_words(words: list[str], seed: int, n_edits: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    replacements = dict(zip(positions, prose(seed, n_edits)))
    return [replacements.get(position, word) for position, word in enumerate(words)]


def make_paragraphs(seed: int, n_lines: int, words_per_line: int = 30) -> str:
    return "\n".join(
        " ".join(prose(seed * 10_000 + n, words_per_line)) for n in range(n_lines)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t\r\n\v\f ",
    "x",
    "One two",
    "one\ttwo\n",
    "\ufeffÉÀ İstanbul ΟΔΟΣ e\u0301 \u0301ﬁ 𝒳 👩\u200d👩\u200d👧 漢字かな\x00end",
    "no\xa0break\u2003 space\x85 next\x1c \x1f\n\u3000 line\u2028 it's  I'LL 1234 !!",
    "a <|endoftext|> b<|endoftext|>  <|startoftext|> <|ENDOFTEXT|> </s> <unk> <0x41> ▁mark",
    "crlf\r\n\r\ncrlf\r\n   indented\n\n\n",
    "z" * 5_000,
    "again " * 400,
]
LONG_TEXT = make_paragraphs(1, 1_500, 120)
EDGE_CASE_DOCUMENTS: list[Document] = [
    *enumerate(EDGE_CASE_TEXTS, start=1_000_000),
    (-(2**63), LONG_TEXT),
    (2**63 - 1, make_paragraphs(2, 2)),
    (None, make_paragraphs(2, 2)),
    (None, make_paragraphs(3, 1)),
    (None, None),
    *[(2_000_000, make_paragraphs(4, 3))] * 3,
    (2_000_001, make_paragraphs(5, 2)),
    (2_000_001, make_paragraphs(6, 2)),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with extra columns to test for column name collisions."""
    extra_columns = (F.lit(name).alias(name) for name in CLASHING_NAMES)
    return create_df(spark, "doc_id long, text string", rows).select(
        "*", *extra_columns
    )


def add_clashing_columns(rows: Iterable[Document]) -> list[tuple]:
    return [(*row, *CLASHING_NAMES) for row in rows]


def read_stored_rows(tables_dir: Path, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(tables_dir / f"{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def sort_by_id(rows: Iterable[Document]) -> list[Document]:
    return sorted(rows, key=lambda row: (row[0] is None, row[0]))
