"""Pure Python reference implementations for expected results that SQL cannot express."""

import json
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from datetime import UTC, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq

UNPARSEABLE = object()

_TOKEN = re.compile(
    r"""  "(?P<double>(?:[^"\\]|\\.)*)"
        | '(?P<single>(?:[^'\\]|\\.)*)'
        | (?P<name>[\w$]+)(?=\s*:)""",
    re.VERBOSE | re.DOTALL,
)


def _normalize_token(token: re.Match) -> str:
    replacements = {"\\'": "'", '"': '\\"'}
    text = re.sub(
        r'\\.|"',
        lambda match: replacements.get(match[0], match[0]),
        token[token.lastgroup],
    )
    return f'"{text}"'


def parse_json(text: str | None):
    """Parse JSON, allowing single quotes and unquoted keys. Return ``UNPARSEABLE`` on failure."""
    try:
        normalized = _TOKEN.sub(_normalize_token, text or "")
        return json.loads(normalized, parse_float=Decimal, parse_constant=int)
    except ValueError:
        return UNPARSEABLE


def parse_json_objects(text: str | None) -> list[dict]:
    value = parse_json(text)
    is_valid = isinstance(value, list) and all(
        isinstance(element, dict) for element in value
    )
    return value if is_valid else []


def as_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, default=float)


def key_of(element: dict) -> tuple:
    return tuple(as_text(element.get(name)) for name in ("tid", "mid", "did"))


def get_window_start(timestamp: datetime, window_seconds: int) -> datetime:
    return datetime.fromtimestamp(
        timestamp.timestamp() // window_seconds * window_seconds, UTC
    )


@cache
def table_rows(tables: str, name: str) -> list[dict]:
    return pq.read_table(Path(tables, f"{name}.parquet")).to_pylist()


@cache
def warning_messages(tables: str) -> list[tuple[datetime, list[tuple]]]:
    """Return the arrival time and keys of each record on the warning topic."""
    records = (
        row for row in table_rows(tables, "topic_records") if row["topic"] == "test"
    )
    return [
        (row["arrived_at"], [key_of(e) for e in parse_json_objects(row["payload"])])
        for row in records
    ]


def iter_warning_keys(tables: str) -> Iterator[tuple]:
    return (key for _, keys in warning_messages(tables) for key in keys)


@cache
def streamed_names(tables: str) -> list[tuple[datetime, str | None]]:
    return [
        (row["arrived_at"], as_text(person.get("name")))
        for row in table_rows(tables, "person_lines")
        for person in parse_json_objects(row["line_text"])
    ]


def find_connected_components(cliques: Iterable[Iterable[Hashable]]) -> Iterator[tuple]:
    """Yield (node, smallest node in its component, component size) using a graph traversal."""
    cliques_by_node = defaultdict(list)
    for clique in map(list, cliques):
        for node in clique:
            cliques_by_node[node].append(clique)
    while cliques_by_node:
        component, stack = set(), [next(iter(cliques_by_node))]
        while stack:
            node = stack.pop()
            component.add(node)
            for clique in cliques_by_node.pop(node, ()):
                stack.extend(clique)
                clique.clear()
        min_node = min(component)
        yield from ((node, min_node, len(component)) for node in component)
