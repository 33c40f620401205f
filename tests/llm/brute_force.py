"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(tokens: Sequence, size: int) -> set:
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, 1))
        if tokens
    }


def word_shingles(text: str | None, size: int) -> set:
    return shingles([word.encode().lower() for word in words(text)], size)


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return, for each node, the smallest node in its connected component."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]


def cluster_by_similarity(sets: Sequence[set], min_percent: int = 80) -> list[int]:
    def meets_jaccard_threshold(a: set, b: set) -> bool:
        passes_size_filter = (
            0 < min_percent * max(len(a), len(b)) <= 100 * min(len(a), len(b))
        )
        return passes_size_filter and 100 * (overlap := len(a & b)) >= min_percent * (
            len(a) + len(b) - overlap
        )

    pairs = combinations(range(len(sets)), 2)
    return find_connected_components(
        len(sets),
        ((a, b) for a, b in pairs if meets_jaccard_threshold(sets[a], sets[b])),
    )


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, their characters, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
