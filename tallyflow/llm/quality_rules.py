"""Heuristic document quality rules, with results recorded as a failure bitmask.

The texts are scanned once to build a ledger of per-document metrics, with one bit per failed rule.
A policy is a mask over those bits, so changing the policy, comparing versions or running a rule
ablation needs only bitwise operations on the ledger. Uses only built-in Spark SQL functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.documents import (
    WORD_PATTERN,
    alias_passthrough_columns,
    let,
    sanitize_text,
    restore_columns,
)

_DOUBLINGS = 3
WINDOW_WORDS = 2**_DOUBLINGS


@dataclass(frozen=True)
class Rule:
    """A failure predicate on the metrics. Bits are never reused, so old ledgers stay readable."""

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "few_words", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(5, "few_letters", "100 * n_letters < 50 * word_chars"),
    Rule(6, "mostly_capitals", "100 * n_capitals > 60 * n_letters"),
    Rule(7, "tiny_vocabulary", "n_distinct_words * n_distinct_words < n_words"),
    Rule(8, "mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(9, "many_ellipses", "100 * n_ellipsis_lines > 30 * n_lines"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bit_by_name = {rule.name: rule.bit for rule in RULES}
        return sum(1 << bit_by_name[name] for name in set(self.rules))

    def extended(self, version: str, *rules: str) -> "Policy":
        return Policy(version, (*self.rules, *rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        return F.col("failure_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("base-1", ("few_words", "repeated_passages"))
STANDARD_POLICY = BASE_POLICY.extended(
    "standard-1",
    "many_symbols",
    "repeated_lines",
    "odd_word_length",
    "few_letters",
    "mostly_capitals",
    "tiny_vocabulary",
)
PROSE_POLICY = STANDARD_POLICY.extended("prose-1", "mostly_bullets", "many_ellipses")
POLICIES = (BASE_POLICY, STANDARD_POLICY, PROSE_POLICY)


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window by combining adjacent spans, doubling their width at each step."""

    def double_width(width: int) -> Callable[[Column], Column]:
        def combine(left: Column, right: Column) -> Column:
            return F.shiftleft(left, width).bitwiseXOR(right)

        return lambda spans: F.zip_with(
            spans, F.slice(spans, width + 1, F.size(spans)), combine
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for step in range(_DOUBLINGS):
        hashes = let(hashes, double_width(2**step))
    return F.slice(hashes, 1, F.size(words) - WINDOW_WORDS + 1)


def _filter_duplicate_starts(
    starts: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the positions in ``starts`` whose key occurs more than once."""

    def find_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["key"].isin(
                *(F.get(sorted_entries, index + step)["key"] for step in (-1, 1))
            )

        return F.filter(sorted_entries, is_duplicate)["start"]

    entries = F.transform(
        starts, lambda i: F.struct(key_fn(i).alias("key"), i.alias("start"))
    )
    return let(F.sort_array(entries), find_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, which must be in ascending order."""

    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(WINDOW_WORDS))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows, comparing window text only where hashes match."""

    def count(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes))
        candidates = _filter_duplicate_starts(starts, lambda i: F.element_at(hashes, i))
        duplicates = _filter_duplicate_starts(
            candidates, lambda i: F.concat_ws(" ", F.slice(words, i, WINDOW_WORDS))
        )
        has_candidates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_candidates, let(F.sort_array(duplicates), _count_covered_words)
        ).otherwise(0)

    return F.when(
        F.size(words) > WINDOW_WORDS, let(_window_hashes(words), count)
    ).otherwise(0)


def _build_metrics_struct(
    words: Column, lines: Column, filtered_text: Column
) -> Column:
    def count_chars(char_class: str) -> Column:
        return F.length(
            F.concat_ws(
                "", F.regexp_extract_all(filtered_text, F.lit(f"{char_class}+"), 0)
            )
        )

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = F.rtrim(F.replace(line, F.lit("\r")))
        return trimmed.endswith("...") | trimmed.endswith("…")

    word_chars = F.length(F.concat_ws("", words))
    counts = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_letters": word_chars - count_chars(r"[^a-z\s\p{L}\p{M}]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _compute_metrics(text: Column) -> Column:
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Strip lowercase letters and spaces: they are most of the text and match no counted class.
    filtered_text = F.regexp_replace(text, r"[a-z ]+|[\p{Ll}\p{Lo}]+", "")
    parts = F.struct(
        words.alias("words"), lines.alias("lines"), filtered_text.alias("unusual")
    )
    return let(
        parts,
        lambda part: _build_metrics_struct(
            part["words"], part["lines"], part["unusual"]
        ),
    )


def _with_ledger_columns(df: DataFrame) -> DataFrame:
    # A generator stops the optimizer from inlining the metric expressions in each rule and filter.
    metrics_df = df.select(
        "*", F.inline(F.array(let(sanitize_text("text"), _compute_metrics)))
    )
    bits = (F.shiftleft(F.expr(rule.fails_if).cast("long"), rule.bit) for rule in RULES)
    return metrics_df.withColumn("failure_bits", sum(bits))


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the quality metrics and ``failure_bits`` for every row, without a shuffle.

    Words are delimited by ASCII whitespace, and lines without a word are ignored. For null or
    empty text, all metrics are 0 and only ``few_words`` fails.
    """
    return _with_ledger_columns(docs.select("doc_id", "text")).drop("text")


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``kept`` flag and ``policy`` version columns to a ledger."""
    return ledger.withColumns({"kept": policy.keeps(), "policy": F.lit(policy.version)})


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return rows that pass the policy, with all columns. Rows are evaluated independently."""
    return restore_columns(
        _with_ledger_columns(alias_passthrough_columns(docs)).filter(policy.keeps()),
        docs,
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of toggling each ``rule`` in each ``policy``.

    ``n_failed`` counts documents that fail the rule, and ``n_kept`` those that pass the policy.
    ``n_kept_if_toggled`` counts those that would pass with the rule toggled, and
    ``words_at_stake`` is the total word count of the documents whose outcome would change.
    """
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("n"), F.sum("n_words").alias("words")
    )
    cases = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule.name).alias("rule"),
            F.lit(rule.name in policy.rules).alias("in_policy"),
            F.lit(policy.mask).cast("long").alias("mask"),
            F.lit(1 << rule.bit).cast("long").alias("bit"),
        )
        for policy in policies
        for rule in RULES
    ]
    return (
        bitmask_counts.select("*", F.inline(F.array(*cases)))
        .groupBy("policy", "rule", "in_policy")
        .agg(
            F.expr("sum(if(failure_bits & bit != 0, n, 0)) AS n_failed"),
            F.expr("sum(if(failure_bits & mask = 0, n, 0)) AS n_kept"),
            F.expr(
                "sum(if(failure_bits & (mask ^ bit) = 0, n, 0)) AS n_kept_if_toggled"
            ),
            F.expr(
                "sum(if(failure_bits & (mask | bit) = bit, words, 0)) AS words_at_stake"
            ),
        )
    )
