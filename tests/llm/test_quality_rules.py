import random

from tallyflow.llm import queries
from tallyflow.llm.quality_rules import (
    BASE_POLICY,
    POLICIES,
    RULES,
    compute_ablations,
    apply_policy,
    build_ledger,
    filter_by_policy,
)
from tallyflow.llm.sql import QUALITY_MEASUREMENTS_SQL
from tests.comparing import assert_rows_equal, collect_rows, query_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_paragraphs,
    prose,
    add_clashing_columns,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_TEXT = make_paragraphs(7, 4)

# Synthetic low-quality texts that each fail exactly one rule.
FAILING_TEXTS_BY_RULE = {
    "few_words": " ".join(prose(0, 19)),
    "repeated_passages": " ".join(prose(0, 30) * 2),
    "many_symbols": " ".join(f"{word}#" for word in prose(0, 30)),
    "repeated_lines": CLEAN_TEXT + "\nread on" * 4,
    "odd_word_length": " ".join(word * 6 for word in prose(0, 30)),
    "few_letters": " ".join(str(1000 + i) for i in range(30)),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "tiny_vocabulary": " ".join(random.Random(0).choices(prose(0, 9), k=100)),
    "mostly_bullets": "\n".join(f"• {line}" for line in CLEAN_TEXT.split("\n")),
    "many_ellipses": CLEAN_TEXT.replace("\n", "...\r\n"),
}


def test_metrics_match_brute_force(spark):
    choices = random.Random(0).choices
    repetitive_texts = [
        "".join(choices(["a ", "b ", "a\n"], [9, 2, 1], k=size)) for size in range(70)
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate([*repetitive_texts, *FAILING_TEXTS_BY_RULE.values()]),
    ]
    ledger = build_ledger(documents(spark, rows)).select("doc_id", *METRIC_COLUMNS)
    assert_rows_equal(
        ledger,
        [(doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_sets_its_own_failure_bit(spark):
    rows = [(rule.bit, FAILING_TEXTS_BY_RULE[rule.name]) for rule in RULES] + [
        (-1, CLEAN_TEXT),
        (-2, None),
    ]
    ledger = build_ledger(documents(spark, rows))
    expected_bits = [(rule.bit, 1 << rule.bit) for rule in RULES] + [(-1, 0), (-2, 1)]
    assert_rows_equal(ledger.select("doc_id", "failure_bits"), expected_bits)
    rejected_df = (
        apply_policy(ledger, BASE_POLICY).filter("NOT kept").select("doc_id", "policy")
    )
    assert_rows_equal(rejected_df, [(doc_id, "base-1") for doc_id in (0, 1, -2)])


def test_ablations_match_toggling_each_policy_rule(spark, corpus):
    ledger = build_ledger(
        documents(spark, [*corpus, *enumerate(FAILING_TEXTS_BY_RULE.values())])
    )
    entries = collect_rows(ledger.select("failure_bits", "n_words"))

    def get_passing_word_counts(mask: int) -> list[int]:
        return [n_words for bits, n_words in entries if not bits & mask]

    expected = []
    for policy in POLICIES:
        for rule in RULES:
            baseline = get_passing_word_counts(policy.mask)
            toggled = get_passing_word_counts(policy.mask ^ 1 << rule.bit)
            n_failed = len(entries) - len(get_passing_word_counts(1 << rule.bit))
            counts = (
                n_failed,
                len(baseline),
                len(toggled),
                abs(sum(baseline) - sum(toggled)),
            )
            expected.append(
                (policy.version, rule.name, rule.name in policy.rules, *counts)
            )
    assert_rows_equal(compute_ablations(ledger), expected)


def test_filter_preserves_columns_and_computes_metrics_once_without_udfs(spark, capsys):
    passing_rows = [
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (None, FAILING_TEXTS_BY_RULE["mostly_bullets"]),
    ]
    docs = documents(
        spark, [*passing_rows, (2, None), (3, FAILING_TEXTS_BY_RULE["many_symbols"])]
    )
    filtered_df = filter_by_policy(docs)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df, add_clashing_columns(passing_rows))
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("[#*$%&|<>]") == 1
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_query_matches_reference_sql(spark, corpus_tables):
    ledger = queries.quality_ledger(spark, str(corpus_tables))
    assert ledger.columns[:8] == ["doc_id", *METRIC_COLUMNS, "base_failed", "kept"]
    expected = query_rows(QUALITY_MEASUREMENTS_SQL, corpus_tables)
    assert_rows_equal(ledger.select(ledger.columns[:7]), expected)
    assert ledger.filter("base_failed AND kept").isEmpty()


def test_empty_input_returns_no_ablations(spark):
    assert_rows_equal(compute_ablations(build_ledger(documents(spark, []))), [])
