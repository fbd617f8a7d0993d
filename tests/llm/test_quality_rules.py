import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from barcast.llm import jobs
from barcast.llm.quality_rules import (
    CIVIL_PROSE_POLICY,
    INSULTS,
    POLICIES,
    RULES,
    QualityPolicy,
    compute_rule_ablations,
    apply_policy,
    build_quality_ledger,
    drop_rejected,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)

CLEAN_TEXT = generate_text("clean", 120)
# Synthetic test data: one text per rule, built to violate that rule.
FAILING_TEXTS_BY_RULE = {
    "too_few_words": generate_text("short", 19),
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "symbol_heavy": CLEAN_TEXT.replace(" ", "## "),
    "odd_word_length": CLEAN_TEXT.replace(" ", "", 100),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": " ".join(str(1000 + number) for number in range(50)),
    "repeated_lines": CLEAN_TEXT.replace("\n", "\nRead more\n"),
    "mostly_bullets": "- " + CLEAN_TEXT.replace("\n", "\n- "),
    "trailing_off": CLEAN_TEXT.replace("\n", "...\n"),
    "abusive": f"{CLEAN_TEXT} you Stupid idiots!",
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
}


def compute_text_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def spoilt(spark):
    two_minor_failures_text = "- " + CLEAN_TEXT.replace("\n", "...\n- ")
    return make_documents_df(
        spark,
        enumerate(
            [*FAILING_TEXTS_BY_RULE.values(), two_minor_failures_text, CLEAN_TEXT]
        ),
    )


def test_text_metrics_match_brute_force(spark, small_dir):
    overlapping_texts = [
        "a " * 8,
        "a " * 9,
        "1 2 3 4 5 6 7 8 x 1 2 3 4 5 6 7 8 9 y 2 3 4 5 6 7 8 9",
    ]
    rows = with_edge_case_rows(
        [*EDGE_CASE_TEXTS, *overlapping_texts]
    ) + read_sample_rows(small_dir, "documents", "doc_id", "text")
    ledger_df = build_quality_ledger(make_documents_df(spark, rows))
    assert_same_rows(
        ledger_df.select(ledger_df.columns[:6]),
        [(i, *compute_text_metrics(text)) for i, text in rows],
    )


def test_each_rule_sets_its_failure_bit_and_policy_applies_severity(spoilt):
    verdicts = sorted(apply_policy(build_quality_ledger(spoilt)).collect())
    assert list(FAILING_TEXTS_BY_RULE) == list(RULES)
    for bit, (rule, verdict) in enumerate(zip(RULES, verdicts)):
        assert verdict.failures >> bit & 1 and rule in verdict.failed_rules
        assert verdict.kept == (rule in CIVIL_PROSE_POLICY.minor)
    assert (verdicts[-2].failed_rules, verdicts[-2].kept) == (
        ["mostly_bullets", "trailing_off"],
        False,
    )
    assert (verdicts[-1].failures, verdicts[-1].kept) == (0, True)
    assert_same_rows(
        drop_rejected(spoilt).select("doc_id"), [v[:1] for v in verdicts if v.kept]
    )


def test_ablations_from_saved_ledger_match_policies_with_rule_removed(
    spark, spoilt, tmp_path
):
    build_quality_ledger(spoilt, str(tmp_path / "ledger"))
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    failures_per_doc = [
        set(row.failed_rules) for row in apply_policy(ledger_df).collect()
    ]

    def count_accepted(policy, excluded_rule=None):
        remaining_failures = (rules - {excluded_rule} for rules in failures_per_doc)
        return sum(
            not f & set(policy.fatal) and len(f & set(policy.minor)) <= 1
            for f in remaining_failures
        )

    expected = [
        (
            policy.version,
            rule,
            len(failures_per_doc),
            count_accepted(policy),
            sum(rule in f for f in failures_per_doc),
            count_accepted(policy, rule) - count_accepted(policy),
        )
        for policy in POLICIES
        for rule in policy.fatal + policy.minor
    ]
    assert_same_rows(compute_rule_ablations(ledger_df), expected)


def test_verdicts_match_labels(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, sample_dir).collect()
    }
    for row in verdicts.values():
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    for doc_id, is_high_quality, is_toxic in read_sample_rows(
        sample_dir, "labels", "doc_id", "quality", "toxic"
    ):
        verdict = verdicts[doc_id]
        # Some documents labeled toxic use no blocklisted words, so the rule cannot detect them.
        if not is_high_quality or (
            is_toxic and set(INSULTS) & set(texts[doc_id].split())
        ):
            assert not verdict.kept
        elif not is_toxic:
            assert verdict.kept or verdict.base_failed


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="no_such_rule"):
        QualityPolicy("v9", ("no_such_rule",))


@pytest.mark.parametrize("all_hashes_collide", [False, True])
def test_repeated_ngram_word_counts_are_exact(spark, monkeypatch, all_hashes_collide):
    if all_hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda *_: lit(-1).cast("long"))
    rng, words = random.Random(5), ["a", "b", "ab"]
    rows = [
        (size, " ".join(rng.choices(words[: 2 + size % 2], k=size)))
        for size in range(150)
    ]
    ledger_df = build_quality_ledger(make_documents_df(spark, rows)).select(
        "doc_id", "n_repeat_words"
    )
    assert_same_rows(
        ledger_df, [(i, compute_text_metrics(text)[-1]) for i, text in rows]
    )
