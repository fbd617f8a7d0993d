"""Text quality rules recorded as failure bitmasks, using only DataFrame functions.

``build_quality_ledger`` scans the corpus once, computes metrics for each text and sets one bit per
failed rule. Policies and ablations are bitwise operations on that mask, so evaluating a new policy
reads a few bytes per document and never rescans the corpus.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from barcast.functions.columns import let
from barcast.llm.frames import WORD, stored

REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"

# Common English insults. Several are harmless in isolation, so the rule checks their density.
INSULTS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "clown",
        "cretin",
        "disgusting",
        "dumbass",
        "idiot",
    ),
    *(
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "pathetic",
        "scum",
        "stupid",
        "trash",
        "worthless",
    ),
)

# Failure predicate for each rule, given a text's metrics. A rule's bit is its index in this dict,
# so append new rules at the end to keep persisted ledgers valid.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m.n_words < 20,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "symbol_heavy": lambda m: 10 * m.n_symbols > m.n_words,
    "odd_word_length": lambda m: ~m.word_chars.between(3 * m.n_words, 12 * m.n_words),
    "shouting": lambda m: 2 * m.n_capitals > m.n_letters,
    "few_letters": lambda m: 2 * m.n_letters < m.word_chars,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "mostly_bullets": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "trailing_off": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
    "abusive": lambda m: 250 * m.n_insults > m.n_words,
    "stuttering": lambda m: 100 * m.n_stutter_words > 30 * m.n_words,
}


def rules_to_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a text that fails any ``fatal`` rule or more than ``tolerated`` ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 1

    def __post_init__(self) -> None:
        if unknown := {*self.fatal, *self.minor} - set(RULES):
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    def accepts(self, failures: Column) -> Column:
        """Return whether a text with this failure bitmask passes the policy."""
        n_minor = bit_count(failures.bitwiseAND(rules_to_bitmask(self.minor)))
        return (failures.bitwiseAND(rules_to_bitmask(self.fatal)) == 0) & (
            n_minor <= self.tolerated
        )


BASE_POLICY = QualityPolicy("v1", ("too_few_words", "repeated_passages"))
PROSE_POLICY = QualityPolicy(
    "v2",
    (
        *BASE_POLICY.fatal,
        "symbol_heavy",
        "odd_word_length",
        "shouting",
        "few_letters",
        "stuttering",
    ),
    ("repeated_lines", "mostly_bullets", "trailing_off"),
)
CIVIL_PROSE_POLICY = QualityPolicy(
    "v3", (*PROSE_POLICY.fatal, "abusive"), PROSE_POLICY.minor
)
POLICIES = (BASE_POLICY, PROSE_POLICY, CIVIL_PROSE_POLICY)


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of words, in order. Each pass at most doubles the n-gram width."""

    def extend_ngrams(ngrams: Column, step: int) -> Column:
        def hash_pairs(values: Column) -> Column:
            shifted = F.slice(values, step + 1, size(values))
            return zip_with(values, shifted, lambda left, right: xxhash64(left, right))

        return let(ngrams, hash_pairs)

    ngrams, width = words, 1
    while step := min(width, REPEAT_WINDOW - width):
        ngrams, width = extend_ngrams(ngrams, step), width + step
    return F.slice(ngrams, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate ``key``, which must be their primary sort key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, index - 1)), key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    Most texts have no repeated window, which a distinct count of the hashes confirms without
    sorting. Otherwise, only windows with matching hashes are materialised as text and compared.
    """

    def pack_window(window_hash: Column, start: Column) -> Column:
        """Pack 32 hash bits and the start into a bigint, which sorts much faster than a struct."""
        return shiftleft(window_hash, 32) + start

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        text = array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def unique_width(start: Column, index: Column) -> Column:
            return least(lit(REPEAT_WINDOW), get(starts, index + 1) - start)

        return aggregate(
            transform(starts, unique_width), lit(0), lambda acc, x: acc + x
        )

    def count_from_hashes(hashes: Column) -> Column:
        candidates = _find_duplicates_by_key(
            transform(hashes, pack_window), lambda packed: shiftright(packed, 32)
        )
        repeated = _find_duplicates_by_key(
            transform(candidates, unpack_window), lambda window: window.text
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(sort_array(repeated.start), count_covered_words)
        )

    return let(_window_hashes(words), count_from_hashes)


def compute_text_metrics(text: Column, insults: Sequence[str] = INSULTS) -> Column:
    """Return a struct of counts for the text, ignoring lines without words. Null counts as empty."""
    text = coalesce(text, lit(""))
    insult_pattern = (
        rf"(?i)(?<!\p{{L}})(?:{'|'.join(map(re.escape, insults))})s?(?!\p{{L}})"
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_metrics(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        word_chars = length(array_join(words, ""))
        metrics = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches(SYMBOLS),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_letters": word_chars - count_matches(r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_bullet_lines": count_matching_lines(r"^\s*+[-*•]\s"),
            "n_ellipsis_lines": count_matching_lines(r"(?:\.\.\.|…)\s*+$"),
            "n_insults": count_matches(insult_pattern) if insults else lit(0),
            "n_stutter_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_metrics(words, lines)),
    )


def failure_bits(measurements: Column) -> Column:
    """Return the bitmask of failed rules for a text with the given metrics."""
    return sum(
        fails(measurements).cast("long") * rules_to_bitmask([rule])
        for rule, fails in RULES.items()
    )


def build_quality_ledger(
    docs: DataFrame, path: str | None = None, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Persist and return ``doc_id``, the metrics for ``text`` and the ``failures`` bitmask.

    Rows are evaluated independently, so duplicate rows and null ids each get an entry, and empty
    input gives an empty ledger. Null or empty text has all-zero metrics and fails ``too_few_words``.
    """
    # Explode a single-element array so the optimiser does not inline the metrics into every rule.
    metrics = docs.select(
        "doc_id", explode(array(compute_text_metrics(col("text"), insults))).alias("m")
    )
    ledger = metrics.select("doc_id", "m.*", failure_bits(col("m")).alias("failures"))
    return stored(ledger, "quality-ledger", path)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CIVIL_PROSE_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version and the list of ``failed_rules``."""
    failures = col("failures")
    failed_rules = [
        when(failures.bitwiseAND(rules_to_bitmask([rule])) != 0, rule) for rule in RULES
    ]
    return ledger.withColumns(
        {
            "kept": policy.accepts(failures),
            "policy": lit(policy.version),
            "failed_rules": array_compact(array(*failed_rules)),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Count, per policy and rule, the documents kept, failing the rule and recovered without it.

    The ledger is pre-aggregated to one count per distinct bitmask. An empty ledger gives no rows.
    """
    failures = col("failures")
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule).alias("rule"),
            (failures.bitwiseAND(rules_to_bitmask([rule])) != 0).alias("fails"),
            policy.accepts(failures).alias("kept"),
            policy.accepts(failures.bitwiseAND(~rules_to_bitmask([rule]))).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for rule in (*policy.fatal, *policy.minor)
    ]
    results = (
        ledger.groupBy("failures").count().select("count", inline(array(*ablations)))
    )
    return results.groupBy("policy", "rule").agg(
        expr("sum(count) AS n_documents"),
        expr("sum(if(kept, count, 0)) AS n_kept"),
        expr("sum(if(fails, count, 0)) AS n_failing"),
        expr("sum(if(kept_without AND NOT kept, count, 0)) AS n_regained"),
    )


def drop_rejected(
    docs: DataFrame,
    policy: QualityPolicy = CIVIL_PROSE_POLICY,
    insults: Sequence[str] = INSULTS,
) -> DataFrame:
    """Return the rows that pass the policy, unchanged, in a single scan with no shuffle."""
    return docs.filter(
        let(
            let(compute_text_metrics(col("text"), insults), failure_bits),
            policy.accepts,
        )
    )
