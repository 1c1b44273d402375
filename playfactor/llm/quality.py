"""Rule-based quality filtering. Texts are read once; policies and ablations reuse a bitmask."""

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from playfactor.llm.batches import map_texts
from playfactor.llm.columns import temp_column_name

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_digits",
    "n_sentence_ends",
)

# Failure condition per rule. Bits are assigned by position, so only append new rules to keep
# stored bitmasks valid.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "shouting": "100 * n_upper > 50 * word_chars",
    "many_digits": "100 * n_digits > 50 * word_chars",
    "some_symbols": "100 * n_symbols > 10 * n_words",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "no_sentences": "n_sentence_ends = 0",
    "many_words": "n_words > 100000",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}

_SYMBOLS = b"#*$%&|<>"
_SENTENCE_TERMINATORS = b".!?"
# Bytes that do not start a word character: whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents that fail any ``fatal`` rule or more than ``tolerated`` ``minor`` rules.

    Published versions are immutable so that earlier filtering runs stay reproducible.
    """

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def __post_init__(self) -> None:
        if unknown := {*self.fatal, *self.minor} - RULES.keys():
            raise ValueError(
                f"unknown rules {sorted(unknown)}; choose from {', '.join(RULES)}"
            )

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with the given failure bitmask passes this policy."""
        n_minor = bit_count(failures.bitwiseAND(_rule_bitmask(self.minor)))
        return (failures.bitwiseAND(_rule_bitmask(self.fatal)) == 0) & (
            n_minor <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, ("few_words", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    (*BASE_POLICY.fatal, "many_symbols", "shouting", "many_digits"),
    ("repeated_lines", "short_words", "long_words", "some_symbols", "no_sentences"),
    tolerated=1,
)
STRICT_POLICY = QualityPolicy(3, tuple(RULES))
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def evaluate_rules(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the key, quality metrics and ``failures`` bitmask (one bit per rule) for each row.

    Words are split on ASCII whitespace. Lines are split on line feeds, ignoring blank lines.
    ``word_chars`` counts code points, ``n_dup_lines`` counts duplicates of an earlier line, and
    ``n_repeat_words`` counts words covered by a repeated trigram. Null is treated as empty, with
    all metrics 0. Rows are evaluated independently regardless of key, and other columns are
    ignored. Texts are never truncated, and empty input returns no rows.
    """
    metrics = map_texts(
        lambda texts: [_measure_text(text) for text in texts.to_pylist()],
        ", ".join(f"{name} bigint" for name in MEASUREMENTS),
    )
    failures_expr = " | ".join(
        f"IF({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    metrics_df = docs.select(key, metrics.alias("measured")).select(key, "measured.*")
    return metrics_df.withColumn("failures", expr(failures_expr))


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and the names of all ``failed_rules`` to the rule results."""
    failures = col("failures")
    failed_rules = (
        when(failures.bitwiseAND(bit) != 0, name) for name, bit in RULE_BITS.items()
    )
    return rule_results.withColumns(
        {
            "kept": policy.keeps(failures),
            "policy_version": lit(policy.version),
            "failed_rules": array_compact(array(*failed_rules)),
        }
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the documents that pass the policy, preserving all columns. Requires no shuffle."""
    row_col = temp_column_name(docs)
    rule_results = evaluate_rules(
        docs.select(struct("*").alias(row_col), "text"), key=row_col
    )
    return rule_results.where(policy.keeps(col("failures"))).select(f"{row_col}.*")


def compute_ablations(
    rule_results: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Measure the impact of each rule under each policy, using totals per distinct bitmask.

    For each ``policy_version`` and ``rule``, count the documents the policy keeps, the documents
    that fail the rule, and the documents and words recovered by disabling only that rule.
    ``implied_failures`` is the bitmask of other rules that fail whenever this one does. Empty
    input returns no rows.
    """
    failures = col("failures")
    n_docs = col("n_docs")
    n_words = col("n_words")
    mask_totals = rule_results.groupBy(failures).agg(
        count("*").alias("n_docs"), F.sum(n_words).alias("n_words")
    )
    rules = array(
        *(struct(lit(name), lit(bit).cast("long")) for name, bit in RULE_BITS.items())
    )
    mask_totals = mask_totals.select("*", inline(rules).alias("rule", "bit"))
    ablated_mask = failures.bitwiseAND(bitwise_not("bit"))
    outcomes = (
        struct(lit(p.version), p.keeps(failures), p.keeps(ablated_mask))
        for p in policies
    )
    ablations = mask_totals.select(
        "*", inline(array(*outcomes)).alias("policy_version", "kept", "freed")
    )
    fails_rule = failures != ablated_mask
    is_recovered = col("freed") & ~col("kept")
    return ablations.groupBy("policy_version", "rule").agg(
        F.sum(n_docs * col("kept").cast("int")).alias("n_kept"),
        F.sum(n_docs * fails_rule.cast("int")).alias("n_failed"),
        F.sum(n_docs * is_recovered.cast("int")).alias("n_regained"),
        F.sum(n_words * is_recovered.cast("int")).alias("words_regained"),
        bit_and(when(fails_rule, ablated_mask)).alias("implied_failures"),
    )


def _rule_bitmask(rules: Sequence[str]) -> int:
    return sum(RULE_BITS[name] for name in set(rules))


def _measure_text(text: bytes) -> dict[str, int]:
    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text) - count_bytes(_NON_WORD_BYTES),
        "n_symbols": count_bytes(_SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": len(lines),
        "n_upper": count_bytes(string.ascii_uppercase.encode()),
        "n_digits": count_bytes(string.digits.encode()),
        "n_sentence_ends": count_bytes(_SENTENCE_TERMINATORS),
    }


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return 3 + sum(
        min(3, next_start - start) for start, next_start in zip(starts, starts[1:])
    )
