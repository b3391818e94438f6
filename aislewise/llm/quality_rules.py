"""Rule-based quality filtering: compute text metrics once, then apply policies to the stored failure bitmask.

Changing a policy or running a rule ablation therefore never rescans the text. Everything runs in the JVM,
and only the counts per bitmask are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.frames import with_columns_once, text_or_empty, unpack_row, pack_row

WINDOW_WORDS = 3

# Failure condition for each rule, as SQL over the document metrics. A rule's index here is its bit position, and
# stored results depend on it: append new rules at the end, and use a new name when changing a threshold.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "few_letters": "100 * n_non_letters > 50 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "mostly_repeated_lines": "100 * n_dup_lines > 70 * n_lines",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "100 * n_ellipsis_lines > 30 * n_lines",
    "too_long": "n_words > 100000",
}
RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A document is kept if it fails no `required` rule and at most `tolerance` of the `advisory` ones."""

    version: str
    required: tuple[str, ...]
    advisory: tuple[str, ...] = ()
    tolerance: int = 0

    def __post_init__(self):
        if unknown_rules := set(self.rules) - set(RULES):
            raise ValueError(
                f"policy {self.version} names unknown rules: {sorted(unknown_rules)}"
            )

    @property
    def rules(self) -> tuple[str, ...]:
        return self.required + self.advisory

    def keeps(self, failures: Column) -> Column:
        passes_required = failures.bitwiseAND(_build_rule_mask(self.required)) == 0
        return passes_required & (
            F.bit_count(failures.bitwiseAND(_build_rule_mask(self.advisory)))
            <= self.tolerance
        )


MINIMAL_POLICY = QualityPolicy("minimal-1", required=("too_short", "repetitive"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    required=(
        *MINIMAL_POLICY.required,
        "many_symbols",
        "shouting",
        "few_letters",
        "odd_word_length",
        "mostly_repeated_lines",
    ),
    advisory=("some_repeated_lines", "bullet_list", "teasers", "too_long"),
    tolerance=1,
)
STRICT_POLICY = QualityPolicy("strict-1", required=STANDARD_POLICY.rules)


def _build_rule_mask(rules: Sequence[str]) -> int:
    return sum(RULE_BITS[rule] for rule in set(rules))


def _count_characters(character_class: str) -> Column:
    return F.length("text") - F.length(
        F.regexp_replace("text", f"{character_class}+", "")
    )


def _count_lines(pattern: str) -> Column:
    return F.size(F.filter("lines", lambda line: line.rlike(pattern)))


def _with_repeat_starts(df: DataFrame) -> DataFrame:
    """Add `starts`, the sorted start indices of the n-grams in `words` that occur more than once.

    Sorting the n-grams by a 64-bit hash makes duplicates adjacent, so the cost is O(n log n) in the word count.
    """
    words, ngrams = F.col("words"), F.col("windows")

    def hash_ngram(start: Column) -> Column:
        ngram_hash = F.xxhash64(
            *(words[start + offset] for offset in range(WINDOW_WORDS))
        )
        return F.struct(ngram_hash.alias("hash"), start.alias("start"))

    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_ngram = F.get(ngrams, index - 1)
        next_ngram = F.get(ngrams, index + 1)
        return (ngram["hash"] == prev_ngram["hash"]) | (
            ngram["hash"] == next_ngram["hash"]
        )

    last_start = F.size(words) - WINDOW_WORDS
    all_starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array().cast("array<int>")
    )
    ngrams_df = df.withColumn(
        "windows", F.sort_array(F.transform(all_starts, hash_ngram))
    )
    return ngrams_df.withColumn(
        "starts", F.sort_array(F.filter(ngrams, is_duplicate)["start"])
    )


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return `passthrough_col`, the text metrics and the `failures` bitmask for each row."""
    texts_df = docs.select(passthrough_col, text_or_empty())
    split_cols = {
        "words": F.array_remove(F.split("text", r"\s+"), ""),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")),
    }
    repeat_word_increments = F.transform(
        "starts",
        lambda start, index: F.least(
            start - F.get("starts", index - 1), F.lit(WINDOW_WORDS)
        ),
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": _count_characters("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.aggregate(
            repeat_word_increments, F.lit(0), lambda acc, x: acc + x
        ),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_non_letters": _count_characters(r"[^\p{L}\s\p{M}]"),
        "n_lines": F.size("lines"),
        "n_bullet_lines": _count_lines(r"^\s*+[-*•]\s"),
        "n_ellipsis_lines": _count_lines(r"(?:\.\.\.|…)\s*+$"),
    }
    metrics_df = _with_repeat_starts(texts_df.withColumns(split_cols)).select(
        texts_df.columns[0],
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
    )
    failures = sum(
        F.expr(condition).cast("long") * RULE_BITS[rule]
        for rule, condition in RULES.items()
    )
    return with_columns_once(metrics_df, failures=failures)


def evaluate_quality_rules(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, full-text metrics and a `failures` bitmask with one bit set per failed rule.

    Words are split on ASCII whitespace, and blank lines are ignored. `n_dup_lines` counts lines that duplicate an
    earlier line. `n_repeat_words` counts words covered by a repeated trigram, including its first occurrence.

    Null text is treated as empty: all metrics are zero and it fails `too_short`. Rows are evaluated independently, so
    duplicate rows and null ids each get a result. Other columns are ignored, and empty input returns no rows.
    """
    return _evaluate_rules(docs, F.col("doc_id"))


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the `kept` flag, the `policy` version and that policy's `failed_rules` to the rule results."""
    failures = F.col("failures")
    failed_rules = (
        F.when(failures.bitwiseAND(RULE_BITS[rule]) != 0, rule) for rule in policy.rules
    )
    return rule_results.withColumns(
        {
            "kept": policy.keeps(failures),
            "policy": F.lit(policy.version),
            "failed_rules": F.array_compact(
                F.array(*failed_rules).cast("array<string>")
            ),
        }
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Measure the effect of removing each rule from a policy, using counts per failure bitmask.

    For each `rule`, return the number of failing documents, the additional documents and words kept without it, and
    `always_with`, a bitmask of the other rules that fail whenever it does. Empty input returns no rows.
    """
    mask_counts_df = rule_results.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_bits = F.map_from_arrays(
        F.lit(list(policy.rules)), F.lit([RULE_BITS[rule] for rule in policy.rules])
    )
    failures = F.col("failures")
    other_failures = failures.bitwiseAND(F.bitwise_not("bit"))
    fails_rule = other_failures != failures
    is_regained = policy.keeps(other_failures) & ~policy.keeps(failures)
    return (
        mask_counts_df.select("*", F.explode(rule_bits).alias("rule", "bit"))
        .groupBy("rule")
        .agg(
            F.sum(F.when(fails_rule, F.col("documents")).otherwise(0)).alias(
                "failed_documents"
            ),
            F.sum(F.when(is_regained, F.col("documents")).otherwise(0)).alias(
                "regained_documents"
            ),
            F.sum(F.when(is_regained, F.col("words")).otherwise(0)).alias(
                "regained_words"
            ),
            F.bit_and(F.when(fails_rule, other_failures)).alias("always_with"),
        )
    )


def drop_rejected(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Filter `docs` to rows whose `evaluate_quality_rules` result passes the policy, preserving all columns."""
    return unpack_row(
        apply_policy(_evaluate_rules(docs, pack_row()), policy).where("kept")
    )
