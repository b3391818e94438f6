import re
from collections import Counter

import pytest

from aislewise.llm import queries
from aislewise.llm.quality_rules import (
    RULE_BITS,
    MINIMAL_POLICY,
    STANDARD_POLICY,
    STRICT_POLICY,
    QualityPolicy,
    apply_policy,
    drop_rejected,
    compute_rule_ablations,
    evaluate_quality_rules,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_words,
    uses_python_udf,
    add_conflicting_columns,
    split_words,
)

MEASURES = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
CLEAN_TEXT = " ".join(generate_words(80, seed=1))


def reference_measures(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_measures_match_reference_for_edge_cases_duplicates_and_long_texts(spark):
    long_text = " ".join(generate_words(60_000, seed=2) + ["again"] * 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c x a b c",
        "a a a a",
        "a a a",
        "ab c d a bc d",
        "x\n \n \nx\nx \nx",
        "<#>|",
        long_text,
    ]
    rows = [*enumerate(texts), (None, CLEAN_TEXT), (4, "one"), (4, "same id")]
    evaluated_df = evaluate_quality_rules(
        add_conflicting_columns(documents(spark, rows))
    )
    assert to_multiset(evaluated_df, *MEASURES) == Counter(
        reference_measures(*row) for row in rows
    )
    assert not uses_python_udf(evaluated_df)


def test_quality_verdicts_match_reference_and_labels(spark, folder, corpus):
    verdicts_df = queries.quality_verdicts(spark, folder)
    assert to_multiset(verdicts_df, *MEASURES) == Counter(
        reference_measures(row.doc_id, row.text) for row in corpus
    )
    assert verdicts_df.where(
        "base_failed <> (n_words < 50 OR 2 * n_repeat_words > n_words)"
    ).isEmpty()
    assert verdicts_df.where("base_failed AND kept").isEmpty()
    labels_df = queries.read_table(spark, folder, "labels")
    confusion_matrix = to_multiset(
        verdicts_df.where("NOT base_failed").join(labels_df, "doc_id"),
        "quality",
        "kept",
    )
    assert confusion_matrix[1, True] >= 20 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_each_rule_flags_only_its_own_violation(spark):
    words = generate_words(120, seed=3)
    lines = [" ".join(words[start : start + 12]) for start in range(0, 120, 12)]
    # Each synthetic text violates exactly one rule.
    failing_text_by_rule = {
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words[:30] * 2),
        "many_symbols": "# ".join(words),
        "shouting": CLEAN_TEXT.upper(),
        "few_letters": " ".join(str(number) for number in range(1000, 1100)),
        "odd_word_length": " ".join(word * 8 for word in words),
        "some_repeated_lines": "\nmenu\n".join(lines),
        "bullet_list": "\n".join(f"- {line}" for line in lines),
        "teasers": "...\n".join(lines),
    }
    evaluated_df = evaluate_quality_rules(
        documents(spark, [*failing_text_by_rule.values(), " ".join(words[:50])])
    )
    assert [
        row.failed_rules
        for row in apply_policy(evaluated_df, STRICT_POLICY).orderBy("doc_id").collect()
    ] == [
        *([rule] for rule in failing_text_by_rule),
        [],
    ]
    kept_counts = [
        apply_policy(evaluated_df, policy).where("kept").count()
        for policy in (MINIMAL_POLICY, STANDARD_POLICY, STRICT_POLICY)
    ]
    assert kept_counts == [8, 4, 1]


def test_ablations_are_computed_from_failure_bitmask(spark):
    short_bit, shouting_bit, bullets_bit, teasers_bit = (
        RULE_BITS[rule] for rule in ("too_short", "shouting", "bullet_list", "teasers")
    )
    rows = [
        (0, 100),
        (short_bit, 10),
        (short_bit, 20),
        (short_bit | shouting_bit, 5),
        (bullets_bit, 60),
        (bullets_bit | teasers_bit, 70),
    ]
    evaluated_df = spark.createDataFrame(rows, "failures long, n_words long")
    ablations = {
        row[0]: row[1:] for row in compute_rule_ablations(evaluated_df).collect()
    }
    assert ablations["too_short"] == (3, 2, 30, 0)
    assert ablations["shouting"] == (1, 0, 0, short_bit)
    assert ablations["bullet_list"] == (2, 1, 70, 0)
    assert ablations["teasers"] == (1, 1, 70, bullets_bit)
    assert ablations["repetitive"] == (0, 0, 0, None)


def test_drop_rejected_preserves_columns_and_duplicates(spark):
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [
                (1, CLEAN_TEXT),
                (1, CLEAN_TEXT),
                (None, CLEAN_TEXT),
                (1, "short"),
                (2, None),
            ],
        )
    )
    assert to_multiset(drop_rejected(docs_df)) == to_multiset(
        docs_df.where(docs_df.text == CLEAN_TEXT)
    )


def test_empty_input(spark):
    evaluated_df = evaluate_quality_rules(documents(spark, []))
    assert (
        apply_policy(evaluated_df).isEmpty()
        and compute_rule_ablations(evaluated_df).isEmpty()
    )


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="too_dull"):
        QualityPolicy("draft", required=("too_dull",))
