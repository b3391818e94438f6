import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aislewise.llm import queries
from aislewise.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    to_multiset,
    documents,
    add_conflicting_columns,
)


def reference_line_dedup(
    rows: list[tuple], min_documents: int, keep_first: bool = False
) -> dict[tuple, list[str]]:
    """Return the lines retained for each distinct row after line deduplication."""

    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    lines_by_row = {
        row: (row[1] or "").split("\n")
        for row in sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
    }
    doc_counts = Counter(
        line_key
        for lines in lines_by_row.values()
        for line_key in set(map(normalize, lines))
        if line_key
    )
    seen = set()
    retained_lines = {row: [] for row in lines_by_row}
    for row, lines in lines_by_row.items():
        for line in lines:
            if doc_counts[normalize(line)] < min_documents or (
                keep_first and normalize(line) not in seen
            ):
                retained_lines[row].append(line)
            seen.add(normalize(line))
    return retained_lines


@pytest.mark.parametrize("keep_first", [False, True])
def test_deduplicates_frequent_line_spanning_range_partitions(
    spark, settings, keep_first
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [
        f"Home\nown {n}\n\n  HOME\t\r\npair {n // 2}\ntrio {n // 3}\nÉté {n % 2}\nhome"
        for n in range(60)
    ]
    texts += [
        "été 0",
        "home",
        "twice\ntwice\ntwice",
        "\n".join(f"line {n}\nhome" for n in range(20_000)),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (None, "no id\nhome"),
        *[(500, "repeated row\nhome")] * 4,
    ]
    retained_lines = reference_line_dedup(rows, 3, keep_first)
    expected = Counter(
        (row[0], row[1] and "\n".join(retained_lines[row])) for row in rows
    )
    assert (
        to_multiset(drop_repeated_lines(documents(spark, rows), 3, keep_first))
        == expected
    )


def test_bitmaps_store_only_keep_drop_transitions(spark):
    bitmaps = build_keep_bitmaps(
        documents(spark, ["a\nb\nx\ny\nc", "x\ny", "y\nd\nx", "e"]), min_documents=2
    )
    assert {row.doc.doc_id: row.flips for row in bitmaps.collect()} == {
        0: [2, 4],
        1: [0, 2],
        2: [0, 1, 2, 3],
    }


def test_full_corpus_matches_reference(spark, folder, corpus):
    retained_lines = reference_line_dedup(
        [(row.doc_id, row.text) for row in corpus], 10
    )
    expected = Counter()
    for (doc_id, text), lines in retained_lines.items():
        line_count = text.count("\n") + 1
        expected[
            doc_id,
            line_count,
            line_count - len(lines),
            hashlib.sha256("\n".join(lines).encode()).hexdigest(),
        ] += 1
    assert to_multiset(queries.repeated_line_removal(spark, folder)) == expected


def test_preserves_other_columns_and_updates_n_chars(spark):
    docs = add_conflicting_columns(
        documents(spark, [(1, "é\nx"), (1, "b\nx"), (2, "c")])
    )
    docs = docs.withColumn("n_chars", F.lit(99).cast("long"))
    cleaned = drop_repeated_lines(docs, min_documents=2)
    assert cleaned.dtypes == docs.dtypes
    assert set(to_multiset(cleaned, "text", "n_chars")) == {
        ("é", 1),
        ("b", 1),
        ("c", 99),
    }
    assert to_multiset(cleaned.drop("text", "n_chars")) == to_multiset(
        docs.drop("text", "n_chars")
    )


def test_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()
