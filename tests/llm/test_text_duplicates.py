import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from aislewise.llm import queries, text_duplicates
from aislewise.llm.similarity_sketch import sketch_sets
from aislewise.llm.text_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    to_multiset,
    documents,
    generate_words,
    find_connected_components,
    add_conflicting_columns,
    split_words,
)


def reference_duplicate_groups(texts: list[str | None]) -> Counter:
    tokenized_texts = [split_words(ascii_lower(text or "")) for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized_texts
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (intersection_size := len(a & b))
        and 100 * intersection_size >= 75 * (len(a) + len(b) - intersection_size)
    ]
    return Counter(
        (n, len(shingle_sets[n]), group_id, n == group_id)
        for n, group_id in enumerate(
            find_connected_components(len(shingle_sets), edges)
        )
    )


def replace_random_words(
    words: list[str], num_replacements: int, rng: random.Random
) -> str:
    positions = set(rng.sample(range(len(words)), num_replacements))
    return " ".join(
        f"edit{rng.random()}" if i in positions else word
        for i, word in enumerate(words)
    )


@pytest.mark.parametrize("union", [4, 40, 4000])
def test_sketches_estimate_similarity_at_least_as_well_as_minhash(union):
    elements = np.random.default_rng(union).integers(0, 2**64, (300, union), np.uint64)
    pairs = np.hstack([elements, elements[:, : union * 3 // 4]]).ravel()
    sketches = sketch_sets(pairs, np.cumsum([0, *[union, union * 3 // 4] * 300]), 200)
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert sketches.max() < 2**63
    assert abs(estimates.mean() - 0.75) < 0.01
    assert estimates.std() < 1.15 * (0.75 * 0.25 / 200) ** 0.5


def test_document_duplicates_match_reference(spark, folder, corpus):
    assert to_multiset(
        queries.document_duplicates(spark, folder)
    ) == reference_duplicate_groups([row.text for row in corpus])


def test_transitive_matches_at_threshold_edge_cases_and_long_texts(spark):
    base_words = generate_words(400, seed=1)
    short_words = generate_words(9, seed=2)
    long_words = generate_words(100_000, seed=3)
    texts = [" ".join(base_words[start : start + 74]) for start in range(0, 300, 10)]
    texts += [
        " ".join(short_words[:8]),
        " ".join(short_words[:7]).upper(),
        " ".join(short_words[2:]),
    ]
    texts += [" ".join(long_words), "\n".join(long_words[9:])]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "École",
        "école",
        "a b",
        "b a",
        "a b b",
    ]
    assert to_multiset(
        find_near_duplicate_groups(add_conflicting_columns(documents(spark, texts)))
    ) == reference_duplicate_groups(texts)


def test_finds_matches_between_non_pivot_documents(spark):
    """With a band size of 1, each LSH bucket holds almost every document, so most matches do not involve the pivot."""
    rng = random.Random(1)
    passage = generate_words(100, seed=1)
    texts = [
        " ".join(passage + generate_words(40, seed=10 + n // 2) + [f"end{n}"])
        for n in range(60)
    ]
    texts += [replace_random_words(passage, rng.randint(1, 4), rng) for _ in range(200)]
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(bands=12, band_size=1)
    )
    assert to_multiset(groups_df) == reference_duplicate_groups(texts)


def test_large_clusters_and_shared_passages_need_few_comparisons(spark, monkeypatch):
    rng = random.Random(2)
    base_words = generate_words(150, seed=1)
    passage = generate_words(70, seed=2)
    texts = [
        replace_random_words(base_words, rng.randint(1, 2), rng) for _ in range(600)
    ]
    texts += [replace_random_words(base_words, 7, rng) for _ in range(20)]
    # Each of these texts is below the similarity threshold with all others, though every edit also occurs elsewhere.
    for _ in range(200):
        edit_positions = rng.sample(range(5, 145, 5), 6)
        texts.append(
            " ".join(
                str(rng.randrange(9)) if i in edit_positions else word
                for i, word in enumerate(base_words)
            )
        )
    texts += [
        " ".join(passage + generate_words(rng.randint(15, 60), seed=10 + n))
        for n in range(600)
    ]
    comparison_counts = []
    verify_pairs = text_duplicates._confirmed

    def count_and_verify_pairs(pairs_df, *args):
        comparison_counts.append(pairs_df.distinct().count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(text_duplicates, "_confirmed", count_and_verify_pairs)
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, texts))
    ) == reference_duplicate_groups(texts)
    assert sum(comparison_counts) < 8 * len(texts)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    a, b, c = (" ".join(generate_words(40, seed)) for seed in range(3))
    rows = [
        (5, a),
        (2, a),
        (2, a),
        (2, a + " more"),
        (None, a),
        (2, b),
        (None, c),
        (None, c),
    ]
    rows += [(7, ""), (8, ""), (9, None)]
    docs_df = add_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.text and row.text.removesuffix(" more"))
        for row in deduplicated_df.collect()
    ) == Counter([(2, a), (2, b), (None, c), (7, ""), (8, ""), (9, None)])


def test_empty_input_or_no_matches(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    assert to_multiset(find_near_duplicate_groups(documents(spark, [None]))) == {
        (0, 0, 0, True): 1
    }
