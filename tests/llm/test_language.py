import re
from collections import Counter

import pytest

from aislewise.llm import queries
from aislewise.llm.language import identify_languages, train_profiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    add_conflicting_columns,
)

SAMPLES = [
    ("en", "The weather is rather nice this evening, and the shops are still open."),
    ("de", "Das Wetter ist heute Abend schön, und die Geschäfte sind noch geöffnet."),
    ("ru", "Сегодня вечером хорошая погода, и магазины ещё открыты."),
]


def reference_top_ngrams(text: str, top_k: int) -> list[str]:
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:top_k]


def labelled(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def test_profiles_and_distances_match_reference(spark):
    profiles = train_profiles(
        labelled(spark, [*SAMPLES, (None, "zzz zzz zzz"), ("fr", None)]), size=60
    )
    expected_profiles = {lang: reference_top_ngrams(text, 60) for lang, text in SAMPLES}
    assert set(to_multiset(profiles)) == {
        (lang, ngram, rank)
        for lang in expected_profiles
        for rank, ngram in enumerate(expected_profiles[lang])
    }

    mostly_german = "the shops " * 30_000 + "und die Geschäfte " * 90_000
    texts = ["the other evening", "die Geschäfte", "ХОРОШАЯ погода", mostly_german]
    predictions = (
        identify_languages(documents(spark, texts), profiles, document_grams=25)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == ["en", "de", "ru", "de"]
    for text, row in zip(texts, predictions):
        doc_ngrams, profile = (
            reference_top_ngrams(text, 25),
            expected_profiles[row.lang_pred],
        )
        distance = sum(
            abs(profile.index(ngram) - rank) if ngram in profile else 60
            for rank, ngram in enumerate(doc_ngrams)
        )
        assert row.score == pytest.approx(1 - distance / (60 * len(doc_ngrams)))


def test_held_out_accuracy(spark, folder, corpus):
    held_out = queries.document_languages(spark, folder).where("held_out").collect()
    true_labels = {row.doc_id: row.lang for row in corpus}
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in held_out)
        >= 0.95 * len(held_out)
        > 0
    )


def test_handles_edge_case_and_duplicate_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "the"), (1, "the"), (1, "the")]
    predictions = identify_languages(
        add_conflicting_columns(documents(spark, rows)),
        train_profiles(labelled(spark, SAMPLES)),
    ).collect()
    expected = Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, row.lang_pred == "und") for row in predictions) == expected
    )
    assert all(0 <= row.margin <= row.score <= 1 for row in predictions)


def test_breaks_ties_alphabetically(spark):
    profiles = train_profiles(labelled(spark, [("nn", "hei"), ("nb", "hei")]))
    assert to_multiset(identify_languages(documents(spark, ["hei"]), profiles)) == {
        (0, "nb", 1.0, 0.0): 1
    }


def test_empty_training_set_or_input(spark):
    empty_profiles = train_profiles(labelled(spark, []))
    assert to_multiset(
        identify_languages(documents(spark, ["text"]), empty_profiles)
    ) == {(0, "und", 0.0, 0.0): 1}
    assert identify_languages(documents(spark, []), empty_profiles).isEmpty()
