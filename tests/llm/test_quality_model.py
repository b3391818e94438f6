from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aislewise.llm import queries
from aislewise.llm.quality_features import N_FEATURES, extract_text_features
from aislewise.llm.quality_model import (
    FactorisationMachine,
    TrainingConfig,
    score_quality,
    train_quality_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    generate_words,
    add_conflicting_columns,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_linear_time_scoring_matches_pairwise_sum():
    parameters = (
        np.random.default_rng(1).normal(0, 0.2, (5, N_FEATURES)).astype(np.float32)
    )
    texts = ["Some words, some MORE words!", "", "words words"]
    batch_probabilities = FactorisationMachine(parameters).probabilities(
        extract_text_features(pa.array(texts), pa.array([[7]] * 3))
    )
    for text, probability in zip(texts, batch_probabilities):
        _, indexes, values = extract_text_features(pa.array([text]), pa.array([[7]]))
        terms = (parameters[:, indexes] * values).T
        logit = terms[:, 0].sum() + sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-5)


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored = queries.quality_scores(spark, folder).where("held_out")
    confusion_matrix = to_multiset(
        scored.join(queries.read_table(spark, folder, "labels"), "doc_id"),
        "quality",
        "predicted",
    )
    assert (
        confusion_matrix[1, 1] >= 20 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 3 * confusion_matrix[0, 1]
    )


def test_learns_xor_feature_interaction(spark):
    docs = documents(spark, [["cheap", "fresh"][n % 2] + " fruit" for n in range(400)])
    docs = docs.withColumn("site", F.expr("doc_id DIV 2 % 2"))
    labels_df = labels(spark, [(n, n % 2 ^ n // 2 % 2) for n in range(400)])
    config = TrainingConfig(max_rows=300, rows_per_task=100, factor_learning_rate=0.2)
    model = train_quality_model(docs, labels_df, ["site"], config)
    assert (
        score_quality(docs, model)
        .join(labels_df, "doc_id")
        .where("abs(score - quality) > 0.2")
        .isEmpty()
    )
    retrained_model = train_quality_model(
        docs.repartition(7), labels_df, ["site"], config
    )
    assert np.array_equal(model.parameters, retrained_model.parameters)


def test_handles_edge_case_duplicate_and_long_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " ".join(generate_words(200_000, seed=1))]),
        (None, "no id"),
        (4, "one"),
        (4, "other"),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    labels_df = labels(
        spark, [(0, 0), (4, 1), (4, 0), (5, None), (6, 7), (11, 1), (None, 1), (999, 0)]
    )
    scores = score_quality(
        docs, train_quality_model(docs, add_conflicting_columns(labels_df))
    ).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    scores_by_id = dict(scores)
    assert scores_by_id[0] == scores_by_id[1] < 0.5 < scores_by_id[11]


def test_empty_labels_or_input(spark):
    docs = documents(spark, ["some text"])
    untrained_model = train_quality_model(docs, labels(spark, []))
    assert to_multiset(score_quality(docs, untrained_model)) == {(0, 0.5): 1}
    assert score_quality(docs.limit(0), untrained_model).isEmpty()
