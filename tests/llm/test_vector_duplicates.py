import math
from collections import Counter

import numpy as np
import pytest

from aislewise.llm import queries, vector_cliques, vector_duplicates
from aislewise.llm.vector_duplicates import (
    VectorSimilarityConfig,
    find_near_duplicate_vectors,
)
from tests.llm.support import (
    to_multiset,
    find_connected_components,
    add_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_duplicate_groups(
    vectors: np.ndarray, labels: np.ndarray, min_cosine: float
) -> Counter:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    group_ids = find_connected_components(
        len(unit_vectors), np.argwhere(np.triu(adjacency)).tolist()
    )
    return Counter(
        (n, int(adjacency[n].sum()), group_id, n == group_id)
        for n, group_id in enumerate(group_ids)
    )


@pytest.mark.parametrize(
    "dimensions, closeness",
    [
        (64, VectorSimilarityConfig()),
        (21, VectorSimilarityConfig(tile_rows=64)),
        (3, VectorSimilarityConfig(cosine=0.9995, block_width=2, tile_rows=32)),
    ],
)
def test_pairs_near_threshold_match_reference(spark, dimensions, closeness):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(150, dimensions))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = centroids[np.concatenate([np.zeros(500, int), rng.integers(0, 150, 900)])]
    vectors += rng.normal(size=vectors.shape) * math.sqrt(
        (1 - closeness.cosine) / dimensions
    )
    vectors = rng.permutation(
        np.vstack(
            [vectors * rng.uniform(0.1, 9, (len(vectors), 1)), vectors[[3, 600] * 50]]
        )
    )
    labels = rng.integers(0, 2, len(vectors))
    vectors_df = spark.createDataFrame(
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), SCHEMA
    )
    assert to_multiset(
        find_near_duplicate_vectors(vectors_df, closeness)
    ) == reference_duplicate_groups(vectors, labels, closeness.cosine)


@pytest.mark.parametrize("most_cliques", [1, vector_cliques.MAX_CLIQUES])
def test_adjacent_clusters_with_outliers_match_reference(
    spark, monkeypatch, most_cliques
):
    monkeypatch.setattr(vector_cliques, "MAX_CLIQUES", most_cliques)
    rng = np.random.default_rng(5)
    angles = np.array([0, 1, 5]).repeat(400) * math.acos(0.98)
    centroids = np.pad(
        np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 10))
    )
    vectors = centroids + rng.normal(size=centroids.shape) * rng.choice(
        [0.002, 0.03, 0.05], (len(centroids), 1)
    )
    vectors = rng.permutation(
        np.vstack([vectors, vectors[::7], rng.normal(size=(200, 12))])
    )
    labels = rng.integers(0, 2, len(vectors))
    vectors_df = spark.createDataFrame(
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), SCHEMA
    )
    assert to_multiset(
        find_near_duplicate_vectors(vectors_df, VectorSimilarityConfig(tile_rows=32))
    ) == reference_duplicate_groups(vectors, labels, 0.98)


def test_dense_cluster_has_bounded_tile_replication(spark, monkeypatch):
    build_tiles = vector_duplicates._tiles
    replication_factors = []

    def record_tile_replication(entries_df, tile_rows):
        replication_factors.append(
            build_tiles(entries_df, tile_rows).count() / entries_df.count()
        )
        return build_tiles(entries_df, tile_rows)

    monkeypatch.setattr(vector_duplicates, "_tiles", record_tile_replication)
    rng = np.random.default_rng(6)
    vectors = np.vstack(
        [
            rng.normal(size=64) + rng.normal(size=(4000, 64)) * 0.03,
            rng.normal(size=(20, 64)),
        ]
    )
    vectors_df = spark.createDataFrame(
        [(n, vector, 1) for n, vector in enumerate(vectors.tolist())], SCHEMA
    )
    groups_df = find_near_duplicate_vectors(
        vectors_df, VectorSimilarityConfig(tile_rows=64)
    )
    assert to_multiset(groups_df, "n_links", "kept") == {
        (3999, False): 3999,
        (3999, True): 1,
        (0, True): 20,
    }
    assert replication_factors[0] < 2


def test_embedding_duplicates_match_reference(spark, folder):
    rows = queries.read_table(spark, folder, "embeddings").orderBy("vec_id").collect()
    expected = reference_duplicate_groups(
        np.array([row.embedding for row in rows]),
        np.array([row.label for row in rows]),
        0.98,
    )
    assert to_multiset(queries.embedding_duplicates(spark, folder)) == expected


@pytest.mark.parametrize(
    "closeness", [VectorSimilarityConfig(), VectorSimilarityConfig(tile_rows=2)]
)
def test_edge_cases_and_duplicate_rows(spark, closeness):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
    ]
    rows += [(22, [1.0, 1.0], 2), (23, [1.0, 1.0, 0.0], 1), (24, [1.0] * 1500, 1)]
    expected_singletons = Counter((vec_id, 0, vec_id, True) for vec_id, _, _ in rows)
    rows += [
        (31, [1.0, 1.0], 1),
        (31, [1.0, 1.0], 1),
        (30, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
    ]
    expected_duplicates = Counter(
        [
            (31, 3, 30, False),
            (31, 3, 30, False),
            (30, 3, 30, True),
            (None, 3, 30, False),
        ]
    )
    assert (
        to_multiset(
            find_near_duplicate_vectors(
                add_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), closeness
            )
        )
        == expected_singletons + expected_duplicates
    )


def test_empty_input(spark):
    assert find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
