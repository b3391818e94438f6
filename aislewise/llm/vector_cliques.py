"""Detect large cliques of near-identical embeddings and count their edges without pairwise comparisons.

By the triangle inequality, all vectors within half the threshold angle of a centroid match each other.
This holds for any centroid, so the choice of centroids affects only performance: pairs not covered by a clique go
through the exact join. Dense clusters are found by looking for many rotated vectors in the same orthant.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.vectors import batch_by_dimensions, normalise_vectors
from aislewise.sources.scratch import Materializer

NO_CLIQUE = -1
# Maximum number of centroids to collect and broadcast.
MAX_CLIQUES = 1024

_ORTHANT_AXES = 32
# Well above the rounding error of a cosine, so a clique never contains a pair that a direct comparison would reject.
_MARGIN = 1e-9


def compute_orthants(rotated: np.ndarray) -> np.ndarray:
    """Encode the signs of each row's leading coordinates as an integer bitmask."""
    signs = rotated[:, :_ORTHANT_AXES] >= 0
    return signs @ (1 << np.arange(signs.shape[1]))


def _compute_dense_centroids(nodes: DataFrame, size_threshold: int) -> pa.Table:
    """Return `peers` and mean direction `centre` for orthants with more than `size_threshold` nodes, largest first."""
    group_cols = ["count", "peers", "orthant"]
    sort_order = [F.desc("count"), "peers", "orthant"]
    dense_orthants = (
        nodes.groupBy("peers", "orthant").count().where(F.col("count") > size_threshold)
    )
    return (
        nodes.join(
            F.broadcast(dense_orthants.orderBy(*sort_order).limit(MAX_CLIQUES)),
            ["peers", "orthant"],
        )
        .withColumn("largest", F.array_max(F.transform("vector", lambda x: F.abs(x))))
        .select(
            *group_cols, "largest", F.posexplode("vector").alias("axis", "coordinate")
        )
        .groupBy(*group_cols, "axis")
        .agg(F.sum(F.col("coordinate") / F.col("largest")).alias("total"))
        .groupBy(*group_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "total")))["total"].alias(
                "centre"
            )
        )
        .toArrow()
        .sort_by([("count", "descending")])
    )


def with_cliques(
    nodes: DataFrame, cosine: float, size_threshold: int, keep: Materializer
) -> DataFrame:
    """Add each node's `clique`, or `NO_CLIQUE`. Any two nodes in a clique share `peers` and meet the `cosine` threshold.

    Each node is assigned to the first centroid in range, so a cluster that spans several orthants stays together.
    """
    centroids = _compute_dense_centroids(nodes, size_threshold)
    unassigned = nodes.withColumn("clique", F.lit(NO_CLIQUE))
    if not len(centroids):
        return unassigned
    broadcast_centroids = nodes.sparkSession.sparkContext.broadcast(centroids)
    half_angle_cosine = math.sqrt((1 + cosine) / 2) + _MARGIN

    def assign_cliques(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, batch in batch_by_dimensions(batches):
            centroid_ids = np.flatnonzero(
                pc.is_in(broadcast_centroids.value["peers"], batch["peers"])
            )
            cliques = np.full(len(batch), NO_CLIQUE)
            if len(centroid_ids):
                candidates = broadcast_centroids.value.take(centroid_ids)
                is_member = (
                    normalise_vectors(batch["vector"])
                    @ normalise_vectors(candidates["centre"]).T
                    >= half_angle_cosine
                )
                is_member &= (
                    batch["peers"].to_numpy()[:, None] == candidates["peers"].to_numpy()
                )
                cliques = np.where(
                    is_member.any(axis=1),
                    centroid_ids[is_member.argmax(axis=1)],
                    NO_CLIQUE,
                )
            yield batch.append_column("clique", pa.array(cliques, pa.int32()))

    return keep(nodes.mapInArrow(assign_cliques, unassigned.schema))


def build_clique_edges(nodes: DataFrame) -> DataFrame:
    """Return each clique `node` with `partners` (the total row count of the other members) and the clique's `root`."""
    members = nodes.where(F.col("clique") != NO_CLIQUE)
    totals = members.groupBy("clique").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    return members.join(F.broadcast(totals), "clique").selectExpr(
        "node", "rows - copies AS partners", "root"
    )
