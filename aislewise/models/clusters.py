"""K-means segmentation of members by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import clipped_log1p
from aislewise.operators.rfm import annual_rfm_metrics
from aislewise.sources.editions import Edition, new_edition
from aislewise.sources.scratch import scratch_tables
from aislewise.sources.warehouse import Warehouse

RFM_COLUMNS = ("recency_days", "tickets", "spend")

# A standard deviation below this threshold is floating-point noise on a constant feature.
ZERO_VARIANCE_TOLERANCE = 1e-12

# K-means converges when no centroid moves further than this, in standard deviations.
CONVERGENCE_TOLERANCE = 0.005


@dataclass(frozen=True)
class ClusterModel:
    """Standardization parameters for the log-transformed RFM features, and the centroids in standardized space."""

    means: Sequence[float]
    spreads: Sequence[float]
    centres: Sequence[Sequence[float]]

    @classmethod
    def from_edition(cls, edition: Edition) -> "ClusterModel":
        """Load the model saved by `train_member_clusters`."""
        return cls(**edition.notes["model"])

    def point(self) -> list[Column]:
        """Return the column expressions for a member's standardized features."""
        return [
            (
                (clipped_log1p(col_name) - mean) / stddev
                if stddev > ZERO_VARIANCE_TOLERANCE
                else F.lit(0.0)
            )
            for col_name, mean, stddev in zip(
                RFM_COLUMNS, self.means, self.spreads, strict=True
            )
        ]

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Add a `cluster` column with the index of the nearest centroid. Also works for members unseen in training."""
        features = self.point()
        distances = [
            F.struct(
                sum(
                    (feature - coord) ** 2
                    for feature, coord in zip(features, centroid, strict=True)
                ),
                F.lit(cluster_id),
            )
            for cluster_id, centroid in enumerate(self.centres)
        ]
        return rfm_df.withColumn("cluster", F.array_min(F.array(*distances))["col2"])


def fit_clusters(rfm_df: DataFrame, clusters: int, seed: int = 1) -> ClusterModel:
    """Fit k-means on all members. Clusters are ordered by ascending spend so their IDs are comparable across runs."""
    log_features = [clipped_log1p(col_name) for col_name in RFM_COLUMNS]
    row_count, means, stddevs = rfm_df.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    zero_vector = [0.0] * len(RFM_COLUMNS)
    if not row_count:
        return ClusterModel(zero_vector, zero_vector, [zero_vector])
    scaler = ClusterModel(means, stddevs, [zero_vector])
    features_df = rfm_df.select(
        array_to_vector(F.array(*scaler.point())).alias("features")
    )
    kmeans_model = KMeans(
        k=clusters, seed=seed, maxIter=100, tol=CONVERGENCE_TOLERANCE
    ).fit(features_df)
    centroids = [centroid.tolist() for centroid in kmeans_model.clusterCenters()]
    return replace(
        scaler,
        centres=sorted(
            centroids, key=lambda centroid: centroid[RFM_COLUMNS.index("spend")]
        ),
    )


def train_member_clusters(
    warehouse: Warehouse, year: int, out: str, clusters: int = 5
) -> Edition:
    """Cluster the members with purchases in `year`, and publish the assignments and the model."""
    with scratch_tables(warehouse.spark) as materializer, new_edition(
        warehouse.spark, out
    ) as edition:
        rfm_df = materializer(annual_rfm_metrics(warehouse, year))
        model = fit_clusters(rfm_df, clusters)
        edition.notes["model"] = asdict(model)
        edition.add({"member_clusters": model.assign(rfm_df)})
    return edition
