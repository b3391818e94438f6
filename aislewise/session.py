"""SparkSession configuration and builders shared by the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Best sellers and house cards skew the join keys. Split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join instead of a sort-merge join when every partition is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state has one row per member, so store it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every expression makes plan construction four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job runs many similar plans for one user, so they can share generated classes and a class loader.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the plan description for its listeners on every AQE plan update.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "aislewise",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. The deployment sets cluster size, shuffle partitions and the checkpoint directory."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def session_with_min_partitions(
    spark: SparkSession, min_partitions: int
) -> SparkSession:
    """Clone the session so file scans use at least `min_partitions` partitions, where the files can be split.

    Spark has no per-read option for this, and the original session may be running other jobs.
    """
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    new_session.conf.set("spark.sql.files.minPartitionNum", min_partitions)
    return new_session
