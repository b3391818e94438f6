"""Connected components for graphs of any size, using only joins and aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.joins import join_null_safe
from aislewise.sources.scratch import Materializer, materialize

EDGE_COLUMNS = ("one", "other")


def _choose_roots(edges_df: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` in the edge list a root (`leader`) at most two hops away.

    The root has the lowest hash among the node, its lowest-hash neighbour, and that neighbour's lowest-hash neighbour.
    The two-hop lookahead gives all nodes of a star graph the same root, regardless of its size.
    """

    def hash_node(col_name: str) -> Column:
        return F.xxhash64(F.lit(seed), col_name)

    bidirectional_edges = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("far"))
        for src, dst in (EDGE_COLUMNS, EDGE_COLUMNS[::-1])
    )
    next_hops_df = (
        edges_df.select(F.inline(F.array(*bidirectional_edges)))
        .groupBy("node")
        .agg(F.min_by("far", hash_node("far")).alias("next"))
    )
    paths_df = join_null_safe(
        next_hops_df, next_hops_df.toDF("next", "beyond"), ["next"]
    )
    root = F.least(
        *(
            F.struct(hash_node(node_col).alias("rank"), F.col(node_col).alias("id"))
            for node_col in paths_df.columns
        )
    )
    return paths_df.select("node", root["id"].alias("leader"))


def _contract_edges(edges_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Replace each endpoint with its root, then drop self-loops and duplicate edges."""
    for endpoint in EDGE_COLUMNS:
        edges_df = join_null_safe(
            edges_df, roots_df.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges_df = edges_df.withColumn(endpoint, F.col("leader")).drop("leader")
    return (
        edges_df.select(
            F.least(*EDGE_COLUMNS).alias("one"),
            F.greatest(*EDGE_COLUMNS).alias("other"),
        )
        .where("one <> other")
        .distinct()
    )


def propagate_roots(labels_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Replace each `leader` in `labels_df` with its own root, if it appears as a `node` in `roots_df`."""
    joined_df = join_null_safe(
        labels_df, roots_df.toDF("leader", "final"), ["leader"], "left"
    )
    return joined_df.withColumn("leader", F.coalesce("final", "leader")).drop("final")


def connected_components(
    edges_df: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Label each `node` in the edge list (`one`, `other`) with the root node (`leader`) of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges nodes into their roots,
    shrinking the graph by a constant factor, so even a very long path converges in O(log n) iterations.
    """
    edges_df = materializer(edges_df.select(*EDGE_COLUMNS))
    root_mappings = []
    while not edges_df.isEmpty():
        root_mappings.append(
            materializer(_choose_roots(edges_df, seed=len(root_mappings)))
        )
        edges_df = materializer(_contract_edges(edges_df, root_mappings[-1]))
    if len(root_mappings) < 2:
        return root_mappings[0] if root_mappings else edges_df.toDF("node", "leader")

    labels_df = root_mappings.pop()
    for previous_roots_df in reversed(root_mappings):
        labels_df = propagate_roots(previous_roots_df, labels_df)
    return materializer(labels_df)
