"""Collapse exact duplicates into single similarity graph nodes and map connected components back to rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.components import propagate_roots
from aislewise.operators.joins import join_null_safe


def group_exact_duplicates(
    df: DataFrame, id_col: str, *extra_aggs: Column
) -> DataFrame:
    """Group by non-null `fingerprint`, returning the count `copies`, minimum id `first_id`, `extra_aggs` and `node` id.

    Materialise the result before using it, because the node ids are non-deterministic.
    """
    return (
        df.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.count("*").alias("copies"), F.min(id_col).alias("first_id"), *extra_aggs)
        .withColumn("node", F.monotonically_increasing_id())
    )


def with_component_root(nodes: DataFrame, *root_mappings: DataFrame) -> DataFrame:
    """Add each node's component root as `leader` by applying successive `connected_components` results.

    An isolated node is its own root.
    """
    nodes = nodes.withColumn("leader", F.col("node"))
    for root_mapping in root_mappings:
        nodes = propagate_roots(nodes, root_mapping)
    return nodes


def with_component_id(
    duplicate_groups: DataFrame, *root_mappings: DataFrame
) -> DataFrame:
    """Add `leader` and `component_id` (the component's minimum row id) to the output of `group_exact_duplicates`."""
    groups_with_root = with_component_root(duplicate_groups, *root_mappings)
    component_ids = groups_with_root.groupBy("leader").agg(
        F.min("first_id").alias("component_id")
    )
    return join_null_safe(groups_with_root, component_ids, ["leader"])
