"""Near-duplicate text detection using locality-sensitive hashing (LSH) and exact Jaccard verification.

Only the connected components are needed, so texts that are already connected are never compared:

1. Collapse texts with identical shingle sets into a single node.
2. In each LSH bucket, compare every node with a pivot, the node with the largest total bucket size.
   This connects a cluster of near-duplicates with roughly one comparison per member.
3. Where a bucket still spans several components, also compare the cross-component pairs, except those ruled
   out by prefix filtering. Bucket sizes are not capped, so no match within a bucket is lost.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.batches import to_list_array, map_text_batches
from aislewise.llm.copies import (
    group_exact_duplicates,
    with_component_id,
    with_component_root,
)
from aislewise.llm.frames import (
    document_key,
    left_join_on_doc,
    split_by_bloom_filter,
    text_or_empty,
    unpack_row,
    pack_row,
)
from aislewise.llm.similarity_sketch import (
    compute_band_keys,
    build_shingle_sets,
    sketch_sets,
)
from aislewise.operators.components import connected_components
from aislewise.operators.joins import (
    join_null_safe,
    hint_merge_join,
    prefilter_by_ids,
    union_by_name,
)
from aislewise.sources.scratch import Materializer, materialize, scratch_tables

# Joins on frequent shingles are salted into slices of roughly this many nodes.
SLICE_NODES = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent`.

    With the default banding, the LSH false negative rate is about 1 in 50,000 for a pair exactly at the threshold,
    and about 1 in 8 million for a pair at 80%.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    band_size: int = 5

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap.cast("long") * (100 + self.percent)
            >= (size.cast("long") + other_size) * self.percent
        )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `doc`, `n_shingles`, 128-bit shingle set `fingerprint` (null if empty) and LSH `buckets`."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingles, offsets = build_shingle_sets(batch["text"], similarity.shingle_words)
        band_keys = compute_band_keys(
            sketch_sets(shingles, offsets, similarity.bands * similarity.band_size),
            similarity.bands,
        )
        sets = (shingles[start:stop] for start, stop in pairwise(offsets))
        return {
            "n_shingles": np.diff(offsets),
            "fingerprint": [
                xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
                for shingle_set in sets
            ],
            "buckets": to_list_array(
                band_keys.view(np.int64).ravel(),
                np.arange(len(offsets)) * similarity.bands,
            ),
        }

    texts = docs.select(document_key(), text_or_empty())
    return map_text_batches(
        texts, sketch_batch, "n_shingles long, fingerprint binary, buckets array<long>"
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `bucket_size` and `node` for each member of a bucket with more than one node."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("bucket_size"))
        .where("bucket_size > 1")
    )
    return join_null_safe(hint_merge_join(entries), bucket_sizes, ["bucket"])


def _recompute_shingles(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute `shingles` for the given nodes (`doc`, `node`) only, since shingle sets are larger than the texts."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingles, offsets = build_shingle_sets(batch["text"], similarity.shingle_words)
        return {"shingles": to_list_array(shingles.view(np.int64), offsets)}

    candidate_docs, _ = split_by_bloom_filter(
        docs.select(document_key(), text_or_empty()), nodes
    )
    texts = candidate_docs.join(nodes.hint("shuffle_hash"), "doc")
    return map_text_batches(
        texts.select("node", "text").distinct(), shingle_batch, "shingles array<long>"
    )


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    """Pair the `pivot` of each `bucket` with every other `node` in that bucket.

    The original text of a near-duplicate cluster falls in the largest buckets and is the closest to all its variants.
    """
    centrality = members.groupBy("node").agg(F.sum("bucket_size").alias("centrality"))
    most_central = F.max(F.struct("centrality", "node"))["node"].alias("pivot")
    pivots = members.join(centrality, "node").groupBy("bucket").agg(most_central)
    return join_null_safe(members.select("bucket", "node"), pivots, ["bucket"]).where(
        "node <> pivot"
    )


def _confirmed(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct `pairs` whose nodes `one` and `other` meet the threshold by exact Jaccard similarity."""
    pairs_with_sets = pairs.distinct()
    for side in ("one", "other"):
        pairs_with_sets = join_null_safe(
            pairs_with_sets, sets.toDF(side, f"{side}_set"), [side]
        )
    overlap = F.size(F.array_intersect("one_set", "other_set"))
    return pairs_with_sets.where(
        similarity.reached(overlap, F.size("one_set"), F.size("other_set"))
    ).select(pairs.columns)


def _find_unresolved_nodes(pivot_pairs: DataFrame) -> DataFrame:
    """Return `node` and `leader` (component root) for non-pivot nodes in buckets where they span several components.

    An `outsider` is outside the largest component of at least one such bucket, so every unresolved pair includes one.
    """
    weights = pivot_pairs.groupBy("leader").agg(F.count("*").alias("weight"))
    split_buckets = (
        join_null_safe(pivot_pairs, weights, ["leader"])
        .groupBy("bucket")
        .agg(
            _has_multiple_roots().alias("is_split"),
            F.max(F.struct("weight", "leader"))["leader"].alias("largest"),
        )
        .where("is_split")
    )
    return (
        join_null_safe(pivot_pairs, split_buckets, ["bucket"])
        .groupBy("node", "leader")
        .agg(F.bool_or(F.col("leader") != F.col("largest")).alias("outsider"))
    )


def _has_multiple_roots() -> Column:
    return F.min("leader") != F.max("leader")


def _select_prefix_shingles(
    shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Select each `outsider` node's prefix: the shingles that could be the rarest one it shares with a matching text.

    With shingles sorted by ascending frequency, `left` counts those remaining from that position and bounds the
    overlap. Shingles confined to one component sort first, since they can't be shared across components.
    """
    shingle_stats = shingles.groupBy("shingle").agg(
        F.when(_has_multiple_roots(), F.count("*")).alias("holders"),
        F.min("size").alias("smallest"),
    )
    position = (
        F.row_number().over(
            Window.partitionBy("node").orderBy(F.asc_nulls_first("holders"), "shingle")
        )
        - 1
    )
    remaining = F.col("left")
    return (
        join_null_safe(
            hint_merge_join(shingles.where("outsider")),
            shingle_stats.dropna(),
            ["shingle"],
            "left",
        )
        .withColumn("left", F.col("size") - position)
        .where(
            F.col("holders").isNotNull()
            & similarity.reached(
                remaining, F.col("size"), F.greatest(remaining, "smallest")
            )
        )
        .select(
            "shingle",
            "node",
            "leader",
            "size",
            "left",
            F.ceil(F.col("holders") / SLICE_NODES).alias("slices"),
        )
    )


def _find_candidate_pairs(
    unresolved: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Return the cross-component pairs of unresolved nodes that could still match, with their component roots.

    This is a prefix filter (Xiao et al., 2008). Texts that only quote the same passage, and heavily edited copies,
    create large buckets. They are pruned because too few shingles remain from their first shared shingle onward.
    """
    shingles = unresolved.join(sets, "node").withColumn("size", F.size("shingles"))
    shingles = shingles.select(
        "node", "leader", "outsider", "size", F.explode("shingles").alias("shingle")
    )
    prefix_shingles = keep(_select_prefix_shingles(shingles, similarity))
    slice_counts = prefix_shingles.select("shingle", "slices").distinct()
    main_component_shingles = join_null_safe(
        prefilter_by_ids(shingles.where("NOT outsider"), prefix_shingles, "shingle"),
        slice_counts,
        ["shingle"],
    )

    one = prefix_shingles.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    ).alias("one")
    other = (
        union_by_name(prefix_shingles, main_component_shingles)
        .withColumn("slice", F.pmod(F.xxhash64("node"), "slices"))
        .alias("other")
    )
    max_overlap = F.least("one.left", "other.left", "other.size")
    join_conditions = [
        *(F.col(f"one.{key}") == F.col(f"other.{key}") for key in ("shingle", "slice")),
        F.col("one.leader") != F.col("other.leader"),
        F.col("other.left").isNull() | (F.col("one.node") < F.col("other.node")),
        similarity.reached(max_overlap, F.col("one.size"), F.col("other.size")),
    ]
    return one.join(hint_merge_join(other), join_conditions).selectExpr(
        "one.node AS one",
        "other.node AS other",
        "one.leader AS one_leader",
        "other.leader AS other_leader",
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `doc`, `n_shingles`, `component_id` and component root `leader` (null if it has no shingles)."""
    with scratch_tables(docs.sparkSession) as keep:
        sketches = keep(_compute_sketches(docs, similarity))
        representative_cols = (
            F.first(name).alias(name) for name in ("doc", "n_shingles", "buckets")
        )
        nodes = keep(
            group_exact_duplicates(sketches, "doc.doc_id", *representative_cols)
        )
        members = keep(_find_shared_buckets(nodes))
        candidates = keep(
            nodes.select("doc", "node").join(members.select("node").distinct(), "node")
        )
        sets = keep(_recompute_shingles(docs, candidates, similarity))

        pivot_pairs = keep(_pair_with_pivots(members))
        pivot_edges = _confirmed(
            pivot_pairs.selectExpr("node AS one", "pivot AS other"), sets, similarity
        )
        component_maps = [connected_components(pivot_edges, keep)]
        unresolved = keep(
            _find_unresolved_nodes(with_component_root(pivot_pairs, *component_maps))
        )
        if not unresolved.isEmpty():
            cross_edges = _confirmed(
                _find_candidate_pairs(unresolved, sets, similarity, keep),
                sets,
                similarity,
            )
            component_maps.append(
                connected_components(
                    cross_edges.selectExpr(
                        "one_leader AS one", "other_leader AS other"
                    ),
                    keep,
                )
            )

        components = with_component_id(nodes, *component_maps).select(
            "fingerprint", "leader", "component_id"
        )
        rows = join_null_safe(sketches, components, ["fingerprint"], "left")
        component_id = F.coalesce("component_id", "doc.doc_id").alias("component_id")
        return materialize(rows.select("doc", "n_shingles", "leader", component_id))


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (its group's smallest id) and `kept` (it has that id).

    The full text is split into words on ASCII whitespace, with A to Z lowercased. Shingles are compared as 64-bit
    hashes. Texts that are null or have no words match nothing. Every input row gets an output row, including
    duplicates, and a shared id does not imply a match. `component_id` is null only if the group has no non-null id.
    Other columns are ignored, and empty input gives empty output.
    """
    return _assign_components(docs, similarity).selectExpr(
        "doc.doc_id",
        "n_shingles",
        "component_id",
        "doc.doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, plus every row without words.

    The row with the group's smallest id is kept, with all its columns. Ties are broken by a hash of the text, and
    arbitrarily if the text is identical too.
    """
    doc_counts = (
        _assign_components(docs, similarity)
        .where("leader IS NOT NULL")
        .groupBy("doc", "leader", "component_id")
        .count()
    )
    canonical_docs = (
        doc_counts.where("doc.doc_id <=> component_id")
        .groupBy("leader")
        .agg(F.min("doc").alias("winner"))
    )
    flagged_docs = join_null_safe(doc_counts, canonical_docs, ["leader"]).withColumn(
        "wins", F.col("doc") == F.col("winner")
    )
    duplicates = materialize(
        flagged_docs.where("NOT wins OR count > 1").select("doc", "wins")
    )

    rows = docs.select(pack_row(), document_key())
    deduplicated = left_join_on_doc(rows, duplicates).where("wins IS NULL").drop("wins")
    repeated_canonical_docs = duplicates.where("wins")
    if not repeated_canonical_docs.isEmpty():
        deduplicated = deduplicated.unionByName(
            rows.join(repeated_canonical_docs, "doc", "left_semi").dropDuplicates(
                ["doc"]
            )
        )
    return unpack_row(deduplicated)
