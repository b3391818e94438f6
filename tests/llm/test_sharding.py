import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aislewise.llm import queries
from aislewise.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    add_conflicting_columns,
)


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )
    expected_slots = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_shards_are_ordered_by_fractional_rank_and_stratified_by_source(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    source_col = F.expr(
        "CASE WHEN id < 700 THEN 'hot' WHEN id < 950 THEN 'mid' WHEN id < 990 THEN 'rare' END"
    )
    docs_df = spark.range(1003).select(
        F.col("id").alias("doc_id"), source_col.alias("source")
    )
    rows = assign_shards(
        docs_df.withColumn("draw", F.xxhash64(F.lit(5), "doc_id")), 7, seed=5
    ).collect()
    assert_balanced_and_contiguous(rows, 7)

    source_sizes = Counter(row.source for row in rows)
    ranks = Counter()
    sort_keys = {}
    for row in sorted(rows, key=lambda row: row.draw):
        ranks[row.source] += 1
        sort_keys[row] = (ranks[row.source] - 0.5) / source_sizes[
            row.source
        ], row.source or ""
    assert sorted(rows, key=sort_keys.get) == sorted(
        rows, key=lambda row: (row.shard, row.slot)
    )
    shard_source_counts = Counter((row.shard, row.source) for row in rows)
    assert all(
        abs(shard_source_counts[shard, name] - size / 7) < 2
        for shard in range(7)
        for name, size in source_sizes.items()
    )


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    docs_df = spark.range(200).selectExpr("id AS doc_id", "id % 3 AS source")
    assignments = to_multiset(assign_shards(docs_df, 4))
    assert assignments == to_multiset(assign_shards(docs_df.repartition(5), 4))
    assert assignments != to_multiset(assign_shards(docs_df, 4, seed=1))


def test_shard_layout_covers_full_corpus(spark, folder, corpus):
    layout_df = queries.shard_layout(spark, folder)
    assert_balanced_and_contiguous(layout_df.collect(), 24)
    expected = Counter(
        (row.doc_id, len(row.text.encode()) + 8, zlib.crc32(row.text.encode()))
        for row in corpus
    )
    assert to_multiset(layout_df, "doc_id", "size", "text_crc32") == expected


def test_write_shards_preserves_edge_cases_and_duplicates_in_slot_order(
    spark, tmp_path
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 200_000]),
        *[(None, "no id"), (3, "again")] * 10,
    ]
    docs_df = add_conflicting_columns(documents(spark, rows)).withColumns(
        {"source": F.col("doc_id") % 2, "slot": F.lit("mine")}
    )
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df.drop("shard", "slot")) == to_multiset(
        docs_df.drop("slot")
    )
    assert_balanced_and_contiguous(written_df.collect(), 3)
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(len(slots)))


def test_fewer_rows_than_shards(spark):
    docs_df = documents(spark, ["a", "b"]).withColumn("source", F.lit("web"))
    assert_balanced_and_contiguous(assign_shards(docs_df, 5).collect(), 5)
    assert assign_shards(docs_df.limit(0), 5).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(docs_df, 0)
