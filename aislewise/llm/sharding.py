"""Stratified sharding: split a corpus into shards that each preserve its source distribution.

Rows are randomly ranked within their source, then globally sorted by (rank - 1/2) / source row count, from 0 to 1.
This interleaves the sources evenly, so every shard, and any contiguous slice of one, has the overall source mix.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.frames import unpack_row, pack_row
from aislewise.operators.joins import join_null_safe
from aislewise.operators.ranking import with_row_numbers
from aislewise.sources.scratch import materialize, scratch_tables


def assign_shards(
    df: DataFrame, num_shards: int, stratify_by: str = "source", seed: int = 0
) -> DataFrame:
    """Add each row's `shard` and `slot` (position within the shard), both zero-based and contiguous.

    Shard row counts differ by at most one. The order within a stratum depends only on `doc_id` and the seed. Both
    rankings use range partitioning, so no source has to fit in a single task. Both also shuffle entire rows, so
    drop the text column first or use `write_shards`.

    Nulls in `stratify_by` form their own stratum, and ties in the global sort are broken by stratum. Rows with the
    same id, including null, get consecutive ranks in arbitrary order and separate slots. With fewer rows than
    shards, some shards are empty. Existing `shard` or `slot` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    with scratch_tables(df.sparkSession) as checkpoint:
        hashed_df = checkpoint(
            df.select(
                pack_row(),
                F.col(stratify_by).alias("stratum"),
                F.xxhash64(F.lit(seed), "doc_id").alias("lot"),
                F.monotonically_increasing_id().alias("row_no"),
            )
        )
        ranked_df = with_row_numbers(
            hashed_df,
            [F.col("stratum"), F.col("lot"), F.col("row_no")],
            {"rank": "stratum"},
            checkpoint,
        )
        normalized_df = join_null_safe(
            ranked_df, hashed_df.groupBy("stratum").count(), ["stratum"]
        ).select(
            "row",
            "stratum",
            ((F.col("rank") - 0.5) / F.col("count")).alias("point"),
            F.lit(0).alias("corpus"),
        )
        interleaved_df = with_row_numbers(
            checkpoint(normalized_df),
            [F.col("point"), F.col("stratum")],
            {"place": "corpus"},
            checkpoint,
        )

        total_rows = hashed_df.count()
        sharded_df = interleaved_df.withColumn(
            "shard", F.expr(f"(place - 1) * {num_shards} DIV {max(total_rows, 1)}")
        )
        slot = F.expr(
            f"place - 1 - (shard * {total_rows} + {num_shards - 1}) DIV {num_shards}"
        )
        return unpack_row(
            materialize(
                sharded_df.select("row", F.col("shard").cast("int"), slot.alias("slot"))
            ),
            shard=F.col("shard"),
            slot=F.col("slot"),
        )


def write_shards(
    docs: DataFrame,
    folder: str,
    num_shards: int,
    stratify_by: str = "source",
    seed: int = 0,
) -> None:
    """Write full rows as Parquet to `folder/shard=N`, partitioned by `assign_shards`. The folder must not exist.

    A large shard is written by multiple tasks. Reading its files in filename order returns rows in slot order.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        indexed_df = checkpoint(
            docs.select(pack_row(), F.monotonically_increasing_id().alias("row_no"))
        )
        keys_df = indexed_df.select(
            "row_no", "row.doc_id", F.col("row")[stratify_by].alias("stratum")
        )
        sharded_df = indexed_df.join(
            assign_shards(keys_df, num_shards, "stratum", seed), "row_no"
        )
        unpacked_df = unpack_row(sharded_df, shard=F.col("shard"), slot=F.col("slot"))
        sorted_df = unpacked_df.repartitionByRange(
            "shard", "slot"
        ).sortWithinPartitions("shard", "slot")
        sorted_df.write.partitionBy("shard").parquet(folder)
