"""Join and union helpers that handle null keys, data skew and very large tables.

A join side is broadcast only if Spark estimates it to be small, or if its row count is known or bounded.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids are grouped into blocks of size 2**bits for each of these values. The coarsest yields at most 16 blocks.
BLOCK_BITS = range(12, 61, 4)
MAX_BLOCKS = 4096
MAX_RANGES = 32

# This many 64-bit ids take about 100 MB as a broadcast hash table.
MAX_BROADCAST_IDS = 2_000_000

# This many narrow rows take about 60 MB in a sort or a hash table.
ROWS_PER_TASK = 500_000


def estimate_num_partitions(
    *tables: DataFrame, weight: float = 1, rows: int | None = None
) -> int:
    """Estimate the number of partitions needed to stay within `ROWS_PER_TASK`, scaling the row count by `weight`.

    Spark sizes tasks by compressed bytes, and highly compressed rows are many times larger in memory. This counts rows
    eagerly, so pass materialized tables (optionally filtered), or supply an upper bound on the count as `rows`.
    """
    if rows is None:
        rows = sum(table.count() for table in tables)
    return max(
        tables[0].sparkSession.sparkContext.defaultParallelism,
        math.ceil(weight * rows / ROWS_PER_TASK),
    )


def join_null_safe(
    rows: DataFrame, aggregates: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates using null-safe equality on the join keys.

    This replaces a window partitioned by the keys, which would put an entire group in one task. A null-safe
    join reshuffles both sides, which lets adaptive query execution (AQE) split a skewed group across tasks.
    AQE cannot split a regular join that shares its shuffle with an upstream or downstream aggregate.
    """
    right_keys = {key: f"{key}_of_group" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return rows.join(
        aggregates.withColumnsRenamed(right_keys), join_conditions, how
    ).drop(*right_keys.values())


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null. Aggregating the result can replace outer joins."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def hint_merge_join(facts: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a fact table that may span the full history is never broadcast.

    Spark would estimate its size from its files, and highly compressed facts are many times larger in memory.
    """
    return facts.hint("merge")


def get_bounds(
    df: DataFrame, low: Column | str, high: Column | str | None = None
) -> tuple[Column, Column]:
    """Return the minimum of `low` and the maximum of `high` as literals, which are null if there are no values.

    This eagerly runs a single-row aggregate. Two scalar subqueries would stay lazy, but Spark merges them into
    one, which prevents predicate pushdown to the Parquet reader.
    """
    bounds = df.agg(
        F.min(low).alias("low"), F.max(low if high is None else high).alias("high")
    )
    min_value, max_value = bounds.selectExpr("string(low)", "string(high)").collect()[0]
    data_type = bounds.schema["low"].dataType
    return F.lit(min_value).cast(data_type), F.lit(max_value).cast(data_type)


def within_bounds(
    column: str,
    reference_df: DataFrame,
    low: Column | str,
    high: Column | str | None = None,
) -> Column:
    """Return a predicate that checks whether `column` is within the bounds of `reference_df`.

    Rows outside the bounds have no join match, and data skipping avoids reading them if the table is clustered by `column`.
    """
    return F.col(column).between(*get_bounds(reference_df, low, high))


class IdRangeFilter(NamedTuple):
    """A predicate that covers every id in a DataFrame, and the count of its rows with a non-null id."""

    covers: Column
    rows: int


def build_id_range_filter(df: DataFrame, column: str) -> IdRangeFilter:
    """Build a filter of up to `MAX_RANGES` ranges that cover all ids in an integer column and exclude the widest gaps.

    Unlike a single min/max range, this is robust to outliers. One job aggregates blocks of every size and collects a
    bounded number of them, coarsest first. The ranges are built from the finest block size that was not truncated.
    """
    agg_exprs = [
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("rows").alias("rows"),
    ]
    blocks = (
        df.where(f"{column} IS NOT NULL")
        .selectExpr(f"{column} AS low", f"{column} AS high", "1 AS rows")
        .groupBy(F.shiftright("low", BLOCK_BITS[0]))
        .agg(*agg_exprs)
        .selectExpr("low", "high", "rows", f"explode(array{tuple(BLOCK_BITS)}) AS bits")
        .groupBy("bits", F.expr("shiftright(low, bits)"))
        .agg(*agg_exprs)
        .orderBy(F.desc("bits"))
        .take(MAX_BLOCKS + 1)
    )
    truncated_bits = blocks[-1].bits if len(blocks) > MAX_BLOCKS else None
    finest_bits = min(
        (block.bits for block in blocks if block.bits != truncated_bits), default=None
    )
    blocks = sorted(
        (block for block in blocks if block.bits == finest_bits),
        key=lambda block: block.low,
    )
    if not blocks:
        return IdRangeFilter(F.lit(False), 0)

    gaps = [
        (left.high, right.low)
        for left, right in pairwise(blocks)
        if right.low - left.high > 1 << BLOCK_BITS[0]
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = sorted(
        [
            blocks[0].low,
            blocks[-1].high,
            *(bound for gap in widest_gaps for bound in gap),
        ]
    )
    predicates = (
        f"{column} BETWEEN {low}L AND {high}L"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
    return IdRangeFilter(
        F.expr(" OR ".join(predicates)), sum(block.rows for block in blocks)
    )


def within_id_ranges(column: str, reference_df: DataFrame) -> Column:
    """Return the `build_id_range_filter` predicate for `reference_df`, which can be pushed down to the Parquet reader."""
    return build_id_range_filter(reference_df, column).covers


def prefilter_by_ids(
    rows: DataFrame, reference_df: DataFrame, column: str
) -> DataFrame:
    """Prefilter `rows` to the ids in `reference_df` before joining them, without a shuffle. False positives may remain.

    The id ranges enable file skipping. If `reference_df` is small enough to broadcast, a semi join makes the filter exact.
    """
    range_filter = build_id_range_filter(reference_df, column)
    rows = rows.where(range_filter.covers)
    if range_filter.rows > MAX_BROADCAST_IDS:
        return rows
    return rows.join(F.broadcast(reference_df.select(column)), column, "left_semi")


def collect_subclass_ids(subclasses: DataFrame) -> Column:
    """Return the distinct `subclass_id` values as one sorted array, bounded in size by the product hierarchy."""
    return subclasses.agg(F.sort_array(F.collect_set("subclass_id"))).scalar()
