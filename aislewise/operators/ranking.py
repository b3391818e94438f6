"""Exact medians, quantiles and ranks for groups of any size.

A window function or exact percentile processes each group in a single task. These functions instead split the
values into ordered buckets and count the rows in each, so they only need to process one bucket at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.operators.joins import join_null_safe
from aislewise.sources.scratch import Materializer, materialize

# Values in a bucket are within about 0.4% of each other, limiting both distinct values per bucket and buckets per group.
BUCKETS_PER_LOG_UNIT = 256


def _log_bucket(value_col: str) -> Column:
    value = F.col(value_col).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return the numeric values at the given ascending ranks within each group, ignoring nulls.

    `rank_fns` maps each output column to a function that takes the group size and returns a 1-based rank.
    """
    group_size = F.col("group_rows")
    bucket_offset = F.col("rows_before")
    histogram = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
        .withColumn("band", _log_bucket(value_col))
    )
    group_window = Window.partitionBy(*keys)
    bucket_conditions = [
        rank_fn(group_size).between(
            bucket_offset + 1, bucket_offset + F.col("band_rows")
        )
        for rank_fn in rank_fns.values()
    ]
    target_buckets = (
        histogram.groupBy(*keys, "band")
        .agg(F.sum("copies").alias("band_rows"))
        .withColumn("group_rows", F.sum("band_rows").over(group_window))
        .withColumn(
            "rows_before",
            F.sum("band_rows").over(group_window.orderBy("band")) - F.col("band_rows"),
        )
        .where(reduce(or_, bucket_conditions))
    )
    candidates = join_null_safe(histogram, target_buckets, [*keys, "band"]).withColumn(
        "reached",
        bucket_offset
        + F.sum("copies").over(Window.partitionBy(*keys, "band").orderBy(value_col)),
    )
    return candidates.groupBy(*keys).agg(
        *(
            F.min(
                F.when(F.col("reached") >= rank_fn(group_size), F.col(value_col))
            ).alias(name)
            for name, rank_fn in rank_fns.items()
        )
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the `median` of each group with non-null values, averaging the middle two when the count is even."""
    middle_rank_fns = {
        "lower": lambda size: F.floor((size + 1) / 2),
        "upper": lambda size: F.floor(size / 2) + 1,
    }
    middle_values = order_statistics(df, keys, value_col, middle_rank_fns)
    return middle_values.select(
        *keys, ((F.col("lower") + F.col("upper")) / 2).alias("median")
    )


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_cols: Mapping[str, str],
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add a 1-based row number column for each entry in `partition_cols`. `order_by` must define a total order.

    `partition_cols` maps each output column to the column that partitions its numbering; nulls form their own group.
    Rows are range-partitioned into similar sizes, and `materializer` must materialize the result because Spark
    resamples the range boundaries on every evaluation.
    """
    partitioned_df = materializer(
        df.repartitionByRange(*order_by).withColumn("range_no", F.spark_partition_id())
    )
    numbered_df = partitioned_df.repartition("range_no").withColumns(
        {
            name: F.row_number().over(
                Window.partitionBy("range_no", partition_col).orderBy(*order_by)
            )
            for name, partition_col in partition_cols.items()
        }
    )
    for name, partition_col in partition_cols.items():
        preceding_rows = F.sum("count").over(
            Window.partitionBy(partition_col).orderBy("range_no")
        ) - F.col("count")
        offsets = (
            partitioned_df.groupBy(partition_col, "range_no")
            .count()
            .select(partition_col, "range_no", preceding_rows.alias("earlier"))
        )
        numbered_df = join_null_safe(numbered_df, offsets, [partition_col, "range_no"])
        numbered_df = numbered_df.withColumn(name, F.col(name) + F.col("earlier")).drop(
            "earlier"
        )
    return numbered_df.drop("range_no")
