"""Approximate aggregations using fixed-size sketches, for cases where an exact result isn't worth the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.dates import Month, format_year_month
from aislewise.operators.dimensions import get_article_subclasses
from aislewise.operators.loyalty import movements, purchases
from aislewise.sources.warehouse import Warehouse

# 2^14 HyperLogLog registers: a standard error of about 0.8% in at most 16 KB.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
BASKET_QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def buyer_sketches(warehouse: Warehouse) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of buyers for each subclass and month."""
    moves = movements(warehouse).select(
        "ticket_id", "member_id", F.trunc("move_day", "month").alias("month")
    )
    lines = warehouse.ticket_lines.join(get_article_subclasses(warehouse), "item_id")
    sketch = F.hll_sketch_agg("member_id", SKETCH_PRECISION).alias("sketch")
    sketches = (
        purchases(moves, lines, "subclass_id")
        .groupBy("subclass_id", "month")
        .agg(sketch)
    )
    return sketches.select(
        "subclass_id", format_year_month("month").alias("period"), "sketch"
    )


def estimate_buyers_between(
    sketches: DataFrame,
    start_month: Month | None = None,
    end_month: Month | None = None,
) -> DataFrame:
    """Estimate distinct buyers per subclass by merging sketches over an inclusive month range (default: all)."""
    if start_month:
        sketches = sketches.where(F.col("period") >= str(start_month))
    if end_month:
        sketches = sketches.where(F.col("period") <= str(end_month))
    return sketches.groupBy("subclass_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers")
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per subclass for each month, and across all months as period "all"."""
    monthly = sketches.select(
        "subclass_id", "period", F.hll_sketch_estimate("sketch").alias("buyers")
    )
    return monthly.unionByName(
        estimate_buyers_between(sketches).withColumn("period", F.lit("all"))
    )


def approx_basket_quantiles(warehouse: Warehouse) -> DataFrame:
    """Compute approximate ticket value quantiles per month, for tickets with and without a loyalty movement."""
    tickets = (
        warehouse.ticket_lines.groupBy("ticket_id")
        .agg(
            F.sum("net_amount").cast("double").alias("value"),
            F.trunc(F.min("sale_day"), "month").alias("month"),
        )
        .where("value IS NOT NULL")
        .join(warehouse.loyalty_moves.groupBy("ticket_id").count(), "ticket_id", "left")
    )
    quantiles = F.percentile_approx(
        "value", list(BASKET_QUANTILES.values()), QUANTILE_ACCURACY
    )
    monthly_stats = tickets.groupBy(
        "month", F.col("count").isNotNull().alias("loyalty")
    ).agg(F.count("*").alias("tickets"), quantiles.alias("quantiles"))
    quantile_columns = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(BASKET_QUANTILES)
    ]
    return monthly_stats.select(
        format_year_month("month").alias("period"),
        "loyalty",
        "tickets",
        *quantile_columns
    )
