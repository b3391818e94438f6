"""Aggregations of ticket lines into daily sales and baskets.

Operators pre-aggregate the lines before joining them to promotions or loyalty movements. This limits skew:
even a best-selling article has at most one daily sales row per store and day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import (
    fixed_point_sum,
    line_cost,
    line_margin,
    total,
)
from aislewise.functions.dates import months_spanned, runs_on
from aislewise.operators.joins import (
    hint_merge_join,
    get_bounds,
    estimate_num_partitions,
)
from aislewise.sources.warehouse import Warehouse

DAILY_SALES_KEYS = ["sale_day", "store_id", "item_id"]


def get_ticket_lines(
    warehouse: Warehouse, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Return ticket lines sold on or after `start_date` and, if given, on or before `end_date`."""
    return warehouse.dated("ticket_lines", start_date, end_date)


def aggregate_daily_sales(lines: DataFrame) -> DataFrame:
    """Aggregate ticket lines by day, store and article. Spark prunes any aggregates that are unused downstream."""
    return lines.groupBy(*DAILY_SALES_KEYS).agg(
        fixed_point_sum("units", 3).alias("units"),
        fixed_point_sum("net_amount", 2).alias("net"),
        total(line_margin()).alias("margin"),
        F.count("*").alias("line_count"),
        F.count_if(F.to_date("loaded_at") > F.col("sale_day")).alias("late_lines"),
        F.count_distinct("ticket_id").alias("tickets"),
    )


def join_active_offers(
    sales: DataFrame,
    offers: DataFrame,
    keys: Sequence[str],
    start_date: Column,
    end_date: Column,
    tasks: int | None = None,
) -> DataFrame:
    """Join sales from `start_date` through `end_date` on `keys` to every offer active on the sale day.

    Offers are exploded to one row per month spanned, and the month is added to the join key. Otherwise every offer
    would be compared with the full sales history of its key. `tasks` sets the partition count for a sort-merge join.
    Omit it for sales that aren't aggregated by day, so that adaptive query execution can split skewed partitions.
    In that case a shuffle hash join avoids the sort if the counted offers are few enough per partition.
    """
    join_keys = [*keys, "month"]
    offers_by_month = offers.withColumn(
        "month", F.explode(months_spanned(start_date, end_date))
    )
    sales_with_month = sales.withColumn("month", F.trunc("sale_day", "month"))
    shuffle_partitions = int(
        sales.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    if tasks:
        # Spark scales a join with fewer partitions up to `shuffle_partitions`, which can shuffle each side twice.
        offers_by_month, sales_with_month = (
            df.repartition(max(tasks, shuffle_partitions), *join_keys)
            for df in (offers_by_month, sales_with_month)
        )
    offers_by_month = (
        offers_by_month.hint("shuffle_hash")
        if not tasks and estimate_num_partitions(offers_by_month) <= shuffle_partitions
        else hint_merge_join(offers_by_month)
    )
    return (
        sales_with_month.join(offers_by_month, join_keys).where(runs_on()).drop("month")
    )


def daily_sales_with_offers(
    lines: DataFrame,
    offers: DataFrame,
    *measures: str,
    tasks: int,
    span: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Aggregate lines to daily sales with the given `measures` and join each row to its active offers.

    `span` is the first and last sale day in `lines`. If omitted, computing it takes an extra scan of the lines.
    """
    daily_sales = aggregate_daily_sales(
        lines.repartition(tasks, *DAILY_SALES_KEYS)
    ).select(*DAILY_SALES_KEYS, *measures)
    return join_active_offers(
        daily_sales,
        offers,
        ["item_id", "store_id"],
        *(span or get_bounds(lines, "sale_day")),
        tasks,
    )


def daily_sales_by_event(
    lines: DataFrame,
    promotions: DataFrame,
    *measures: str,
    rows: int | None = None,
    span: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Return each daily sales row once per matching `event_id`, even if several of the event's rows match it.

    To scan each table only once, pass `rows` (an upper bound on their combined row count) and `span` (the lines' date range).
    """
    offer_keys = ["event_id", "item_id", "store_id", "start_date", "end_date"]
    num_partitions = estimate_num_partitions(lines, promotions, rows=rows)
    distinct_offers = (
        promotions.select(offer_keys)
        .repartition(num_partitions, *offer_keys)
        .distinct()
    )
    return (
        daily_sales_with_offers(
            lines, distinct_offers, *measures, tasks=num_partitions, span=span
        )
        .select("event_id", *DAILY_SALES_KEYS, *measures)
        .distinct()
    )


def get_daily_baselines(
    warehouse: Warehouse, start_date: date | None, end_date: date
) -> DataFrame:
    """Return the stored `baseline` per day, store and article, excluding null baselines."""
    baselines = warehouse.dated("baselines", start_date, end_date).where(
        "baseline_units IS NOT NULL"
    )
    baselines_with_day = baselines.withColumn("sale_day", F.to_date("baseline_at"))
    return baselines_with_day.groupBy(*DAILY_SALES_KEYS).agg(
        F.sum("baseline_units").alias("baseline")
    )


def baskets(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum net, gross and cost amounts, grouped by ticket and any `extra_keys`."""
    return lines.groupBy("ticket_id", *extra_keys).agg(
        total("net_amount").alias("net"),
        total("gross_amount").alias("gross"),
        total(line_cost()).alias("cost"),
    )
