"""Ingest ticket lines and maintain the aggregate tables derived from them."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import MONEY_SUM_TYPE, UNITS_SUM_TYPE, total
from aislewise.functions.dates import (
    Month,
    is_in_dates,
    timestamp_ntz_lit,
    month_number,
    format_year_month,
)
from aislewise.operators.joins import estimate_num_partitions
from aislewise.operators.quality import STATUS_LOADED, with_line_status
from aislewise.operators.sales import aggregate_daily_sales
from aislewise.operators.sketches import buyer_sketches
from aislewise.session import session_with_min_partitions
from aislewise.sources.editions import Edition, Output, new_edition, publish_edition
from aislewise.sources.schemas import TICKET_LINES_SCHEMA
from aislewise.sources.scratch import scratch_tables
from aislewise.sources.stored_table import PartitionedTable
from aislewise.sources.warehouse import FILE_COLUMN, Warehouse, read_parquet_table

QUARANTINE = "quarantine"

DAILY_SALES_SCHEMA = (
    "sale_day date, store_id bigint, item_id bigint, "
    f"line_count bigint, late_lines bigint, units {UNITS_SUM_TYPE}, net_sales {MONEY_SUM_TYPE}"
)


def load_ticket_lines(warehouse: Warehouse, raw_lines: str, out: str) -> Edition:
    """Load raw ticket lines into monthly partitions, quarantine invalid lines and publish a reconciliation.

    A single write produces both `lines/destination=loaded` and `lines/destination=quarantine`, so the input is
    fully scanned only once. Lines arrive roughly in date order, which avoids small files without a shuffle. Each task
    sorts its rows by the partition columns before writing, so the input is counted first to size the read partitions.
    """
    spark = warehouse.spark
    num_partitions = estimate_num_partitions(
        read_parquet_table(spark, raw_lines, TICKET_LINES_SCHEMA, check=True)
    )
    raw_df = read_parquet_table(
        session_with_min_partitions(spark, num_partitions),
        raw_lines,
        TICKET_LINES_SCHEMA,
        check=True,
    )
    destination = F.when(F.col("status") == STATUS_LOADED, STATUS_LOADED).otherwise(
        QUARANTINE
    )
    with scratch_tables(spark) as materializer, new_edition(spark, out) as edition:
        lines_df = with_line_status(warehouse, raw_df, materializer)
        routed_df = lines_df.withColumns(
            {"destination": destination, "period": format_year_month("sale_day")}
        )
        edition.add(
            {"lines": Output(routed_df, partition_by=("destination", "period"))}
        )
        grouped_lines = edition.read("lines").groupBy("period", "status")
        reconciliation_df = grouped_lines.agg(
            F.count("*").alias("line_count"), total("net_amount").alias("net_sales")
        )
        edition.add({"reconciliation": reconciliation_df})
    return edition


def read_loaded_lines(edition: Edition, month: Month | None = None) -> DataFrame:
    """Return the valid lines of a load. If `month` is given, read only that month's partition."""
    lines_df = edition.read("lines").where(F.col("destination") == STATUS_LOADED)
    return (
        lines_df.where(F.col("period") == str(month)) if month else lines_df
    ).select(*TICKET_LINES_SCHEMA.names)


def read_quarantined_lines(edition: Edition) -> DataFrame:
    """Return the quarantined lines of a load, with their `status`."""
    return (
        edition.read("lines")
        .where(F.col("destination") == QUARANTINE)
        .select(*TICKET_LINES_SCHEMA.names, "status")
    )


def daily_sales_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the daily sales table by store and item, partitioned by month so late data rewrites only its months."""
    return PartitionedTable(spark, folder, DAILY_SALES_SCHEMA, month_number("sale_day"))


def _get_lines_for_days(
    warehouse: Warehouse, days: Sequence[date], before_cutoff: Column
) -> DataFrame:
    lines_df = warehouse.dated(
        "ticket_lines", min(days, default=None), max(days, default=None)
    )
    return lines_df.where(before_cutoff & is_in_dates("sale_day", days))


def merge_daily_sales(
    warehouse: Warehouse, table_folder: str, before: datetime | None = None
) -> PartitionedTable:
    """Incrementally update the daily sales table from ticket lines, with `before` as an optional load-time cutoff.

    Ticket lines are append-only, so a day is stale if and only if its source line count exceeds the stored count.
    Stale days are recomputed, which makes the merge idempotent and independent of arrival order and batch boundaries.
    The table tracks fully processed files, and only days that appear in the remaining files are checked.
    """
    table = daily_sales_table(warehouse.spark, table_folder)
    before_cutoff = (
        F.lit(True)
        if before is None
        else F.col("loaded_at") < timestamp_ntz_lit(before)
    )
    days, complete_files = (
        warehouse.outside_files("ticket_lines", list(map(int, table.inputs())))
        .groupBy(FILE_COLUMN)
        .agg(
            F.collect_set(F.when(before_cutoff, F.col("sale_day"))).alias("days"),
            F.bool_and(before_cutoff).alias("complete"),
        )
        .agg(
            F.array_distinct(F.flatten(F.collect_set("days"))),
            F.collect_list(F.when(F.col("complete"), F.col(FILE_COLUMN))),
        )
        .first()
    )
    if table.exists():
        source_df = _get_lines_for_days(warehouse, days, before_cutoff).selectExpr(
            "sale_day", "1 AS missing"
        )
        target_df = table.read({day.year * 100 + day.month for day in days}).selectExpr(
            "sale_day", "-line_count"
        )
        count_diff_df = (
            source_df.union(target_df)
            .groupBy("sale_day")
            .agg(F.sum("missing").alias("missing"))
        )
        days = [row.sale_day for row in count_diff_df.where("missing > 0").collect()]
    if days or complete_files:
        lines_df = _get_lines_for_days(warehouse, days, before_cutoff)
        updates_df = (
            aggregate_daily_sales(lines_df)
            .withColumnRenamed("net", "net_sales")
            .select(*table.schema.names)
        )
        is_unchanged = ~is_in_dates("sale_day", days)
        processed_files = dict.fromkeys(map(str, complete_files), "complete")
        table.rewrite(
            lines_df,
            lambda df: df.where(is_unchanged).unionByName(updates_df),
            inputs=processed_files,
        )
    return table


def publish_buyer_sketches(warehouse: Warehouse, out: str) -> Edition:
    """Publish monthly distinct-buyer sketches per subclass, which can be merged over any range of months."""
    return publish_edition(
        warehouse.spark, out, {"buyer_sketches": buyer_sketches(warehouse)}
    )
