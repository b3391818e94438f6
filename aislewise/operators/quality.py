"""Data quality checks that return their findings as DataFrames."""

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import MONEY_SUM_TYPE, zero_if_null, total
from aislewise.functions.dates import format_year_month
from aislewise.operators.joins import MAX_BROADCAST_IDS, join_null_safe
from aislewise.sources.scratch import Materializer, materialize
from aislewise.sources.warehouse import Warehouse

STATUS_LOADED = "loaded"
LINE_MEASURES = ["units", "net_amount", "gross_amount", "unit_cost"]


class DataQualityError(RuntimeError):
    """Raised when a job's result fails a required data quality check."""


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, adding the key's row count as `copies`."""
    duplicate_keys = (
        df.groupBy(*keys).agg(F.count("*").alias("copies")).where("copies > 1")
    )
    return join_null_safe(df, duplicate_keys, keys)


def count_duplicate_keys(
    df: DataFrame, keys: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count duplicate keys and their rows, overall or grouped by a subset of the key columns."""
    duplicate_count = F.when(F.col("count") > 1, F.col("count"))
    key_counts = df.groupBy(*keys).count()
    return key_counts.groupBy(*group_by).agg(
        F.count(duplicate_count).alias("repeated_keys"),
        total(duplicate_count).alias("repeated_rows"),
    )


def find_conflicting_values(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return keys with multiple distinct values in `column`, listing the values sorted. Assumes low cardinality."""
    conflicts = (
        df.groupBy(*keys)
        .agg(F.sort_array(F.collect_set(column)).alias("labels"))
        .where(F.size("labels") > 1)
    )
    return conflicts.select(
        *keys,
        F.size("labels").cast("long").alias("label_count"),
        F.array_join("labels", "|").alias("labels"),
    )


def check_row_count(df: DataFrame, *reference_dfs: DataFrame) -> DataFrame:
    """Return one row comparing the row count of `df` with the product of the row counts of `reference_dfs`.

    Pass one reference to check that a lookup dropped no rows, or two to check that a cross join is complete.
    """
    expected_count = reduce(
        mul, (reference_df.agg(F.count("*")).scalar() for reference_df in reference_dfs)
    )
    counts = df.agg(F.count("*").alias("row_count")).withColumn(
        "expected_rows", expected_count
    )
    return counts.withColumn("complete", F.col("row_count") == F.col("expected_rows"))


def require_row_count(
    description: str, df: DataFrame, *reference_dfs: DataFrame
) -> None:
    """Raise `DataQualityError` unless `check_row_count` passes."""
    result = check_row_count(df, *reference_dfs).first()
    if not result.complete:
        raise DataQualityError(
            f"{description}: {result.row_count} rows, expected {result.expected_rows}"
        )


def profile_values(
    df: DataFrame, columns: Sequence[str], distinct_of: str | None = None
) -> DataFrame:
    """Count rows grouped by `columns`, optionally with a distinct count of the `distinct_of` column."""
    distinct_aggs = (
        [F.count_distinct(distinct_of).alias(f"distinct_{distinct_of}")]
        if distinct_of
        else []
    )
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"), *distinct_aggs)


def repeated_messages(warehouse: Warehouse) -> DataFrame:
    """Return audience log rows with a duplicate campaign, member and subclass, excluding contact details."""
    keys = ["campaign", "member_id", "subclass_id"]
    return find_duplicate_keys(
        warehouse.audience_log.select(*keys, "launch_date", "profile"), keys
    )


def loyalty_fanout_check(warehouse: Warehouse) -> DataFrame:
    """Measure how much join fan-out from tickets with multiple loyalty movements inflates member sales each month."""
    move_counts = warehouse.loyalty_moves.groupBy("ticket_id").agg(
        F.count("*").alias("moves")
    )
    ticket_totals = warehouse.ticket_lines.groupBy(
        "ticket_id", F.trunc("sale_day", "month").alias("month")
    ).agg(F.count("*").alias("lines"), F.sum("net_amount").alias("net"))
    line_count = F.col("lines")
    net = F.col("net")
    move_count = zero_if_null("moves")
    monthly_totals = (
        ticket_totals.join(move_counts, "ticket_id", "left")
        .groupBy("month")
        .agg(
            F.sum(line_count).alias("line_count"),
            total(F.when(move_count > 0, line_count)).alias("loyalty_lines"),
            F.sum(line_count * move_count).alias("joined_rows"),
            F.count_if(move_count > 1).alias("multi_tickets"),
            total(F.when(move_count > 0, net)).cast(MONEY_SUM_TYPE).alias("net_once"),
            total(net * move_count).cast(MONEY_SUM_TYPE).alias("net_joined"),
        )
    )
    row_counts_match = F.col("joined_rows") == F.col("loyalty_lines")
    return monthly_totals.select(
        format_year_month("month").alias("period"),
        "*",
        row_counts_match.alias("rows_kept"),
    ).drop("month")


def opt_out_audit(warehouse: Warehouse) -> DataFrame:
    """Return each campaign's logged members who are on the do-not-contact list or have no member record."""
    logged_members = warehouse.audience_log.groupBy("campaign", "member_id").agg(
        F.count("*").alias("log_rows"), F.max("launch_date").alias("last_launch")
    )
    finding = F.when(F.col("opted_out").isNull(), "unknown_member").when(
        F.col("opted_out"), "opted_out"
    )
    return (
        logged_members.join(warehouse.members, "member_id", "left")
        .select(
            "campaign", "member_id", finding.alias("finding"), "log_rows", "last_launch"
        )
        .where("finding IS NOT NULL")
    )


def with_line_status(
    warehouse: Warehouse, lines: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Add a `status` to each ticket line: the first reason a report would drop or miscost it, or "loaded".

    Lines are joined only to the invalid item IDs, to avoid shuffling them when the catalogue is too large to broadcast.
    """
    stores = warehouse.stores.select("store_id", F.lit(True).alias("known_store"))
    articles = warehouse.articles.select(
        "item_id", F.col("subclass_id").isNotNull().alias("classified")
    )
    sold_items = lines.select("item_id").distinct().join(articles, "item_id", "left")
    invalid_items = materializer(
        sold_items.where("classified IS NOT TRUE").selectExpr(
            "item_id", "classified IS NULL AS unlisted"
        )
    )
    if invalid_items.count() <= MAX_BROADCAST_IDS:
        invalid_items = F.broadcast(invalid_items)
    status = (
        F.when(F.col("known_store").isNull(), "unknown_store")
        .when(F.col("item_id").isNull() | F.col("unlisted"), "unknown_article")
        .when(~F.col("unlisted"), "no_hierarchy")
        .when(F.greatest(*map(F.isnull, LINE_MEASURES)), "missing_measure")
        .otherwise(STATUS_LOADED)
    )
    enriched_lines = lines.join(stores, "store_id", "left").join(
        invalid_items, "item_id", "left"
    )
    return enriched_lines.select(*lines.columns, status.alias("status"))
