"""Maintain the latest stock and shelf price per store and article from a stream of snapshots and recounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.sources.schemas import STOCK_DAYS_SCHEMA, build_schema
from aislewise.sources.stored_table import PartitionedTable, hash_bucket
from aislewise.sources.warehouse import Warehouse
from aislewise.streaming.arrivals import (
    DEFAULT_PACE,
    Pace,
    read_file_stream,
    start_foreach_batch,
)

STOCK_KEYS = ["store_id", "item_id"]

# Deduplication keeps the row that sorts highest on these columns: the latest day, then that day's latest recount.
DEDUP_ORDER_COLUMNS = ["stock_day", "loaded_at", "units", "shelf_price", "status_code"]

# Partition by store, because each store sends its counts separately.
STORE_BUCKETS = 16


def latest_stock_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the latest stock table: one row per store and article."""
    schema = build_schema(
        **{
            name: STOCK_DAYS_SCHEMA[name].dataType
            for name in STOCK_KEYS + DEDUP_ORDER_COLUMNS
        }
    )
    return PartitionedTable(
        spark, folder, schema, hash_bucket(STORE_BUCKETS, "store_id")
    )


def latest_stock(rows: DataFrame) -> DataFrame:
    """Return the latest record for each store and article."""
    return (
        rows.groupBy(*STOCK_KEYS)
        .agg(F.max(F.struct(*DEDUP_ORDER_COLUMNS)).alias("latest"))
        .select(*STOCK_KEYS, "latest.*")
    )


def follow_stock(
    warehouse: Warehouse,
    stock_folder: str,
    table_folder: str,
    pace: Pace = DEFAULT_PACE,
) -> StreamingQuery:
    """Upsert incoming stock rows. A late-arriving row for an earlier day never overwrites a newer one."""
    table = latest_stock_table(warehouse.spark, table_folder)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        table.merge(rows, latest_stock, position=batch_id)

    stream = read_file_stream(
        warehouse.spark, stock_folder, STOCK_DAYS_SCHEMA, pace
    ).select(*STOCK_KEYS, *DEDUP_ORDER_COLUMNS)
    return start_foreach_batch(stream, process_batch, table_folder, pace)
