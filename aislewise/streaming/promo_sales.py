"""Maintain daily sales and margin per promotion event from a stream of ticket lines."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.functions.arithmetic import COST_SUM_TYPE, MONEY_SUM_TYPE, UNITS_SUM_TYPE
from aislewise.functions.dates import month_number, overlaps
from aislewise.operators.joins import get_bounds
from aislewise.operators.prices import filter_promotions_by_type
from aislewise.operators.sales import daily_sales_by_event
from aislewise.policy import REPORTED_OFFER_TYPES
from aislewise.sources.schemas import TICKET_LINES_SCHEMA
from aislewise.sources.scratch import scratch_tables
from aislewise.sources.stored_table import PartitionedTable
from aislewise.sources.warehouse import Warehouse
from aislewise.streaming.arrivals import (
    DEFAULT_PACE,
    Pace,
    read_file_stream,
    start_foreach_batch,
)

EVENT_DAY_KEYS = ["event_id", "sale_day"]
MEASURES = ["line_count", "units", "net_sales", "margin"]
EVENT_SALES_SCHEMA = (
    "event_id bigint, sale_day date, "
    f"line_count bigint, units {UNITS_SUM_TYPE}, net_sales {MONEY_SUM_TYPE}, margin {COST_SUM_TYPE}"
)


def event_sales_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table of sales per event and day, partitioned by month."""
    return PartitionedTable(spark, folder, EVENT_SALES_SCHEMA, month_number("sale_day"))


def aggregate_event_sales(
    lines: DataFrame, promotions: DataFrame, promotion_count: int | None = None
) -> DataFrame:
    """Aggregate sales by event and day. A line counts once per event, even if it matches several promotion rows.

    The lines' date range and row count are computed in one pass. Pass `promotion_count` to skip counting promotions.
    """
    observation = Observation()
    date_range = get_bounds(
        lines.observe(observation, F.count("*").alias("rows")), "sale_day"
    )
    active_promotions = promotions.where(overlaps(*date_range))
    row_count = observation.get["rows"] + (
        active_promotions.count() if promotion_count is None else promotion_count
    )
    daily_sales = daily_sales_by_event(
        lines,
        active_promotions,
        "line_count",
        "units",
        "net",
        "margin",
        rows=row_count,
        span=date_range,
    )
    sum_exprs = (F.sum(name).alias(name) for name in MEASURES)
    return (
        daily_sales.withColumnRenamed("net", "net_sales")
        .groupBy(*EVENT_DAY_KEYS)
        .agg(*sum_exprs)
    )


def follow_promo_sales(
    warehouse: Warehouse,
    lines_folder: str,
    table_folder: str,
    offer_types: Sequence[int] = REPORTED_OFFER_TYPES,
    pace: Pace = DEFAULT_PACE,
) -> StreamingQuery:
    """Add incoming ticket lines to the daily sales of their matching events. Late data is never dropped."""
    table = event_sales_table(warehouse.spark, table_folder)
    promotions = filter_promotions_by_type(warehouse, offer_types)
    # Promotions are static while the stream runs, so count them in the first batch and reuse the result.
    get_promotion_count = cache(promotions.count)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with scratch_tables(warehouse.spark) as materialize_temp:
            table.accumulate(
                materialize_temp(
                    aggregate_event_sales(lines, promotions, get_promotion_count())
                ),
                EVENT_DAY_KEYS,
                position=batch_id,
            )

    stream = read_file_stream(
        warehouse.spark, lines_folder, TICKET_LINES_SCHEMA, pace
    ).drop("gross_amount")
    return start_foreach_batch(stream, process_batch, table_folder, pace)
