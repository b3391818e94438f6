"""Track conversions for running campaigns by joining ticket lines and loyalty movements to offers.

A conversion needs a ticket's lines and its loyalty movement, which can arrive in either order with unbounded delay.
Both streams are filtered, pre-aggregated by ticket and offered subclass, and appended to a ledger. Each micro-batch
reads only the ledger partitions that contain its tickets and merges the resulting deltas into the output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.functions.arithmetic import MONEY_SUM_TYPE, zero_if_null, total
from aislewise.functions.dates import month_number
from aislewise.operators.dimensions import (
    get_article_subclasses,
    get_chain_stores,
    filter_by_stores,
)
from aislewise.operators.joins import within_id_ranges
from aislewise.operators.measurement import in_window
from aislewise.policy import CAMPAIGN_DAYS
from aislewise.sources.schemas import LOYALTY_MOVES_SCHEMA, TICKET_LINES_SCHEMA
from aislewise.sources.scratch import scratch_tables
from aislewise.sources.stored_table import PartitionedTable
from aislewise.sources.warehouse import Warehouse
from aislewise.streaming.arrivals import (
    DEFAULT_PACE,
    Pace,
    read_file_stream,
    start_foreach_batch,
)

OFFER = ["campaign", "launch_date", "member_id", "subclass_id"]
BASKET = ["ticket_id", "subclass_id"]

OFFER_COLUMNS = (
    "campaign string, launch_date date, member_id bigint, subclass_id bigint"
)
CONVERSIONS = (
    f"{OFFER_COLUMNS}, first_purchase date, tickets bigint, net_sales {MONEY_SUM_TYPE}"
)

# Each entry is either a basket (`net` is set) or an offer claim on a ticket (the offer columns and `moves` are set).
LEDGER = f"batch bigint, ticket_id bigint, {OFFER_COLUMNS}, net {MONEY_SUM_TYPE}, move_day date, moves bigint"

# Ranges of about a million ticket IDs are assigned round-robin to the ledger's partitions.
RANGE_BITS = 20
LEDGER_PARTS = 4096


def conversions_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the conversions table: one row per converted offer, partitioned by launch month."""
    return PartitionedTable(spark, folder, CONVERSIONS, month_number("launch_date"))


def build_ledger_entries(
    warehouse: Warehouse, batch_df: DataFrame, days: int
) -> DataFrame:
    """Aggregate a union of ticket lines and loyalty movements into basket and claim entries."""
    audience_log = warehouse.audience_log
    baskets = (
        batch_df.join(get_article_subclasses(warehouse, audience_log), "item_id")
        .groupBy(*BASKET)
        .agg(total("net_amount").alias("net"))
    )
    claims = (
        filter_by_stores(
            batch_df.where("ticket_id IS NOT NULL"), get_chain_stores(warehouse)
        )
        .join(audience_log.select(*OFFER).distinct(), "member_id")
        .where(in_window("move_day", "launch_date", days))
        .groupBy("ticket_id", *OFFER)
        .agg(F.min("move_day").alias("move_day"), F.count("*").alias("moves"))
    )
    return baskets.unionByName(claims, allowMissingColumns=True)


def conversion_changes(ledger: DataFrame, batch: int) -> DataFrame:
    """Compute a batch's deltas per offer: basket-claim matches including the batch, minus those before it."""
    batch_keys = ledger.where(F.col("batch") == batch).select(*BASKET)
    pruned_ledger = ledger.where(within_id_ranges("ticket_id", batch_keys))
    affected_claims = pruned_ledger.where("moves IS NOT NULL").join(
        batch_keys, BASKET, "left_semi"
    )
    is_prior_batch = F.col("batch") < batch
    baskets = (
        pruned_ledger.where("net IS NOT NULL")
        .join(affected_claims, BASKET, "left_semi")
        .groupBy(*BASKET)
        .agg(
            F.sum("net").alias("net"),
            F.sum(F.when(is_prior_batch, F.col("net"))).alias("net_before"),
        )
    )
    claims = affected_claims.groupBy("ticket_id", *OFFER).agg(
        F.min("move_day").alias("first_purchase"),
        F.sum("moves").alias("moves"),
        F.sum(F.when(is_prior_batch, F.col("moves"))).alias("moves_before"),
    )
    prior_net_sales = F.col("net_before") * F.col("moves_before")
    return claims.join(baskets, BASKET).select(
        *OFFER,
        "first_purchase",
        prior_net_sales.isNull().cast("long").alias("tickets"),
        (F.col("net") * F.col("moves") - zero_if_null(prior_net_sales)).alias(
            "net_sales"
        ),
    )


def _aggregate_by_offer(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*OFFER).agg(
        F.min("first_purchase").alias("first_purchase"),
        F.sum("tickets").alias("tickets"),
        F.sum("net_sales").alias("net_sales"),
    )


def follow_conversions(
    warehouse: Warehouse,
    lines_folder: str,
    moves_folder: str,
    table_folder: str,
    days: int = CAMPAIGN_DAYS,
    pace: Pace = DEFAULT_PACE,
) -> StreamingQuery:
    """Join incoming lines and movements to the logged offers, and upsert the conversions within `days` of launch."""
    spark = warehouse.spark
    table = conversions_table(spark, table_folder)
    partition_expr = F.pmod(F.shiftright("ticket_id", RANGE_BITS), LEDGER_PARTS)
    ledger = PartitionedTable(spark, f"{table_folder}/_ledger", LEDGER, partition_expr)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        ledger.append(
            build_ledger_entries(warehouse, batch_df, days).withColumn(
                "batch", F.lit(batch)
            ),
            position=batch,
        )
        ledger_entries = ledger.read(ledger.parts_of(batch_df))
        with scratch_tables(spark) as materialize_temp:
            table.merge(
                materialize_temp(conversion_changes(ledger_entries, batch)),
                _aggregate_by_offer,
                position=batch,
            )

    lines = read_file_stream(spark, lines_folder, TICKET_LINES_SCHEMA, pace).select(
        "ticket_id", "item_id", "net_amount"
    )
    moves = read_file_stream(spark, moves_folder, LOYALTY_MOVES_SCHEMA, pace).drop(
        "movement_type", "loaded_at"
    )
    return start_foreach_batch(
        lines.unionByName(moves, allowMissingColumns=True),
        process_batch,
        table_folder,
        pace,
    )
