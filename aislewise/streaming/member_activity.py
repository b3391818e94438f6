"""Maintain each member's visit and comeback metrics from a stream of loyalty movements.

A late-arriving movement can fall between any two visits, so the state store keeps each member's set of visit days.
The set is bounded by the number of calendar days, even for a house card. Batch cost scales with the members updated.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.functions.dates import months_before
from aislewise.operators.loyalty import visit_days, visits
from aislewise.policy import ACTIVE, LAPSED
from aislewise.sources.schemas import LOYALTY_MOVES_SCHEMA
from aislewise.sources.stored_table import UpsertTable
from aislewise.sources.warehouse import Warehouse
from aislewise.streaming.arrivals import (
    DEFAULT_PACE,
    Pace,
    read_file_stream,
    start_foreach_batch,
)

MEMBER_ACTIVITY_SCHEMA = "member_id bigint, first_visit date, last_visit date, visit_days bigint, comebacks bigint"


def member_activity_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the member activity table: one row per member who has visited the chain."""
    return UpsertTable(spark, folder, MEMBER_ACTIVITY_SCHEMA, ["member_id"])


def summarize_visits(visits_df: DataFrame) -> DataFrame:
    """Aggregate batch or streaming visits by member. A comeback is a visit after a gap of more than a month."""
    comebacks = F.filter(
        "days", lambda day, index: F.get("days", index - 1) < F.add_months(day, -1)
    )
    return visit_days(visits_df).select(
        "member_id",
        F.array_min("days").alias("first_visit"),
        F.array_max("days").alias("last_visit"),
        F.size("days").alias("visit_days"),
        F.size(comebacks).alias("comebacks"),
    )


def add_member_status(activity: DataFrame, as_of: date) -> DataFrame:
    """Add each member's `status` as of the given date. It isn't stored, because members lapse without any event."""
    status = F.when(F.col("last_visit") >= months_before(as_of, 1), ACTIVE).otherwise(
        LAPSED
    )
    return activity.withColumn("status", status)


def follow_member_activity(
    warehouse: Warehouse,
    moves_folder: str,
    table_folder: str,
    pace: Pace = DEFAULT_PACE,
) -> StreamingQuery:
    """Upsert activity for members with new visits in the incoming loyalty movements.

    The number of state partitions is fixed by `spark.sql.shuffle.partitions` when the query first starts.
    """
    streaming_warehouse = warehouse.replacing(
        loyalty_moves=read_file_stream(
            warehouse.spark, moves_folder, LOYALTY_MOVES_SCHEMA, pace
        )
    )
    table = member_activity_table(warehouse.spark, table_folder)
    return start_foreach_batch(
        summarize_visits(visits(streaming_warehouse)), table.upsert, table_folder, pace
    )
