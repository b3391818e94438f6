"""Cross-campaign and long-term analysis: message fatigue and win-back retention."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import percent
from aislewise.operators.joins import within_bounds
from aislewise.operators.loyalty import visit_days, visits
from aislewise.operators.measurement import in_window
from aislewise.policy import CAMPAIGN_DAYS, LAPSED
from aislewise.sources.warehouse import Warehouse

RETENTION_DAYS = 28


def _get_first_messages(
    warehouse: Warehouse, audience_log: DataFrame, days: int, retention_days: int = 0
) -> DataFrame:
    """Return the first message per campaign and member, with the member's visit `days` and a `returned` flag."""
    messages = audience_log.groupBy("campaign", "member_id").agg(
        F.min("launch_date").alias("launch_date")
    )
    in_date_range = within_bounds(
        "move_day",
        audience_log,
        "launch_date",
        F.date_add("launch_date", days + retention_days - 1),
    )
    messages_with_visits = messages.join(
        visit_days(visits(warehouse).where(in_date_range)), "member_id", "left"
    )
    return messages_with_visits.withColumn(
        "returned", F.exists("days", lambda day: in_window(day, "launch_date", days))
    )


def contact_pressure(warehouse: Warehouse, days: int = CAMPAIGN_DAYS) -> DataFrame:
    """Compute the return rate after members' nth campaign. A falling rate suggests message fatigue."""
    # Messages are deduplicated to one row per member and campaign before this window is applied.
    member_window = Window.partitionBy("member_id").orderBy("launch_date", "campaign")
    return (
        _get_first_messages(warehouse, warehouse.audience_log, days)
        .withColumn("nth_campaign", F.row_number().over(member_window))
        .groupBy("nth_campaign")
        .agg(F.count("*").alias("members"), F.count_if("returned").alias("returned"))
        .withColumn("return_pct", percent("returned", "members"))
    )


def winback_retention(
    warehouse: Warehouse,
    as_of: date,
    days: int = CAMPAIGN_DAYS,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Count each campaign's lapsed members, those who returned within `days`, and those who then visited again.

    `final` is false until the following `retention_days` have elapsed for every member, as the rate can still rise.
    """
    messages = _get_first_messages(
        warehouse,
        warehouse.audience_log.where(F.col("profile") == LAPSED),
        days,
        retention_days,
    )
    has_retention_visit = F.exists(
        "days",
        lambda day: F.datediff(day, "launch_date").between(
            days, days + retention_days - 1
        ),
    )
    counts = messages.groupBy("campaign").agg(
        F.count("*").alias("members"),
        F.count_if("returned").alias("returned"),
        F.count_if(F.col("returned") & has_retention_visit).alias("retained"),
        (F.date_add(F.max("launch_date"), days + retention_days - 1) <= as_of).alias(
            "final"
        ),
    )
    return counts.withColumn("retention_pct", percent("retained", "returned"))
