"""Cumulative daily campaign response from the launch date through the run date."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import (
    MONEY_SUM_TYPE,
    gross_margin,
    zero_if_null,
    total,
)
from aislewise.operators.dimensions import (
    get_chain_stores,
    filter_by_stores,
    with_labels,
)
from aislewise.operators.joins import join_null_safe, union_by_name
from aislewise.operators.loyalty import visit_days
from aislewise.operators.measurement import Measurement


def campaign_response_curve(measurement: Measurement, as_of: date) -> DataFrame:
    """Return cumulative `campaign_results` metrics per audience and day since launch, inclusive of that day.

    The measurement should be open-ended. Members are pre-aggregated to their first return and first purchase dates,
    so the running totals are windowed over an audience's days rather than its members.
    """
    launch_date = F.col("audience.launch_date")
    member_visits = visit_days(
        filter_by_stores(measurement.moves, get_chain_stores(measurement.warehouse))
    )
    first_return_day = F.array_min(
        F.filter("days", lambda day: day >= launch_date)
    ).alias("move_day")
    first_returns = measurement.members.join(member_visits, "member_id").select(
        "audience", first_return_day
    )
    purchase_days = measurement.purchase_days
    first_purchases = purchase_days.groupBy("audience", "member_id").agg(
        F.min("move_day").alias("move_day")
    )
    measures = ("new_returners", "new_buyers", "net", "cost")
    daily_totals = (
        union_by_name(
            first_returns.withColumn("new_returners", F.lit(1)),
            first_purchases.withColumn("new_buyers", F.lit(1)),
            purchase_days.where("as_offered").select(
                "audience", "move_day", "net", "cost"
            ),
        )
        .groupBy("audience", "move_day")
        .agg(*(total(name).alias(name) for name in measures))
    )
    date_spine = (
        measurement.members.where(launch_date <= as_of)
        .groupBy("audience")
        .agg(F.count("*").alias("members"))
        .withColumn("move_day", F.explode(F.sequence(launch_date, F.lit(as_of))))
    )
    cumulative_window = Window.partitionBy("audience").orderBy("move_day")
    returners, buyers, net, cost = (
        zero_if_null(F.sum(name).over(cumulative_window)) for name in measures
    )
    return join_null_safe(
        date_spine, daily_totals, ["audience", "move_day"], "left"
    ).select(
        "audience.*",
        F.datediff("move_day", launch_date).alias("day_number"),
        "members",
        zero_if_null("new_returners").alias("new_returners"),
        returners.alias("returned"),
        buyers.alias("buyers"),
        net.cast(MONEY_SUM_TYPE).alias("net_sales"),
        gross_margin(net, cost).alias("margin"),
    )


def subclass_buyers(measurement: Measurement) -> DataFrame:
    """Count targeted members and buyers from the whole audience, per audience and subclass, with subclass labels."""
    keys = ["audience", "subclass_id"]
    buyer_counts = measurement.purchase_days.groupBy(keys).agg(
        F.count_distinct("member_id").alias("buyers")
    )
    counts = join_null_safe(measurement.targeted, buyer_counts, keys, "left").fillna(
        {"buyers": 0}
    )
    return with_labels(
        measurement.warehouse,
        counts.select("audience.*", "subclass_id", "targeted", "buyers"),
    )
