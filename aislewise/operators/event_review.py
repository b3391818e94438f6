"""Promotion event impact by subclass: uplift, cannibalisation of rival articles and the post-promotion dip."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import MONEY_SUM_TYPE, fixed_point_sum, total
from aislewise.operators.dimensions import (
    get_article_subclasses,
    filter_by_stores,
    with_subclass_name,
)
from aislewise.operators.joins import (
    join_null_safe,
    get_bounds,
    union_by_name,
    estimate_num_partitions,
)
from aislewise.operators.prices import filter_promotions_by_type
from aislewise.operators.sales import get_ticket_lines, join_active_offers
from aislewise.policy import REPORTED_OFFER_TYPES
from aislewise.sources.scratch import Materializer, materialize
from aislewise.sources.warehouse import Warehouse

PERIODS = ("before", "during", "after")
REVIEW_KEYS = ["event_id", "subclass_id"]


def _get_events_in_range(
    promotions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return events whose three periods are all in range, with their most common dates as `first_day` and `last_day`.

    The periods are offset by `shift` days, a whole number of weeks so that they cover the same weekdays. The
    `start_date` and `end_date` output columns span all three.
    """
    dates = F.struct(
        F.col("start_date").alias("first_day"), F.col("end_date").alias("last_day")
    )
    return (
        promotions.groupBy("event_id", dates.alias("dates"))
        .count()
        .groupBy("event_id")
        .agg(F.min(F.struct(-F.col("count"), "dates"))["dates"].alias("dates"))
        .select("event_id", "dates.*")
        .withColumn(
            "shift",
            (F.floor(F.datediff("last_day", "first_day") / 7) * 7 + 7).cast("int"),
        )
        .withColumns(
            {
                "start_date": F.date_sub("first_day", "shift"),
                "end_date": F.date_add("last_day", "shift"),
            }
        )
        .where((F.col("start_date") >= start_date) & (F.col("end_date") <= end_date))
    )


def _period_index() -> Column:
    """Return a sale's index into `PERIODS`, or null if it falls between periods or outside the offer's `stores`."""
    elapsed_days = F.datediff("sale_day", "start_date")
    shift = F.col("shift")
    in_period = elapsed_days % shift <= F.datediff("last_day", "first_day")
    return F.when(
        in_period & F.array_contains("stores", F.col("store_id")),
        F.floor(elapsed_days / shift),
    ).alias("period")


def _aggregate_net_sales(
    lines: DataFrame,
    item_offers: DataFrame,
    item_subclasses: DataFrame,
    bounds: tuple[Column, Column],
) -> DataFrame:
    """Sum `net` at two grains: promoted sales by event, subclass and `period`, and all sales by subclass, store and day.

    The offers are unioned with one row per article that covers the full date range. A single join then matches
    each line to both its events and its subclass, so the lines are shuffled only once.
    """
    catalogue = item_subclasses.withColumns(
        {"start_date": bounds[0], "end_date": bounds[1]}
    )
    matched_lines = join_active_offers(
        lines, union_by_name(item_offers, catalogue), ["item_id"], *bounds
    )
    is_catalogue_row = F.col("stores").isNull()
    store_day_keys = [
        F.when(is_catalogue_row, F.col(name)).alias(name)
        for name in ("store_id", "sale_day")
    ]
    return matched_lines.groupBy(*REVIEW_KEYS, _period_index(), *store_day_keys).agg(
        fixed_point_sum("net_amount", 2).alias("net")
    )


def promo_event_review(
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    offer_types: Sequence[int] = REPORTED_OFFER_TYPES,
    keep: Materializer = materialize,
) -> DataFrame:
    """Report net sales of promoted and rival articles before, during and after each event, by subclass.

    Rivals are the subclass's other articles in the stores where the event promoted it. `net_gain` is the combined
    sales of both groups during and after the event above the pre-event baseline. Other events are not controlled for.
    """
    item_subclasses = get_article_subclasses(warehouse)
    promotions = filter_by_stores(
        filter_promotions_by_type(warehouse, offer_types).where(
            "start_date <= end_date"
        ),
        warehouse.stores,
    )
    promotions = promotions.join(item_subclasses, "item_id")
    # Collapse each offer to one row with an array of stores, which is bounded by the chain's store count.
    stores = F.collect_set("store_id").alias("stores")
    item_offers = promotions.groupBy(*REVIEW_KEYS, "item_id").agg(stores)
    item_offers = keep(
        join_null_safe(
            item_offers,
            _get_events_in_range(promotions, start_date, end_date),
            ["event_id"],
        )
    )
    group_keys = item_offers.drop("item_id", "stores").columns
    subclass_offers = (
        item_offers.withColumn("store_id", F.explode("stores"))
        .groupBy(group_keys)
        .agg(stores)
    )

    bounds = get_bounds(item_offers, "start_date", "end_date")
    totals = keep(
        _aggregate_net_sales(
            get_ticket_lines(warehouse, start_date, end_date),
            item_offers,
            item_subclasses,
            bounds,
        )
    )
    promoted_sales = totals.where("period IS NOT NULL").select(
        *REVIEW_KEYS, "period", F.col("net").alias("promoted")
    )
    daily_sales = totals.where("sale_day IS NOT NULL").select(
        "subclass_id", "store_id", "sale_day", "net"
    )
    subclass_sales = (
        join_active_offers(
            daily_sales,
            subclass_offers,
            ["subclass_id"],
            *bounds,
            estimate_num_partitions(daily_sales, item_offers),
        )
        .select(*REVIEW_KEYS, _period_index(), F.col("net").alias("whole"))
        .where("period IS NOT NULL")
    )
    promoted_net, subclass_net = (
        {
            name: total(F.when(F.col("period") == index, F.col(column)))
            for index, name in enumerate(PERIODS)
        }
        for column in ("promoted", "whole")
    )
    metrics = {f"promoted_{name}": promoted_net[name] for name in PERIODS}
    metrics |= {
        f"rival_{name}": subclass_net[name] - promoted_net[name] for name in PERIODS
    }
    metrics["net_gain"] = (
        subclass_net["during"] + subclass_net["after"] - 2 * subclass_net["before"]
    )
    review = (
        union_by_name(
            item_offers.select(*REVIEW_KEYS, "first_day", "last_day"),
            promoted_sales,
            subclass_sales,
        )
        .groupBy(REVIEW_KEYS)
        .agg(
            F.max("first_day").alias("start_date"),
            F.max("last_day").alias("end_date"),
            *(
                metric.cast(MONEY_SUM_TYPE).alias(name)
                for name, metric in metrics.items()
            ),
        )
    )
    return with_subclass_name(warehouse, review).select(
        *REVIEW_KEYS, "subclass_name", "start_date", "end_date", *metrics
    )
