"""Compare campaigns by featured article sales or by audience purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import (
    MONEY_SUM_TYPE,
    multiply_cost,
    gross_margin,
    zero_if_null,
    rounded_ratio,
)
from aislewise.functions.dates import runs_on
from aislewise.operators.dimensions import (
    get_article_subclasses,
    filter_listed_articles,
)
from aislewise.operators.joins import join_null_safe, within_id_ranges, within_bounds
from aislewise.operators.loyalty import movements, purchases
from aislewise.operators.ranking import exact_median
from aislewise.operators.sales import baskets
from aislewise.sources.warehouse import Warehouse

SHOPPER_SEGMENTS = ("total", "loyalty")
COUNTED_SUBCLASSES = {"any": "of_campaign", "pair": "of_member"}


def _get_campaign_period_lines(
    warehouse: Warehouse, campaigns_df: DataFrame
) -> DataFrame:
    return warehouse.ticket_lines.where(
        within_bounds("sale_day", campaigns_df, "start_date", "end_date")
    )


def get_featured_tickets(warehouse: Warehouse, campaigns_df: DataFrame) -> DataFrame:
    """Return, per campaign, the tickets containing a featured article sold during the campaign period.

    `campaigns_df` has one row per campaign, start_date, end_date and sku. `net` and `cost` cover only the featured
    lines, `ticket_net` is the full ticket value, and `movements` is the ticket's loyalty movement count.
    """
    articles_df = filter_listed_articles(
        warehouse.articles, campaigns_df.select("sku"), "sku"
    ).select("item_id", "sku")
    periods_df = campaigns_df.groupBy("campaign", "sku").agg(
        F.collect_set(F.struct("start_date", "end_date")).alias("runs")
    )
    is_in_period = F.exists(
        "runs",
        lambda period: F.col("sale_day").between(
            period["start_date"], period["end_date"]
        ),
    )
    period_lines_df = _get_campaign_period_lines(warehouse, campaigns_df)
    featured_lines_df = (
        period_lines_df.join(articles_df, "item_id")
        .join(periods_df, "sku")
        .where(is_in_period)
    )
    ticket_range_filter = within_id_ranges("ticket_id", period_lines_df)
    ticket_totals_df = (
        warehouse.ticket_lines.where(ticket_range_filter)
        .groupBy("ticket_id")
        .agg(F.sum("net_amount").alias("ticket_net"))
    )
    movement_counts_df = (
        warehouse.loyalty_moves.where(ticket_range_filter)
        .groupBy("ticket_id")
        .agg(F.count("*").alias("movements"))
    )
    tickets_df = (
        baskets(featured_lines_df, "campaign")
        .join(ticket_totals_df, "ticket_id")
        .join(movement_counts_df, "ticket_id", "left")
    )
    return tickets_df.drop("gross").fillna({"movements": 0})


def _explode_shopper_segments(tickets_df: DataFrame) -> DataFrame:
    """Emit a "total" row per ticket, plus a "loyalty" row weighted by movement count if the ticket has movements."""
    stacked_segments = F.stack(
        F.lit(2),
        F.lit("total"),
        F.lit(1).cast("long"),
        F.lit("loyalty"),
        F.col("movements"),
    )
    return tickets_df.select("*", stacked_segments.alias("shoppers", "weight")).where(
        "weight > 0"
    )


def campaign_item_kpis(warehouse: Warehouse, tickets_df: DataFrame) -> DataFrame:
    """Compute sales, margin, ticket count and member count per campaign, for all shoppers and for loyalty members.

    `tickets_df` is the output of `get_featured_tickets`. It is read several times, so it should be materialized.
    """
    movements_df = movements(warehouse).where(within_id_ranges("ticket_id", tickets_df))
    ticket_members_df = movements_df.select("ticket_id", "member_id").distinct()
    member_counts_df = (
        tickets_df.join(ticket_members_df, "ticket_id")
        .groupBy("campaign")
        .agg(F.count_distinct("member_id").alias("members"))
    )
    net_sales = F.sum(F.col("net") * F.col("weight")).cast(MONEY_SUM_TYPE)
    margin = gross_margin(net_sales, F.sum(multiply_cost("cost", "weight")))
    return (
        _explode_shopper_segments(tickets_df)
        .groupBy("campaign", "shoppers")
        .agg(
            net_sales.alias("net"),
            margin.alias("margin"),
            F.count("*").alias("tickets"),
        )
        .join(member_counts_df, "campaign", "left")
        .fillna({"members": 0})
    )


def median_basket(tickets_df: DataFrame) -> DataFrame:
    """Compute the median total value of tickets with a featured article, for all shoppers and for loyalty members."""
    medians_df = exact_median(
        _explode_shopper_segments(tickets_df), ["campaign", "shoppers"], "ticket_net"
    )
    return medians_df.select(
        "campaign", "shoppers", F.bround("median").cast("long").alias("median_ticket")
    )


def campaign_comparison(warehouse: Warehouse, tickets_df: DataFrame) -> DataFrame:
    """Pivot the metrics from `campaign_item_kpis` and `median_basket` into one row per campaign."""
    metrics_df = campaign_item_kpis(warehouse, tickets_df).join(
        median_basket(tickets_df), ["campaign", "shoppers"], "left"
    )
    pivot_exprs = []
    for metric in ("net", "margin", "tickets", "median_ticket"):
        for segment in SHOPPER_SEGMENTS:
            value = F.max(F.when(F.col("shoppers") == segment, F.col(metric)))
            pivot_exprs.append(
                (value if metric == "median_ticket" else zero_if_null(value)).alias(
                    f"{metric}_{segment}"
                )
            )
    return metrics_df.groupBy("campaign").agg(
        *pivot_exprs, F.max("members").alias("members")
    )


def audience_comparison(
    warehouse: Warehouse,
    audiences_df: DataFrame,
    calendar_df: DataFrame,
    match_mode: str = "any",
) -> DataFrame:
    """Aggregate each audience's purchases of its campaign's subclasses during the campaign period, across all stores.

    `audiences_df` contains campaign, member_id and subclass_id, and `calendar_df` has one date range per campaign.
    When `match_mode` is "pair", only purchases of the subclasses offered to each member are counted.
    """
    campaigns_df = audiences_df.groupBy("campaign").agg(
        F.collect_set("subclass_id").alias("of_campaign")
    )
    members_df = audiences_df.groupBy("campaign", "member_id").agg(
        F.collect_set("subclass_id").alias("of_member")
    )
    members_df = join_null_safe(
        members_df, campaigns_df.join(calendar_df, "campaign"), ["campaign"]
    )
    period_lines_df = _get_campaign_period_lines(warehouse, calendar_df)
    subclass_lines_df = period_lines_df.join(
        get_article_subclasses(warehouse, audiences_df), "item_id"
    )
    movements_df = (
        movements(warehouse)
        .where(within_id_ranges("ticket_id", period_lines_df))
        .select("ticket_id", "member_id")
    )
    totals_df = (
        join_null_safe(
            purchases(movements_df, subclass_lines_df, "subclass_id", "sale_day"),
            members_df,
            ["member_id"],
        )
        .where(
            runs_on()
            & F.array_contains(COUNTED_SUBCLASSES[match_mode], F.col("subclass_id"))
        )
        .groupBy("campaign")
        .agg(
            F.sum("net").alias("net"),
            F.sum("cost").alias("cost"),
            F.count_distinct("ticket_id").alias("tickets"),
            F.count_distinct("member_id").alias("buyers"),
            F.count_distinct("subclass_id").alias("subclasses"),
        )
    )
    metrics_df = calendar_df.join(totals_df, "campaign", "left").select(
        "campaign",
        zero_if_null("net").cast(MONEY_SUM_TYPE).alias("net_sales"),
        gross_margin(zero_if_null("net"), zero_if_null("cost")).alias("margin"),
        *(
            zero_if_null(col_name).alias(col_name)
            for col_name in ("tickets", "buyers", "subclasses")
        ),
    )
    return metrics_df.withColumns(
        {
            "net_millions": rounded_ratio("net_sales", 1_000_000, 1),
            "margin_millions": rounded_ratio("margin", 1_000_000, 1),
            "tickets_thousands": rounded_ratio("tickets", 1000, 1),
            "buyers_thousands": rounded_ratio("buyers", 1000, 1),
        }
    )
