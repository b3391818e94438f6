"""Offer, shelf and competitor prices."""

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import MONEY_SUM_TYPE, safe_divide, truncated_ratio
from aislewise.functions.dates import Month, runs_on
from aislewise.operators.dimensions import filter_by_stores, with_article
from aislewise.operators.joins import (
    join_null_safe,
    get_bounds,
    estimate_num_partitions,
)
from aislewise.operators.sales import DAILY_SALES_KEYS, get_ticket_lines
from aislewise.operators.stock import previous_day_stock
from aislewise.policy import PRICE_LOOKBACK_DAYS
from aislewise.sources.warehouse import Warehouse

OFFER_COLUMNS = ["offer_type", "offer_type_name", "start_date", "end_date"]


def filter_promotions_by_type(
    warehouse: Warehouse, offer_types: Sequence[int] | None = None
) -> DataFrame:
    """Return promotions of the given `offer_types`, or of any non-null type by default."""
    offer_type = F.col("offer_type")
    return warehouse.promotions.where(
        offer_type.isNotNull() if offer_types is None else offer_type.isin(*offer_types)
    )


def offer_prices(
    warehouse: Warehouse,
    as_of: date,
    lookback_days: int = PRICE_LOOKBACK_DAYS,
    true_min: bool = False,
) -> DataFrame:
    """Return the distinct prices of named events that are active, upcoming or ended within `lookback_days`.

    `adjusted_end` is the last date on which the price is relevant. By default `min_offer_price` copies the row's
    price to match the existing report; with `true_min` it is the offer's minimum price across all stores.
    """
    offer_keys = [
        "sku",
        "stat_code",
        "item_name",
        "event_name",
        "start_date",
        "end_date",
    ]
    recent_offers = (
        warehouse.promotions.where(
            F.col("event_name").isNotNull()
            & (F.col("end_date") >= as_of - timedelta(lookback_days))
        )
        .select("item_id", "event_name", "start_date", "end_date", "offer_price")
        .distinct()
    )
    prices = (
        with_article(warehouse, recent_offers, "sku", "stat_code", "item_name")
        .select(*offer_keys, "offer_price")
        .distinct()
    )
    if true_min:
        prices = join_null_safe(
            prices,
            prices.groupBy(*offer_keys).agg(
                F.min("offer_price").alias("min_offer_price")
            ),
            offer_keys,
        )
    else:
        prices = prices.withColumn("min_offer_price", F.col("offer_price"))
    return prices.withColumn("adjusted_end", F.date_add("end_date", lookback_days))


def shelf_medians(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Compute each article's `median_price` across all stores from the previous day's stock rows.

    Rows are pre-aggregated into price frequencies, so the median only processes a few distinct prices per article.
    It is computed in cents, which doubles represent exactly.
    """
    price_counts = (
        previous_day_stock(warehouse, as_of).groupBy("item_id", "shelf_price").count()
    )
    median_cents = F.percentile(F.col("shelf_price") * 100, 0.5, F.col("count"))
    return price_counts.groupBy("item_id").agg(
        (median_cents / 100).alias("median_price")
    )


def median_shelf_price(
    warehouse: Warehouse, as_of: date, offer_types: Sequence[int] | None = None
) -> DataFrame:
    """Join each offer, regardless of its dates, to the article's median shelf price on the day before `as_of`."""
    offers = (
        filter_promotions_by_type(warehouse, offer_types)
        .select(*OFFER_COLUMNS, "item_id")
        .distinct()
    )
    medians = with_article(warehouse, shelf_medians(warehouse, as_of), "sku")
    return offers.join(medians, "item_id").select(
        *OFFER_COLUMNS, "item_id", "sku", "median_price"
    )


def _competitor_totals(warehouse: Warehouse) -> DataFrame:
    observations = filter_by_stores(
        warehouse.stock_days.where("competitor_price IS NOT NULL"), warehouse.stores
    )
    return observations.groupBy("item_id").agg(
        F.sum("competitor_price").alias("prices"), F.count("*").alias("seen")
    )


def competitor_avg_price(warehouse: Warehouse, by: str = "sku") -> DataFrame:
    """Average the competitor prices recorded by known stores per `sku` or `item_id`, rounding half-up to one decimal."""
    total_tenths = F.sum("prices") * 10
    price_count = F.sum("seen")
    rounded_tenths = truncated_ratio(
        total_tenths * 2
        + F.when(total_tenths < 0, -price_count).otherwise(price_count),
        price_count * 2,
    )
    avg_price = (rounded_tenths.cast("decimal(19,0)") / 10).cast("decimal(18,1)")
    return (
        with_article(warehouse, _competitor_totals(warehouse), by)
        .groupBy(by)
        .agg(avg_price.alias("avg_price"))
    )


def _in_lookback_window(date_col: str, lookback_days: int) -> Column:
    return (F.col("start_date") >= F.date_sub(date_col, lookback_days)) & (
        F.col("end_date") < F.col(date_col)
    )


def prior_offers(
    warehouse: Warehouse,
    calendar: DataFrame,
    lookback_days: int = PRICE_LOOKBACK_DAYS,
    offer_types: Sequence[int] | None = None,
) -> DataFrame:
    """Join each calendar entry to the offers on known articles that ran entirely within its lookback window.

    There is no shared join key, so the range join uses date bins. Each offer is exploded into the one or two bins
    in which a matching campaign could start, and is compared only with the entries in those bins.
    """

    def to_date_bin(date_col: Column | str) -> Column:
        return F.floor(F.unix_date(date_col) / max(lookback_days, 1))

    campaigns = (
        calendar.where("start_date IS NOT NULL")
        .select(
            "campaign",
            F.col("start_date").alias("campaign_start"),
            F.col("end_date").alias("campaign_end"),
        )
        .distinct()
    )
    first_start, last_start = get_bounds(calendar, "start_date")
    offers = (
        filter_promotions_by_type(warehouse, offer_types)
        .where(
            (F.col("start_date") >= F.date_sub(first_start, lookback_days))
            & (F.col("end_date") < last_start)
        )
        .where(F.datediff("end_date", "start_date") < lookback_days)
        .select("item_id", *OFFER_COLUMNS, "offer_price")
        .distinct()
    )
    min_campaign_start = F.greatest(F.date_add("end_date", 1), first_start)
    max_campaign_start = F.least(F.date_add("start_date", lookback_days), last_start)
    return (
        with_article(warehouse, offers, "sku", "stat_code")
        .withColumn(
            "slot",
            F.explode(
                F.sequence(
                    to_date_bin(min_campaign_start), to_date_bin(max_campaign_start)
                )
            ),
        )
        .join(campaigns.withColumn("slot", to_date_bin("campaign_start")), "slot")
        .where(_in_lookback_window("campaign_start", lookback_days))
        .drop("slot")
    )


def prior_offer_prices(
    warehouse: Warehouse,
    calendar: DataFrame,
    as_of: date,
    lookback_days: int = PRICE_LOOKBACK_DAYS,
    offer_types: Sequence[int] | None = None,
) -> DataFrame:
    """Return the distinct offer prices in the `lookback_days` before the start of each active or upcoming campaign."""
    offers = prior_offers(
        warehouse,
        calendar.where(F.col("end_date") >= as_of),
        lookback_days,
        offer_types,
    )
    return offers.select(
        "campaign",
        "campaign_start",
        "campaign_end",
        "offer_type",
        "offer_type_name",
        F.col("start_date").alias("offer_start"),
        F.col("end_date").alias("offer_end"),
        "sku",
        "stat_code",
        "offer_price",
    ).distinct()


def latest_prior_offer(offers: DataFrame) -> DataFrame:
    """Return the `prior_offers` row with the latest end date for each article.

    Ties are broken by lowest non-null price, then latest start date, then lowest offer type.
    """
    sort_key = F.struct(
        "end_date", -F.col("offer_price"), "start_date", -F.col("offer_type")
    )
    latest_offer = F.max_by(
        F.struct("offer_type", "start_date", "end_date", "offer_price"), sort_key
    )
    return (
        offers.groupBy("item_id", "sku")
        .agg(latest_offer.alias("offer"))
        .select("item_id", "sku", "offer.*")
    )


def upcoming_offer_price_check(
    warehouse: Warehouse, as_of: date, lookback_days: int = PRICE_LOOKBACK_DAYS
) -> DataFrame:
    """Compare each upcoming offer's price with the article's lowest recent offer, shelf price and competitor prices."""
    upcoming_offers = (
        warehouse.promotions.where(F.col("start_date") > as_of)
        .groupBy("event_id", "item_id", F.col("start_date").alias("launch"))
        .agg(F.min("offer_price").alias("offer_price"))
    )
    recent_offers = (
        warehouse.promotions.where(
            F.col("start_date") > as_of - timedelta(lookback_days)
        )
        .groupBy("item_id", "start_date", "end_date")
        .agg(F.min("offer_price").alias("price"))
    )
    prior_min_prices = (
        upcoming_offers.select("item_id", "launch")
        .distinct()
        .join(recent_offers, "item_id")
        .where(_in_lookback_window("launch", lookback_days))
        .groupBy("item_id", "launch")
        .agg(F.min("price").alias("prior_low"))
    )
    return (
        with_article(
            warehouse,
            upcoming_offers.join(prior_min_prices, ["item_id", "launch"], "left"),
            "sku",
        )
        .join(shelf_medians(warehouse, as_of), "item_id", "left")
        .join(_competitor_totals(warehouse), "item_id", "left")
        .select(
            "event_id",
            "item_id",
            F.col("launch").alias("start_date"),
            "sku",
            "offer_price",
            "prior_low",
            F.col("median_price").alias("shelf_median"),
            safe_divide("prices", "seen").alias("competitor_avg"),
            (F.col("offer_price") > F.col("prior_low")).alias("above_prior"),
            (F.col("offer_price") < F.col("median_price")).alias("below_shelf"),
        )
    )


def with_best_offer(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return distinct daily sales rows that match an active, priced offer, with the lowest matching `offer_price`."""
    offers = (
        promotions.where("offer_price IS NOT NULL")
        .groupBy("item_id", "store_id", "start_date", "end_date")
        .agg(F.min("offer_price").alias("offer_price"))
    )
    matched_sales = sales.join(offers, ["item_id", "store_id"]).where(runs_on())
    return matched_sales.groupBy(*sales.columns).agg(
        F.min("offer_price").alias("offer_price")
    )


def offer_price_breaches(warehouse: Warehouse, month: Month) -> DataFrame:
    """Summarize the month's ticket lines charged above the lowest active offer price, per store and article.

    These suggest a price update never reached the point of sale. A one-cent tolerance allows for rounding on weighed items.
    """
    grouped_lines = (
        get_ticket_lines(warehouse, month.first, month.last)
        .where("units > 0")
        .groupBy(*DAILY_SALES_KEYS, "units", "gross_amount")
    )
    overcharge = (
        F.col("gross_amount") - F.round(F.col("units") * F.col("offer_price"), 2)
    ).cast(MONEY_SUM_TYPE)
    return (
        with_best_offer(
            grouped_lines.count(), warehouse.promotions.where(month.overlaps())
        )
        .where(overcharge > Decimal("0.01"))
        .groupBy("store_id", "item_id")
        .agg(
            F.min("sale_day").alias("first_day"),
            F.max("sale_day").alias("last_day"),
            F.sum("count").alias("line_count"),
            F.sum(overcharge * F.col("count"))
            .cast(MONEY_SUM_TYPE)
            .alias("overcharged"),
        )
    )


def offer_price_history(warehouse: Warehouse, lookback_days: int = 30) -> DataFrame:
    """Return contiguous date intervals with the same lowest offer price per store and article, across all events.

    `prior_low` is the lowest price in effect in the `lookback_days` before the interval. Prices change only on an
    offer's start date or the day after it ends, so only those boundary dates are processed, regardless of duration.
    Offers are shuffled once, by store and article, with a partition count that scales with the input size.
    """
    store_item_keys = ["store_id", "item_id"]
    valid_promos = warehouse.promotions.where(
        "offer_price IS NOT NULL AND start_date <= end_date"
    )
    offers = (
        with_article(warehouse, filter_by_stores(valid_promos, warehouse.stores))
        .repartition(estimate_num_partitions(valid_promos, weight=2), *store_item_keys)
        .groupBy(*store_item_keys, "start_date", "end_date")
        .agg(F.min("offer_price").alias("offer_price"))
    )
    date_window = Window.partitionBy(store_item_keys).orderBy(F.unix_date("day"))
    price, day = F.col("offer_price"), F.col("day")
    boundary_prices = (
        offers.withColumn(
            "day", F.explode(F.array("start_date", F.date_add("end_date", 1)))
        )
        .withColumn("turn", F.dense_rank().over(date_window))
        .groupBy(offers.columns)
        .agg(F.min("turn").alias("opens"), F.max("turn").alias("closes"))
        .withColumn("turn", F.explode(F.sequence("opens", "closes")))
        .groupBy(*store_item_keys, "turn")
        .agg(
            F.min(
                F.expr(
                    "CASE turn WHEN opens THEN start_date WHEN closes THEN end_date + 1 END"
                )
            ).alias("day"),
            F.min(F.when(F.col("turn") < F.col("closes"), price)).alias("offer_price"),
        )
    )
    return (
        boundary_prices.withColumn("price_before", F.lag(price).over(date_window))
        .where(~price.eqNullSafe(F.col("price_before")))
        .select(
            *store_item_keys,
            day.alias("valid_from"),
            F.date_sub(F.lead(day).over(date_window), 1).alias("valid_to"),
            price,
            F.min("price_before")
            .over(date_window.rangeBetween(1 - lookback_days, 0))
            .alias("prior_low"),
        )
        .where(price.isNotNull())
    )
