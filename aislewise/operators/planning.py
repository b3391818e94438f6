"""Promotion planning: upcoming events, stock readiness and forecast accuracy."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import (
    UNITS_SUM_TYPE,
    zero_if_null,
    safe_divide,
    total,
)
from aislewise.operators.dimensions import filter_listed_articles, with_article
from aislewise.operators.joins import estimate_num_partitions
from aislewise.operators.sales import daily_sales_with_offers
from aislewise.operators.stock import stock_on_hand, previous_day_stock
from aislewise.policy import CAMPAIGN_DAYS
from aislewise.sources.warehouse import Warehouse


def _is_in_year(date_col: str, year: int) -> Column:
    return F.col(date_col).between(date(year, 1, 1), date(year, 12, 31))


def _filter_by_stat_codes(
    warehouse: Warehouse, df: DataFrame, stat_codes: DataFrame
) -> DataFrame:
    articles = filter_listed_articles(
        warehouse.articles, stat_codes.select("stat_code"), "stat_code"
    )
    return df.join(articles, "item_id", "left_semi")


def upcoming_promos(
    warehouse: Warehouse, stat_codes: DataFrame, as_of: date, year: int, sep: str = ""
) -> DataFrame:
    """Concatenate the sorted names of events starting after `as_of` and ending in `year`, per listed article."""
    named_promos = warehouse.promotions.where(
        "offer_type IS NOT NULL AND event_name IS NOT NULL"
    )
    upcoming = named_promos.where(
        (F.col("start_date") > as_of) & _is_in_year("end_date", year)
    )
    event_names = F.array_join(F.sort_array(F.collect_set("event_name")), sep)
    return _filter_by_stat_codes(
        warehouse,
        upcoming.groupBy("item_id").agg(event_names.alias("upcoming_events")),
        stat_codes,
    )


def promo_forecast(warehouse: Warehouse, stat_codes: DataFrame, year: int) -> DataFrame:
    """Sum forecast units per listed article across all promotions starting in `year`."""
    promos_in_year = warehouse.promotions.where(_is_in_year("start_date", year))
    forecasts = promos_in_year.groupBy("item_id").agg(
        F.sum("forecast_units").alias("forecast_units")
    )
    return _filter_by_stat_codes(warehouse, forecasts, stat_codes)


def promo_readiness(
    warehouse: Warehouse, stat_codes: DataFrame, as_of: date, year: int, sep: str = ""
) -> DataFrame:
    """Return stock, upcoming events and forecasts for listed articles with stock rows. Missing values stay null."""
    return (
        stock_on_hand(warehouse, stat_codes, as_of)
        .join(
            upcoming_promos(warehouse, stat_codes, as_of, year, sep), "item_id", "left"
        )
        .join(promo_forecast(warehouse, stat_codes, year), "item_id", "left")
    )


def promo_stock_shortfall(
    warehouse: Warehouse, as_of: date, days: int = CAMPAIGN_DAYS
) -> DataFrame:
    """Find store-article pairs with stock below the forecast for promotions starting in the next `days` days."""
    store_item_keys = ["store_id", "item_id"]
    demand = (
        warehouse.promotions.where(
            F.col("start_date").between(as_of + timedelta(1), as_of + timedelta(days))
        )
        .groupBy(*store_item_keys)
        .agg(
            F.min("start_date").alias("first_start"),
            total("forecast_units").alias("forecast_units"),
        )
    )
    stock = (
        previous_day_stock(warehouse, as_of)
        .groupBy(*store_item_keys)
        .agg(F.sum("units").alias("stock_units"))
    )
    shortfalls = (
        demand.join(stock, store_item_keys, "left")
        .withColumn("stock_units", zero_if_null("stock_units"))
        .withColumn(
            "shortfall",
            (F.col("forecast_units") - F.col("stock_units")).cast(UNITS_SUM_TYPE),
        )
        .where("shortfall > 0")
        .join(warehouse.stores, "store_id")
    )
    return with_article(warehouse, shortfalls, "sku").select(
        *store_item_keys,
        "store_code",
        "sku",
        "first_start",
        "forecast_units",
        "stock_units",
        "shortfall"
    )


def promo_forecast_accuracy(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Compare forecast and actual units per event, for offers that ended before `as_of`.

    Absolute errors are computed per article and store so that over- and under-forecasts don't cancel out.
    """
    offer_keys = ["event_id", "item_id", "store_id", "start_date", "end_date"]
    lines = warehouse.dated("ticket_lines", last=as_of)
    num_partitions = estimate_num_partitions(lines, warehouse.promotions)
    offers = (
        warehouse.promotions.where(
            "forecast_units IS NOT NULL AND start_date <= end_date"
        )
        .where(F.col("end_date") < as_of)
        .repartition(num_partitions, *offer_keys)
        .groupBy(*offer_keys)
        .agg(F.max("forecast_units").alias("forecast"))
    )
    offer_sales = daily_sales_with_offers(
        lines, offers, "units", tasks=num_partitions
    ).select(*offer_keys, "units")
    forecast_vs_actual = (
        offers.unionByName(offer_sales, allowMissingColumns=True)
        .repartition(num_partitions, *offer_keys)
        .groupBy(*offer_keys)
        .agg(F.max("forecast").alias("forecast"), total("units").alias("actual"))
    )
    abs_error = F.abs(F.col("forecast") - F.col("actual").cast(UNITS_SUM_TYPE))
    event_totals = forecast_vs_actual.groupBy("event_id").agg(
        F.count("*").alias("offers"),
        F.sum("forecast").cast(UNITS_SUM_TYPE).alias("forecast_units"),
        F.sum("actual").cast(UNITS_SUM_TYPE).alias("actual_units"),
        F.sum(abs_error).cast(UNITS_SUM_TYPE).alias("abs_error"),
    )
    return event_totals.withColumn(
        "error_share",
        F.when(F.col("actual_units") > 0, safe_divide("abs_error", "actual_units")),
    )
