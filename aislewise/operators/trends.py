"""Monthly promotion trends, computed in one scan of the sales regardless of the number of months."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import UNITS_SUM_TYPE, multiply_cost, total
from aislewise.functions.dates import Month, overlaps, format_year_month, runs_on
from aislewise.operators.dimensions import filter_by_stores
from aislewise.operators.joins import hint_merge_join
from aislewise.operators.prices import filter_promotions_by_type
from aislewise.operators.promotions import explode_start_end_months, margin_columns
from aislewise.operators.sales import aggregate_daily_sales, get_ticket_lines
from aislewise.policy import REPORTED_OFFER_TYPES
from aislewise.sources.warehouse import Warehouse

OFFER_KEYS = ["offer_type", "start_date", "end_date"]
CLASS_LABELS = ["group_name", "dept_name", "class_id", "class_name"]


def _class_labels(warehouse: Warehouse) -> DataFrame:
    return warehouse.articles.where("class_id IS NOT NULL").select(
        "item_id", *CLASS_LABELS
    )


def _promotions_by_month(
    warehouse: Warehouse,
    start_month: Month,
    end_month: Month,
    offer_types: Sequence[int],
) -> DataFrame:
    """Return promotion rows for known stores, once for each `month` in the range in which they start or end."""
    promotions = filter_promotions_by_type(warehouse, offer_types).where(
        overlaps(start_month.first, end_month.last)
    )
    by_month = filter_by_stores(promotions, warehouse.stores).withColumn(
        "month", explode_start_end_months()
    )
    return by_month.where(F.col("month").between(start_month.first, end_month.first))


def _join_sales_to_offers(
    daily_sales: DataFrame, offers: DataFrame, join_key: str
) -> DataFrame:
    """Join daily sales to the offers active that day. The month is a join key, so long histories stay cheap."""
    sales_with_month = daily_sales.withColumn("month", F.trunc("sale_day", "month"))
    return sales_with_month.join(
        hint_merge_join(offers), [join_key, "store_id", "month"]
    ).where(runs_on())


def promo_margin_trend(
    warehouse: Warehouse,
    start_month: Month,
    end_month: Month,
    offer_types: Sequence[int] = REPORTED_OFFER_TYPES,
) -> DataFrame:
    """Sum promoted sales and margin by month, offer and class. A sale counts once per matching promotion row."""
    offers = (
        _promotions_by_month(warehouse, start_month, end_month, offer_types)
        .groupBy("item_id", "store_id", "month", *OFFER_KEYS)
        .agg(F.count("*").alias("copies"))
    )
    daily_sales = aggregate_daily_sales(
        get_ticket_lines(warehouse, start_month.first, end_month.last)
    )
    return (
        _join_sales_to_offers(daily_sales, offers, "item_id")
        .join(_class_labels(warehouse), "item_id")
        .groupBy("month", *OFFER_KEYS, *CLASS_LABELS)
        .agg(
            F.sum(F.col("net") * F.col("copies")).alias("net"),
            F.sum(multiply_cost("margin", "copies")).alias("margin"),
        )
        .select(
            format_year_month("month").alias("period"),
            *OFFER_KEYS,
            *CLASS_LABELS,
            *margin_columns()
        )
    )


def class_units_trend(
    warehouse: Warehouse,
    start_month: Month,
    end_month: Month,
    offer_types: Sequence[int] = REPORTED_OFFER_TYPES,
) -> DataFrame:
    """Sum class-wide units over the stores and days with a promotion, once per promoted article in the class."""
    class_labels = _class_labels(warehouse)
    offers = (
        _promotions_by_month(warehouse, start_month, end_month, offer_types)
        .join(class_labels, "item_id")
        .groupBy("store_id", "month", *OFFER_KEYS, *CLASS_LABELS)
        .agg(F.count("*").alias("copies"))
    )
    daily_sales = (
        get_ticket_lines(warehouse, start_month.first, end_month.last)
        .join(class_labels.select("item_id", "class_id"), "item_id")
        .groupBy("class_id", "store_id", "sale_day")
        .agg(total("units").alias("units"))
    )
    return (
        _join_sales_to_offers(daily_sales, offers, "class_id")
        .groupBy("month", *OFFER_KEYS, *CLASS_LABELS)
        .agg(
            F.sum(F.col("units") * F.col("copies"))
            .cast(UNITS_SUM_TYPE)
            .alias("class_units")
        )
        .select(
            format_year_month("month").alias("period"),
            *OFFER_KEYS,
            *CLASS_LABELS,
            "class_units"
        )
    )
