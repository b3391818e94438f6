"""Inventory metrics: stock on hand, active store counts and days on hand."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import rounded_ratio, safe_divide, total
from aislewise.functions.dates import day_before, months_before
from aislewise.operators.dimensions import (
    StoreCodes,
    get_chain_stores,
    get_classified_articles,
    filter_by_stores,
    filter_listed_articles,
    store_code_in,
    with_article,
    with_subclass_name,
)
from aislewise.operators.joins import join_null_safe
from aislewise.operators.sales import get_ticket_lines
from aislewise.policy import DAYS_ON_HAND_CAP, DAYS_PER_MONTH, ON_SALE_STATUS
from aislewise.sources.scratch import Materializer
from aislewise.sources.warehouse import Warehouse

# At this magnitude a double loses two-decimal precision, and scaling by 100 comes close to overflowing.
ROUNDING_LIMIT = 1e14


def previous_day_stock(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return the stock snapshot for the day before `as_of`, the latest complete day."""
    return warehouse.stock_days.where(F.col("stock_day") == day_before(as_of))


def active_store_count(
    warehouse: Warehouse,
    as_of: date,
    include: StoreCodes | None = None,
    exclude: StoreCodes = (),
    status_code: int = ON_SALE_STATUS,
) -> DataFrame:
    """Count the chain stores that had each SKU on sale the day before `as_of`, regardless of quantity.

    `include` and `exclude` filter the stores by code.
    """
    stores = get_chain_stores(warehouse).where(~store_code_in(exclude))
    if include is not None:
        stores = stores.where(store_code_in(include))
    on_sale = filter_by_stores(
        previous_day_stock(warehouse, as_of).where(F.col("status_code") == status_code),
        stores,
    )
    return (
        with_article(warehouse, on_sale, "sku")
        .where("sku IS NOT NULL")
        .groupBy("sku")
        .agg(F.count_distinct("store_id").alias("active_stores"))
    )


def count_stores_flagged_active(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Count the stores of any type that had each article flagged as active the day before `as_of`."""
    active_stock = previous_day_stock(warehouse, as_of).where("is_active")
    return active_stock.groupBy("item_id").agg(
        F.count_distinct("store_id").alias("active_stores")
    )


def stock_on_hand(
    warehouse: Warehouse, stat_codes: DataFrame, as_of: date
) -> DataFrame:
    """Sum the previous day's stock units across known stores for each article listed in `stat_codes`."""
    articles = filter_listed_articles(
        warehouse.articles, stat_codes.select("stat_code"), "stat_code"
    )
    stock = filter_by_stores(previous_day_stock(warehouse, as_of), warehouse.stores)
    units_by_item = stock.groupBy("item_id").agg(F.sum("units").alias("units"))
    return articles.select("item_id", "sku", "stat_code", "item_name").join(
        units_by_item, "item_id"
    )


def _stock_and_sales(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Sum previous-day `stock` and units `sold` since a month before that, per classified article, in one shuffle."""
    stock = previous_day_stock(warehouse, as_of).select(
        "item_id", F.col("units").alias("stock")
    )
    sales = get_ticket_lines(warehouse, months_before(day_before(as_of), 1)).select(
        "item_id", F.col("units").alias("sold")
    )
    return (
        stock.unionByName(sales, allowMissingColumns=True)
        .groupBy("item_id")
        .agg(total("stock").alias("stock"), total("sold").alias("sold"))
        .join(
            get_classified_articles(warehouse).select("item_id", "sku", "subclass_id"),
            "item_id",
        )
    )


def _days_on_hand(
    totals: DataFrame, key_columns: list[str], cap: int | None, scale: int
) -> DataFrame:
    """Divide stock by the daily sales rate. Rounding is applied last to preserve accuracy for slow-moving articles."""
    stock, sold = F.col("stock"), F.col("sold")
    sign = F.when((stock > 0) == (sold >= 0), 1).otherwise(-1)
    fallback_days = (
        sign * cap
        if cap
        else F.coalesce(
            safe_divide(stock * DAYS_PER_MONTH, sold), sign * DAYS_ON_HAND_CAP
        )
    )
    reaches_limit = F.abs(stock) * DAYS_PER_MONTH >= F.abs(sold) * (
        cap or ROUNDING_LIMIT
    )
    days = F.when(reaches_limit, fallback_days).otherwise(
        rounded_ratio(stock * DAYS_PER_MONTH, sold, scale)
    )
    return totals.where(stock != 0).select(
        *key_columns,
        F.bround(stock, scale).cast("double" if scale else "long").alias("units"),
        rounded_ratio(sold, DAYS_PER_MONTH, scale).alias("daily_units"),
        days.cast("int" if cap and not scale else "double").alias("days_on_hand"),
    )


def _item_days_on_hand(
    article_totals: DataFrame, cap: int | None, scale: int
) -> DataFrame:
    return _days_on_hand(article_totals, ["item_id", "sku", "subclass_id"], cap, scale)


def _subclass_days_on_hand(
    article_totals: DataFrame, cap: int | None, scale: int
) -> DataFrame:
    totals = article_totals.groupBy("subclass_id").agg(
        F.sum("stock").alias("stock"), F.sum("sold").alias("sold")
    )
    return _days_on_hand(totals, ["subclass_id"], cap, scale)


def _with_subclass_names(warehouse: Warehouse, subclass_days: DataFrame) -> DataFrame:
    enriched = with_subclass_name(warehouse, subclass_days)
    return enriched.select(
        "subclass_id", "subclass_name", "units", "daily_units", "days_on_hand"
    )


def days_on_hand_item(
    warehouse: Warehouse,
    as_of: date,
    cap: int | None = DAYS_ON_HAND_CAP,
    scale: int = 0,
) -> DataFrame:
    """Compute days on hand per article at last month's sales rate, rounded to `scale` decimals.

    Articles with zero stock are excluded. Articles with no sales get `cap`, with the sign of the stock.
    Without a `cap`, finite values are not clamped, and only articles with no sales get the default cap.
    """
    return _item_days_on_hand(_stock_and_sales(warehouse, as_of), cap, scale)


def days_on_hand_subclass(
    warehouse: Warehouse,
    as_of: date,
    cap: int | None = DAYS_ON_HAND_CAP,
    scale: int = 0,
) -> DataFrame:
    """Compute days on hand per subclass from total stock and total sales, including sales of sold-out articles."""
    return _with_subclass_names(
        warehouse,
        _subclass_days_on_hand(_stock_and_sales(warehouse, as_of), cap, scale),
    )


def days_on_hand_tables(
    warehouse: Warehouse,
    as_of: date,
    materializer: Materializer,
    cap: int | None = DAYS_ON_HAND_CAP,
    scale: int = 0,
) -> dict[str, DataFrame]:
    """Build the `days_on_hand_item` and `days_on_hand_subclass` report tables from one scan of stock and sales."""
    article_totals = materializer(_stock_and_sales(warehouse, as_of))
    return {
        "item_days_on_hand": _item_days_on_hand(article_totals, cap, scale),
        "subclass_days_on_hand": _with_subclass_names(
            warehouse, _subclass_days_on_hand(article_totals, cap, scale)
        ),
    }


def days_on_hand_report(
    warehouse: Warehouse, as_of: date, cap: int = DAYS_ON_HAND_CAP
) -> DataFrame:
    """Return days on hand for each stocked article and its subclass, rounded to whole days."""
    article_totals = _stock_and_sales(warehouse, as_of)
    item_days = _item_days_on_hand(article_totals, cap, 0).withColumnRenamed(
        "days_on_hand", "item_days"
    )
    subclass_days = _subclass_days_on_hand(article_totals, cap, 0).select(
        "subclass_id", F.col("days_on_hand").alias("subclass_days")
    )
    return join_null_safe(item_days, subclass_days, ["subclass_id"], "left")
