"""Article lookups and metrics for evaluating promotion candidates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import MONEY_SUM_TYPE, UNITS_SUM_TYPE, total
from aislewise.functions.dates import Month, months_before
from aislewise.operators.dimensions import (
    get_classified_articles,
    filter_by_stores,
    filter_by_subclasses,
    filter_listed_articles,
)
from aislewise.operators.prices import filter_promotions_by_type
from aislewise.operators.ranking import with_row_numbers
from aislewise.operators.sales import get_ticket_lines
from aislewise.operators.stock import count_stores_flagged_active
from aislewise.policy import REPORTED_OFFER_TYPES
from aislewise.sources.scratch import Materializer, materialize
from aislewise.sources.warehouse import Warehouse

LABEL_COLUMNS = [
    "item_id",
    "sku",
    "item_name",
    "brand_name",
    "subclass_id",
    "subclass_name",
    "class_id",
    "class_name",
]
RANK_PARTITION_COLUMNS = {
    "dept_rank": "dept_name",
    "class_rank": "class_id",
    "subclass_rank": "subclass_id",
}


def item_lookup(warehouse: Warehouse, skus: DataFrame) -> DataFrame:
    """Look up the name, brand and hierarchy of each listed `sku`, excluding articles missing a brand or subclass."""
    articles = (
        get_classified_articles(warehouse)
        .where("brand_name IS NOT NULL")
        .select(*LABEL_COLUMNS)
    )
    return filter_listed_articles(articles, skus, "sku")


def featured_item_lookup(warehouse: Warehouse, campaign_skus: DataFrame) -> DataFrame:
    """Look up each campaign's SKUs. `complete` is true if the matched row count equals the listed row count."""
    matched_articles = item_lookup(warehouse, campaign_skus)
    counts = (
        campaign_skus.groupBy("campaign")
        .agg(F.count("*").alias("listed_rows"))
        .join(
            matched_articles.groupBy("campaign").agg(F.count("*").alias("found_rows")),
            "campaign",
        )
        .withColumn("complete", F.col("listed_rows") == F.col("found_rows"))
    )
    return matched_articles.select("campaign", *LABEL_COLUMNS).join(counts, "campaign")


def _array_sum(column: str, data_type: str) -> Column:
    return F.aggregate(
        column,
        F.lit(None).cast(data_type),
        lambda acc, x: F.coalesce(acc + x, acc, x).cast(data_type),
    )


def item_monthly_metrics(warehouse: Warehouse, month: Month) -> DataFrame:
    """Compute median tickets per thousand, total units and total net sales for each article with history in `month`.

    The history is an array column on the article row, so no shuffle is needed.
    """
    entries = F.filter("monthly_history", lambda entry: entry["month"] == month.first)
    rates = F.sort_array(
        F.filter(
            "entries.tickets_per_1000", lambda rate: rate.isNotNull() & ~F.isnan(rate)
        )
    )
    articles = (
        warehouse.articles.withColumn("entries", entries)
        .where(F.size("entries") > 0)
        .withColumn("rates", rates)
    )
    midpoint = (F.size("rates") - 1) / 2
    median = (
        F.get("rates", F.floor(midpoint).cast("int"))
        + F.get("rates", F.ceil(midpoint).cast("int"))
    ) / 2
    return articles.select(
        "item_id",
        "sku",
        median.alias("tickets_per_1000"),
        _array_sum("entries.units", UNITS_SUM_TYPE).alias("units"),
        _array_sum("entries.net_amount", MONEY_SUM_TYPE).alias("net_amount"),
    )


def item_promo_frequency(
    warehouse: Warehouse,
    start_month: Month,
    end_month: Month,
    offer_types: Sequence[int] = REPORTED_OFFER_TYPES,
    by: str = "sku",
) -> DataFrame:
    """Count distinct event names per `sku` or `item_id` for promotions that started in the given month range."""
    promotions = filter_promotions_by_type(warehouse, offer_types).where(
        F.col("start_date").between(start_month.first, end_month.last)
    )
    events = (
        filter_by_stores(promotions, warehouse.stores)
        .select("item_id", "event_name")
        .distinct()
    )
    articles = get_classified_articles(warehouse).where(F.col(by).isNotNull())
    return (
        events.join(articles, "item_id")
        .groupBy(by)
        .agg(F.count_distinct("event_name").alias("promo_events"))
    )


def item_sales_rank(
    warehouse: Warehouse, skus: DataFrame, as_of: date, keep: Materializer = materialize
) -> DataFrame:
    """Rank the listed articles and their rivals by last month's net sales within department, class and subclass.

    Rivals are articles with sales in a listed article's subclass. Others are excluded, even from the higher-level ranks.
    """
    flags = skus.select("sku", F.lit(True).alias("listed")).distinct()
    articles = get_classified_articles(warehouse).select(
        "item_id", "sku", *RANK_PARTITION_COLUMNS.values()
    )
    rivals = filter_by_subclasses(
        articles, filter_listed_articles(articles, flags, "sku")
    )
    item_sales = (
        get_ticket_lines(warehouse, months_before(as_of, 1))
        .groupBy("item_id")
        .agg(total("net_amount").alias("net_sales"))
        .join(rivals, "item_id")
        .join(flags, "sku", "left")
        .fillna({"listed": False})
    )
    ranked = with_row_numbers(
        item_sales,
        [F.desc("net_sales"), F.asc("item_id")],
        RANK_PARTITION_COLUMNS,
        keep,
    )
    rank_columns = [F.col(rank).cast("int") for rank in RANK_PARTITION_COLUMNS]
    return ranked.select(
        "item_id",
        "sku",
        "listed",
        *RANK_PARTITION_COLUMNS.values(),
        "net_sales",
        *rank_columns
    )


def item_latest_basket(
    warehouse: Warehouse, skus: DataFrame | None = None
) -> DataFrame:
    """Return each article's distinct basket labels for the latest month across all history, optionally limited to `skus`."""
    latest_month = warehouse.articles.agg(
        F.max(F.array_max("monthly_history.month"))
    ).scalar()
    articles = (
        warehouse.articles
        if skus is None
        else filter_listed_articles(warehouse.articles, skus.select("sku"), "sku")
    )
    entries = articles.select(
        "item_id", "sku", F.explode("monthly_history").alias("entry")
    )
    return (
        entries.where(F.col("entry.month") == latest_month)
        .select("item_id", "sku", "entry.basket")
        .distinct()
    )


def item_scorecard(
    warehouse: Warehouse,
    skus: DataFrame,
    month: Month,
    as_of: date,
    promo_months: int = 3,
    keep: Materializer = materialize,
) -> DataFrame:
    """Combine all metrics for the listed articles, with one row per article and basket label.

    Sales metrics cover `month`, and promotions are counted over the `promo_months` ending with that month.
    """
    start_month = Month.of(months_before(month.first, promo_months - 1))
    listed_articles = filter_listed_articles(
        get_classified_articles(warehouse), skus.select("sku"), "sku"
    )
    scorecard = listed_articles.select("item_id", "sku", "class_name", "subclass_name")
    for metrics in (
        item_monthly_metrics(warehouse, month).drop("sku"),
        count_stores_flagged_active(warehouse, as_of),
        item_promo_frequency(warehouse, start_month, month, by="item_id"),
    ):
        # For a small list, Spark pushes the semi join below the aggregate, so only listed articles are aggregated.
        scorecard = scorecard.join(
            metrics.join(listed_articles, "item_id", "left_semi"), "item_id", "left"
        )
    ranks = item_sales_rank(warehouse, skus, as_of, keep).select(
        "item_id", *RANK_PARTITION_COLUMNS
    )
    scorecard = scorecard.fillna(0, ["active_stores", "promo_events"]).join(
        ranks, "item_id", "left"
    )
    return (
        item_latest_basket(warehouse, skus)
        .drop("sku")
        .join(scorecard, "item_id", "right")
    )
