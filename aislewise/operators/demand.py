"""Demand analysis over the full sales history: price elasticity and market basket association rules."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import fixed_point_sum, safe_divide
from aislewise.operators.dimensions import (
    get_article_subclasses,
    get_chain_stores,
    filter_by_stores,
    with_subclass_name,
)
from aislewise.operators.itemsets import frequent_itemsets
from aislewise.operators.joins import join_null_safe
from aislewise.sources.scratch import Materializer, materialize
from aislewise.sources.warehouse import Warehouse

# A subclass's prices are treated as constant if the variation in its log prices is below this threshold.
MIN_PRICE_VARIATION = 1e-6


def price_elasticity(warehouse: Warehouse) -> DataFrame:
    """Estimate each subclass's price elasticity in chain stores: the percent change in units per 1% price increase.

    Each observation is an article-week with its log mean price and log units per chain ticket. Normalising by tickets
    removes growth and seasonality. The slope is fitted within articles to control for their different price levels.
    """
    lines = filter_by_stores(
        warehouse.ticket_lines.where("units > 0 AND gross_amount > 0"),
        get_chain_stores(warehouse),
    )
    lines = lines.withColumn("week", F.trunc("sale_day", "week"))
    traffic = lines.groupBy("week").agg(F.count_distinct("ticket_id").alias("traffic"))
    weekly_sales = lines.groupBy("item_id", "week").agg(
        fixed_point_sum("units", 3).alias("units"),
        fixed_point_sum("gross_amount", 2).alias("gross"),
    )
    log_demand = F.ln(safe_divide("units", "traffic"))
    log_price = F.ln(safe_divide("gross", "units"))
    slope = F.when(
        F.sum("variation") >= MIN_PRICE_VARIATION,
        F.sum("covariation") / F.sum("variation"),
    )
    elasticities = (
        join_null_safe(weekly_sales, traffic, ["week"])
        .groupBy("item_id")
        .agg(
            F.count("*").alias("weeks"),
            F.regr_sxx(log_demand, log_price).alias("variation"),
            F.regr_sxy(log_demand, log_price).alias("covariation"),
        )
        .join(get_article_subclasses(warehouse), "item_id")
        .groupBy("subclass_id")
        .agg(
            F.count("*").alias("article_count"),
            F.sum("weeks").alias("observations"),
            slope.alias("elasticity"),
        )
    )
    return with_subclass_name(warehouse, elasticities).select(
        "subclass_id", "subclass_name", *elasticities.columns[1:]
    )


def basket_association_rules(
    warehouse: Warehouse,
    min_support: Fraction = Fraction(2, 1000),
    min_baskets: int = 10,
    min_confidence: Fraction = Fraction(1, 5),
    keep: Materializer = materialize,
) -> DataFrame:
    """Mine association rules between subclasses bought on the same ticket, for choosing cross-sell offers.

    A rule's subclasses must co-occur in at least `min_support` of all baskets and in at least `min_baskets` baskets.
    Refund lines are excluded. The thresholds are fractions to avoid floating-point error at the boundary.
    """
    lines = warehouse.ticket_lines.where("units > 0").join(
        get_article_subclasses(warehouse), "item_id"
    )
    baskets = keep(
        lines.groupBy("ticket_id")
        .agg(F.collect_set("subclass_id").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    min_count = max(min_baskets, math.ceil(basket_count * min_support))
    itemsets = keep(frequent_itemsets(baskets, min_count, keep))

    consequent_counts = itemsets.where("size(items) = 1").selectExpr(
        "items[0] AS subclass_id", "freq AS with_consequent"
    )
    rules = (
        itemsets.where("size(items) > 1")
        .selectExpr("items", "freq AS baskets", "explode(items) AS subclass_id")
        .withColumn("items", F.array_remove("items", F.col("subclass_id")))
        .join(itemsets, "items")
        .where(
            F.col("baskets") * min_confidence.denominator
            >= F.col("freq") * min_confidence.numerator
        )
        .join(consequent_counts, "subclass_id")
    )
    confidence = safe_divide("baskets", "freq")
    return with_subclass_name(warehouse, rules).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("antecedent"),
        F.col("subclass_id").alias("consequent_id"),
        F.col("subclass_name").alias("consequent_name"),
        "baskets",
        safe_divide("baskets", basket_count).alias("support"),
        confidence.alias("confidence"),
        safe_divide(confidence, safe_divide("with_consequent", basket_count)).alias(
            "lift"
        ),
    )
