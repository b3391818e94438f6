"""Promotion uplift: units sold on promotion compared with the baseline expected without it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import (
    UNITS_SUM_TYPE,
    percent,
    rounded_ratio,
    total,
    truncate,
    truncated_ratio,
)
from aislewise.functions.dates import runs_on
from aislewise.operators.joins import join_null_safe
from aislewise.operators.prices import shelf_medians, with_best_offer
from aislewise.operators.promotions import ITEM_STORE_KEYS, PromoMonth
from aislewise.operators.sales import DAILY_SALES_KEYS


def baseline_coverage(promos: PromoMonth) -> DataFrame:
    """Return a one-row count of the month's promoted daily sales rows excluded from uplift for lack of a baseline."""
    promoted_sales = (
        promos.matches.select(*DAILY_SALES_KEYS)
        .distinct()
        .join(promos.baselines, DAILY_SALES_KEYS, "left")
    )
    counts = promoted_sales.agg(
        F.count("*").alias("cells"),
        F.count_if(F.col("baseline").isNull()).alias("missing_cells"),
    )
    return counts.withColumn(
        "missing_pct", percent("missing_cells", "cells", 0).cast("int")
    )


def uplift_daily(promos: PromoMonth) -> DataFrame:
    """Compare units sold with the baseline for each promoted day, store and article.

    Unless `promos.count_once` is set, units are multiplied by the number of qualifying promotion rows, and the
    baseline by the number of active events of any type. A single join to the events provides both counts.
    """
    events = (
        promos.warehouse.promotions.where(promos.month.overlaps())
        .groupBy(*ITEM_STORE_KEYS, "event_id", "start_date", "end_date")
        .agg(F.count_if(promos.qualifies()).alias("copies"))
    )
    promoted_sales = (
        promos.cells.join(promos.baselines, DAILY_SALES_KEYS)
        .join(events, ITEM_STORE_KEYS)
        .where(runs_on())
        .groupBy(*DAILY_SALES_KEYS, "subclass_id", "units", "baseline")
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("events"))
        .where("copies > 0")
    )
    units = F.col("units")
    baseline = F.col("baseline")
    if not promos.count_once:
        units = (units * F.col("copies")).cast(UNITS_SUM_TYPE)
        baseline = (baseline * F.col("events")).cast(UNITS_SUM_TYPE)
    return promoted_sales.select(
        *DAILY_SALES_KEYS,
        "subclass_id",
        truncate(units).alias("units"),
        truncate(baseline).alias("baseline_units"),
        truncate(units - baseline).alias("extra_units"),
        rounded_ratio(units, baseline, 1).alias("ratio"),
    )


def _aggregate_uplift(uplift: DataFrame, *group_keys: str) -> DataFrame:
    totals = uplift.groupBy(*group_keys).agg(
        total("units").alias("units"), total("baseline_units").alias("baseline_units")
    )
    return totals.withColumns(
        {
            "extra_units": F.col("units") - F.col("baseline_units"),
            "ratio": rounded_ratio("units", "baseline_units", 1),
        }
    )


def uplift_by_subclass(daily_uplift: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum the truncated units and baselines from `uplift_daily` per subclass, and add their difference and ratio."""
    return _aggregate_uplift(daily_uplift, "subclass_id", *extra_keys)


def uplift_total(uplift: DataFrame) -> DataFrame:
    """Aggregate daily or subclass uplift into a single row for the whole chain."""
    return _aggregate_uplift(uplift)


def uplift_summary(daily_uplift: DataFrame) -> DataFrame:
    """Union the subclass rows with the total row, using `scope` to identify the aggregation level."""
    subclass_uplift = uplift_by_subclass(daily_uplift)
    grand_total = uplift_total(subclass_uplift).withColumn("scope", F.lit("total"))
    return subclass_uplift.select(F.lit("subclass").alias("scope"), "*").unionByName(
        grand_total, allowMissingColumns=True
    )


def uplift_by_discount(
    promos: PromoMonth, as_of: date, band_width: int = 10
) -> DataFrame:
    """Compute uplift per discount band to show the effect of discount depth. Each daily sales row counts once.

    The discount compares the row's best offer with the article's median shelf price the day before `as_of`.
    `discount_from` is the band's lower bound in percent, or null if no discount is observed.
    """
    daily_sales = promos.cells.select(*DAILY_SALES_KEYS, "units").join(
        promos.baselines, DAILY_SALES_KEYS
    )
    shelf_price = F.col("median_price").cast("decimal(19,3)")
    discount = shelf_price - F.col("offer_price")
    band = F.when(
        (discount > 0) & (shelf_price > 0),
        truncated_ratio(discount * 100, shelf_price * band_width) * band_width,
    )
    return (
        join_null_safe(
            with_best_offer(daily_sales, promos.rows),
            shelf_medians(promos.warehouse, as_of),
            ["item_id"],
            "left",
        )
        .groupBy(band.alias("discount_from"))
        .agg(
            F.count("*").alias("cells"),
            F.sum("units").cast(UNITS_SUM_TYPE).alias("units"),
            F.sum("baseline").cast(UNITS_SUM_TYPE).alias("baseline_units"),
        )
        .withColumn("ratio", rounded_ratio("units", "baseline_units", 2))
    )
