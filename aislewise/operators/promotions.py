"""Monthly promotion sales and their share of category sales.

By reporting convention, a sale is counted once per matching promotions row. A promoted sale covered by two
overlapping events is counted twice, and a category sale is counted once per promoted article in its subclass.
Pass `count_once` to `PromoMonth`, or use `deduplicated_promo_share`, for deduplicated metrics.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import (
    MONEY_SUM_TYPE,
    UNITS_SUM_TYPE,
    multiply_cost,
    line_cost,
    line_margin,
    percent,
    rounded_ratio,
    safe_divide,
    total,
    truncate,
)
from aislewise.functions.dates import Month, includes_day, format_year_month, runs_on
from aislewise.operators.dimensions import (
    get_article_subclasses,
    get_chain_stores,
    get_classified_articles,
    filter_by_stores,
    store_code_in,
    with_subclass_name,
)
from aislewise.operators.joins import join_null_safe, within_bounds
from aislewise.operators.prices import filter_promotions_by_type
from aislewise.operators.sales import (
    DAILY_SALES_KEYS,
    get_daily_baselines,
    aggregate_daily_sales,
    get_ticket_lines,
)
from aislewise.policy import NO_BASELINE_STORES, REPORTED_OFFER_TYPES
from aislewise.sources.scratch import Materializer, lazily
from aislewise.sources.warehouse import Warehouse

ITEM_STORE_KEYS = ["item_id", "store_id"]
SUBCLASS_STORE_KEYS = ["subclass_id", "store_id"]
SHARE_TOTAL_COLUMNS = ["promo_net", "promo_margin", "category_net", "category_margin"]


@dataclass(frozen=True)
class PromoMonth:
    """Intermediate promotion and sales DataFrames shared by all of a month's metrics.

    A promotion belongs to the month if it starts or ends in it or, with `overlap`, if it is active on any of its days.
    Jobs that compute many metrics should pass a `keep` that materializes these DataFrames to avoid recomputation.
    """

    warehouse: Warehouse
    month: Month
    offer_types: Sequence[int] = REPORTED_OFFER_TYPES
    overlap: bool = False
    count_once: bool = False
    keep: Materializer = lazily

    def qualifies(self) -> Column:
        """Return a predicate for promotions rows that have one of the offer types and belong to the month."""
        in_month = self.month.overlaps() if self.overlap else self.month.holds_an_end()
        return F.col("offer_type").isin(*self.offer_types) & in_month

    @cached_property
    def rows(self) -> DataFrame:
        """The promotions table filtered to the month and offer types."""
        return self.warehouse.promotions.where(self.qualifies())

    def labelled(self, df: DataFrame) -> DataFrame:
        """Join the store and article dimensions, dropping rows without a known store and a classified article."""
        return df.join(self.warehouse.stores, "store_id").join(
            get_classified_articles(self.warehouse), "item_id"
        )

    @cached_property
    def lines(self) -> DataFrame:
        """The month's ticket lines."""
        return get_ticket_lines(self.warehouse, self.month.first, self.month.last)

    @cached_property
    def offers(self) -> DataFrame:
        """Distinct offers per article and store, with each offer's number of occurrences in `rows` as `copies`."""
        offers = self.rows.groupBy(
            *ITEM_STORE_KEYS, "offer_type", "start_date", "end_date"
        ).agg(F.count("*").alias("copies"))
        return self.keep(self.labelled(offers).select(*offers.columns, "subclass_id"))

    @cached_property
    def cells(self) -> DataFrame:
        """Sales aggregated by day, store and classified article."""
        daily_sales = aggregate_daily_sales(self.lines).select(
            *DAILY_SALES_KEYS, "units", "net", "margin", "tickets"
        )
        return self.keep(
            daily_sales.join(get_article_subclasses(self.warehouse), "item_id")
        )

    @cached_property
    def baselines(self) -> DataFrame:
        """The month's baselines per day, store and article, limited to chain stores with reliable baselines."""
        stores = get_chain_stores(self.warehouse).where(
            ~store_code_in(NO_BASELINE_STORES)
        )
        return self.keep(
            filter_by_stores(
                get_daily_baselines(self.warehouse, self.month.first, self.month.last),
                stores,
            )
        )

    @cached_property
    def matches(self) -> DataFrame:
        """Daily sales joined to every offer active for that article, store and day."""
        return self.cells.join(self.offers.drop("subclass_id"), ITEM_STORE_KEYS).where(
            runs_on()
        )

    @cached_property
    def promoted(self) -> DataFrame:
        """Units, net sales and margin of promoted articles, per offer type and subclass.

        With `count_once`, a daily sales row that matches several offer types is attributed to the lowest one.
        """
        matches = self.matches
        if self.count_once:
            matches = matches.groupBy(
                *DAILY_SALES_KEYS, "subclass_id", "units", "net", "margin"
            ).agg(F.min("offer_type").alias("offer_type"), F.lit(1).alias("copies"))
        return self.keep(
            matches.groupBy("offer_type", "subclass_id").agg(*_weighted_totals())
        )

    @cached_property
    def categories(self) -> DataFrame:
        """Total units, net sales and margin per subclass, for the stores and days in which it was promoted.

        Both sides are pre-aggregated to one row per subclass, store and day, and sales are weighted by the
        promotion count to avoid join fan-out.
        """
        month = self.month
        active_days = F.sequence(
            F.greatest("start_date", F.lit(month.first)),
            F.least("end_date", F.lit(month.last)),
        )
        promoted_days = (
            self.offers.select(
                *SUBCLASS_STORE_KEYS,
                "copies",
                F.explode(F.when(month.overlaps(), active_days)).alias("sale_day"),
            )
            .groupBy(*SUBCLASS_STORE_KEYS, "sale_day")
            .agg((F.lit(1) if self.count_once else F.sum("copies")).alias("copies"))
        )
        subclass_sales = self.cells.groupBy(*SUBCLASS_STORE_KEYS, "sale_day").agg(
            *(F.sum(measure).alias(measure) for measure in ("units", "net", "margin"))
        )
        sales_with_weights = subclass_sales.join(
            promoted_days, [*SUBCLASS_STORE_KEYS, "sale_day"]
        )
        return self.keep(
            sales_with_weights.groupBy("subclass_id").agg(*_weighted_totals())
        )


def _weighted_totals() -> list[Column]:
    weight = F.col("copies")
    return [
        F.sum(F.col("units") * weight).cast(UNITS_SUM_TYPE).alias("units"),
        F.sum(F.col("net") * weight).alias("net"),
        F.sum(multiply_cost("margin", weight)).alias("margin"),
    ]


def margin_columns() -> list[Column]:
    """Return `net` and `margin` truncated to whole currency units, and the margin percentage of the truncated values."""
    net, margin = truncate("net"), truncate("margin")
    return [
        net.alias("net_sales"),
        margin.alias("margin"),
        percent(margin, net).alias("margin_pct"),
    ]


def promo_catalog(promos: PromoMonth) -> DataFrame:
    """Return the month's promotions rows with event, article and store labels and their duration in days."""
    return promos.labelled(promos.rows).select(
        "offer_type",
        "offer_type_name",
        "event_name",
        "start_date",
        "end_date",
        F.datediff("end_date", "start_date").alias("length_days"),
        "class_id",
        "class_name",
        "subclass_id",
        "subclass_name",
        "sku",
        "item_name",
        "store_id",
        "store_code",
        "store_name",
    )


def published_items(promos: PromoMonth) -> DataFrame:
    """Count the distinct articles offered per event, store and subclass."""
    event_cols = ["offer_type", "event_name", "start_date", "end_date"]
    group_keys = [*event_cols, "store_code", "class_id", "subclass_id", "store_name"]
    offered_items = promos.labelled(
        promos.rows.select(*event_cols, *ITEM_STORE_KEYS).distinct()
    )
    counts = offered_items.groupBy(*group_keys).agg(
        F.count_distinct("item_id").alias("article_count")
    )
    labelled_df = with_subclass_name(promos.warehouse, counts)
    return labelled_df.select(*group_keys, "subclass_name", "article_count")


def promo_sales_lines(promos: PromoMonth) -> DataFrame:
    """Return the month's ticket lines with cost and margin, one row per line and matching promotions row."""
    promo_cols = [
        "store_code",
        "sku",
        "class_id",
        "subclass_id",
        "offer_type",
        "start_date",
        "end_date",
    ]
    matched_lines = promos.lines.join(
        promos.labelled(promos.rows).select(*ITEM_STORE_KEYS, *promo_cols),
        ITEM_STORE_KEYS,
    ).where(runs_on())
    return matched_lines.select(
        "ticket_id",
        "sale_day",
        *promo_cols,
        "net_amount",
        line_cost().alias("cost"),
        line_margin().alias("margin"),
    )


def promo_margin(promos: PromoMonth) -> DataFrame:
    """Return promoted sales and margin per offer type and subclass."""
    labelled_df = with_subclass_name(promos.warehouse, promos.promoted)
    return labelled_df.select(
        "offer_type", "subclass_id", "subclass_name", *margin_columns()
    )


def _category_totals(promos: PromoMonth) -> DataFrame:
    return promos.categories.select(
        "subclass_id",
        truncate("net").alias("category_net"),
        truncate("margin").alias("category_margin"),
    )


def category_window_sales(promos: PromoMonth) -> DataFrame:
    """Return total sales and margin per subclass, for the stores and days in which it was promoted."""
    labelled_df = with_subclass_name(promos.warehouse, _category_totals(promos))
    return labelled_df.select(
        "subclass_id", "subclass_name", "category_net", "category_margin"
    )


def promo_sales_share(promos: PromoMonth) -> DataFrame:
    """Return promoted sales and margin as a percentage of the category totals, per subclass.

    Promoted amounts are truncated before summing so that the result reconciles with `promo_margin`.
    """
    promo_totals = promos.promoted.groupBy("subclass_id").agg(
        F.sum(truncate("net")).alias("promo_net"),
        F.sum(truncate("margin")).alias("promo_margin"),
    )
    share_cols = {
        f"{measure}_pct": percent(f"promo_{measure}", f"category_{measure}")
        for measure in ("net", "margin")
    }
    return promo_totals.join(_category_totals(promos), "subclass_id").withColumns(
        share_cols
    )


def promo_share_total(
    promos: PromoMonth, unit: int = 1_000_000, unit_name: str = "millions"
) -> DataFrame:
    """Return a monthly summary row: totals, totals divided by `unit` and rounded, and shares of the rounded values."""
    totals = promo_sales_share(promos).agg(
        *(total(name).alias(name) for name in SHARE_TOTAL_COLUMNS)
    )
    rounded_totals = totals.withColumns(
        {
            f"{name}_{unit_name}": rounded_ratio(name, unit)
            for name in SHARE_TOTAL_COLUMNS
        }
    )
    return rounded_totals.withColumns(
        {
            f"{measure}_pct": percent(
                f"promo_{measure}_{unit_name}", f"category_{measure}_{unit_name}"
            )
            for measure in ("net", "margin")
        }
    )


def promo_unit_share(promos: PromoMonth) -> DataFrame:
    """Return promoted units as a percentage of category units, per subclass."""
    promo_units = promos.promoted.groupBy("subclass_id").agg(
        F.sum("units").alias("promoted_units")
    )
    return with_subclass_name(
        promos.warehouse, promo_units.join(promos.categories, "subclass_id")
    ).select(
        "subclass_id",
        "subclass_name",
        truncate("promoted_units").alias("promo_units"),
        truncate("units").alias("category_units"),
        percent("promoted_units", "units").alias("units_pct"),
    )


def filter_promoted_category_sales(
    promos: PromoMonth, sales: DataFrame, materializer: Materializer = lazily
) -> DataFrame:
    """Filter to sales made while their subclass was promoted in their store, adding a `promoted` flag without fan-out.

    `materializer` is applied to the promoted days per subclass and store. Materializing them lets Spark see how
    small that side of the join is before it shuffles the sales.
    """
    active_days_mask = F.bit_or(promos.month.days_between())
    subclass_promo_days = materializer(
        promos.offers.groupBy(*SUBCLASS_STORE_KEYS).agg(
            active_days_mask.alias("aisle_days")
        )
    )
    item_promo_days = promos.offers.groupBy(*ITEM_STORE_KEYS).agg(
        active_days_mask.alias("shelf_days")
    )
    category_sales = join_null_safe(
        sales, subclass_promo_days, SUBCLASS_STORE_KEYS
    ).where(includes_day("aisle_days"))
    return join_null_safe(
        category_sales, item_promo_days, ITEM_STORE_KEYS, "left"
    ).withColumn("promoted", includes_day("shelf_days"))


def ticket_share(promos: PromoMonth) -> DataFrame:
    """Return the closing rate per subclass: tickets with a promoted article as a percentage of category tickets.

    Tickets are counted per article, so one with two articles counts twice. `deduplicated_promo_share` counts it once.
    """
    ticket_counts = (
        filter_promoted_category_sales(promos, promos.cells)
        .groupBy("subclass_id")
        .agg(
            total(F.when(F.col("promoted"), F.col("tickets"))).alias("promo_tickets"),
            F.sum("tickets").alias("category_tickets"),
        )
    )
    return with_subclass_name(promos.warehouse, ticket_counts).select(
        "subclass_id",
        "subclass_name",
        "promo_tickets",
        "category_tickets",
        percent("promo_tickets", "category_tickets").alias("ticket_pct"),
    )


def deduplicated_promo_share(promos: PromoMonth) -> DataFrame:
    """Return promoted and category sales, units and tickets per subclass, counting each line and ticket once."""
    lines = filter_promoted_category_sales(
        promos, promos.lines.join(get_article_subclasses(promos.warehouse), "item_id")
    )
    is_promoted = F.col("promoted")
    measures = {
        "promo_net": (F.when(is_promoted, F.col("net_amount")), MONEY_SUM_TYPE),
        "category_net": (F.col("net_amount"), MONEY_SUM_TYPE),
        "promo_units": (F.when(is_promoted, F.col("units")), UNITS_SUM_TYPE),
        "category_units": (F.col("units"), UNITS_SUM_TYPE),
    }
    ticket_totals = lines.groupBy("subclass_id", "ticket_id").agg(
        F.bool_or(is_promoted).alias("promoted"),
        *(F.sum(expr).alias(name) for name, (expr, _) in measures.items()),
    )
    subclass_totals = ticket_totals.groupBy("subclass_id").agg(
        *(
            total(name).cast(data_type).alias(name)
            for name, (_, data_type) in measures.items()
        ),
        F.count_if(is_promoted).alias("promo_tickets"),
        F.count("*").alias("category_tickets"),
    )
    return subclass_totals.withColumn(
        "net_share", safe_divide("promo_net", "category_net")
    )


def subclass_coverage(promos: PromoMonth) -> DataFrame:
    """Return the subclasses sold under each offer type as a percentage of all sold in its stores while it was active.

    The active period includes the full date range of every offer with sales. All of these ranges overlap the month,
    so outside it they merge into one contiguous range before and one after. Gaps can only occur within the month.
    """
    warehouse = promos.warehouse
    active_periods = promos.matches.groupBy("offer_type", "store_id").agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.bit_or(promos.month.days_between()).alias("days"),
    )
    in_offer_date_range = within_bounds(
        "sale_day",
        warehouse.promotions.where(promos.qualifies()),
        "start_date",
        "end_date",
    )
    sold_subclasses = (
        warehouse.ticket_lines.where(in_offer_date_range)
        .join(get_article_subclasses(warehouse), "item_id")
        .select(*SUBCLASS_STORE_KEYS, "sale_day")
        .distinct()
        .join(active_periods, "store_id")
        .where(
            F.when(promos.month.contains("sale_day"), includes_day("days")).otherwise(
                runs_on()
            )
        )
    )

    def count_subclasses(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("offer_type").agg(
            F.count_distinct("subclass_id").alias(output_col)
        )

    counts = count_subclasses(promos.matches, "promoted_subclasses").join(
        count_subclasses(sold_subclasses, "sold_subclasses"), "offer_type"
    )
    return counts.withColumn(
        "coverage_pct", percent("promoted_subclasses", "sold_subclasses")
    )


def explode_start_end_months() -> Column:
    """Explode a promotion into one row for its start month and, if different, one for its end month."""
    return F.explode(
        F.array_distinct(
            F.array(F.trunc("start_date", "month"), F.trunc("end_date", "month"))
        )
    )


def event_count(
    warehouse: Warehouse,
    month: Month | None = None,
    offer_types: Sequence[int] = REPORTED_OFFER_TYPES,
) -> DataFrame:
    """Count the events of each offer type that start or end in each month, optionally limited to `month`."""
    promotions = filter_promotions_by_type(warehouse, offer_types).where(
        month.holds_an_end() if month else F.lit(True)
    )
    events = promotions.select(
        "offer_type", "event_id", "start_date", "end_date"
    ).distinct()
    return (
        events.withColumn("month", explode_start_end_months())
        .where(month.contains("month") if month else F.col("month").isNotNull())
        .groupBy(format_year_month("month").alias("period"), "offer_type")
        .agg(F.count_distinct("event_id").alias("event_count"))
    )
