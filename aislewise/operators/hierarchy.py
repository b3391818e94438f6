"""Monthly promotion share and uplift, rolled up to every level of the product hierarchy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import (
    COST_SUM_TYPE,
    MONEY_SUM_TYPE,
    line_margin,
    safe_divide,
    total,
)
from aislewise.operators.joins import join_null_safe, union_by_name
from aislewise.operators.promotions import PromoMonth, filter_promoted_category_sales
from aislewise.sources.scratch import Materializer, materialize

PATH = ["group_name", "dept_name", "class_id", "subclass_id"]
LEVELS = ["total", "group", "dept", "class", "subclass"]


def _path_divergence_depth(previous_path: Column) -> Column:
    """Return the first depth at which a row's path differs from `previous_path`, or 0 if `previous_path` is null."""
    depth = F.when(previous_path.isNull(), 0)
    for index, column in enumerate(PATH, 1):
        depth = depth.when(~previous_path[column].eqNullSafe(F.col(column)), index)
    return depth


def _count_tickets_by_path(lines: DataFrame) -> DataFrame:
    """Count `tickets` by path and by the minimum depths at which they apply, `category_from` and `promo_from`.

    Sorting a ticket's paths makes those under the same node contiguous. Only the first counts towards that node,
    so the distinct counts are additive at every level. The window sees one row per ticket and path, not per line.
    """
    promoted = F.col("promoted")
    path = F.struct(*PATH)
    preceding_window = (
        Window.partitionBy("ticket_id")
        .orderBy(*PATH)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    path_exprs = {"previous": path, "previous_promoted": F.when(promoted, path)}
    return (
        lines.groupBy("ticket_id", *PATH)
        .agg(F.bool_or(promoted).alias("promoted"))
        .withColumns(
            {
                name: F.last(value, ignorenulls=True).over(preceding_window)
                for name, value in path_exprs.items()
            }
        )
        .groupBy(
            *PATH,
            F.when(
                F.col("ticket_id").isNotNull(),
                _path_divergence_depth(F.col("previous")),
            ).alias("category_from"),
            F.when(promoted, _path_divergence_depth(F.col("previous_promoted"))).alias(
                "promo_from"
            ),
        )
        .agg(F.count("*").alias("tickets"))
    )


def promo_hierarchy_report(
    promos: PromoMonth, uplift: DataFrame, keep: Materializer = materialize
) -> DataFrame:
    """Return one labelled row per hierarchy node with sales in a promoted category, from grand total to subclass.

    Each line is counted once, as in `deduplicated_promo_share`, and ticket counts are distinct within each node.
    `units` and `baseline_units` are summed from `uplift`, which has the schema of `uplift_daily`.
    """
    articles = promos.warehouse.articles
    paths = articles.where("subclass_id IS NOT NULL").select("item_id", *PATH)
    promoted = F.col("promoted")
    net = F.col("net_amount")
    margin = F.col("margin")
    depth = F.col("depth")
    lines = filter_promoted_category_sales(
        promos, promos.lines.join(paths, "item_id"), keep
    )
    lines = keep(
        lines.select(*PATH, "ticket_id", promoted, net, line_margin().alias("margin"))
    )
    amounts = {
        "promo_net": (F.when(promoted, net), MONEY_SUM_TYPE),
        "category_net": (net, MONEY_SUM_TYPE),
        "promo_margin": (F.when(promoted, margin), COST_SUM_TYPE),
        "category_margin": (margin, COST_SUM_TYPE),
    }
    sales = lines.groupBy(PATH).agg(
        *(F.sum(value).alias(name) for name, (value, _) in amounts.items())
    )
    unit_columns = ["units", "baseline_units"]
    rollup_keys = [
        F.when(depth >= index, F.col(column)).alias(column)
        for index, column in enumerate(PATH, 1)
    ]
    nodes = (
        union_by_name(
            sales,
            _count_tickets_by_path(lines),
            join_null_safe(uplift.select("item_id", *unit_columns), paths, ["item_id"]),
        )
        .select("*", F.posexplode(F.lit(LEVELS)).alias("depth", "level"))
        .groupBy("level", *rollup_keys)
        .agg(
            *(
                total(name).cast(data_type).alias(name)
                for name, (_, data_type) in amounts.items()
            ),
            total(F.when(depth >= F.col("promo_from"), F.col("tickets"))).alias(
                "promo_tickets"
            ),
            total(F.when(depth >= F.col("category_from"), F.col("tickets"))).alias(
                "category_tickets"
            ),
            *(total(name).alias(name) for name in unit_columns),
        )
        .where("category_tickets > 0")
    )
    metric_columns = nodes.drop("level", *PATH).columns
    for level in ("class", "subclass"):
        names = articles.groupBy(f"{level}_id").agg(
            F.min(f"{level}_name").alias(f"{level}_name")
        )
        nodes = nodes.join(names, f"{level}_id", "left")
    ratios = [
        safe_divide("promo_net", "category_net").alias("net_share"),
        safe_divide(*unit_columns).alias("uplift_ratio"),
    ]
    return nodes.select(
        "level", *PATH, "class_name", "subclass_name", *metric_columns, *ratios
    )
