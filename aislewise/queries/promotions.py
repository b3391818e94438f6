"""Queries on promotion performance."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.dates import Month
from aislewise.operators import promotions, trends, uplift
from aislewise.operators.dimensions import LABEL_COLUMNS
from aislewise.operators.promotions import PromoMonth
from aislewise.plans import promo_reports
from aislewise.queries.prices import SHELF_MEDIANS_CTE
from aislewise.queries.settings import (
    FIRST_SALE_DATE,
    LAST_YEAR,
    REPORT_DATE,
    REPORT_MONTH,
)
from aislewise.queries.sql_parts import (
    LINE_COST,
    LINE_MARGIN,
    SUBCLASS_NAMES_CTE,
    divide_half_even,
    sum_money,
    percent,
    sum_quantity,
    truncated_sum,
)
from aislewise.sources.scratch import new_scratch_path
from aislewise.sources.warehouse import Warehouse

PROMO_MONTH = f"""{SUBCLASS_NAMES_CTE}, reported AS (
    SELECT * FROM promotions JOIN stores USING (store_id) JOIN articles USING (item_id) WHERE offer_type IN (10, 11, 12)
), qualifying AS (
    SELECT * FROM reported
    WHERE subclass_id IS NOT NULL AND '2024-02' IN (strftime(start_date, '%Y-%m'), strftime(end_date, '%Y-%m'))
), month_lines AS (
    SELECT l.*, subclass_id FROM ticket_lines l JOIN articles USING (item_id)
    WHERE strftime(sale_day, '%Y-%m') = '2024-02'
), category_lines AS (
    SELECT l.*, q.item_id = l.item_id AS own, offer_type, start_date, end_date, store_code, sku, class_id
    FROM month_lines l JOIN qualifying q USING (subclass_id, store_id) WHERE sale_day BETWEEN start_date AND end_date
), promoted_lines AS (
    SELECT * FROM category_lines WHERE own
)"""


def _load_promo_month(
    spark: SparkSession, data_dir: str, overlap: bool = False
) -> PromoMonth:
    return PromoMonth(
        Warehouse.from_folder(spark, data_dir), REPORT_MONTH, overlap=overlap
    )


def promo_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's promotions by article and store, with their dimension labels."""
    return promotions.promo_catalog(_load_promo_month(spark, data_dir))


PROMO_CATALOG_SQL = f"""
WITH {PROMO_MONTH}
SELECT offer_type, offer_type_name, event_name, start_date, end_date, (end_date - start_date)::INTEGER AS length_days,
       class_id, class_name, subclass_id, subclass_name, sku, item_name, store_id, store_code, store_name
FROM qualifying
"""


def published_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct articles in each of the month's events, per store and subclass."""
    return promotions.published_items(_load_promo_month(spark, data_dir))


PUBLISHED_ITEMS_SQL = f"""
WITH {PROMO_MONTH}
SELECT offer_type, event_name, start_date, end_date, store_code, class_id, subclass_id,
       store_name, n.subclass_name, count(DISTINCT item_id) AS article_count
FROM qualifying JOIN subclass_names n USING (subclass_id) GROUP BY ALL
"""


def promo_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the month's ticket lines to the promotions they were sold under."""
    return promotions.promo_sales_lines(_load_promo_month(spark, data_dir))


PROMO_SALES_LINES_SQL = f"""
WITH {PROMO_MONTH}
SELECT ticket_id, sale_day, store_code, sku, class_id, subclass_id, offer_type, start_date, end_date, net_amount,
       {LINE_COST}::DECIMAL(28, 7) AS cost, {LINE_MARGIN}::DECIMAL(28, 7) AS margin
FROM promoted_lines
"""


def promo_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's promoted sales and margin per offer type and subclass."""
    return promotions.promo_margin(_load_promo_month(spark, data_dir))


PROMO_MARGIN_SQL = f"""
WITH {PROMO_MONTH}
SELECT offer_type, subclass_id, subclass_name, {truncated_sum("net_amount")} AS net_sales,
       {truncated_sum(LINE_MARGIN)} AS margin, {percent("margin", "net_sales")} AS margin_pct
FROM promoted_lines JOIN subclass_names USING (subclass_id) GROUP BY 1, 2, 3
"""


def category_window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subclass's total sales and margin for the stores and dates of its promotions."""
    return promotions.category_window_sales(_load_promo_month(spark, data_dir))


CATEGORY_WINDOW_SALES_SQL = f"""
WITH {PROMO_MONTH}
SELECT subclass_id, subclass_name, {truncated_sum("net_amount")} AS category_net,
       {truncated_sum(LINE_MARGIN)} AS category_margin
FROM category_lines JOIN subclass_names USING (subclass_id) GROUP BY 1, 2
"""


def promo_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promoted sales and margin as a share of each subclass's totals."""
    return promotions.promo_sales_share(_load_promo_month(spark, data_dir))


PROMO_SALES_SHARE_SQL = f"""
SELECT subclass_id, promo_net, promo_margin, category_net, category_margin,
       {percent("promo_net", "category_net")} AS net_pct, {percent("promo_margin", "category_margin")} AS margin_pct
FROM (SELECT subclass_id, sum(net_sales)::BIGINT AS promo_net, sum(margin)::BIGINT AS promo_margin
      FROM ({PROMO_MARGIN_SQL}) GROUP BY 1)
JOIN ({CATEGORY_WINDOW_SALES_SQL}) USING (subclass_id)
"""


def monthly_promo_kpi_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 17 tables of the monthly KPI pack, and return the promoted sales share table."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    output_path = new_scratch_path(spark, "monthly_pack")
    report = promo_reports.publish_monthly_pack(
        warehouse, REPORT_MONTH, REPORT_DATE, output_path
    )
    return report.read("promo_sales_share").drop(*LABEL_COLUMNS)


MONTHLY_PROMO_KPI_PACK_SQL = PROMO_SALES_SHARE_SQL


def promo_share_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's overall promoted and category totals, in millions, with the promoted shares."""
    return promotions.promo_share_total(_load_promo_month(spark, data_dir))


PROMO_SHARE_TOTAL_SQL = f"""
SELECT *, {divide_half_even("promo_net", 10**6)} AS promo_net_millions,
       {divide_half_even("promo_margin", 10**6)} AS promo_margin_millions,
       {divide_half_even("category_net", 10**6)} AS category_net_millions,
       {divide_half_even("category_margin", 10**6)} AS category_margin_millions,
       {percent("promo_net_millions", "category_net_millions")} AS net_pct,
       {percent("promo_margin_millions", "category_margin_millions")} AS margin_pct
FROM (SELECT {truncated_sum("promo_net")} AS promo_net, {truncated_sum("promo_margin")} AS promo_margin,
             {truncated_sum("category_net")} AS category_net, {truncated_sum("category_margin")} AS category_margin
      FROM ({PROMO_SALES_SHARE_SQL}))
"""


def promo_unit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promoted units as a share of each subclass's units sold during its promotions."""
    return promotions.promo_unit_share(_load_promo_month(spark, data_dir))


PROMO_UNIT_SHARE_SQL = f"""
WITH {PROMO_MONTH}
SELECT subclass_id, subclass_name, {truncated_sum("if(own, units, 0)")} AS promo_units,
       {truncated_sum("units")} AS category_units,
       {percent(sum_quantity("if(own, units, 0)"), sum_quantity("units"))} AS units_pct
FROM category_lines JOIN subclass_names USING (subclass_id) GROUP BY 1, 2 HAVING bool_or(own)
"""


def ticket_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promoted ticket share (closing rate) of each promoted subclass."""
    return promotions.ticket_share(_load_promo_month(spark, data_dir))


TICKET_SHARE_SQL = f"""
WITH {PROMO_MONTH}
SELECT subclass_id, subclass_name,
       count(DISTINCT (sale_day, store_id, item_id, ticket_id)) FILTER (own) AS promo_tickets,
       count(DISTINCT (sale_day, store_id, item_id, ticket_id)) AS category_tickets,
       {percent("promo_tickets", "category_tickets")} AS ticket_pct
FROM category_lines JOIN subclass_names USING (subclass_id) GROUP BY 1, 2
"""


def promo_share_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promoted shares per subclass across all promotions active in the month, without double counting."""
    return promotions.deduplicated_promo_share(
        _load_promo_month(spark, data_dir, overlap=True)
    )


PROMO_SHARE_COUNTED_ONCE_SQL = f"""
WITH {PROMO_MONTH}, flagged AS (
    SELECT *, (SELECT bool_or(r.item_id = l.item_id) FROM reported r
               WHERE r.subclass_id = l.subclass_id AND r.store_id = l.store_id
                 AND sale_day BETWEEN start_date AND end_date) AS own
    FROM month_lines l
)
SELECT subclass_id, {sum_money("if(own, net_amount, 0)")} AS promo_net, {sum_money("net_amount")} AS category_net,
       {sum_quantity("if(own, units, 0)")} AS promo_units, {sum_quantity("units")} AS category_units,
       count(DISTINCT ticket_id) FILTER (own) AS promo_tickets, count(DISTINCT ticket_id) AS category_tickets,
       promo_net::DOUBLE / nullif(category_net, 0)::DOUBLE AS net_share
FROM flagged WHERE own IS NOT NULL GROUP BY 1
"""


def subclass_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promoted subclasses as a share of all subclasses sold, per offer type."""
    return promotions.subclass_coverage(_load_promo_month(spark, data_dir))


SUBCLASS_COVERAGE_SQL = f"""
WITH {PROMO_MONTH}, sold AS (
    SELECT offer_type, count(DISTINCT subclass_id) AS sold_subclasses
    FROM (SELECT DISTINCT offer_type, store_id, start_date, end_date FROM promoted_lines)
    JOIN ticket_lines USING (store_id) JOIN articles USING (item_id)
    WHERE sale_day BETWEEN start_date AND end_date GROUP BY 1
)
SELECT offer_type, count(DISTINCT subclass_id) AS promoted_subclasses, sold_subclasses,
       {percent("promoted_subclasses", "sold_subclasses")} AS coverage_pct
FROM promoted_lines JOIN sold USING (offer_type) GROUP BY offer_type, sold_subclasses
"""


def event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that started or ended in each month, per offer type."""
    return promotions.event_count(Warehouse.from_folder(spark, data_dir))


EVENT_COUNT_SQL = """
SELECT strftime(day, '%Y-%m') AS period, offer_type, count(DISTINCT event_id) AS event_count
FROM (SELECT *, unnest([start_date, end_date]) AS day FROM promotions)
WHERE offer_type IN (10, 11, 12) AND day IS NOT NULL GROUP BY 1, 2
"""

USABLE_BASELINES = """usable_baselines AS (
    SELECT baseline_at::DATE AS sale_day, store_id, item_id, sum(baseline_units) AS stored
    FROM baselines JOIN stores USING (store_id)
    WHERE business_unit = 2 AND store_code <> 198 AND baseline_units IS NOT NULL GROUP BY ALL
)"""


def baseline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the month's promoted (day, store, article) combinations that have no baseline."""
    return uplift.baseline_coverage(_load_promo_month(spark, data_dir))


BASELINE_COVERAGE_SQL = f"""
WITH {PROMO_MONTH}, {USABLE_BASELINES}
SELECT count(*) AS cells, count(*) - count(stored) AS missing_cells,
       {percent("missing_cells", "cells", 0)}::INTEGER AS missing_pct
FROM (SELECT DISTINCT sale_day, store_id, item_id FROM promoted_lines)
LEFT JOIN usable_baselines USING (sale_day, store_id, item_id)
"""


def uplift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare units sold with the baseline for each promoted day, store and article."""
    return uplift.uplift_daily(_load_promo_month(spark, data_dir))


UPLIFT_DAILY_SQL = f"""
WITH {PROMO_MONTH}, {USABLE_BASELINES}, expected AS (
    SELECT sale_day, store_id, item_id, sum(stored) AS baseline
    FROM usable_baselines JOIN (SELECT DISTINCT item_id, store_id, event_id, start_date, end_date FROM promotions)
        USING (store_id, item_id)
    WHERE sale_day BETWEEN start_date AND end_date GROUP BY ALL
)
SELECT sale_day, store_id, item_id, subclass_id, trunc(sold)::BIGINT AS units,
       trunc(baseline)::BIGINT AS baseline_units, trunc(sold - baseline)::BIGINT AS extra_units,
       {divide_half_even("sold", "baseline", 1)} AS ratio
FROM (SELECT sale_day, store_id, item_id, subclass_id, {sum_quantity("units")} AS sold FROM promoted_lines GROUP BY ALL)
JOIN expected USING (sale_day, store_id, item_id)
"""


def _uplift_totals_sql(group_keys: str) -> str:
    return f"""
SELECT *, units - baseline_units AS extra_units, {divide_half_even("units", "baseline_units", 1)} AS ratio
FROM (SELECT {group_keys} {truncated_sum("units")} AS units, {truncated_sum("baseline_units")} AS baseline_units
      FROM ({UPLIFT_DAILY_SQL}) GROUP BY ALL)
"""


def uplift_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain-wide uplift over baseline as a single row."""
    return uplift.uplift_total(uplift_daily(spark, data_dir))


UPLIFT_TOTAL_SQL = _uplift_totals_sql("")


def uplift_by_subclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month's uplift over baseline per subclass, with a grand total row."""
    return uplift.uplift_summary(uplift_daily(spark, data_dir))


UPLIFT_BY_SUBCLASS_SQL = f"""
SELECT 'subclass' AS scope, * FROM ({_uplift_totals_sql("subclass_id,")})
UNION ALL SELECT 'total', NULL, * FROM ({UPLIFT_TOTAL_SQL})
"""


def uplift_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uplift by discount band for all promotions active in the month."""
    return uplift.uplift_by_discount(
        _load_promo_month(spark, data_dir, overlap=True), REPORT_DATE
    )


UPLIFT_BY_DISCOUNT_SQL = f"""
WITH {PROMO_MONTH}, {USABLE_BASELINES}, {SHELF_MEDIANS_CTE}, cells AS (
    SELECT *, round(median_price * 1000)::BIGINT AS shelf,
           (SELECT (min(offer_price) * 1000)::BIGINT FROM reported r
            WHERE r.item_id = c.item_id AND r.store_id = c.store_id AND sale_day BETWEEN start_date AND end_date
           ) AS best
    FROM (SELECT sale_day, store_id, item_id, sum(units) AS sold
          FROM month_lines WHERE subclass_id IS NOT NULL GROUP BY ALL) c
    JOIN usable_baselines USING (sale_day, store_id, item_id) LEFT JOIN shelf_medians USING (item_id)
)
SELECT *, {divide_half_even("units", "baseline_units", 2)} AS ratio
FROM (SELECT if(best < shelf AND shelf > 0, 10 * (shelf - best) // shelf * 10, NULL) AS discount_from,
             count(*) AS cells, {sum_quantity("sold")} AS units, {sum_quantity("stored")} AS baseline_units
      FROM cells WHERE best IS NOT NULL GROUP BY 1)
"""

TREND_KEYS = (
    "strftime(sale_day, '%Y-%m') AS period, offer_type, start_date, end_date, "
    "r.group_name, r.dept_name, r.class_id, r.class_name"
)
IN_AN_END_MONTH = (
    "sale_day BETWEEN start_date AND end_date "
    "AND date_trunc('month', sale_day) IN (date_trunc('month', start_date), date_trunc('month', end_date))"
)


def promo_margin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the last two years' promoted sales and margin by month, offer and class."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    output_path = new_scratch_path(spark, "margin_trend")
    report = promo_reports.publish_margin_trend(
        warehouse, Month(LAST_YEAR - 1, 1), Month(LAST_YEAR, 12), output_path
    )
    return report.read("promo_margin_trend")


PROMO_MARGIN_TREND_SQL = f"""
WITH {PROMO_MONTH}
SELECT *, {percent("margin", "net_sales")} AS margin_pct
FROM (SELECT {TREND_KEYS}, {truncated_sum("net_amount")} AS net_sales, {truncated_sum(LINE_MARGIN)} AS margin
      FROM ticket_lines JOIN reported r USING (item_id, store_id)
      WHERE year(sale_day) IN (2022, 2023) AND class_id IS NOT NULL AND {IN_AN_END_MONTH} GROUP BY ALL)
"""


def class_units_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last year's total monthly units per class for the stores and dates of its promotions."""
    return trends.class_units_trend(
        Warehouse.from_folder(spark, data_dir),
        Month(LAST_YEAR, 1),
        Month(LAST_YEAR, 12),
    )


CLASS_UNITS_TREND_SQL = f"""
WITH {PROMO_MONTH}
SELECT {TREND_KEYS}, {sum_quantity("units")} AS class_units
FROM ticket_lines l JOIN articles a USING (item_id)
JOIN reported r ON r.class_id = a.class_id AND r.store_id = l.store_id
WHERE year(sale_day) = 2023 AND {IN_AN_END_MONTH} GROUP BY ALL
"""


def promo_hierarchy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the month's promoted share and uplift at every level of the product hierarchy."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    output_path = new_scratch_path(spark, "hierarchy_report")
    return promo_reports.publish_hierarchy_report(
        warehouse, REPORT_MONTH, output_path
    ).read("promo_hierarchy_report")


PROMO_HIERARCHY_REPORT_SQL = f"""
WITH {PROMO_MONTH}, nodes AS (
    SELECT item_id, {{'level': ['total', 'group', 'dept', 'class', 'subclass'][depth + 1],
                      'group_name': if(depth > 0, group_name, NULL), 'dept_name': if(depth > 1, dept_name, NULL),
                      'class_id': if(depth > 2, class_id, NULL), 'subclass_id': if(depth > 3, subclass_id, NULL)}} node
    FROM articles, range(5) AS depths(depth)
), flagged AS (
    SELECT *, (SELECT bool_or(r.item_id = l.item_id) FROM reported r
               WHERE r.subclass_id = l.subclass_id AND r.store_id = l.store_id
                 AND sale_day BETWEEN start_date AND end_date) AS own
    FROM month_lines l
), sales AS (
    SELECT node, {sum_money("if(own, net_amount, 0)")} AS promo_net, {sum_money("net_amount")} AS category_net,
           coalesce(sum({LINE_MARGIN}) FILTER (own), 0)::DECIMAL(28, 7) AS promo_margin,
           coalesce(sum({LINE_MARGIN}), 0)::DECIMAL(28, 7) AS category_margin,
           count(DISTINCT ticket_id) FILTER (own) AS promo_tickets, count(DISTINCT ticket_id) AS category_tickets
    FROM flagged JOIN nodes USING (item_id) WHERE own IS NOT NULL GROUP BY 1
), uplifts AS (
    SELECT node, sum(units) AS sold, sum(baseline_units) AS expected
    FROM ({UPLIFT_DAILY_SQL}) JOIN nodes USING (item_id) GROUP BY 1
)
SELECT unnest(node), (SELECT min(class_name) FROM articles a WHERE a.class_id = node.class_id) AS class_name,
       (SELECT min(subclass_name) FROM articles a WHERE a.subclass_id = node.subclass_id) AS subclass_name,
       sales.* EXCLUDE (node), coalesce(sold, 0)::BIGINT AS units, coalesce(expected, 0)::BIGINT AS baseline_units,
       promo_net::DOUBLE / nullif(category_net, 0)::DOUBLE AS net_share, sold / nullif(expected, 0) AS uplift_ratio
FROM sales LEFT JOIN uplifts USING (node)
"""


def promo_event_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the sales gain, cannibalization and post-promotion sales of each completed event."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    output_path = new_scratch_path(spark, "event_review")
    return promo_reports.publish_event_review(
        warehouse, FIRST_SALE_DATE, REPORT_DATE, output_path
    ).read("promo_event_review")


_PERIOD_SALES = ", ".join(
    f"{sum_money(f'if(own = {kind == "promoted"} AND step = {step}, net_amount, 0)')} AS {kind}_{period}"
    for kind in ("promoted", "rival")
    for step, period in enumerate(("before", "during", "after"), -1)
)

PROMO_EVENT_REVIEW_SQL = f"""
WITH {PROMO_MONTH}, offers AS (
    FROM reported WHERE subclass_id IS NOT NULL AND start_date <= end_date
), events AS (
    SELECT event_id, start_date, end_date, (7 * ceil((end_date - start_date + 1) / 7))::INTEGER AS shift
    FROM offers GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY count(*) DESC, start_date, end_date) = 1
), sold AS (
    SELECT event_id, subclass_id, step, net_amount, list_contains(items, item_id) AS own
    FROM ticket_lines JOIN articles USING (item_id)
    JOIN (SELECT event_id, subclass_id, store_id, list(item_id) AS items FROM offers GROUP BY ALL)
        USING (subclass_id, store_id)
    JOIN events USING (event_id), (VALUES (-1), (0), (1)) AS steps(step)
    WHERE sale_day - step * shift BETWEEN start_date AND end_date
)
SELECT event_id, subclass_id, subclass_name, start_date, end_date, {_PERIOD_SALES},
       {sum_money("if(step < 0, -2, 1) * net_amount")} AS net_gain
FROM (SELECT DISTINCT event_id, subclass_id FROM offers) JOIN events USING (event_id)
JOIN subclass_names USING (subclass_id) LEFT JOIN sold USING (event_id, subclass_id)
WHERE start_date - shift >= '2022-01-01' AND end_date + shift <= '2024-03-20' GROUP BY ALL
"""
