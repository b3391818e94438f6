"""Queries on prices and stock."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import prices, stock
from aislewise.plans import price_reports
from aislewise.policy import DAILY_REPORT_STORES, REPORTED_OFFER_TYPES
from aislewise.queries.settings import REPORT_DATE, REPORT_MONTH
from aislewise.queries.sql_parts import SUBCLASS_NAMES_CTE, divide_half_even
from aislewise.sources.scratch import new_scratch_path
from aislewise.sources.warehouse import Warehouse

STOCK_AND_SALES_CTE = """article_stock AS (
    SELECT item_id, sku, subclass_id,
           (SELECT sum(units) FROM stock_days s WHERE s.item_id = a.item_id AND stock_day = '2024-03-19') AS stock,
           (SELECT coalesce(sum(units), 0) FROM ticket_lines l
            WHERE l.item_id = a.item_id AND sale_day >= '2024-02-19') AS sold
    FROM articles a WHERE subclass_id IS NOT NULL
), subclass_stock AS (
    SELECT subclass_id, sum(stock) AS stock, sum(sold) AS sold FROM article_stock GROUP BY 1
)"""


def _days_on_hand_sql(
    days_expr: str = f"greatest(-999999, least(999999, {divide_half_even('stock * 30', 'sold')}))",
) -> str:
    return f"CASE WHEN sold = 0 THEN sign(stock)::INTEGER * 999999 ELSE {days_expr} END"


def days_on_hand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on hand for each article and its subclass."""
    return stock.days_on_hand_report(
        Warehouse.from_folder(spark, data_dir), REPORT_DATE
    )


DAYS_ON_HAND_REPORT_SQL = f"""
WITH {STOCK_AND_SALES_CTE}
SELECT item_id, sku, subclass_id, {divide_half_even("stock", 1)} AS units, {divide_half_even("sold", 30)} AS daily_units,
       ({_days_on_hand_sql()})::INTEGER AS item_days, subclass_days
FROM article_stock
LEFT JOIN (SELECT subclass_id, ({_days_on_hand_sql()})::INTEGER AS subclass_days FROM subclass_stock WHERE stock <> 0)
    USING (subclass_id)
WHERE stock <> 0
"""


def daily_price_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily price and stock report, and return its days-on-hand table."""
    output_path = new_scratch_path(spark, "daily_report")
    report = price_reports.publish_daily_report(
        Warehouse.from_folder(spark, data_dir), REPORT_DATE, output_path
    )
    return report.read("days_on_hand")


DAILY_PRICE_STOCK_REPORT_SQL = (
    f"SELECT *, '2024-03-20' AS refreshed_on FROM ({DAYS_ON_HAND_REPORT_SQL})"
)


def days_on_hand_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock, daily sales and days on hand per article, rounded to two decimals as in the monthly KPI pack."""
    return stock.days_on_hand_item(
        Warehouse.from_folder(spark, data_dir), REPORT_DATE, cap=None, scale=2
    )


DAYS_ON_HAND_ITEM_SQL = f"""
WITH {STOCK_AND_SALES_CTE}
SELECT item_id, sku, subclass_id, {divide_half_even("stock", 1, 2)} AS units, {divide_half_even("sold", 30, 2)} AS daily_units,
       {_days_on_hand_sql(divide_half_even("stock * 30", "sold", 2))} AS days_on_hand
FROM article_stock WHERE stock <> 0
"""


def subclass_days_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on hand per subclass, based on the sales rate over the last 30 days."""
    return stock.days_on_hand_subclass(
        Warehouse.from_folder(spark, data_dir), REPORT_DATE
    )


SUBCLASS_DAYS_ON_HAND_SQL = f"""
WITH {STOCK_AND_SALES_CTE}, {SUBCLASS_NAMES_CTE}
SELECT subclass_id, subclass_name, {divide_half_even("stock", 1)} AS units, {divide_half_even("sold", 30)} AS daily_units,
       ({_days_on_hand_sql()})::INTEGER AS days_on_hand
FROM subclass_stock JOIN subclass_names USING (subclass_id) WHERE stock <> 0
"""


def active_store_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily report's stores in which each SKU was active on the previous day."""
    return stock.active_store_count(
        Warehouse.from_folder(spark, data_dir), REPORT_DATE, include=DAILY_REPORT_STORES
    )


_IN_DAILY_REPORT_STORES = " OR ".join(
    (
        f"store_code = {entry}"
        if isinstance(entry, int)
        else f"store_code BETWEEN {entry[0]} AND {entry[1]}"
    )
    for entry in DAILY_REPORT_STORES
)

ACTIVE_STORE_COUNT_SQL = f"""
SELECT sku, count(DISTINCT store_id) AS active_stores
FROM stock_days JOIN articles USING (item_id) JOIN stores USING (store_id)
WHERE stock_day = '2024-03-19' AND status_code = 4 AND business_unit = 2 AND sku IS NOT NULL AND ({_IN_DAILY_REPORT_STORES})
GROUP BY sku
"""


def offer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices of recent, active and upcoming offers."""
    return prices.offer_prices(Warehouse.from_folder(spark, data_dir), REPORT_DATE)


OFFER_PRICES_SQL = """
SELECT DISTINCT sku, stat_code, item_name, event_name, start_date, end_date, offer_price,
       offer_price AS min_offer_price, end_date + 30 AS adjusted_end
FROM promotions JOIN articles USING (item_id)
WHERE event_name IS NOT NULL AND end_date >= '2024-02-19'
"""

SHELF_MEDIANS_CTE = """shelf_medians AS (
    SELECT item_id, median((shelf_price * 100)::DOUBLE) / 100 AS median_price
    FROM stock_days WHERE stock_day = '2024-03-19' GROUP BY 1
)"""


def median_shelf_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each offer to its article's median shelf price on the previous day."""
    return prices.median_shelf_price(
        Warehouse.from_folder(spark, data_dir), REPORT_DATE
    )


MEDIAN_SHELF_PRICE_SQL = f"""
WITH {SHELF_MEDIANS_CTE}
SELECT DISTINCT offer_type, offer_type_name, start_date, end_date, item_id, sku, median_price
FROM promotions JOIN articles USING (item_id) JOIN shelf_medians USING (item_id)
WHERE offer_type IS NOT NULL
"""


def competitor_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average observed competitor price per SKU."""
    return prices.competitor_avg_price(Warehouse.from_folder(spark, data_dir))


COMPETITOR_AVG_PRICE_SQL = """
SELECT sku, (round((sum(competitor_price) * 100)::BIGINT / (10 * count(*))) / 10)::DECIMAL(18, 1) AS avg_price
FROM stock_days JOIN articles USING (item_id) JOIN stores USING (store_id)
WHERE competitor_price IS NOT NULL
GROUP BY sku
"""

PRIOR_OFFERS_SUBQUERY = """
SELECT DISTINCT campaign, c.start_date AS campaign_start, c.end_date AS campaign_end, offer_type, offer_type_name,
       p.start_date AS offer_start, p.end_date AS offer_end, a.sku, a.stat_code, offer_price
FROM campaign_items c
JOIN promotions p ON p.start_date >= c.start_date - 30 AND p.end_date < c.start_date
JOIN articles a USING (item_id)
WHERE c.end_date >= '2024-03-20' AND offer_type IS NOT NULL
"""


def prior_offer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices for the reported offer types in the 30 days before each active or upcoming campaign."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return prices.prior_offer_prices(
        warehouse,
        warehouse.campaign_items,
        REPORT_DATE,
        offer_types=REPORTED_OFFER_TYPES,
    )


PRIOR_OFFER_PRICES_SQL = (
    f"SELECT * FROM ({PRIOR_OFFERS_SUBQUERY}) WHERE offer_type IN (10, 11, 12)"
)


def calendar_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the campaign calendar report, and return its prior offers table."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    output_path = new_scratch_path(spark, "calendar_report")
    report = price_reports.publish_calendar_report(
        warehouse, REPORT_DATE, warehouse.campaign_items, output_path
    )
    return report.read("prior_offers")


CALENDAR_PRICE_REPORT_SQL = (
    f"SELECT *, DATE '2024-03-20' AS refreshed_on FROM ({PRIOR_OFFERS_SUBQUERY})"
)


def latest_prior_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's latest offer that ran in the 30 days before a campaign in the calendar."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return price_reports.validated_latest_offers(warehouse, warehouse.campaign_items)


LATEST_PRIOR_OFFER_SQL = """
SELECT item_id, sku, offer_type, start_date, end_date, offer_price
FROM promotions p JOIN articles USING (item_id)
WHERE offer_type IN (10, 11, 12)
  AND EXISTS (FROM campaign_items c WHERE p.start_date >= c.start_date - 30 AND p.end_date < c.start_date)
QUALIFY row_number() OVER (
    PARTITION BY item_id ORDER BY end_date DESC, offer_price NULLS LAST, start_date DESC, offer_type
) = 1
"""


def upcoming_offer_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each upcoming offer price with recent offer, shelf and competitor prices."""
    return prices.upcoming_offer_price_check(
        Warehouse.from_folder(spark, data_dir), REPORT_DATE
    )


UPCOMING_OFFER_PRICE_CHECK_SQL = f"""
WITH {SHELF_MEDIANS_CTE}, upcoming AS (
    SELECT event_id, item_id, start_date, sku, min(offer_price) AS offer_price
    FROM promotions JOIN articles USING (item_id) WHERE start_date > '2024-03-20' GROUP BY ALL
), compared AS (
    SELECT u.*,
           (SELECT min(p.offer_price) FROM promotions p
            WHERE p.item_id = u.item_id AND p.start_date >= u.start_date - 30 AND p.end_date < u.start_date
           ) AS prior_low,
           (SELECT median_price FROM shelf_medians m WHERE m.item_id = u.item_id) AS shelf_median,
           (SELECT sum(competitor_price)::DOUBLE / count(competitor_price)
            FROM stock_days s JOIN stores USING (store_id) WHERE s.item_id = u.item_id) AS competitor_avg
    FROM upcoming u
)
SELECT *, offer_price > prior_low AS above_prior, offer_price < shelf_median AS below_shelf FROM compared
"""


def offer_price_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the report month's charges above the offer price, per store and article."""
    return prices.offer_price_breaches(
        Warehouse.from_folder(spark, data_dir), REPORT_MONTH
    )


OFFER_PRICE_BREACHES_SQL = """
SELECT store_id, item_id, min(sale_day) AS first_day, max(sale_day) AS last_day, count(*) AS line_count,
       sum(excess)::DECIMAL(28, 2) AS overcharged
FROM (SELECT *, (SELECT min(offer_price) FROM promotions p
                 WHERE p.item_id = l.item_id AND p.store_id = l.store_id AND sale_day BETWEEN start_date AND end_date
                ) AS best
      FROM ticket_lines l WHERE strftime(sale_day, '%Y-%m') = '2024-02' AND units > 0),
     LATERAL (SELECT gross_amount - round(units::DECIMAL(20, 3) * best, 2) AS excess)
WHERE excess > 0.01 GROUP BY 1, 2
"""


def offer_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the effective offer price history per store and article."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    output_path = new_scratch_path(spark, "price_history")
    return price_reports.publish_price_history(warehouse, output_path).read(
        "offer_price_history"
    )


OFFER_PRICE_HISTORY_SQL = """
WITH daily AS (
    SELECT store_id, item_id, start_date + later::INTEGER AS day, min(offer_price) AS offer_price
    FROM (SELECT *, unnest(range(end_date - start_date + 1)) AS later FROM promotions WHERE offer_price IS NOT NULL)
    SEMI JOIN articles USING (item_id) SEMI JOIN stores USING (store_id) GROUP BY ALL
), runs AS (
    SELECT store_id, item_id, min(day) AS valid_from, max(day) AS valid_to, offer_price
    FROM (SELECT *, row_number() OVER (PARTITION BY store_id, item_id, offer_price ORDER BY day) AS place FROM daily)
    GROUP BY store_id, item_id, offer_price, day - place::INTEGER
)
SELECT r.*, min(d.offer_price) AS prior_low
FROM runs r LEFT JOIN daily d
    ON d.store_id = r.store_id AND d.item_id = r.item_id AND day BETWEEN valid_from - 30 AND valid_from - 1
GROUP BY ALL
"""
