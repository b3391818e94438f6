"""Queries for promotion planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import planning, stock
from aislewise.plans import item_reports
from aislewise.queries.settings import REPORT_DATE
from aislewise.queries.sql_parts import sum_quantity
from aislewise.sources.scratch import new_scratch_path
from aislewise.sources.warehouse import Warehouse

IN_CALENDAR = (
    "item_id IN (SELECT item_id FROM articles JOIN campaign_items USING (stat_code))"
)


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous day's stock for every article in the campaign calendar."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return stock.stock_on_hand(warehouse, warehouse.campaign_items, REPORT_DATE)


STOCK_ON_HAND_SQL = f"""
SELECT item_id, sku, stat_code, item_name, sum(units)::DECIMAL(28, 3) AS units
FROM stock_days JOIN articles USING (item_id) JOIN stores USING (store_id)
WHERE stock_day = '2024-03-19' AND {IN_CALENDAR}
GROUP BY ALL
"""


def upcoming_promos(spark: SparkSession, data_dir: str) -> DataFrame:
    """List this year's upcoming promotion events for every article in the campaign calendar."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return planning.upcoming_promos(
        warehouse, warehouse.campaign_items, REPORT_DATE, REPORT_DATE.year, sep="; "
    )


def _upcoming_events_sql(separator: str) -> str:
    return f"""
SELECT item_id, string_agg(DISTINCT event_name, '{separator}' ORDER BY event_name) AS upcoming_events
FROM promotions
WHERE offer_type IS NOT NULL AND event_name IS NOT NULL AND start_date > '2024-03-20' AND year(end_date) = 2024
  AND {IN_CALENDAR}
GROUP BY 1
"""


UPCOMING_PROMOS_SQL = _upcoming_events_sql("; ")


def promo_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum this year's forecast promotional units for every article in the campaign calendar."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return planning.promo_forecast(
        warehouse, warehouse.campaign_items, REPORT_DATE.year
    )


PROMO_FORECAST_SQL = f"""
SELECT item_id, sum(forecast_units)::DECIMAL(28, 3) AS forecast_units
FROM promotions WHERE year(start_date) = 2024 AND {IN_CALENDAR}
GROUP BY 1
"""


def promo_readiness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return stock, events and forecasts for articles in upcoming campaigns."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    out_dir = new_scratch_path(spark, "readiness")
    upcoming_items = warehouse.campaign_items.where(F.col("start_date") > REPORT_DATE)
    published = item_reports.publish_readiness_report(
        warehouse, upcoming_items, REPORT_DATE, REPORT_DATE.year, out_dir
    )
    return published.read("promo_readiness")


PROMO_READINESS_REPORT_SQL = f"""
SELECT * FROM ({STOCK_ON_HAND_SQL})
LEFT JOIN ({_upcoming_events_sql("")}) USING (item_id)
LEFT JOIN ({PROMO_FORECAST_SQL}) USING (item_id)
WHERE stat_code IN (SELECT stat_code FROM campaign_items WHERE start_date > '2024-03-20')
"""


def promo_stock_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-article pairs whose stock is below forecast demand for next week's promotions."""
    return planning.promo_stock_shortfall(
        Warehouse.from_folder(spark, data_dir), REPORT_DATE
    )


PROMO_STOCK_SHORTFALL_SQL = f"""
WITH needed AS (
    SELECT store_id, item_id, store_code, sku, min(start_date) AS first_start,
           {sum_quantity("forecast_units")} AS forecast_units
    FROM promotions JOIN articles USING (item_id) JOIN stores USING (store_id)
    WHERE start_date BETWEEN '2024-03-21' AND '2024-03-27'
    GROUP BY ALL
), held AS (
    SELECT *, (SELECT {sum_quantity("units")} FROM stock_days s
               WHERE s.store_id = n.store_id AND s.item_id = n.item_id AND stock_day = '2024-03-19') AS stock_units
    FROM needed n
)
SELECT *, (forecast_units - stock_units)::DECIMAL(28, 3) AS shortfall FROM held WHERE forecast_units > stock_units
"""


def promo_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planners' forecast error against actual units sold, per event."""
    return planning.promo_forecast_accuracy(
        Warehouse.from_folder(spark, data_dir), REPORT_DATE
    )


PROMO_FORECAST_ACCURACY_SQL = f"""
WITH offers AS (
    SELECT event_id, item_id, store_id, start_date, end_date, max(forecast_units) AS forecast
    FROM promotions WHERE forecast_units IS NOT NULL AND start_date <= end_date AND end_date < '2024-03-20'
    GROUP BY ALL
), outcomes AS (
    SELECT *, (SELECT {sum_quantity("units")} FROM ticket_lines l
               WHERE l.item_id = o.item_id AND l.store_id = o.store_id AND sale_day BETWEEN start_date AND end_date
              ) AS actual
    FROM offers o
)
SELECT event_id, count(*) AS offers, {sum_quantity("forecast")} AS forecast_units, {sum_quantity("actual")} AS actual_units,
       {sum_quantity("abs(forecast - actual)")} AS abs_error,
       CASE WHEN actual_units > 0 THEN abs_error::DOUBLE / actual_units::DOUBLE END AS error_share
FROM outcomes GROUP BY 1
"""
