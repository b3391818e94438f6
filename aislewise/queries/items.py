"""Queries that profile articles."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.dates import Month
from aislewise.operators import items
from aislewise.operators.quality import find_conflicting_values
from aislewise.plans import item_reports
from aislewise.queries.settings import REPORT_DATE
from aislewise.queries.sql_parts import sum_money
from aislewise.sources.scratch import new_scratch_path
from aislewise.sources.warehouse import Warehouse

# The scorecard covers the last regular month before the holidays, and promotions in the three months ending with it.
PROFILE_MONTH = Month(2023, 11)
PROFILE_START_MONTH = Month(2023, 9)

HISTORY_CTE = "history AS (SELECT item_id, sku, unnest(monthly_history, recursive := true) FROM articles)"


def featured_item_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each campaign's article attributes and flag whether every listed article matched."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return item_reports.look_up_featured_lists(warehouse, warehouse.campaign_items)


FEATURED_ITEM_LOOKUP_SQL = """
WITH found AS (
    SELECT DISTINCT campaign, item_id, sku, item_name, brand_name, subclass_id, subclass_name, class_id, class_name
    FROM campaign_items JOIN articles USING (sku) WHERE brand_name IS NOT NULL AND subclass_id IS NOT NULL
), counted AS (
    SELECT *, (SELECT count(*) FROM campaign_items c WHERE c.campaign = found.campaign) AS listed_rows,
           count(*) OVER (PARTITION BY campaign) AS found_rows
    FROM found
)
SELECT *, listed_rows = found_rows AS complete FROM counted
"""


def item_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's ticket rate, units and net sales for the profile month."""
    return items.item_monthly_metrics(
        Warehouse.from_folder(spark, data_dir), PROFILE_MONTH
    )


ITEM_MONTHLY_METRICS_SQL = f"""
WITH {HISTORY_CTE}
SELECT item_id, sku, median(tickets_per_1000) FILTER (NOT isnan(tickets_per_1000)) AS tickets_per_1000,
       sum(units)::DECIMAL(28, 3) AS units, sum(net_amount)::DECIMAL(28, 2) AS net_amount
FROM history WHERE month = '2023-11-01' GROUP BY 1, 2
"""


def item_promo_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct promotion event names per SKU over the three-month profile window."""
    return items.item_promo_frequency(
        Warehouse.from_folder(spark, data_dir), PROFILE_START_MONTH, PROFILE_MONTH
    )


PROFILE_PROMOTIONS_CTE = """profile_promotions AS (
    SELECT item_id, sku, event_name FROM promotions JOIN articles USING (item_id) JOIN stores USING (store_id)
    WHERE offer_type IN (10, 11, 12) AND start_date BETWEEN '2023-09-01' AND '2023-11-30' AND subclass_id IS NOT NULL
)"""

ITEM_PROMO_FREQUENCY_SQL = f"""
WITH {PROFILE_PROMOTIONS_CTE}
SELECT sku, count(DISTINCT event_name) AS promo_events FROM profile_promotions WHERE sku IS NOT NULL GROUP BY 1
"""


def item_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank campaign articles and competing articles in the same subclasses by net sales over the last month."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return items.item_sales_rank(warehouse, warehouse.campaign_items, REPORT_DATE)


ITEM_SALES_RANK_SQL = f"""
WITH competing AS (
    SELECT item_id, sku, coalesce(sku IN (SELECT sku FROM campaign_items), false) AS listed,
           dept_name, class_id, subclass_id, net_sales
    FROM articles
    JOIN (SELECT item_id, {sum_money("net_amount")} AS net_sales
          FROM ticket_lines WHERE sale_day >= '2024-02-20' GROUP BY 1) USING (item_id)
    WHERE subclass_id IN (SELECT subclass_id FROM articles JOIN campaign_items USING (sku))
)
SELECT *, (row_number() OVER (PARTITION BY dept_name ORDER BY net_sales DESC, item_id))::INTEGER AS dept_rank,
       (row_number() OVER (PARTITION BY class_id ORDER BY net_sales DESC, item_id))::INTEGER AS class_rank,
       (row_number() OVER (PARTITION BY subclass_id ORDER BY net_sales DESC, item_id))::INTEGER AS subclass_rank
FROM competing
"""


def item_latest_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's basket labels for the latest month."""
    return items.item_latest_basket(Warehouse.from_folder(spark, data_dir))


ITEM_LATEST_BASKET_SQL = f"""
WITH {HISTORY_CTE}
SELECT DISTINCT item_id, sku, basket FROM history WHERE month = (SELECT max(month) FROM history)
"""


def basket_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles with more than one basket label in the latest month."""
    return find_conflicting_values(
        item_latest_basket(spark, data_dir), ["item_id", "sku"], "basket"
    )


BASKET_LABEL_CONFLICTS_SQL = f"""
SELECT item_id, sku, count(basket) AS label_count, string_agg(basket, '|' ORDER BY basket) AS labels
FROM ({ITEM_LATEST_BASKET_SQL}) GROUP BY 1, 2 HAVING count(basket) > 1
"""


def item_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the scorecard for articles in the campaign calendar."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    out_dir = new_scratch_path(spark, "scorecard")
    published = item_reports.publish_scorecard(
        warehouse, warehouse.campaign_items, PROFILE_MONTH, REPORT_DATE, out_dir
    )
    return published.read("item_scorecard")


ITEM_SCORECARD_SQL = f"""
WITH {PROFILE_PROMOTIONS_CTE}
SELECT item_id, basket, a.sku, class_name, subclass_name, tickets_per_1000, units, net_amount,
       (SELECT count(DISTINCT store_id) FROM stock_days s
        WHERE s.item_id = a.item_id AND stock_day = '2024-03-19' AND is_active) AS active_stores,
       (SELECT count(DISTINCT event_name) FROM profile_promotions p WHERE p.item_id = a.item_id) AS promo_events,
       dept_rank, class_rank, subclass_rank
FROM articles a
LEFT JOIN ({ITEM_LATEST_BASKET_SQL}) USING (item_id)
LEFT JOIN ({ITEM_MONTHLY_METRICS_SQL}) USING (item_id)
LEFT JOIN ({ITEM_SALES_RANK_SQL}) USING (item_id)
WHERE a.subclass_id IS NOT NULL AND a.sku IN (SELECT sku FROM campaign_items)
"""
