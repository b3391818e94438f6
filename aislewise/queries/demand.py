"""Queries on demand over the full sales history."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import demand
from aislewise.queries.sql_parts import IN_CHAIN, SUBCLASS_NAMES_CTE
from aislewise.sources.warehouse import Warehouse


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each subclass."""
    return demand.price_elasticity(Warehouse.from_folder(spark, data_dir))


PRICE_ELASTICITY_SQL = f"""
WITH {SUBCLASS_NAMES_CTE}, sold AS (
    SELECT *, yearweek(sale_day) AS week FROM ticket_lines WHERE {IN_CHAIN} AND units > 0 AND gross_amount > 0
), observed AS (
    SELECT item_id, ln(sum(gross_amount) / sum(units)) AS x, ln(sum(units) / traffic) AS y
    FROM sold JOIN (SELECT week, count(DISTINCT ticket_id) AS traffic FROM sold GROUP BY 1) USING (week)
    GROUP BY item_id, week, traffic
), centred AS (
    SELECT item_id, x - avg(x) OVER (PARTITION BY item_id) AS x, y - avg(y) OVER (PARTITION BY item_id) AS y
    FROM observed
)
SELECT subclass_id, n.subclass_name, count(DISTINCT item_id) AS article_count, count(*) AS observations,
       if(sum(x * x) >= 0.000001, sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred JOIN articles USING (item_id) JOIN subclass_names n USING (subclass_id) GROUP BY 1, 2
"""


def basket_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for subclasses bought together, with support, confidence and lift."""
    return demand.basket_association_rules(Warehouse.from_folder(spark, data_dir))


BASKET_ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE {SUBCLASS_NAMES_CTE}, contents AS MATERIALIZED (
    SELECT DISTINCT ticket_id, subclass_id FROM ticket_lines JOIN articles USING (item_id)
    WHERE units > 0 AND subclass_id IS NOT NULL
), whole AS (
    SELECT count(DISTINCT ticket_id) AS all_baskets FROM contents
), holders AS (
    SELECT DISTINCT ticket_id, []::BIGINT[] AS items FROM contents
    UNION ALL
    SELECT ticket_id, list_append(items, subclass_id) FROM holders JOIN contents USING (ticket_id), whole
    WHERE items = [] OR subclass_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, subclass_id) >= greatest(10, 0.002 * all_baskets)
), frequent AS (
    SELECT items, count(*) AS baskets FROM holders GROUP BY 1
)
SELECT array_to_string(a.items, ',') AS antecedent, subclass_id AS consequent_id, subclass_name AS consequent_name,
       r.baskets, r.baskets / all_baskets AS support, r.baskets / a.baskets AS confidence,
       confidence / (c.baskets / all_baskets) AS lift
FROM (SELECT *, unnest(items) AS subclass_id FROM frequent WHERE len(items) > 1) r
JOIN subclass_names USING (subclass_id)
JOIN frequent a ON a.items = [id FOR id IN r.items IF id <> subclass_id]
JOIN frequent c ON c.items = [subclass_id], whole
WHERE 5 * r.baskets >= a.baskets
"""
