"""Queries that profile members and their purchase behaviour."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import households, loyalty, retention, rfm, sketches
from aislewise.plans import sales_loads
from aislewise.queries.settings import LAST_YEAR, REPORT_DATE, REPORT_MONTH
from aislewise.queries.sql_parts import (
    PURCHASES_CTE,
    VISITS_CTE,
    dominant_stores_cte,
    sum_money,
)
from aislewise.sources.scratch import new_scratch_path
from aislewise.sources.warehouse import Warehouse


def active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members who visited the chain in the last three months, flagging those active in the last month."""
    return loyalty.active_members(Warehouse.from_folder(spark, data_dir), REPORT_DATE)


ACTIVE_MEMBERS_SQL = f"""
WITH {VISITS_CTE}
SELECT member_id, bool_or(move_day >= '2024-02-20') AS active_last_month
FROM visits WHERE move_day >= '2023-12-20' GROUP BY 1
"""


def member_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs, brands and subclasses that each member bought in the last month."""
    return loyalty.member_purchases(Warehouse.from_folder(spark, data_dir), REPORT_DATE)


MEMBER_PURCHASES_SQL = f"""
WITH {PURCHASES_CTE}
SELECT member_id, level, bought, bool_or(in_chain) AS in_chain
FROM (SELECT *, unnest(['sku', 'brand', 'subclass']) AS level, unnest([sku, brand_name, subclass_id::TEXT]) AS bought
      FROM purchases WHERE move_day >= '2024-02-20')
WHERE bought IS NOT NULL GROUP BY 1, 2, 3
"""


def dominant_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain store where each member spent the most over the last two years."""
    return loyalty.dominant_store(Warehouse.from_folder(spark, data_dir), REPORT_DATE)


DOMINANT_STORE_SQL = (
    f"WITH {PURCHASES_CTE}, {dominant_stores_cte('2022-03-20')} SELECT * FROM dominant"
)


def member_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's recency, frequency and monetary (RFM) scores for the year before the campaigns."""
    return rfm.member_rfm(Warehouse.from_folder(spark, data_dir), LAST_YEAR)


MEMBER_RFM_SQL = f"""
WITH {PURCHASES_CTE}
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY tickets) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (SELECT member_id, (DATE '2024-01-01' - max(move_day))::INTEGER AS recency_days,
             count(DISTINCT ticket_id) AS tickets, {sum_money("gross_amount")} AS spend
      FROM purchases WHERE year(move_day) = 2023 AND in_chain AND movement_type ILIKE '%RP%' GROUP BY 1)
"""


def shared_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members into households by shared phone numbers and email addresses."""
    return households.assign_households(Warehouse.from_folder(spark, data_dir).members)


SHARED_CONTACT_GROUPS_SQL = """
WITH RECURSIVE contacts AS (
    SELECT * FROM (SELECT member_id, unnest(['phone', 'email']) AS kind,
                          unnest([trim(phone, ' '), lower(trim(email, ' '))]) AS contact FROM members)
    WHERE contact <> '' QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20
), links AS (
    SELECT a.member_id AS one, b.member_id AS other FROM contacts a JOIN contacts b USING (kind, contact)
), reached AS (
    SELECT member_id, member_id AS one FROM members UNION SELECT member_id, other FROM reached JOIN links USING (one)
)
SELECT member_id, min(one) AS group_id, count(*) AS group_size FROM reached GROUP BY 1
"""


def approx_subclass_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly buyer sketches per subclass and use them to estimate distinct buyers per month and overall."""
    out_dir = new_scratch_path(spark, "buyer_sketches")
    published = sales_loads.publish_buyer_sketches(
        Warehouse.from_folder(spark, data_dir), out_dir
    )
    return sketches.estimate_buyers_by_period(published.read("buyer_sketches"))


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ticket value quantiles per month for members and non-members."""
    return sketches.approx_basket_quantiles(Warehouse.from_folder(spark, data_dir))


def member_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained, lapsed and reactivated members per month, with cohorts defined by first visit month."""
    return retention.member_cohort_retention(
        Warehouse.from_folder(spark, data_dir), REPORT_MONTH
    )


MEMBER_COHORT_RETENTION_SQL = f"""
WITH {VISITS_CTE}, active AS (
    SELECT DISTINCT member_id, date_trunc('month', move_day)::DATE AS month FROM visits WHERE move_day < '2024-03-01'
), followed AS (
    SELECT member_id, min(month) AS began,
           unnest(generate_series(min(month), DATE '2024-02-01', INTERVAL 1 MONTH))::DATE AS month
    FROM active GROUP BY 1
), states AS (
    SELECT began, f.month, a.member_id IS NOT NULL AS came,
           lag(a.member_id IS NOT NULL) OVER (PARTITION BY f.member_id ORDER BY f.month) AS came_before
    FROM followed f LEFT JOIN active a ON a.member_id = f.member_id AND a.month = f.month
)
SELECT strftime(began, '%Y-%m') AS cohort, strftime(month, '%Y-%m') AS period,
       date_diff('month', began, month)::INTEGER AS month_number, count(*) AS cohort_size,
       count(*) FILTER (came) AS active, count(*) FILTER (came AND came_before) AS retained,
       count(*) FILTER (came AND NOT came_before) AS reactivated, count(*) FILTER (came_before AND NOT came) AS lapsed,
       avg(came::INTEGER) AS retention
FROM states GROUP BY began, month
"""
