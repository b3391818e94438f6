"""Weekly audience queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import audiences
from aislewise.operators.dimensions import (
    get_classified_articles,
    filter_listed_articles,
)
from aislewise.plans import weekly_audience
from aislewise.policy import BORDER_REGION_STORES
from aislewise.queries.members import SHARED_CONTACT_GROUPS_SQL
from aislewise.queries.settings import NEXT_CAMPAIGN, REPORT_DATE, campaign_codes
from aislewise.queries.sql_parts import (
    IN_BORDER_REGION,
    PURCHASES_CTE,
    SUBCLASS_NAMES_CTE,
    VISITS_CTE,
    dominant_stores_cte,
)
from aislewise.sources.scratch import materialize, new_scratch_path
from aislewise.sources.warehouse import Warehouse


def _next_campaign_subclasses(warehouse: Warehouse) -> DataFrame:
    return audiences.get_campaign_subclasses(
        warehouse, campaign_codes(warehouse, "stat_code")
    )


def campaign_subclasses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target subclasses for each campaign's audiences."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return audiences.get_campaign_subclasses(warehouse, warehouse.campaign_items)


CAMPAIGN_SUBCLASSES_SQL = """
SELECT DISTINCT campaign, subclass_id, subclass_name FROM campaign_items JOIN articles USING (stat_code)
WHERE subclass_id IS NOT NULL AND subclass_name NOT ILIKE '%NO%ESPECIFICADO%'
"""

TOP_SUBCLASS_SELECT = (
    "member_id, count(DISTINCT subclass_id)::INTEGER AS choices, email, phone, "
    "first(subclass_id ORDER BY score DESC, subclass_id) AS subclass_id"
)

TIER_CTES = f"""{VISITS_CTE}, {PURCHASES_CTE}, {dominant_stores_cte("2022-03-20")}, offered AS (
    SELECT DISTINCT subclass_id FROM ({CAMPAIGN_SUBCLASSES_SQL}) WHERE campaign = 'Flyer 12'
), contactable AS (
    SELECT member_id, email, phone,
           (SELECT coalesce(max(move_day), '-infinity') FROM visits v WHERE v.member_id = m.member_id) AS last_visit
    FROM members m WHERE coalesce(email, phone) IS NOT NULL
), winback AS (
    SELECT {TOP_SUBCLASS_SELECT} FROM contactable JOIN affinity_scores USING (member_id) JOIN offered USING (subclass_id)
    WHERE last_visit < '2024-02-20' AND score >= 4 GROUP BY ALL
), cross_sell AS (
    SELECT {TOP_SUBCLASS_SELECT} FROM contactable JOIN affinity_scores s USING (member_id) JOIN offered USING (subclass_id)
    WHERE last_visit >= '2024-02-20' AND score = 5
      AND NOT EXISTS (FROM purchases p WHERE p.member_id = s.member_id AND p.subclass_id = s.subclass_id
                                         AND in_chain AND move_day >= '2023-12-20')
    GROUP BY ALL
), regional AS (
    SELECT * FROM contactable JOIN dominant USING (member_id) WHERE {IN_BORDER_REGION} AND last_visit < '2023-09-20'
)"""


def winback_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lapsed members with high affinity for a subclass in the next campaign, one subclass per member."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return audiences.build_winback_audience(
        warehouse, _next_campaign_subclasses(warehouse), REPORT_DATE
    )


WINBACK_AUDIENCE_SQL = f"WITH {TIER_CTES} SELECT * FROM winback"


def cross_sell_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active members, each with one top-affinity subclass in the next campaign they haven't bought recently."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return audiences.build_cross_sell_audience(
        warehouse, _next_campaign_subclasses(warehouse), REPORT_DATE
    )


CROSS_SELL_AUDIENCE_SQL = f"WITH {TIER_CTES} SELECT * FROM cross_sell"


def regional_winback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every subclass in the next campaign for each long-lapsed border-region member not in another tier."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return weekly_audience.validated_regional_offers(
        warehouse, _next_campaign_subclasses(warehouse), REPORT_DATE
    )


REGIONAL_WINBACK_SQL = f"""
WITH {TIER_CTES}
SELECT member_id, unnest((SELECT list(subclass_id) FROM offered)) AS subclass_id, email, phone
FROM regional ANTI JOIN winback USING (member_id)
"""


def audience_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win-back, cross-sell and regional 6- and 12-month lapsed tiers, flagging each member's first tier."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    subclasses_df = _next_campaign_subclasses(warehouse)
    lapsed_df = audiences.get_lapsed_region_members(
        warehouse, BORDER_REGION_STORES, REPORT_DATE, lapse_months=6
    )
    regional_df = materialize(lapsed_df.select("member_id"))
    return audiences.audience_waterfall(
        [
            audiences.build_winback_audience(warehouse, subclasses_df, REPORT_DATE),
            audiences.build_cross_sell_audience(warehouse, subclasses_df, REPORT_DATE),
            regional_df,
            audiences.filter_lapsed_members(
                warehouse, regional_df, REPORT_DATE, months=12
            ),
        ]
    )


AUDIENCE_WATERFALL_SQL = f"""
WITH {TIER_CTES}
SELECT *, min(tier) OVER (PARTITION BY member_id) AS first_tier, tier = first_tier AS kept
FROM (SELECT 1 AS tier, member_id FROM winback
      UNION ALL SELECT 2, member_id FROM cross_sell
      UNION ALL SELECT 3, member_id FROM regional
      UNION ALL SELECT 4, member_id FROM regional WHERE last_visit < '2023-03-20')
"""


def _run_weekly_job(spark: SparkSession, data_dir: str, **options: bool) -> DataFrame:
    warehouse = Warehouse.from_folder(spark, data_dir)
    output_dir = new_scratch_path(spark, "weekly_audience")
    codes_df = campaign_codes(warehouse, "stat_code")
    edition = weekly_audience.build_weekly_audience(
        warehouse,
        NEXT_CAMPAIGN,
        codes_df,
        REPORT_DATE,
        f"{output_dir}/lists",
        f"{output_dir}/log",
        **options,
    )
    return edition.read("audience")


def weekly_campaign_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, export and log the next campaign's audience, and return it with one row per member."""
    return _run_weekly_job(spark, data_dir)


WEEKLY_CAMPAIGN_AUDIENCE_SQL = f"""
WITH {TIER_CTES}
SELECT member_id, 'FLYER 12' AS campaign, DATE '2024-03-21' AS launch_date, tier,
       if(tier = 'cross_sell', 'ACTIVE', 'LAPSED') AS profile, len(subclass_ids)::INTEGER AS offers,
       email, phone, subclass_ids
FROM (SELECT member_id, 'winback' AS tier, email, phone, [subclass_id] AS subclass_ids FROM winback
      UNION ALL SELECT member_id, 'cross_sell', email, phone, [subclass_id] FROM cross_sell
      UNION ALL SELECT member_id, 'regional', email, phone, array(FROM offered ORDER BY 1)
                FROM regional ANTI JOIN winback USING (member_id))
"""


def household_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job, suppressing opted-out members and their contact details and deduplicating by household."""
    return _run_weekly_job(spark, data_dir, skip_opt_outs=True, per_household=True)


HOUSEHOLD_AUDIENCE_SQL = f"""
WITH holders AS (
    SELECT member_id, opted_out,
           trim(email, ' ') <> '' AND bool_or(opted_out) OVER by_email AND count(*) OVER by_email <= 20 AS mute_email,
           trim(phone, ' ') <> '' AND bool_or(opted_out) OVER by_phone AND count(*) OVER by_phone <= 20 AS mute_phone
    FROM members
    WINDOW by_email AS (PARTITION BY lower(trim(email, ' '))), by_phone AS (PARTITION BY trim(phone, ' '))
), allowed AS (
    SELECT a.* REPLACE (if(mute_email, NULL, email) AS email, if(mute_phone, NULL, phone) AS phone)
    FROM ({WEEKLY_CAMPAIGN_AUDIENCE_SQL}) a JOIN holders USING (member_id) WHERE NOT opted_out
)
SELECT allowed.* FROM allowed JOIN ({SHARED_CONTACT_GROUPS_SQL}) USING (member_id)
WHERE email IS NOT NULL OR phone IS NOT NULL QUALIFY member_id = min(member_id) OVER (PARTITION BY group_id)
"""


def shadow_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hypothetical audience for Flyer 02, which sent no messages, as of the day before its launch."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    featured_df = filter_listed_articles(
        get_classified_articles(warehouse),
        campaign_codes(warehouse, "sku", "Flyer 02"),
        "sku",
    )
    return audiences.build_shadow_audience(warehouse, featured_df, date(2024, 1, 10))


SHADOW_AUDIENCE_SQL = f"""
WITH {VISITS_CTE}, {PURCHASES_CTE}
SELECT *, if(member_id IN (SELECT member_id FROM visits WHERE move_day BETWEEN '2023-12-10' AND '2024-01-10'),
             'ACTIVE', 'LAPSED') AS profile
FROM (SELECT member_id, subclass_id FROM affinity_scores
      WHERE score = 5
        AND subclass_id IN (SELECT subclass_id FROM articles JOIN campaign_items USING (sku)
                            WHERE campaign = 'Flyer 02')
      EXCEPT
      SELECT member_id, subclass_id FROM purchases WHERE in_chain AND move_day BETWEEN '2023-12-10' AND '2024-01-10')
"""


def calendar_audience_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the audience sizes and overlaps for all upcoming campaigns."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    output_dir = new_scratch_path(spark, "audience_plan")
    calendar_df = warehouse.campaign_items
    upcoming_df = calendar_df.where(calendar_df.start_date > REPORT_DATE).select(
        "campaign"
    )
    sku_lists_df = calendar_df.join(upcoming_df, "campaign", "left_semi")
    return weekly_audience.plan_audiences(
        warehouse, sku_lists_df, REPORT_DATE, output_dir
    ).read("audience_plan")


CALENDAR_AUDIENCE_PLAN_SQL = f"""
WITH {TIER_CTES}, {SUBCLASS_NAMES_CTE}, planned AS (
    SELECT DISTINCT campaign, subclass_id FROM campaign_items JOIN articles USING (sku)
    WHERE subclass_id IS NOT NULL AND subclass_name NOT ILIKE '%NO%ESPECIFICADO%'
      AND campaign IN (SELECT campaign FROM campaign_items WHERE start_date > '2024-03-20')
), personal AS (
    SELECT DISTINCT campaign, member_id, subclass_id, if(last_visit < '2024-02-20', 'winback', 'cross_sell') AS tier
    FROM contactable JOIN affinity_scores s USING (member_id) JOIN planned USING (subclass_id)
    WHERE last_visit < '2024-02-20' AND score >= 4 OR score = 5 AND NOT EXISTS (
        FROM purchases p WHERE p.member_id = s.member_id AND p.subclass_id = s.subclass_id
                           AND in_chain AND move_day >= '2023-12-20')
), qualified AS (
    SELECT *, count(*) OVER (PARTITION BY campaign, member_id) AS choices,
           count(DISTINCT campaign) OVER (PARTITION BY member_id) AS campaigns
    FROM (FROM personal UNION ALL
          SELECT campaign, member_id, subclass_id, if(last_visit < '2023-03-20', 'regional_12', 'regional_6')
          FROM regional CROSS JOIN planned ANTI JOIN personal USING (campaign, member_id))
)
SELECT campaign, tier, subclass_id, subclass_name, count(*) AS eligible, count(*) FILTER (choices = 1) AS sole_choice,
       count(*) FILTER (campaigns > 1) AS also_elsewhere, count(*) FILTER (opted_out) AS opted_out_members
FROM qualified JOIN members USING (member_id) JOIN subclass_names USING (subclass_id) GROUP BY ALL
"""
