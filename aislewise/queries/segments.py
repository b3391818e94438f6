"""Queries on member segments for the next campaign's featured articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import segments
from aislewise.operators.items import item_lookup
from aislewise.operators.segments import FeaturedShoppers
from aislewise.plans import featured_audiences
from aislewise.queries.settings import REPORT_DATE, campaign_codes
from aislewise.queries.sql_parts import PURCHASES_CTE, VISITS_CTE
from aislewise.sources.scratch import new_scratch_path
from aislewise.sources.warehouse import Warehouse

SHOPPER_CTES = f"""{VISITS_CTE}, {PURCHASES_CTE}, recent AS (
    SELECT * FROM purchases WHERE move_day >= '2024-02-20'
), featured AS (
    SELECT * FROM articles
    WHERE brand_name IS NOT NULL AND subclass_id IS NOT NULL
      AND sku IN (SELECT sku FROM campaign_items WHERE campaign = 'Flyer 12')
), allowed AS (
    SELECT *, if(doc_type = 'C', 'CI:', 'Doc.') || right(doc_number, 4) AS masked_doc,
           coalesce(has_chat AND phone IS NOT NULL, false) AS by_chat
    FROM members
    WHERE NOT opted_out AND coalesce(phone, email) IS NOT NULL
      AND (first_name NOT IN ('No Disponible', 'No disponible', 'N A')
           OR first_name = 'No Disponible' AND birth_date = '1919-01-01')
)"""


def _load_featured_shoppers(spark: SparkSession, data_dir: str) -> FeaturedShoppers:
    warehouse = Warehouse.from_folder(spark, data_dir)
    return FeaturedShoppers(
        warehouse, item_lookup(warehouse, campaign_codes(warehouse, "sku")), REPORT_DATE
    )


def reachable_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contactable members with their available channels and a masked document number."""
    members = segments.reachable_members(Warehouse.from_folder(spark, data_dir))
    return members.select("member_id", "masked_doc", "phone", "email", "by_chat")


REACHABLE_MEMBERS_SQL = f"""
WITH {SHOPPER_CTES}
SELECT member_id, masked_doc, if(NOT has_chat, NULL, phone) AS phone, email, by_chat FROM allowed
"""


def item_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat-reachable members who recently bought each featured article."""
    return segments.item_buyers(_load_featured_shoppers(spark, data_dir))


ITEM_BUYERS_SQL = f"""
WITH {SHOPPER_CTES}
SELECT DISTINCT item_id, member_id, f.sku, f.subclass_id, f.brand_name, doc_type, doc_number, masked_doc, phone
FROM featured f JOIN recent USING (item_id) JOIN allowed USING (member_id) WHERE by_chat
"""


def subclass_not_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each featured article, return chat-reachable members who buy its subclass but not the article."""
    return segments.subclass_not_item(_load_featured_shoppers(spark, data_dir))


SUBCLASS_NOT_ITEM_SQL = f"""
WITH {SHOPPER_CTES}
SELECT DISTINCT f.item_id, m.member_id, f.sku, f.subclass_id, f.brand_name,
       EXISTS (FROM affinity_scores s
               WHERE s.member_id = m.member_id AND s.subclass_id = f.subclass_id AND score > 3) AS high_score,
       doc_type, doc_number, masked_doc, phone
FROM featured f JOIN recent r USING (subclass_id) JOIN allowed m USING (member_id)
WHERE by_chat AND r.brand_name IS NOT NULL
  AND NOT EXISTS (FROM recent own WHERE own.member_id = m.member_id AND own.item_id = f.item_id)
"""


def subclass_not_item_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely switchers: high-affinity members who buy a featured article's subclass but not the article."""
    return segments.subclass_not_item_scored(_load_featured_shoppers(spark, data_dir))


SUBCLASS_NOT_ITEM_SCORED_SQL = (
    f"SELECT * EXCLUDE (high_score) FROM ({SUBCLASS_NOT_ITEM_SQL}) WHERE high_score"
)


def subclass_not_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each featured subclass and brand, return chat-reachable members who buy the subclass but not the brand."""
    return segments.subclass_not_brand(_load_featured_shoppers(spark, data_dir))


SUBCLASS_NOT_BRAND_SQL = f"""
WITH {SHOPPER_CTES}
SELECT DISTINCT f.subclass_id, f.brand_name, m.member_id, doc_type, doc_number, masked_doc, phone
FROM featured f JOIN recent r USING (subclass_id) JOIN allowed m USING (member_id)
WHERE by_chat AND r.brand_name IS NOT NULL
  AND NOT EXISTS (FROM recent own WHERE own.member_id = m.member_id AND own.brand_name = f.brand_name)
"""


def scored_non_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For both channels, return active high-affinity members who didn't buy a featured subclass in the past month."""
    shoppers = _load_featured_shoppers(spark, data_dir)
    any_channel_df, chat_df = (
        segments.scored_non_buyers(shoppers, channel).select(
            F.lit(channel).alias("channel"), "*"
        )
        for channel in ("any", "chat")
    )
    return any_channel_df.union(chat_df)


SCORED_NON_BUYERS_SQL = f"""
WITH {SHOPPER_CTES}, prospects AS (
    SELECT * FROM featured JOIN affinity_scores s USING (subclass_id) JOIN allowed USING (member_id)
    WHERE member_id IN (SELECT member_id FROM visits WHERE move_day >= '2023-12-20')
      AND NOT EXISTS (FROM recent r WHERE r.member_id = s.member_id AND r.subclass_id = s.subclass_id)
)
SELECT 'any' AS channel, subclass_id, brand_name, member_id, doc_type, doc_number, masked_doc,
       if(NOT has_chat, NULL, phone) AS phone, email
FROM prospects WHERE score > 4
UNION
SELECT 'chat', subclass_id, brand_name, member_id, doc_type, doc_number, masked_doc, phone, NULL
FROM prospects WHERE score > 3 AND by_chat
"""


def lapsed_high_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each featured subclass, return the highest-affinity members with no visit to the chain in the past month."""
    return segments.lapsed_high_score(_load_featured_shoppers(spark, data_dir))


LAPSED_HIGH_SCORE_SQL = f"""
WITH {SHOPPER_CTES}
SELECT DISTINCT subclass_id, brand_name, member_id, doc_type, doc_number, masked_doc, phone, email
FROM featured JOIN affinity_scores USING (subclass_id) JOIN allowed USING (member_id)
WHERE score > 4 AND has_chat AND member_id NOT IN (SELECT member_id FROM visits WHERE move_day >= '2024-02-20')
"""


def audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members in each of the four subclass-level segments, per featured subclass."""
    shoppers = _load_featured_shoppers(spark, data_dir)
    subclass_segments = featured_audiences.subclass_segments(shoppers)
    return segments.audience_sizes(
        shoppers.subclasses, subclass_segments, "subclass_id", "left"
    )


def _segment_size_sql(segment_sql: str, condition: str = "true") -> str:
    return f"(SELECT count(DISTINCT member_id) FROM ({segment_sql}) s WHERE s.subclass_id = f.subclass_id AND {condition})"


AUDIENCE_SIZES_SQL = f"""
WITH {SHOPPER_CTES}
SELECT DISTINCT subclass_id,
       {_segment_size_sql(SCORED_NON_BUYERS_SQL, "channel = 'any'")} AS non_buyers_any,
       {_segment_size_sql(SCORED_NON_BUYERS_SQL, "channel = 'chat'")} AS non_buyers_chat,
       {_segment_size_sql(SUBCLASS_NOT_BRAND_SQL)} AS subclass_not_brand,
       {_segment_size_sql(LAPSED_HIGH_SCORE_SQL)} AS lapsed_high_score
FROM featured f
"""


def featured_item_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven segments for the next campaign's articles, and return the size summary per article."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    output_path = new_scratch_path(spark, "featured_audiences")
    audiences = featured_audiences.build_featured_audiences(
        warehouse, campaign_codes(warehouse, "sku"), REPORT_DATE, output_path
    )
    return audiences.read("article_sizes")


FEATURED_ITEM_AUDIENCES_SQL = f"""
SELECT item_id, sku, item_name, brand_name, subclass_id, subclass_name, item_buyers, subclass_only, subclass_only_scored
FROM articles
JOIN (SELECT item_id, count(*) AS item_buyers FROM ({ITEM_BUYERS_SQL}) GROUP BY 1) USING (item_id)
JOIN (SELECT item_id, count(*) AS subclass_only, count(*) FILTER (high_score) AS subclass_only_scored
      FROM ({SUBCLASS_NOT_ITEM_SQL}) GROUP BY 1) USING (item_id)
WHERE subclass_only_scored > 0
"""


def subclass_reach_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active buyers and high-affinity prospects per subclass, with the prospects reachable by each channel."""
    return segments.subclass_reach_funnel(
        Warehouse.from_folder(spark, data_dir), REPORT_DATE
    )


SUBCLASS_REACH_FUNNEL_SQL = f"""
WITH {SHOPPER_CTES}, active AS (
    SELECT DISTINCT member_id FROM visits WHERE move_day >= '2023-12-20'
), buying AS (
    SELECT DISTINCT member_id, subclass_id FROM recent JOIN active USING (member_id)
), liking AS (
    SELECT member_id, subclass_id FROM affinity_scores JOIN active USING (member_id) WHERE score >= 4
    EXCEPT SELECT * FROM buying
)
SELECT subclass_id, (SELECT count(*) FROM active) AS active_members,
       (SELECT count(*) FROM buying b WHERE b.subclass_id = s.subclass_id) AS buyers,
       count(member_id) AS prospects,
       count(email) FILTER (NOT opted_out) AS prospects_email, count(phone) FILTER (NOT opted_out) AS prospects_phone
FROM (SELECT DISTINCT subclass_id FROM articles WHERE subclass_id IS NOT NULL) s
LEFT JOIN liking USING (subclass_id) LEFT JOIN members USING (member_id)
GROUP BY 1
"""
