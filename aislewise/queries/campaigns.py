"""Queries that measure and compare campaigns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import (
    cohorts,
    comparison,
    follow_up,
    incrementality,
    measurement,
)
from aislewise.operators.measurement import Measurement
from aislewise.plans import campaign_reports
from aislewise.plans.campaign_reports import Campaign
from aislewise.policy import BORDER_REGION_STORES
from aislewise.queries.audiences import SHADOW_AUDIENCE_SQL
from aislewise.queries.settings import FIRST_LAUNCH_DATE, LAST_YEAR, REPORT_DATE
from aislewise.queries.sql_parts import (
    FILE_RECORD_CTES,
    IN_BORDER_REGION,
    PURCHASES_CTE,
    SUBCLASS_NAMES_CTE,
    TOTAL_MARGIN,
    VISITS_CTE,
    dominant_stores_cte,
    divide_half_even,
    sum_money,
    percent,
)
from aislewise.sources.scratch import materialize, new_scratch_path
from aislewise.sources.warehouse import Warehouse

# Messages were sent for the first flyer but not for the second.
FIRST_FLYER = Campaign("Flyer 01", FIRST_LAUNCH_DATE, date(2024, 1, 10))
SECOND_FLYER = Campaign("Flyer 02", date(2024, 1, 11), date(2024, 1, 17))

LOGGED_AUDIENCE_CTES = f"""{VISITS_CTE}, {PURCHASES_CTE}, {SUBCLASS_NAMES_CTE}, pairs AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY campaign, launch_date, profile) AS audience,
           campaign, launch_date, profile, member_id, subclass_id
    FROM audience_log
), logged AS (
    SELECT audience, campaign, launch_date, profile, count(DISTINCT member_id) AS members FROM pairs GROUP BY ALL
), responses AS (
    SELECT * FROM (SELECT DISTINCT audience, launch_date, member_id FROM pairs) JOIN purchases USING (member_id)
    SEMI JOIN pairs USING (audience, subclass_id)
    WHERE move_day BETWEEN launch_date AND launch_date + 6
)"""


def _measure_logged_audiences(spark: SparkSession, data_dir: str) -> Measurement:
    warehouse = Warehouse.from_folder(spark, data_dir)
    return Measurement(warehouse, warehouse.audience_log)


def campaign_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged audiences of campaigns whose name contains "8"."""
    return measurement.campaign_lookup(
        Warehouse.from_folder(spark, data_dir), pattern="8"
    )


CAMPAIGN_LOOKUP_SQL = f"""
WITH {SUBCLASS_NAMES_CTE}
SELECT DISTINCT campaign, launch_date, profile, member_id, subclass_id, subclass_name
FROM audience_log JOIN subclass_names USING (subclass_id) WHERE campaign LIKE '%8%'
"""


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each logged audience that visited the chain during the campaign week."""
    return measurement.return_rate(_measure_logged_audiences(spark, data_dir))


RETURN_RATE_SQL = f"""
WITH {LOGGED_AUDIENCE_CTES}
SELECT *, (100 * returned // members)::INTEGER AS return_pct
FROM (SELECT campaign, launch_date, profile, members,
             (SELECT count(DISTINCT member_id) FROM pairs p JOIN visits USING (member_id)
              WHERE p.audience = a.audience AND move_day BETWEEN p.launch_date AND p.launch_date + 6) AS returned
      FROM logged a)
"""


def conversion_by_subclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each logged audience's subclasses by conversion rate during the campaign week."""
    return measurement.conversion_by_subclass(
        _measure_logged_audiences(spark, data_dir)
    )


CONVERSION_BY_SUBCLASS_SQL = f"""
WITH {LOGGED_AUDIENCE_CTES}
SELECT campaign, launch_date, profile, subclass_id, subclass_name, targeted, buyers,
       100 * buyers // targeted AS conversion_pct,
       (row_number() OVER (PARTITION BY audience ORDER BY conversion_pct DESC, subclass_id))::INTEGER AS subclass_rank
FROM (SELECT audience, subclass_id, count(*) AS targeted FROM pairs GROUP BY ALL)
JOIN (SELECT audience, subclass_id, count(DISTINCT member_id) AS buyers FROM responses GROUP BY ALL)
    USING (audience, subclass_id)
JOIN logged USING (audience) JOIN subclass_names USING (subclass_id)
"""

AUDIENCE_JOIN_CONDITION = "{0}.campaign = a.campaign AND {0}.launch_date = a.launch_date AND {0}.profile IS NOT DISTINCT FROM a.profile"


def conversion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged audience's conversion rate and top three subclasses for the campaign week."""
    return measurement.conversion_summary(_measure_logged_audiences(spark, data_dir))


CONVERSION_SUMMARY_SQL = f"""
WITH {LOGGED_AUDIENCE_CTES}
SELECT campaign, launch_date, profile, members, buyers, (100 * buyers // members)::INTEGER AS buyer_pct,
       (SELECT string_agg(coalesce(subclass_name, subclass_id::TEXT), ' | ' ORDER BY subclass_rank)
        FROM ({CONVERSION_BY_SUBCLASS_SQL}) c WHERE subclass_rank <= 3 AND {AUDIENCE_JOIN_CONDITION.format("c")}
       ) AS best_subclasses
FROM (SELECT *, (SELECT count(DISTINCT member_id) FROM responses r WHERE r.audience = logged.audience) AS buyers
      FROM logged) a
"""


def attributed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum campaign-week chain sales and margin per logged audience, counting only each member's offered subclasses."""
    return measurement.attributed_sales(_measure_logged_audiences(spark, data_dir))


ATTRIBUTED_SALES_SQL = f"""
WITH {LOGGED_AUDIENCE_CTES}
SELECT a.campaign, a.launch_date, a.profile, {sum_money("net_amount")} AS net_sales, {TOTAL_MARGIN} AS margin,
       {divide_half_even("net_sales", 1000)} AS net_thousands, {divide_half_even("margin", 1000)} AS margin_thousands
FROM logged a
LEFT JOIN (FROM responses SEMI JOIN pairs USING (audience, member_id, subclass_id) WHERE in_chain) USING (audience)
GROUP BY 1, 2, 3
"""


def campaign_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the weekly measurement of all logged campaigns and return one row per audience."""
    out_dir = new_scratch_path(spark, "measurement")
    return campaign_reports.measure_campaigns(
        Warehouse.from_folder(spark, data_dir), out_dir
    ).read("campaign_results")


CAMPAIGN_MEASUREMENT_SQL = f"""
SELECT a.campaign, a.launch_date, a.profile, a.members, returned, buyers, return_pct, buyer_pct,
       net_sales, margin, net_thousands, margin_thousands
FROM ({RETURN_RATE_SQL}) a
JOIN ({CONVERSION_SUMMARY_SQL}) b ON {AUDIENCE_JOIN_CONDITION.format("b")}
JOIN ({ATTRIBUTED_SALES_SQL}) s ON {AUDIENCE_JOIN_CONDITION.format("s")}
"""


def campaign_lift_vs_untargeted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offer's conversion lift over untargeted members with high affinity for its subclass."""
    return measurement.campaign_lift_vs_untargeted(
        _measure_logged_audiences(spark, data_dir)
    )


CAMPAIGN_LIFT_VS_UNTARGETED_SQL = f"""
WITH {PURCHASES_CTE}, sides AS (
    SELECT campaign, launch_date, subclass_id, member_id, true AS messaged FROM audience_log
    UNION
    SELECT campaign, launch_date, subclass_id, member_id, false
    FROM (SELECT DISTINCT campaign, launch_date, subclass_id FROM audience_log) JOIN affinity_scores USING (subclass_id)
    ANTI JOIN audience_log USING (campaign, member_id) WHERE score >= 4
), outcomes AS (
    SELECT *, EXISTS (FROM purchases p WHERE p.member_id = s.member_id AND p.subclass_id = s.subclass_id
                                         AND move_day BETWEEN launch_date AND launch_date + 6) AS converted
    FROM sides s
)
SELECT campaign, launch_date, subclass_id,
       count(*) FILTER (messaged) AS targeted, count(*) FILTER (messaged AND converted) AS targeted_buyers,
       count(*) FILTER (NOT messaged) AS untargeted, count(*) FILTER (NOT messaged AND converted) AS untargeted_buyers,
       (targeted_buyers / targeted) / (nullif(untargeted_buyers, 0) / untargeted) AS lift
FROM outcomes GROUP BY 1, 2, 3
"""


def campaign_incremental_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's incremental sales against comparable members, with a 95% confidence interval."""
    return incrementality.campaign_incremental_sales(
        Warehouse.from_folder(spark, data_dir)
    )


FIRST_MESSAGE_CTES = f"""{VISITS_CTE}, first_messages AS (
    SELECT campaign, member_id, launch, bool_or(move_day - launch BETWEEN 0 AND 6) AS came,
           bool_or(move_day - launch BETWEEN 7 AND 34) AS came_again
    FROM (SELECT campaign, member_id, min(launch_date) AS launch FROM considered GROUP BY ALL)
    LEFT JOIN visits USING (member_id) GROUP BY ALL
)"""


def contact_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate by the number of campaigns a member has received."""
    return follow_up.contact_pressure(Warehouse.from_folder(spark, data_dir))


CONTACT_PRESSURE_SQL = f"""
WITH considered AS (FROM audience_log), {FIRST_MESSAGE_CTES}
SELECT nth_campaign::INTEGER AS nth_campaign, count(*) AS members, count(*) FILTER (came) AS returned,
       {percent("returned", "members")} AS return_pct
FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY launch, campaign) AS nth_campaign
      FROM first_messages)
GROUP BY 1
"""


def winback_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each campaign's reactivated members who visited again in the next four weeks."""
    return follow_up.winback_retention(
        Warehouse.from_folder(spark, data_dir), REPORT_DATE
    )


WINBACK_RETENTION_SQL = f"""
WITH considered AS (FROM audience_log WHERE profile = 'LAPSED'), {FIRST_MESSAGE_CTES}
SELECT campaign, count(*) AS members, count(*) FILTER (came) AS returned,
       count(*) FILTER (came AND came_again) AS retained, max(launch) + 34 <= '2024-03-20' AS final,
       {percent("retained", "returned")} AS retention_pct
FROM first_messages GROUP BY 1
"""


def file_audience_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the first flyer over its calendar year from its exported files and return one row per segment."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    out_dir = new_scratch_path(spark, "file_measurement")
    published = campaign_reports.measure_file_audience(
        warehouse, FIRST_FLYER.name, FIRST_LAUNCH_DATE.year, out_dir
    )
    return published.read("segment_results")


FILE_AUDIENCE_MEASUREMENT_SQL = f"""
WITH {VISITS_CTE}, {PURCHASES_CTE}, {FILE_RECORD_CTES}, pairs AS (
    SELECT DISTINCT if(file_name = 'Segm 5.csv', 'LAPSED', 'ACTIVE') AS segment, member_id, subclass_id
    FROM file_records WHERE usable AND folder = 'Flyer 01' AND (file_name = 'Segm 5.csv' OR file_name LIKE '%Segm 3.1%')
), responses AS (
    SELECT *, segment = 'LAPSED' OR EXISTS (
        FROM pairs o WHERE o.segment = m.segment AND o.member_id = m.member_id AND o.subclass_id = p.subclass_id
    ) AS credited
    FROM (SELECT DISTINCT segment, member_id FROM pairs) m JOIN purchases p USING (member_id)
    SEMI JOIN pairs USING (segment, subclass_id) WHERE year(move_day) = 2024
), counts AS (
    SELECT segment, count(DISTINCT member_id) AS members,
           count(DISTINCT member_id) FILTER (member_id IN (SELECT member_id FROM visits WHERE year(move_day) = 2024))
               AS returned,
           (SELECT count(DISTINCT member_id) FROM responses r WHERE r.segment = p.segment) AS buyers
    FROM pairs p GROUP BY 1
)
SELECT segment, members, returned, buyers, {percent("returned", "members", 0)}::INTEGER AS return_pct,
       {percent("buyers", "members", 0)}::INTEGER AS buyer_pct,
       {sum_money("net_amount")} AS net_sales, {TOTAL_MARGIN} AS margin
FROM counts LEFT JOIN (FROM responses WHERE credited AND in_chain) USING (segment) GROUP BY 1, 2, 3, 4
"""

FEATURED_LINES_CTE = """featured_lines AS (
    SELECT * FROM ticket_lines
    JOIN (SELECT DISTINCT campaign, item_id, sale_day
          FROM campaign_items JOIN articles USING (sku) JOIN ticket_lines USING (item_id)
          WHERE sale_day BETWEEN start_date AND end_date) USING (item_id, sale_day)
), by_shoppers AS (
    SELECT *, 'total' AS shoppers, NULL AS member_id FROM featured_lines
    UNION ALL SELECT f.*, 'loyalty', member_id FROM featured_lines f JOIN loyalty_moves USING (ticket_id)
)"""


def campaign_item_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, margin and tickets for each campaign's featured articles, for all shoppers and for members."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    tickets = materialize(
        comparison.get_featured_tickets(warehouse, warehouse.campaign_items)
    )
    return comparison.campaign_item_kpis(warehouse, tickets)


CAMPAIGN_ITEM_KPIS_SQL = f"""
WITH {FEATURED_LINES_CTE}
SELECT campaign, shoppers, {sum_money("net_amount")} AS net, {TOTAL_MARGIN} AS margin, count(DISTINCT ticket_id) AS tickets,
       max(count(DISTINCT member_id)) OVER (PARTITION BY campaign) AS members
FROM by_shoppers GROUP BY 1, 2
"""


def median_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median total value of tickets containing a campaign article, for all shoppers and for members."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return comparison.median_basket(
        comparison.get_featured_tickets(warehouse, warehouse.campaign_items)
    )


MEDIAN_BASKET_SQL = f"""
WITH {FEATURED_LINES_CTE}
SELECT campaign, shoppers, round_even(median(cents) / 100, 0)::BIGINT AS median_ticket
FROM (SELECT DISTINCT campaign, shoppers, ticket_id FROM by_shoppers)
JOIN (SELECT ticket_id, (sum(net_amount) * 100)::DOUBLE AS cents FROM ticket_lines GROUP BY 1) USING (ticket_id)
WHERE cents IS NOT NULL GROUP BY 1, 2
"""


def campaign_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a comparison of featured-article KPIs across the campaign calendar."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    out_dir = new_scratch_path(spark, "comparison")
    return campaign_reports.compare_campaigns(
        warehouse, warehouse.campaign_items, out_dir
    ).read("campaign_comparison")


CAMPAIGN_COMPARISON_SQL = f"""
WITH figures AS (FROM ({CAMPAIGN_ITEM_KPIS_SQL}) LEFT JOIN ({MEDIAN_BASKET_SQL}) USING (campaign, shoppers))
SELECT campaign, t.net AS net_total, coalesce(l.net, 0) AS net_loyalty,
       t.margin AS margin_total, coalesce(l.margin, 0) AS margin_loyalty,
       t.tickets AS tickets_total, coalesce(l.tickets, 0) AS tickets_loyalty,
       t.median_ticket AS median_ticket_total, l.median_ticket AS median_ticket_loyalty, t.members
FROM (FROM figures WHERE shoppers = 'total') t LEFT JOIN (FROM figures WHERE shoppers = 'loyalty') l USING (campaign)
"""


def targeted_vs_shadow_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare purchases by the first flyer's targeted audience and the second's shadow (uncontacted) audience."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    out_dir = new_scratch_path(spark, "shadow_comparison")
    return campaign_reports.compare_with_shadow(
        warehouse, FIRST_FLYER, SECOND_FLYER, out_dir
    ).read("audience_comparison")


def _audience_totals_sql(campaign: Campaign, audience_cte: str) -> str:
    return f"""
SELECT '{campaign.name}' AS campaign, {sum_money("net_amount")} AS net_sales, {TOTAL_MARGIN} AS margin,
       count(DISTINCT ticket_id) AS tickets, count(DISTINCT member_id) AS buyers,
       count(DISTINCT subclass_id) AS subclasses
FROM purchases
WHERE sale_day BETWEEN '{campaign.start_date}' AND '{campaign.end_date}'
  AND member_id IN (SELECT member_id FROM {audience_cte}) AND subclass_id IN (SELECT subclass_id FROM {audience_cte})
"""


TARGETED_VS_SHADOW_COMPARISON_SQL = f"""
WITH {PURCHASES_CTE}, {FILE_RECORD_CTES}, sent AS (FROM file_records WHERE usable AND folder = 'Flyer 01'),
     rebuilt AS ({SHADOW_AUDIENCE_SQL})
SELECT *, {divide_half_even("net_sales", 10**6, 1)} AS net_millions, {divide_half_even("margin", 10**6, 1)} AS margin_millions,
       {divide_half_even("tickets", 1000, 1)} AS tickets_thousands, {divide_half_even("buyers", 1000, 1)} AS buyers_thousands
FROM ({_audience_totals_sql(FIRST_FLYER, "sent")} UNION ALL {_audience_totals_sql(SECOND_FLYER, "rebuilt")})
"""

COHORT_CTES = f"""{PURCHASES_CTE}, {dominant_stores_cte("2023-09-20")}, cohort AS (
    SELECT * FROM audience_log WHERE member_id IN (SELECT member_id FROM dominant WHERE {IN_BORDER_REGION})
), cohort_purchases AS (
    SELECT * FROM purchases SEMI JOIN cohort USING (member_id) WHERE in_chain AND movement_type ILIKE '%RP%'
)"""


def regional_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audience log rows for members whose dominant store is in the border region."""
    return cohorts.build_regional_cohort(
        Warehouse.from_folder(spark, data_dir), BORDER_REGION_STORES, REPORT_DATE
    )


REGIONAL_COHORT_SQL = f"WITH {COHORT_CTES} SELECT * FROM cohort"


def cohort_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize purchases by the border region's targeted members in the year before the campaigns."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    cohort = cohorts.build_regional_cohort(warehouse, BORDER_REGION_STORES, REPORT_DATE)
    return cohorts.cohort_behaviour(warehouse, cohort, LAST_YEAR)


COHORT_BEHAVIOUR_SQL = f"""
WITH {COHORT_CTES}, last_year AS (FROM cohort_purchases WHERE year(move_day) = 2023)
SELECT median(spend) AS monthly_spend, median(tickets) AS monthly_tickets,
       (SELECT trunc(100 * {TOTAL_MARGIN} / nullif(sum(net_amount), 0))::BIGINT FROM last_year) AS margin_pct
FROM (SELECT month, median(spend) AS spend, median(tickets) AS tickets
      FROM (SELECT month(move_day) AS month, member_id, {sum_money("gross_amount")}::DOUBLE AS spend,
                   count(DISTINCT ticket_id) AS tickets
            FROM last_year GROUP BY 1, 2)
      GROUP BY 1)
"""


def regional_cohort_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cohort analysis of the border region's targeted members and return conversion per profile."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    out_dir = new_scratch_path(spark, "cohort_study")
    return campaign_reports.study_regional_cohort(
        warehouse, REPORT_DATE, FIRST_LAUNCH_DATE, out_dir
    ).read("conversion")


REGIONAL_COHORT_STUDY_SQL = f"""
WITH {COHORT_CTES}, bought AS (
    SELECT DISTINCT move_day, member_id, subclass_id FROM cohort_purchases
    WHERE move_day >= '2024-01-04' AND subclass_id IS NOT NULL
), exposed AS (
    SELECT *, member_id IN (SELECT member_id FROM bought) AS came,
           (SELECT count(*) FROM bought b
            WHERE b.member_id = c.member_id AND b.subclass_id = c.subclass_id AND move_day > launch_date) AS hits
    FROM cohort c
)
SELECT profile, count(*) AS exposures, count(DISTINCT member_id) AS members, sum(hits)::BIGINT AS matches,
       count(DISTINCT member_id) FILTER (hits > 0) AS buyers, count(DISTINCT member_id) FILTER (came) AS returners,
       {percent("matches", "exposures", 0)}::INTEGER AS match_pct,
       {percent("buyers", "members", 0)}::INTEGER AS buyer_pct,
       {percent("returners", "members", 0)}::INTEGER AS return_pct
FROM exposed GROUP BY 1
"""


def campaign_response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return cumulative returning members, buyers and sales per logged audience and day since launch."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    out_dir = new_scratch_path(spark, "response_curves")
    return campaign_reports.follow_campaigns(warehouse, REPORT_DATE, out_dir).read(
        "response_curves"
    )


CAMPAIGN_RESPONSE_CURVE_SQL = f"""
WITH {LOGGED_AUDIENCE_CTES}, calendar AS (
    SELECT *, unnest(range(DATE '2024-03-20' - launch_date + 1))::INTEGER AS day_number FROM logged
), followed AS (
    FROM calendar JOIN (SELECT DISTINCT audience, member_id FROM pairs) USING (audience)
), came AS (
    SELECT audience, day_number, count(DISTINCT member_id) AS so_far FROM followed JOIN visits USING (member_id)
    WHERE move_day - launch_date BETWEEN 0 AND day_number GROUP BY ALL
), bought AS (
    FROM followed JOIN purchases USING (member_id) SEMI JOIN pairs USING (audience, subclass_id)
    WHERE move_day - launch_date BETWEEN 0 AND day_number
)
SELECT campaign, launch_date, profile, day_number, members,
       coalesce(so_far, 0) - coalesce(lag(so_far) OVER (PARTITION BY audience ORDER BY day_number), 0) AS new_returners,
       coalesce(so_far, 0) AS returned, coalesce(buyers, 0) AS buyers, coalesce(net_sales, 0) AS net_sales,
       coalesce(margin, 0) AS margin
FROM calendar LEFT JOIN came USING (audience, day_number)
LEFT JOIN (SELECT audience, day_number, count(DISTINCT member_id) AS buyers FROM bought GROUP BY ALL)
    USING (audience, day_number)
LEFT JOIN (SELECT audience, day_number, {sum_money("net_amount")} AS net_sales, {TOTAL_MARGIN} AS margin
           FROM bought SEMI JOIN pairs USING (audience, member_id, subclass_id) WHERE in_chain GROUP BY ALL)
    USING (audience, day_number)
"""


def campaign_holdout_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each campaign's incremental sales against its randomized holdout group."""
    return incrementality.campaign_holdout_effect(
        Warehouse.from_folder(spark, data_dir)
    )
