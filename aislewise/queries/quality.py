"""Data quality queries for the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import quality
from aislewise.operators.measurement import AUDIENCE_KEYS
from aislewise.queries.sql_parts import sum_money
from aislewise.sources.warehouse import Warehouse


def audience_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all audience log rows with a duplicate (campaign, member, subclass) key."""
    return quality.repeated_messages(Warehouse.from_folder(spark, data_dir))


AUDIENCE_DUPLICATE_KEYS_SQL = """
SELECT campaign, member_id, subclass_id, launch_date, profile,
       count(*) OVER (PARTITION BY campaign, member_id, subclass_id) AS copies
FROM audience_log QUALIFY copies > 1
"""


def audience_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct members per logged audience, as a sanity check on uploads."""
    return quality.profile_values(
        Warehouse.from_folder(spark, data_dir).audience_log,
        AUDIENCE_KEYS,
        distinct_of="member_id",
    )


AUDIENCE_LOG_PROFILE_SQL = """
SELECT campaign, launch_date, profile, count(*) AS row_count, count(DISTINCT member_id) AS distinct_member_id
FROM audience_log GROUP BY 1, 2, 3
"""


def loyalty_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much join fan-out from tickets with multiple loyalty movements inflates monthly member sales."""
    return quality.loyalty_fanout_check(Warehouse.from_folder(spark, data_dir))


LOYALTY_FANOUT_CHECK_SQL = f"""
SELECT strftime(sale_day, '%Y-%m') AS period, count(*) AS line_count, count(*) FILTER (n > 0) AS loyalty_lines,
       sum(n)::BIGINT AS joined_rows, count(DISTINCT ticket_id) FILTER (n > 1) AS multi_tickets,
       {sum_money("if(n > 0, net_amount, 0)")} AS net_once, {sum_money("net_amount * n")} AS net_joined,
       joined_rows = loyalty_lines AS rows_kept
FROM (SELECT *, (SELECT count(*) FROM loyalty_moves m WHERE m.ticket_id = l.ticket_id) AS n FROM ticket_lines l)
GROUP BY 1
"""


def opt_out_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged members who have opted out or are missing from the members table."""
    return quality.opt_out_audit(Warehouse.from_folder(spark, data_dir))


OPT_OUT_AUDIT_SQL = """
SELECT campaign, member_id, if(m.member_id IS NULL, 'unknown_member', 'opted_out') AS finding,
       count(*) AS log_rows, max(launch_date) AS last_launch
FROM audience_log LEFT JOIN members m USING (member_id) WHERE m.member_id IS NULL OR opted_out GROUP BY 1, 2, 3
"""
