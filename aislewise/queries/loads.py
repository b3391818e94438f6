"""Queries that load, merge and export data, and return what was written."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aislewise.plans import audience_loads, sales_loads
from aislewise.queries.sql_parts import FILE_RECORD_CTES, sum_money, sum_quantity
from aislewise.sources.audience_log import AudienceLog
from aislewise.sources.scratch import new_scratch_path
from aislewise.sources.warehouse import Warehouse

# Arrival-time cutoffs for the initial daily sales load and two incremental loads. None loads all remaining rows.
LOAD_CUTOFFS = (datetime(2024, 3, 1), datetime(2024, 3, 11), None)

# An article list that was saved among the audience files.
EXCLUDED_FILES = ("Featured list (1).csv",)


def ticket_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ticket lines by month, quarantine invalid rows and return the reconciliation."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    out_dir = new_scratch_path(spark, "ticket_lines")
    return sales_loads.load_ticket_lines(
        warehouse, f"{data_dir}/ticket_lines.parquet", out_dir
    ).read("reconciliation")


TICKET_LINES_LOAD_SQL = f"""
SELECT strftime(sale_day, '%Y-%m') AS period,
       CASE WHEN s.store_id IS NULL THEN 'unknown_store' WHEN a.item_id IS NULL THEN 'unknown_article'
            WHEN subclass_id IS NULL THEN 'no_hierarchy'
            WHEN units IS NULL OR net_amount IS NULL OR gross_amount IS NULL OR unit_cost IS NULL THEN 'missing_measure'
            ELSE 'loaded' END AS status,
       count(*) AS line_count, {sum_money("net_amount")} AS net_sales
FROM ticket_lines LEFT JOIN stores s USING (store_id) LEFT JOIN articles a USING (item_id) GROUP BY 1, 2
"""


def daily_sales_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily sales table incrementally in three loads by arrival time and return it."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    table_path = new_scratch_path(spark, "daily_sales")
    for cutoff in LOAD_CUTOFFS:
        sales_loads.merge_daily_sales(warehouse, table_path, cutoff)
    return sales_loads.daily_sales_table(spark, table_path).read()


DAILY_SALES_LATE_MERGE_SQL = f"""
SELECT sale_day, store_id, item_id, count(*) AS line_count, count(*) FILTER (loaded_at::DATE > sale_day) AS late_lines,
       {sum_quantity("units")} AS units, {sum_money("net_amount")} AS net_sales
FROM ticket_lines GROUP BY 1, 2, 3
"""


def audience_folder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted rows, rejected rows and members in the legacy audience files, per folder and tag."""
    return audience_loads.profile_audience_files(
        Warehouse.from_folder(spark, data_dir), exclude=EXCLUDED_FILES
    )


AUDIENCE_FOLDER_PROFILE_SQL = f"""
WITH {FILE_RECORD_CTES}
SELECT folder, split_part(file_name, '.', 1) AS tag, count(DISTINCT file_name) AS files,
       count(*) FILTER (usable) AS accepted, count(*) FILTER (NOT usable) AS rejected,
       count(DISTINCT member_id) FILTER (usable) AS members, count(DISTINCT subclass_id) FILTER (usable) AS subclasses
FROM file_records WHERE file_name <> 'Featured list (1).csv' GROUP BY 1, 2
"""


def audience_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a stored copy of the audience log from the legacy audience files and return the inserted rows."""
    out_dir = new_scratch_path(spark, "backfill")
    audience_loads.backfill_audiences(
        Warehouse.from_folder(spark, data_dir), f"{out_dir}/rejects", f"{out_dir}/log"
    )
    return AudienceLog(spark, f"{out_dir}/log").rows_from_files()


AUDIENCE_BACKFILL_SQL = f"""
WITH {FILE_RECORD_CTES}, generations(folder, launch_date, pattern, active, lapsed) AS (
    VALUES ('Flyer 01', DATE '2024-01-04', '^([^.]*)[.]', 'Segm 3', 'Segm 5'),
           ('Flyer 04', DATE '2024-01-25', ', (.*?) -', 'S3', 'S5'),
           ('Flyer 07', DATE '2024-02-15', ' (.*?) ', 'Activos', 'Abandonadores')
)
SELECT folder AS campaign, launch_date, subclass_id,
       CASE regexp_extract(file_name, pattern, 1) WHEN active THEN 'ACTIVE' WHEN lapsed THEN 'LAPSED' END AS profile,
       member_id, if(folder = 'Flyer 01', f.doc_type, m.doc_type) AS doc_type,
       if(folder = 'Flyer 01', f.doc_number, m.doc_number) AS doc_number, f.email, f.phone
FROM file_records f JOIN generations USING (folder) LEFT JOIN members m USING (member_id) WHERE usable
"""


def contact_list_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the logged audiences as contact lists, then read them back and return a summary."""
    out_dir = new_scratch_path(spark, "contact_lists")
    published = audience_loads.export_contact_lists(
        Warehouse.from_folder(spark, data_dir), out_dir
    )
    return audience_loads.summarize_contact_lists(published)


CONTACT_LIST_EXPORT_SQL = """
SELECT campaign, profile, subclass_id, count(*) AS record_count,
       count(DISTINCT nullif(email, '')) AS emails, count(DISTINCT nullif(phone, '')) AS phones
FROM audience_log WHERE email <> '' OR phone <> '' GROUP BY 1, 2, 3
"""
