"""Settings for the predefined queries, fixed to the nightly run of 20 March 2024."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.dates import Month
from aislewise.sources.warehouse import Warehouse

REPORT_DATE = date(2024, 3, 20)
REPORT_MONTH = Month(2024, 2)
LAST_YEAR = 2023
FIRST_SALE_DATE = date(2022, 1, 1)

NEXT_CAMPAIGN = "Flyer 12"
FIRST_LAUNCH_DATE = date(2024, 1, 4)


def campaign_codes(
    warehouse: Warehouse, code_column: str, campaign: str = NEXT_CAMPAIGN
) -> DataFrame:
    """Return a campaign's `sku` or `stat_code` values from the campaign calendar."""
    return warehouse.campaign_items.where(F.col("campaign") == campaign).select(
        code_column
    )
