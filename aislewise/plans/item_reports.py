"""Item-level reports for promotion planning."""

from datetime import date

from pyspark.sql import DataFrame

from aislewise.functions.dates import Month
from aislewise.operators import items, planning
from aislewise.operators.quality import find_conflicting_values
from aislewise.sources.csv_files import ListInput, resolve_list_input
from aislewise.sources.editions import Edition, new_edition, publish_edition
from aislewise.sources.schemas import (
    CAMPAIGN_SKU_FILE_SCHEMA,
    SKU_FILE_SCHEMA,
    STAT_CODE_FILE_SCHEMA,
)
from aislewise.sources.scratch import scratch_tables
from aislewise.sources.warehouse import Warehouse


def look_up_featured_lists(warehouse: Warehouse, sku_lists: ListInput) -> DataFrame:
    """Resolve manually maintained (campaign, sku) lists to items and flag campaigns with unmatched SKUs."""
    return items.featured_item_lookup(
        warehouse,
        resolve_list_input(warehouse.spark, sku_lists, CAMPAIGN_SKU_FILE_SCHEMA),
    )


def publish_readiness_report(
    warehouse: Warehouse, stat_codes: ListInput, as_of: date, year: int, out: str
) -> Edition:
    """Publish stock, upcoming events and the year's forecast for the items with the given stat codes."""
    stat_codes_df = resolve_list_input(
        warehouse.spark, stat_codes, STAT_CODE_FILE_SCHEMA
    )
    readiness_df = planning.promo_readiness(warehouse, stat_codes_df, as_of, year)
    return publish_edition(warehouse.spark, out, {"promo_readiness": readiness_df})


def publish_scorecard(
    warehouse: Warehouse, skus: ListInput, month: Month, as_of: date, out: str
) -> Edition:
    """Publish the item scorecard for the given SKUs and report any with conflicting basket labels."""
    spark = warehouse.spark
    with scratch_tables(spark) as materializer, new_edition(spark, out) as edition:
        skus_df = resolve_list_input(spark, skus, SKU_FILE_SCHEMA)
        baskets_df = items.item_latest_basket(warehouse, skus_df)
        edition.add(
            {
                "item_scorecard": items.item_scorecard(
                    warehouse, skus_df, month, as_of, keep=materializer
                ),
                "basket_label_conflicts": find_conflicting_values(
                    baskets_df, ["item_id", "sku"], "basket"
                ),
            }
        )
    return edition
