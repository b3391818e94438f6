"""Daily price and stock reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators import prices, stock
from aislewise.operators.quality import require_row_count
from aislewise.parallel import run_concurrently
from aislewise.policy import DAILY_REPORT_STORES, REPORTED_OFFER_TYPES
from aislewise.sources.csv_files import ListInput, resolve_list_input
from aislewise.sources.editions import (
    Edition,
    sanitize_for_export,
    new_edition,
    publish_edition,
)
from aislewise.sources.schemas import CALENDAR_FILE_SCHEMA
from aislewise.sources.scratch import Materializer, materialize, scratch_tables
from aislewise.sources.warehouse import Warehouse


def _build_price_and_store_tables(
    warehouse: Warehouse, as_of: date
) -> dict[str, DataFrame]:
    return {
        "median_shelf_price": prices.median_shelf_price(warehouse, as_of),
        "competitor_avg_price": prices.competitor_avg_price(warehouse),
        "active_store_count": stock.active_store_count(
            warehouse, as_of, include=DAILY_REPORT_STORES
        ),
    }


def publish_daily_report(warehouse: Warehouse, as_of: date, out: str) -> Edition:
    """Publish offer, shelf and competitor prices, store counts and days on hand, sanitized for spreadsheet export."""
    tables = {
        "days_on_hand": stock.days_on_hand_report(warehouse, as_of),
        "offer_prices": prices.offer_prices(warehouse, as_of),
        **_build_price_and_store_tables(warehouse, as_of),
    }
    return publish_edition(
        warehouse.spark,
        out,
        {name: sanitize_for_export(df, as_of) for name, df in tables.items()},
    )


def publish_calendar_report(
    warehouse: Warehouse, as_of: date, calendar: ListInput, out: str
) -> Edition:
    """Publish the prior offers for each open campaign, plus the price and stock tables, under `out/<date>`.

    Each report date has its own edition so that pricing decisions can be audited against that day's data.
    """
    spark = warehouse.spark
    prior_offers_df = prices.prior_offer_prices(
        warehouse, resolve_list_input(spark, calendar, CALENDAR_FILE_SCHEMA), as_of
    )
    sorted_df = prior_offers_df.orderBy(
        F.desc("campaign_end"), "campaign", F.desc("offer_end")
    )
    with scratch_tables(spark) as materializer, new_edition(
        spark, f"{out}/{as_of}"
    ) as edition:

        def add_with_refresh_date(tables: dict[str, DataFrame]) -> None:
            edition.add(
                {
                    name: df.withColumn("refreshed_on", F.lit(as_of))
                    for name, df in tables.items()
                }
            )

        run_concurrently(
            spark,
            lambda: add_with_refresh_date(
                {
                    "prior_offers": sorted_df,
                    **_build_price_and_store_tables(warehouse, as_of),
                }
            ),
            lambda: add_with_refresh_date(
                stock.days_on_hand_tables(warehouse, as_of, materializer)
            ),
        )
    return edition


def validated_latest_offers(
    warehouse: Warehouse,
    calendar: DataFrame,
    offer_types: Sequence[int] = REPORTED_OFFER_TYPES,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return each item's latest pre-campaign offer. Raise if an item with such an offer is missing from the result."""
    campaign_offers_df = prices.prior_offers(
        warehouse, calendar, offer_types=offer_types
    )
    offers_df = materializer(
        campaign_offers_df.select(
            "item_id", "sku", "offer_type", "start_date", "end_date", "offer_price"
        )
    )
    latest_df = prices.latest_prior_offer(offers_df)
    require_row_count(
        "latest prior offers", latest_df, offers_df.select("item_id").distinct()
    )
    return latest_df


def publish_price_history(warehouse: Warehouse, out: str) -> Edition:
    """Publish the effective offer price history per store and item, with the lowest price of the prior 30 days."""
    return publish_edition(
        warehouse.spark,
        out,
        {"offer_price_history": prices.offer_price_history(warehouse)},
    )
