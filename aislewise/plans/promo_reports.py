"""Monthly promotion reports and longer-term promotion and demand analyses."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from aislewise.functions.dates import Month
from aislewise.operators import demand, prices, promotions, stock, trends, uplift
from aislewise.operators.dimensions import LABEL_COLUMNS, with_labels
from aislewise.operators.event_review import promo_event_review
from aislewise.operators.hierarchy import promo_hierarchy_report
from aislewise.operators.promotions import PromoMonth
from aislewise.parallel import run_concurrently, materialize_frames
from aislewise.plans.price_reports import validated_latest_offers
from aislewise.policy import MONTHLY_REPORT_EXCLUDED_STORES, REPORTED_OFFER_TYPES
from aislewise.sources.editions import Edition, new_edition, publish_edition
from aislewise.sources.scratch import scratch_tables
from aislewise.sources.warehouse import Warehouse


def _add_share_tables(edition: Edition, promos: PromoMonth) -> None:
    materialize_frames(edition.spark, promos, "promoted", "categories")
    edition.add(
        {
            "promo_margin": promotions.promo_margin(promos),
            "promo_sales_share": with_labels(
                promos.warehouse, promotions.promo_sales_share(promos)
            ),
            "promo_share_total": promotions.promo_share_total(promos),
            "promo_unit_share": promotions.promo_unit_share(promos),
        }
    )


def _add_reach_tables(edition: Edition, promos: PromoMonth) -> None:
    edition.add(
        {
            "subclass_coverage": promotions.subclass_coverage(promos),
            "ticket_share": promotions.ticket_share(promos),
        }
    )


def _add_uplift_tables(edition: Edition, promos: PromoMonth) -> None:
    edition.add(
        {"uplift_daily": with_labels(promos.warehouse, uplift.uplift_daily(promos))}
    )
    daily_uplift_df = edition.read("uplift_daily")
    subclass_uplift_df = uplift.uplift_by_subclass(daily_uplift_df, *LABEL_COLUMNS)
    edition.add(
        {
            "uplift_by_subclass": subclass_uplift_df,
            "uplift_total": uplift.uplift_total(daily_uplift_df),
        }
    )


def _record_baseline_coverage(edition: Edition, promos: PromoMonth) -> None:
    edition.notes["baseline_coverage"] = (
        uplift.baseline_coverage(promos).first().asDict()
    )


def _add_sales_tables(edition: Edition, promos: PromoMonth) -> None:
    """Write the nine monthly sales tables, first materializing the offers, cells and baselines they share."""
    materialize_frames(edition.spark, promos, "offers", "cells", "baselines")
    steps = (
        _add_share_tables,
        _add_reach_tables,
        _add_uplift_tables,
        _record_baseline_coverage,
    )
    run_concurrently(edition.spark, *(partial(step, edition, promos) for step in steps))


def _add_assortment_tables(edition: Edition, promos: PromoMonth, as_of: date) -> None:
    """Write the eight tables covering the promoted assortment, plus prices and stock as of the report date."""
    warehouse = promos.warehouse
    offer_types = promos.offer_types
    materializer = promos.keep
    tables = {
        "published_items": promotions.published_items(promos),
        "event_count": promotions.event_count(warehouse, promos.month, offer_types),
        "competitor_avg_price": prices.competitor_avg_price(warehouse),
        "median_shelf_price": prices.median_shelf_price(warehouse, as_of, offer_types),
        "active_store_count": stock.active_store_count(
            warehouse, as_of, exclude=MONTHLY_REPORT_EXCLUDED_STORES
        ),
    }
    calendar_df = warehouse.campaign_items
    run_concurrently(
        edition.spark,
        lambda: edition.add(tables),
        lambda: edition.add(
            {
                "latest_prior_offer": validated_latest_offers(
                    warehouse, calendar_df, offer_types, materializer
                )
            }
        ),
        lambda: edition.add(
            stock.days_on_hand_tables(warehouse, as_of, materializer, cap=None, scale=2)
        ),
    )


def publish_monthly_pack(
    warehouse: Warehouse,
    month: Month,
    as_of: date,
    out: str,
    offer_types: Sequence[int] = REPORTED_OFFER_TYPES,
    count_once: bool = False,
) -> Edition:
    """Publish the month's 17 promotion, price and stock tables, and record baseline coverage in the edition notes."""
    spark = warehouse.spark
    with scratch_tables(spark) as materializer, new_edition(spark, out) as edition:
        promos = PromoMonth(
            warehouse, month, offer_types, count_once=count_once, keep=materializer
        )
        edition.notes.update(
            month=str(month), report_date=str(as_of), count_once=count_once
        )
        run_concurrently(
            spark,
            lambda: _add_sales_tables(edition, promos),
            lambda: _add_assortment_tables(edition, promos, as_of),
        )
    return edition


def publish_margin_trend(
    warehouse: Warehouse, first: Month, last: Month, out: str
) -> Edition:
    """Publish promoted sales and margin by month, offer and class for a range of months."""
    trend_df = trends.promo_margin_trend(warehouse, first, last)
    return publish_edition(warehouse.spark, out, {"promo_margin_trend": trend_df})


def publish_hierarchy_report(warehouse: Warehouse, month: Month, out: str) -> Edition:
    """Publish the month's promoted share and uplift as a labeled rollup, from grand total down to subclass."""
    daily_uplift_df = uplift.uplift_daily(PromoMonth(warehouse, month))
    with scratch_tables(warehouse.spark) as materializer:
        report_df = promo_hierarchy_report(
            PromoMonth(warehouse, month, overlap=True), daily_uplift_df, materializer
        )
        return publish_edition(
            warehouse.spark, out, {"promo_hierarchy_report": report_df}
        )


def publish_event_review(
    warehouse: Warehouse, first_day: date, last_day: date, out: str
) -> Edition:
    """Publish uplift and cannibalization for each event with pre- and post-event sales in the date range."""
    with scratch_tables(warehouse.spark) as materializer:
        review_df = promo_event_review(
            warehouse, first_day, last_day, keep=materializer
        )
        return publish_edition(warehouse.spark, out, {"promo_event_review": review_df})


def publish_demand_study(warehouse: Warehouse, out: str) -> Edition:
    """Publish price elasticity per subclass and basket association rules to support offer selection."""
    with scratch_tables(warehouse.spark) as materializer:
        tables = {
            "price_elasticity": demand.price_elasticity(warehouse),
            "basket_association_rules": demand.basket_association_rules(
                warehouse, keep=materializer
            ),
        }
        return publish_edition(warehouse.spark, out, tables)
