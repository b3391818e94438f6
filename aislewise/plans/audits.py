"""Audit jobs for warehouse data quality and upcoming promotions."""

from datetime import date

from aislewise.functions.dates import Month
from aislewise.operators import items, planning, prices, quality
from aislewise.operators.measurement import AUDIENCE_KEYS
from aislewise.sources.editions import Edition, publish_edition
from aislewise.sources.warehouse import Warehouse


def audit_warehouse(warehouse: Warehouse, out: str) -> Edition:
    """Publish tables of data quality issues that would distort reports or affect members."""
    baskets = items.item_latest_basket(warehouse)
    findings = {
        "repeated_messages": quality.repeated_messages(warehouse),
        "opt_out_audit": quality.opt_out_audit(warehouse),
        "audience_log_profile": quality.profile_values(
            warehouse.audience_log, AUDIENCE_KEYS, distinct_of="member_id"
        ),
        "loyalty_fanout": quality.loyalty_fanout_check(warehouse),
        "basket_label_conflicts": quality.find_conflicting_values(
            baskets, ["item_id", "sku"], "basket"
        ),
        "featured_item_lookup": items.featured_item_lookup(
            warehouse, warehouse.campaign_items
        ),
    }
    return publish_edition(warehouse.spark, out, findings)


def audit_promotions(warehouse: Warehouse, as_of: date, out: str) -> Edition:
    """Publish suspect prices and stock shortfalls for upcoming offers, this month's overcharges and forecast errors."""
    findings = {
        "upcoming_offer_price_check": prices.upcoming_offer_price_check(
            warehouse, as_of
        ),
        "promo_stock_shortfall": planning.promo_stock_shortfall(warehouse, as_of),
        "offer_price_breaches": prices.offer_price_breaches(warehouse, Month.of(as_of)),
        "promo_forecast_accuracy": planning.promo_forecast_accuracy(warehouse, as_of),
    }
    return publish_edition(warehouse.spark, out, findings)
