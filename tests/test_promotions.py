import pytest
from pyspark.sql import functions as F

from aislewise import Month
from aislewise.operators import promotions, trends, uplift
from aislewise.operators.promotions import PromoMonth
from tests.support import rows

FEBRUARY = Month(2024, 2)


@pytest.fixture
def two_of_three_promoted(build):
    """Build a warehouse with one ticket of three items from one subclass, at 100 each. The first two are promoted."""
    return build(
        articles=[dict(item_id=item_id) for item_id in (1, 2, 3)],
        ticket_lines=[dict(item_id=item_id) for item_id in (1, 2, 3)],
        promotions=[dict(item_id=1), dict(item_id=2)],
    )


def test_promotion_matches_only_start_and_end_months_unless_overlap_is_set(build):
    warehouse = build(promotions=[dict(start_date="2024-01-15", end_date="2024-03-15")])

    def count_promos_by_month(overlap):
        months = [
            PromoMonth(warehouse, Month(2024, month_number), overlap=overlap)
            for month_number in (1, 2, 3)
        ]
        return [promotions.promo_catalog(month).count() for month in months]

    assert count_promos_by_month(overlap=False) == [1, 0, 1]
    assert count_promos_by_month(overlap=True) == [1, 1, 1]
    assert rows(promotions.event_count(warehouse, Month(2024, 3))) == [
        ("2024-03", 10, 1)
    ]


@pytest.mark.parametrize(
    "count_once, category, pct", [(False, 600, 33.3), (True, 300, 66.7)]
)
def test_category_sales_repeat_per_promoted_item_unless_count_once(
    two_of_three_promoted, count_once, category, pct
):
    promos = PromoMonth(two_of_three_promoted, FEBRUARY, count_once=count_once)
    assert rows(
        promotions.promo_sales_share(promos), "promo_net", "category_net", "net_pct"
    ) == [(200, category, pct)]
    assert rows(promotions.promo_unit_share(promos), "units_pct") == [pct]


def test_tickets_are_counted_per_item_only_in_ticket_share(two_of_three_promoted):
    promos = PromoMonth(two_of_three_promoted, FEBRUARY)
    assert rows(
        promotions.ticket_share(promos), "promo_tickets", "category_tickets"
    ) == [(2, 3)]
    assert rows(
        promotions.deduplicated_promo_share(promos), "promo_tickets", "category_tickets"
    ) == [(1, 1)]


def test_promo_share_total_uses_rounded_totals(two_of_three_promoted):
    totals_df = promotions.promo_share_total(
        PromoMonth(two_of_three_promoted, FEBRUARY), unit=250, unit_name="lots"
    )
    assert rows(totals_df, "promo_net_lots", "category_net_lots", "net_pct") == [
        (1, 2, 50.0)
    ]


def test_subclass_coverage_includes_offer_days_outside_month_and_excludes_gaps(build):
    days = {
        1: "2024-02-02",
        2: "2024-01-30",
        3: "2024-02-10",
        4: "2024-03-02",
        5: "2024-03-03",
    }
    warehouse = build(
        articles=[dict(item_id=item, subclass_id=item) for item in days],
        ticket_lines=[dict(item_id=item, sale_day=day) for item, day in days.items()]
        + [dict(sale_day="2024-02-29")],
        promotions=[
            dict(start_date="2024-01-29", end_date="2024-02-04"),
            dict(start_date="2024-02-26", end_date="2024-03-02"),
        ],
    )
    assert rows(promotions.subclass_coverage(PromoMonth(warehouse, FEBRUARY))) == [
        (10, 1, 3, 33.3)
    ]


def test_uplift_is_computed_before_truncation(build):
    warehouse = build(
        articles=[dict(item_id=item_id) for item_id in (1, 2, 3)],
        promotions=[dict(item_id=item_id) for item_id in (1, 2, 3)],
        ticket_lines=[dict(item_id=item_id, units=5) for item_id in (1, 2, 3)],
        baselines=[
            dict(item_id=1, baseline_units="1.6"),
            dict(item_id=2, baseline_units=0),
        ],
    )
    promos = PromoMonth(warehouse, FEBRUARY)
    daily_df = uplift.uplift_daily(promos)
    assert rows(daily_df, "item_id", "baseline_units", "extra_units", "ratio") == [
        (1, 1, 3, 3.1),
        (2, 0, 5, None),
    ]
    assert rows(uplift.uplift_total(daily_df)) == [(10, 1, 9, 10.0)]
    assert rows(uplift.baseline_coverage(promos)) == [(3, 1, 33)]


@pytest.mark.parametrize("count_once, expected", [(False, (15, 4)), (True, (5, 2))])
def test_overlapping_events_fan_out_units_and_baseline_differently(
    build, count_once, expected
):
    warehouse = build(
        promotions=[{}, {}, {}, dict(event_id=2, offer_type=9)],
        ticket_lines=[dict(units=5)],
        baselines=[dict(baseline_units=2)],
    )
    daily_df = uplift.uplift_daily(
        PromoMonth(warehouse, FEBRUARY, count_once=count_once)
    )
    assert rows(daily_df, "units", "baseline_units") == [expected]


def test_uplift_row_count_matches_baseline_coverage(medium):
    promos = PromoMonth(medium, FEBRUARY)
    coverage = uplift.baseline_coverage(promos).first()
    assert (
        coverage.cells - coverage.missing_cells
        == uplift.uplift_daily(promos).count()
        > 0
    )


def test_count_once_matches_deduplicated_promo_share(medium):
    promos = PromoMonth(medium, FEBRUARY, overlap=True, count_once=True)
    promo_sales_df = promos.promoted.groupBy("subclass_id").agg(
        F.sum("net").alias("promo_net")
    )
    weighted_df = promos.categories.join(promo_sales_df, "subclass_id", "left").fillna(
        0
    )
    deduplicated_df = promotions.deduplicated_promo_share(promos).select(
        "subclass_id", "promo_net", "category_net"
    )
    assert rows(weighted_df, "subclass_id", "promo_net", "net") == rows(deduplicated_df)


def test_margin_trend_equals_union_of_monthly_results(small):
    months = [Month(2023, 12), Month(2024, 1)]
    monthly_dfs = [trends.promo_margin_trend(small, month, month) for month in months]
    assert rows(trends.promo_margin_trend(small, *months)) == rows(
        monthly_dfs[0].union(monthly_dfs[1])
    )
