from decimal import Decimal

from aislewise import Month
from aislewise.operators import items, planning, prices, stock
from tests.support import TODAY, rows


def test_days_on_hand_rounding_and_edge_cases(build):
    cases = {
        "ordinary": (100, 60, 2, 50),
        "never sells": (5, 0, 0, 999999),
        "negative and never sells": (-5, 0, 0, -999999),
        "a tie goes down to even": (5, 60, 2, 2),
        "a tie goes up to even": (7, 60, 2, 4),
        "rate is rounded last": (10, 6, 0, 50),
        "capped": (100_000, 1, 0, 999999),
        "absurd stock": (10**14, "0.001", 0, 999999),
        "only refunds": (10, -30, -1, -10),
    }
    warehouse = build(
        articles=[
            dict(item_id=item_id, sku=name) for item_id, name in enumerate(cases)
        ],
        stock_days=[
            dict(item_id=item_id, units=case[0])
            for item_id, case in enumerate(cases.values())
        ],
        ticket_lines=[
            dict(item_id=item_id, units=case[1])
            for item_id, case in enumerate(cases.values())
        ],
    )
    actual = rows(
        stock.days_on_hand_item(warehouse, TODAY), "sku", "daily_units", "days_on_hand"
    )
    assert actual == sorted((name, *case[2:]) for name, case in cases.items())


def test_subclass_days_on_hand_includes_sales_of_items_without_stock(build):
    warehouse = build(
        articles=[dict(item_id=1), dict(item_id=2), dict(item_id=3)],
        stock_days=[
            dict(item_id=1, units=100),
            dict(item_id=3, units=3),
            dict(item_id=3, store_id=2, units=-3),
        ],
        ticket_lines=[dict(item_id=1, units=30), dict(item_id=2, units=30)],
    )
    assert rows(
        stock.days_on_hand_report(warehouse, TODAY),
        "item_id",
        "item_days",
        "subclass_days",
    ) == [(1, 100, 50)]


def test_active_store_count_applies_include_and_exclude_lists(build):
    warehouse = build(
        stores=[dict(store_id=code, store_code=code) for code in (100, 101, 102, 103)],
        stock_days=[dict(store_id=code, units=0) for code in (100, 101, 102, 103, 999)],
    )
    assert rows(stock.active_store_count(warehouse, TODAY), "active_stores") == [4]
    assert rows(
        stock.active_store_count(warehouse, TODAY, include=[(101, 103)], exclude=[102]),
        "active_stores",
    ) == [2]
    assert rows(
        stock.count_stores_flagged_active(warehouse, TODAY), "active_stores"
    ) == [5]


def test_min_offer_price_is_per_row_unless_true_min_is_set(build):
    warehouse = build(
        promotions=[dict(offer_price=10), dict(store_id=2, offer_price=12)]
    )
    assert rows(prices.offer_prices(warehouse, TODAY), "min_offer_price") == [10, 12]
    assert rows(
        prices.offer_prices(warehouse, TODAY, true_min=True), "min_offer_price"
    ) == [10, 10]


def test_median_shelf_price_includes_all_stores(build):
    stock_rows = [dict(store_id=price, shelf_price=price) for price in (10, 20, 30, 50)]
    assert rows(
        prices.median_shelf_price(build(promotions=[{}], stock_days=stock_rows), TODAY),
        "median_price",
    ) == [25]


def test_competitor_avg_price_rounds_half_away_from_zero(build):
    warehouse = build(
        articles=[dict(item_id=1), dict(item_id=2)],
        stock_days=[
            dict(item_id=1, competitor_price="1.25"),
            dict(item_id=2, competitor_price="-1.25"),
        ],
    )
    assert rows(prices.competitor_avg_price(warehouse, by="item_id")) == [
        (1, Decimal("1.3")),
        (2, Decimal("-1.3")),
    ]


def test_prior_offers_must_start_and_end_within_30_days_before_campaign(build):
    date_ranges = [
        ("2024-03-01", "2024-03-30"),
        ("2024-02-29", "2024-03-10"),
        ("2024-03-20", "2024-03-31"),
    ]
    warehouse = build(
        campaign_items=[dict(start_date="2024-03-31", end_date="2024-04-06")],
        promotions=[dict(start_date=start, end_date=end) for start, end in date_ranges],
    )
    offers_df = prices.prior_offer_prices(warehouse, warehouse.campaign_items, TODAY)
    assert rows(offers_df, "offer_start", "offer_end") == date_ranges[:1]


def test_latest_prior_offer_breaks_ties_by_lowest_price(build):
    warehouse = build(
        campaign_items=[dict(start_date="2024-03-01")],
        promotions=[dict(offer_price=price) for price in (9, None, 8)]
        + [dict(offer_price=1, end_date="2024-02-27")],
    )
    offers_df = prices.prior_offers(warehouse, warehouse.campaign_items)
    assert rows(prices.latest_prior_offer(offers_df), "offer_price") == [8]


def test_overcharge_is_measured_against_lowest_active_offer_price(build):
    charges = [(2, 16), (2, 20), (2, 20), ("0.333", "2.67"), (-1, 20)]
    warehouse = build(
        promotions=[
            dict(offer_price=10),
            dict(offer_price=8),
            dict(offer_price=1, end_date="2024-02-24"),
        ],
        ticket_lines=[
            dict(units=units, gross_amount=gross) for units, gross in charges
        ],
    )
    assert rows(
        prices.offer_price_breaches(warehouse, Month(2024, 2)),
        "line_count",
        "overcharged",
    ) == [(2, 8)]


def test_readiness_leaves_missing_events_and_forecasts_null(build):
    warehouse = build(
        articles=[dict(item_id=1), dict(item_id=2)],
        campaign_items=[{}, {}],
        stock_days=[dict(item_id=1, units=4), dict(item_id=2, units=5)],
        promotions=[
            dict(
                event_name=name,
                start_date="2024-04-01",
                end_date="2024-04-07",
                forecast_units=2,
            )
            for name in "bab"
        ],
    )
    readiness_df = planning.promo_readiness(
        warehouse, warehouse.campaign_items, TODAY, 2024, sep="+"
    )
    assert rows(readiness_df, "units", "upcoming_events", "forecast_units") == [
        (4, "a+b", 6),
        (5, None, None),
    ]


def test_forecast_errors_do_not_cancel_across_stores(build):
    warehouse = build(
        promotions=[
            dict(store_id=1, forecast_units=5),
            dict(store_id=2, forecast_units=5),
        ],
        ticket_lines=[dict(store_id=1, units=10)],
    )
    assert rows(planning.promo_forecast_accuracy(warehouse, TODAY)) == [
        (1, 2, 10, 10, 10, 1.0)
    ]


def test_sales_rank_includes_only_items_in_listed_subclasses(build):
    warehouse = build(
        campaign_items=[dict(sku="1")],
        articles=[
            dict(item_id=item_id, sku=str(item_id), subclass_id=item_id // 3)
            for item_id in (1, 2, 3)
        ],
        ticket_lines=[
            dict(item_id=item_id, net_amount=item_id) for item_id in (1, 2, 3)
        ],
    )
    ranks_df = items.item_sales_rank(warehouse, warehouse.campaign_items, TODAY)
    assert rows(ranks_df, "item_id", "listed", "dept_rank") == [
        (1, True, 2),
        (2, False, 1),
    ]


def test_monthly_metrics_skip_missing_values(build):
    history = [
        dict(month="2023-11-01", tickets_per_1000=rate, units=2)
        for rate in (4.0, float("nan"), None, 1.0)
    ]
    warehouse = build(
        articles=[
            dict(monthly_history=[*history, None]),
            dict(item_id=2, monthly_history=[]),
        ]
    )
    assert rows(items.item_monthly_metrics(warehouse, Month(2023, 11))) == [
        (1, "001", 2.5, 8, None)
    ]
