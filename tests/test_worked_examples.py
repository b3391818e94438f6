"""Tests for built-in queries on small inputs with hand-calculated results. The run date is 2024-03-20."""

from decimal import Decimal

import pytest

from tests.support import get_builtin_queries, rows, write_warehouse

QUERIES = get_builtin_queries()
BORDER_STORE = [
    dict(store_code=111),
    dict(store_id=2, store_code=102),
    dict(store_id=9, business_unit=1),
]


@pytest.fixture
def query(spark, tmp_path_factory):
    return lambda name, **tables: QUERIES[name][0](
        spark, write_warehouse(tmp_path_factory.mktemp(name), **tables)
    )


def members(*ids: int) -> list[dict]:
    return [dict(member_id=member) for member in ids]


def make_purchase_rows(*purchases: tuple[int, str, dict]) -> dict[str, list[dict]]:
    """Build a single-line ticket and its loyalty movement for each (member, day, line overrides) tuple."""
    tables = {"ticket_lines": [], "loyalty_moves": []}
    for ticket, (member, day, overrides) in enumerate(purchases):
        store = overrides.get("store_id", 1)
        tables["ticket_lines"].append(dict(ticket_id=ticket, sale_day=day, **overrides))
        tables["loyalty_moves"].append(
            dict(ticket_id=ticket, member_id=member, move_day=day, store_id=store)
        )
    return tables


def test_audience_waterfall(query):
    """Member 1 has rice affinity but lapsed over a year ago; 2 buys other items; 3 lapsed in August; 4 buys rice."""
    other_item = dict(item_id=2)
    result = query(
        "audience_waterfall",
        stores=BORDER_STORE,
        articles=[{}, dict(item_id=2, stat_code="02", subclass_id=2)],
        campaign_items=[{}],
        members=members(1, 2, 3, 4),
        affinity_scores=members(1, 2, 4),
        **make_purchase_rows(
            (1, "2023-01-10", other_item),
            (2, "2024-03-01", other_item),
            (3, "2023-08-01", other_item),
            (4, "2024-03-01", {}),
        ),
    )
    assert rows(result) == [
        (1, 1, 1, True),
        (2, 2, 2, True),
        (3, 1, 1, False),
        (3, 3, 3, True),
        (4, 1, 1, False),
    ]


def test_household_audience(query):
    """Member 1 opted out; 2 shares their phone; 3 has only their email; 4 and 5 share a phone. Data is synthetic."""
    contacts = {
        1: ("11", "a@x.test"),
        2: (" 11", "b@x.test"),
        3: (None, "A@x.test"),
        4: ("44", None),
        5: ("44", None),
    }
    contacts |= dict.fromkeys(range(10, 31), (None, "filler@x.test"))
    member_rows = [
        dict(member_id=n, phone=c[0], email=c[1], opted_out=n in (1, 10))
        for n, c in contacts.items()
    ]
    result = query(
        "household_audience",
        members=member_rows,
        affinity_scores=members(*contacts),
        campaign_items=[{}],
    )
    placeholder_rows = [(member, None, "filler@x.test") for member in range(11, 31)]
    assert rows(result, "member_id", "phone", "email") == [
        (2, None, "b@x.test"),
        (4, "44", None),
        *placeholder_rows,
    ]


def test_subclass_not_item(query):
    """Members 1 and 2 bought a competing item; 3 also the target item; 4 an unbranded one; 5 a day too early."""
    purchases = [
        (member, "2024-02-20", dict(item_id=item))
        for member, item in [(1, 2), (2, 2), (3, 2), (3, 1), (4, 3)]
    ]
    result = query(
        "subclass_not_item",
        articles=[
            {},
            dict(item_id=2, sku="002"),
            dict(item_id=3, sku="003", brand_name=None),
        ],
        campaign_items=[{}],
        members=members(1, 2, 3, 4, 5),
        affinity_scores=[dict(score=4), dict(member_id=2, score=3)],
        **make_purchase_rows(*purchases, (5, "2024-02-19", dict(item_id=2))),
    )
    assert rows(result, "item_id", "member_id", "high_score") == [
        (1, 1, True),
        (1, 2, False),
    ]


def test_lapsed_high_score(query):
    """Include members 1 (no visits) and 2 (other chain only); exclude 3 (recent visit), 4 (low score), 5 (no chat)."""
    result = query(
        "lapsed_high_score",
        stores=BORDER_STORE,
        articles=[{}, dict(item_id=2, brand_name="Other")],
        campaign_items=[{}],
        members=[*members(1, 2, 3, 4), dict(member_id=5, has_chat=False)],
        affinity_scores=[*members(1, 1, 2, 3, 5), dict(member_id=4, score=4)],
        **make_purchase_rows(
            (2, "2024-03-01", dict(store_id=9)), (3, "2024-02-20", {})
        ),
    )
    assert rows(result, "brand_name", "member_id") == [
        ("Acme", 1),
        ("Acme", 2),
        ("Other", 1),
        ("Other", 2),
    ]


def test_subclass_reach_funnel(query):
    """Four members are active. Member 1 purchased recently; of the other three, 3 has no email and 4 opted out."""
    result = query(
        "subclass_reach_funnel",
        articles=[{}, dict(item_id=2, subclass_id=2)],
        members=[
            *members(1, 2, 5),
            dict(member_id=3, email=None),
            dict(member_id=4, opted_out=True),
        ],
        affinity_scores=members(1, 2, 3, 4, 5),
        **make_purchase_rows(
            (1, "2024-02-20", {}),
            *((n, "2023-12-20", {}) for n in (2, 3, 4)),
            (5, "2023-12-19", {}),
        ),
    )
    assert rows(result) == [(1, 4, 1, 3, 1, 2), (2, 4, 0, 0, 0, 0)]


def test_member_purchases(query):
    refund = dict(item_id=2, units=-1)
    result = query(
        "member_purchases",
        stores=BORDER_STORE,
        articles=[{}, dict(item_id=2, sku="002", brand_name=None)],
        **make_purchase_rows(
            (1, "2024-03-01", dict(store_id=9)),
            (1, "2024-02-20", refund),
            (2, "2024-02-19", {}),
        ),
    )
    assert rows(result) == [
        (1, "brand", "Acme", False),
        (1, "sku", "001", False),
        (1, "sku", "002", True),
        (1, "subclass", "1", True),
    ]


def test_cohort_behaviour(query):
    """Median spend is (30 + 50) / 2 on 1.5 tickets in October and 100 on one in November. Member 3 shops elsewhere."""
    spend = [
        (1, "2023-10-01", 10),
        (1, "2023-10-02", 20),
        (2, "2023-10-03", 50),
        (2, "2023-11-03", 100),
    ]
    purchases = [
        (member, day, dict(gross_amount=gross))
        for member, day, gross in [*spend, (1, "2024-01-01", 900)]
    ]
    tables = make_purchase_rows(
        *purchases, (3, "2023-10-01", dict(store_id=2)), (4, "2023-10-01", {})
    )
    result = query(
        "cohort_behaviour", stores=BORDER_STORE, audience_log=members(1, 2, 3), **tables
    )
    assert rows(result) == [(70, 1.25, 40)]


FLYER_SALES = dict(
    campaign_items=[{}, {}],
    ticket_lines=[
        {},
        dict(item_id=2, net_amount=51),
        dict(ticket_id=2, net_amount=70),
        dict(ticket_id=3, sale_day="2024-02-29"),
    ],
    loyalty_moves=[{}, dict(member_id=None)],
)


def test_campaign_comparison(query):
    """Ticket totals are 151 and 70, so the median of 110.5 rounds to 110. The first has two loyalty movements."""
    assert rows(query("campaign_comparison", **FLYER_SALES)) == [
        ("Flyer 12", 170, 200, 50, 80, 2, 1, 110, 151, 1)
    ]


def test_campaign_item_kpis(query):
    result = rows(
        query("campaign_item_kpis", **FLYER_SALES),
        "shoppers",
        "net",
        "margin",
        "tickets",
        "members",
    )
    assert result == [("loyalty", 200, 80, 1, 1), ("total", 170, 50, 2, 1)]


def test_campaign_lift_vs_untargeted(query):
    """One of two targeted members and one of four controls convert. Member 3 got another offer; 8 has low affinity."""
    in_window_purchases = [(member, "2024-02-28", {}) for member in (1, 1, 3, 4, 8)]
    result = query(
        "campaign_lift_vs_untargeted",
        audience_log=[*members(1, 1, 2), dict(member_id=3, subclass_id=2)],
        affinity_scores=[*members(1, 3, 4, 4, 5, 6, 7), dict(member_id=8, score=3)],
        **make_purchase_rows(
            *in_window_purchases, (5, "2024-02-29", {}), (6, "2024-02-21", {})
        ),
    )
    assert rows(result.drop("campaign", "launch_date")) == [
        (1, 2, 1, 4, 1, 2.0),
        (2, 1, 0, 0, 0, None),
    ]


def test_class_units_trend(query):
    """Two articles of the class are promoted, so a third one's sales count twice. No offer starts or ends in June."""
    units_by_day = {
        "2023-05-29": 1,
        "2023-05-30": "1.5",
        "2023-06-15": 10,
        "2023-07-02": 4,
    }
    result = query(
        "class_units_trend",
        articles=[dict(item_id=item) for item in (1, 2, 3)],
        promotions=[
            dict(item_id=item, start_date="2023-05-30", end_date="2023-07-02")
            for item in (1, 2)
        ],
        ticket_lines=[
            dict(item_id=3, sale_day=day, units=units)
            for day, units in units_by_day.items()
        ],
    )
    assert rows(result, "period", "class_units") == [("2023-05", 3), ("2023-07", 8)]


def test_uplift_by_discount(query):
    """At a shelf price of 10, the best discount is 25% for article 1, exactly 20% for 2 and 0% for 3."""
    offers = [(1, 9), (1, "7.50"), (2, 8), (3, 10)]
    result = query(
        "uplift_by_discount",
        articles=[dict(item_id=item) for item in (1, 2, 3)],
        stock_days=[dict(item_id=item, shelf_price=10) for item in (1, 2, 3)],
        promotions=[dict(item_id=item, offer_price=price) for item, price in offers],
        ticket_lines=[
            dict(item_id=item, units=units) for item, units in [(1, 6), (2, 4), (3, 1)]
        ],
        baselines=[dict(item_id=item, baseline_units=2) for item in (1, 2, 3)],
    )
    assert rows(result) == [(None, 1, 1, 2, 0.5), (20, 2, 10, 4, 2.5)]


def test_upcoming_offer_price_check(query):
    """The 1 April offer costs 8. One starting 30 days earlier cost 7; a cheaper one misses the lookback by a day."""
    offers = [("2024-04-01", "2024-04-07", 9), ("2024-04-01", "2024-04-07", 8)]
    offers += [
        ("2024-03-02", "2024-03-09", 7),
        ("2024-03-01", "2024-03-09", 1),
        ("2024-03-10", "2024-04-01", 2),
    ]
    result = query(
        "upcoming_offer_price_check",
        promotions=[
            dict(start_date=start, end_date=end, offer_price=price)
            for start, end, price in offers
        ],
        stock_days=[
            dict(shelf_price=8, competitor_price=5),
            dict(shelf_price=9, store_id=7, competitor_price=50),
        ],
    )
    assert rows(result) == [(1, 1, "2024-04-01", "001", 8, 7, 8.5, 5.0, True, True)]


def test_item_promo_frequency(query):
    events = [
        ("A", "2023-09-01"),
        ("A", "2023-10-01"),
        ("a", "2023-11-30"),
        ("B", "2023-12-01"),
        (None, "2023-10-01"),
    ]
    promotions = [
        dict(event_id=n, event_name=name, start_date=start)
        for n, (name, start) in enumerate(events)
    ]
    promotions += [
        promotions[-1] | dict(item_id=2),
        promotions[0] | dict(event_name="C", offer_type=9),
    ]
    result = query(
        "item_promo_frequency",
        articles=[{}, dict(item_id=2, sku="002")],
        promotions=promotions,
    )
    assert rows(result) == [("001", 2), ("002", 0)]


def test_loyalty_fanout_check(query):
    """February's first ticket has two lines and three loyalty movements; its second has no movements."""
    result = query(
        "loyalty_fanout_check",
        ticket_lines=[
            {},
            dict(net_amount="0.50"),
            dict(ticket_id=2),
            dict(ticket_id=3, sale_day="2024-03-01"),
        ],
        loyalty_moves=[
            {},
            {},
            dict(member_id=None),
            dict(ticket_id=3),
            dict(ticket_id=None),
        ],
    )
    assert rows(result) == [
        ("2024-02", 3, 2, 6, 1, Decimal("100.50"), Decimal("301.50"), False),
        ("2024-03", 1, 1, 1, 0, 100, 100, True),
    ]


def test_opt_out_audit(query):
    result = query(
        "opt_out_audit",
        members=[{}, dict(member_id=2, opted_out=True)],
        audience_log=[
            *members(1, 2, 2, 3),
            dict(member_id=2, launch_date="2024-02-23"),
        ],
    )
    assert rows(result) == [
        ("Flyer 12", 2, "opted_out", 3, "2024-02-23"),
        ("Flyer 12", 3, "unknown_member", 1, "2024-02-22"),
    ]


def test_promo_forecast_accuracy_for_year_long_offer(query):
    days = ["2023-01-14", "2023-01-15", "2023-07-31", "2024-01-14", "2024-01-15"]
    result = query(
        "promo_forecast_accuracy",
        promotions=[
            dict(start_date="2023-01-15", end_date="2024-01-14", forecast_units=5)
        ],
        ticket_lines=[dict(sale_day=day) for day in days],
    )
    assert rows(result, "offers", "forecast_units", "actual_units", "abs_error") == [
        (1, 5, 3, 2)
    ]


def test_promo_event_review(query):
    """A three-day event is compared with the same weekdays a week earlier and a week later."""
    sales = [
        (1, "02-15", 10),
        (1, "02-18", 999),
        (1, "02-24", 50),
        (1, "02-29", 5),
        (2, "02-17", 20),
        (2, "02-22", 8),
    ]
    result = query(
        "promo_event_review",
        articles=[{}, dict(item_id=2)],
        promotions=[
            *[dict(end_date="2024-02-24")] * 2,
            {},
            dict(event_id=2, end_date="2024-03-10"),
        ],
        ticket_lines=[
            dict(item_id=item, sale_day=f"2024-{day}", net_amount=net)
            for item, day, net in sales
        ],
    )
    assert rows(result) == [
        (1, 1, "Rice", "2024-02-22", "2024-02-24", 10, 50, 5, 20, 8, 0, 3)
    ]


def test_offer_price_history(query):
    offers = [
        ("01-01", "01-10", 9),
        ("01-11", "01-20", 9),
        ("01-05", "01-06", 7),
        ("02-05", "02-05", 8),
    ]
    promotions = [
        dict(start_date=f"2024-{start}", end_date=f"2024-{end}", offer_price=p)
        for start, end, p in offers
    ]
    promotions.append(
        dict(start_date="2024-02-06", end_date="2999-12-31", offer_price=10)
    )
    assert rows(
        query("offer_price_history", promotions=promotions).drop("store_id", "item_id")
    ) == [
        ("2024-01-01", "2024-01-04", 9, None),
        ("2024-01-05", "2024-01-06", 7, 9),
        ("2024-01-07", "2024-01-20", 9, 7),
        ("2024-02-05", "2024-02-05", 8, 7),
        ("2024-02-06", "2999-12-31", 10, 8),
    ]


def test_price_elasticity(query):
    """Halving the price quadruples units per ticket."""
    lines = [
        dict(sale_day="2024-02-04", gross_amount=10),
        dict(sale_day="2024-02-05", units=4, gross_amount=20),
    ]
    assert rows(query("price_elasticity", ticket_lines=lines)) == [
        (1, "Rice", 1, 2, -2)
    ]


def test_campaign_holdout_effect(query):
    """Targeted members spend 30 and 50; holdout members 0 and 20. Member 4 is a holdout despite being messaged."""
    purchases = [
        (member, "2024-02-28", dict(net_amount=net))
        for member, net in [(1, 30), (2, 50), (4, 20)]
    ]
    result = query(
        "campaign_holdout_effect",
        articles=[{}, dict(item_id=2, subclass_id=2)],
        audience_log=[*members(1, 1, 2, 4), dict(campaign="No hold-out")],
        audience_holdout=[
            dict(campaign="FLYER 12", member_id=member) for member in (3, 4)
        ],
        **make_purchase_rows(
            *purchases, (3, "2024-02-29", {}), (3, "2024-02-25", dict(item_id=2))
        ),
    )
    assert rows(result) == [("FLYER 12", 2, 2, 40, 10, 60, 4.56, 115.44)]
