import random
from datetime import date

import pytest

from aislewise.operators import cohorts, comparison, follow_up, measurement
from aislewise.operators.incrementality import campaign_incremental_sales
from aislewise.operators.measurement import Measurement
from tests.support import rows


@pytest.fixture
def crossed(build):
    """Build a warehouse where member 1 is offered subclass 1 and member 2 subclass 2, but both buy subclass 1."""
    return build(
        articles=[
            dict(item_id=1, subclass_id=1),
            dict(item_id=2, subclass_id=2, subclass_name="Tea"),
        ],
        audience_log=[
            dict(member_id=n, subclass_id=n, profile=None) for n in (1, 1, 2)
        ],
        ticket_lines=[dict(ticket_id=1), dict(ticket_id=2)],
        loyalty_moves=[dict(ticket_id=n, member_id=n) for n in (1, 2)],
        campaign_items=[{}],
    )


@pytest.mark.parametrize("days, returned", [(7, 1), (8, 2), (None, 3)])
def test_measurement_window_includes_launch_day(build, days, returned):
    visits = ["2024-03-06", "2024-03-13", "2024-03-14", "2025-01-01"]
    warehouse = build(
        audience_log=[dict(member_id=n, launch_date="2024-03-07") for n in range(4)],
        loyalty_moves=[dict(member_id=n, move_day=day) for n, day in enumerate(visits)],
    )
    rate_df = measurement.return_rate(
        Measurement(warehouse, warehouse.audience_log, days)
    )
    assert rows(rate_df, "members", "returned", "return_pct") == [
        (4, returned, 25 * returned)
    ]


@pytest.mark.parametrize("match, buyers", [("any", 2), ("pair", 1)])
def test_match_mode_controls_subclass_attribution(crossed, match, buyers):
    campaign_measurement = Measurement(crossed, crossed.audience_log)
    rates_df = measurement.conversion_by_subclass(campaign_measurement, match)
    assert rows(rates_df, "subclass_id", "conversion_pct") == [(1, 100 * buyers)]
    summary_df = measurement.conversion_summary(campaign_measurement, match)
    assert rows(summary_df, "profile", "buyer_pct", "best_subclasses") == [
        (None, 50 * buyers, "Rice")
    ]
    assert rows(
        measurement.attributed_sales(campaign_measurement, match), "net_sales", "margin"
    ) == [(100 * buyers, 40 * buyers)]
    calendar_df = crossed.campaign_items.select("campaign", "start_date", "end_date")
    assert rows(
        comparison.audience_comparison(
            crossed, crossed.audience_log, calendar_df, match
        ),
        "buyers",
    ) == [buyers]


def test_rejects_unknown_match_mode(crossed):
    with pytest.raises(ValueError, match="match must be"):
        measurement.attributed_sales(Measurement(crossed, crossed.audience_log), "some")


def test_composite_keys_with_same_concatenation_do_not_match(build):
    warehouse = build(
        articles=[dict(subclass_id=3)],
        audience_log=[dict(member_id=1, subclass_id=23)],
        ticket_lines=[{}],
        loyalty_moves=[dict(member_id=12)],
    )
    assert rows(
        measurement.attributed_sales(Measurement(warehouse, warehouse.audience_log)),
        "net_sales",
    ) == [0]


def test_campaign_lookup_matches_exact_name_or_literal_substring(build):
    warehouse = build(
        audience_log=[
            dict(campaign=name)
            for name in ("Flyer 8", "FLYER 8", "Flyer 18", "50% off")
        ]
    )
    assert rows(measurement.campaign_lookup(warehouse, name="Flyer 8"), "campaign") == [
        "Flyer 8"
    ]
    assert rows(
        measurement.campaign_lookup(warehouse, pattern="yer 8"), "campaign"
    ) == ["FLYER 8", "Flyer 8"]
    assert rows(measurement.campaign_lookup(warehouse, pattern="%"), "campaign") == [
        "50% off"
    ]


def test_median_basket_uses_ticket_totals(build):
    lines = [(1, 1, 10), (1, 2, 20), (2, 1, 10), (2, 2, 60), (3, 2, 999)]
    warehouse = build(
        campaign_items=[{}],
        ticket_lines=[
            dict(ticket_id=ticket, item_id=item, net_amount=net)
            for ticket, item, net in lines
        ],
        loyalty_moves=[dict(ticket_id=2)],
    )
    medians_df = comparison.median_basket(
        comparison.get_featured_tickets(warehouse, warehouse.campaign_items)
    )
    assert rows(medians_df, "shoppers", "median_ticket") == [
        ("loyalty", 70),
        ("total", 50),
    ]


def test_cohort_conversion_excludes_launch_day_purchases(build):
    warehouse = build(
        audience_log=[dict(launch_date="2024-02-25")],
        ticket_lines=[{}],
        loyalty_moves=[{}],
    )
    conversion_df = cohorts.post_exposure_conversion(
        warehouse, warehouse.audience_log, date(2024, 1, 4)
    )
    assert rows(conversion_df, "matches", "buyers", "returners") == [(0, 0, 1)]


def test_retention_requires_return_visit_and_resends_count_as_one_campaign(build):
    visits = [
        (1, "2024-02-28"),
        (1, "2024-02-29"),
        (2, "2024-02-22"),
        (2, "2024-03-28"),
        (3, "2024-03-01"),
    ]
    warehouse = build(
        audience_log=[dict(member_id=n) for n in (1, 2, 3)]
        + [dict(launch_date="2024-02-23")],
        loyalty_moves=[dict(member_id=member, move_day=day) for member, day in visits],
    )
    assert rows(follow_up.winback_retention(warehouse, date(2024, 3, 27))) == [
        ("Flyer 12", 3, 2, 1, True, 50.0)
    ]
    assert rows(follow_up.contact_pressure(warehouse)) == [(1, 3, 2, 66.7)]


@pytest.mark.parametrize("effect", [0, 20])
def test_incremental_sales_recover_known_effect_despite_selection_bias(build, effect):
    rng = random.Random(5)
    tables = {
        "affinity_scores": [],
        "audience_log": [],
        "ticket_lines": [],
        "loyalty_moves": [],
    }
    for member in range(2000):
        high_affinity = rng.random() < 0.5
        has_prior_visit = rng.random() < 0.5
        treated = rng.random() < 0.1 + 0.4 * high_affinity + 0.4 * has_prior_visit
        spend = (
            rng.randrange(40)
            + 100 * high_affinity
            + 50 * has_prior_visit
            + effect * treated
        )
        tables["affinity_scores"].append(
            dict(member_id=member, score=4 + high_affinity)
        )
        tables["ticket_lines"].append(dict(ticket_id=member, net_amount=spend))
        tables["loyalty_moves"].append(dict(ticket_id=member, member_id=member))
        if has_prior_visit:
            tables["loyalty_moves"].append(
                dict(ticket_id=None, member_id=member, move_day="2024-02-10")
            )
        if treated:
            tables["audience_log"] += [
                dict(member_id=member),
                dict(member_id=member, launch_date="2024-02-23"),
            ]

    result = campaign_incremental_sales(build(**tables)).first()
    assert result.offers == result.matched_offers == len(tables["audience_log"]) // 2
    assert result.low < effect * result.offers < result.high
    assert result.high - result.low < 4 * result.offers
