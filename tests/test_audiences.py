"""Test audience rules on handwritten member records. Names, identity documents and contact details are synthetic."""

import random
from datetime import date

import pytest

from aislewise.operators import audiences, households, loyalty, segments
from aislewise.operators.items import item_lookup
from aislewise.operators.segments import FeaturedShoppers
from aislewise.plans.weekly_audience import validated_regional_offers
from tests.support import TODAY, rows


def test_one_month_lookback_from_march_31_clamps_to_end_of_february(build):
    warehouse = build(
        loyalty_moves=[
            dict(move_day="2024-02-29"),
            dict(member_id=2, move_day="2024-02-28"),
        ]
    )
    assert rows(loyalty.active_members(warehouse, date(2024, 3, 31))) == [
        (1, True),
        (2, False),
    ]


def test_point_in_time_replay_excludes_later_visits(build):
    warehouse = build(loyalty_moves=[dict(move_day="2024-03-01")])
    as_of_date = date(2024, 2, 1)
    assert rows(loyalty.get_recent_visitors(warehouse, as_of_date, 1)) == [1]
    assert (
        rows(loyalty.get_recent_visitors(warehouse.until(as_of_date), as_of_date, 1))
        == []
    )


def test_member_without_chat_is_reachable_with_phone_omitted(build):
    warehouse = build(
        members=[dict(doc_type="C", doc_number="00012345", has_chat=False)]
    )
    assert rows(
        segments.reachable_members(warehouse, "any"), "masked_doc", "phone"
    ) == [("CI:2345", None)]
    assert segments.reachable_members(warehouse, "chat").isEmpty()
    with pytest.raises(ValueError, match="channel"):
        segments.reachable_members(warehouse, "post")


def test_one_placeholder_name_is_allowed_with_placeholder_birth_date(build):
    people = [
        ("No Disponible", "1919-01-01"),
        ("No Disponible", None),
        ("N A", "1919-01-01"),
    ]
    people += [(None, None), ("n a", None)]
    members = [
        dict(member_id=n, first_name=name, birth_date=birth_date)
        for n, (name, birth_date) in enumerate(people)
    ]
    assert rows(segments.reachable_members(build(members=members)), "member_id") == [
        0,
        4,
    ]


def test_campaign_subclasses_support_either_join_key_and_exclusions(build):
    warehouse = build(
        campaign_items=[{}],
        articles=[
            dict(item_id=1, subclass_id=1),
            dict(item_id=2, subclass_id=2, sku="002", item_name="Gift box"),
            dict(item_id=3, subclass_id=3, subclass_name="No esta especificado"),
        ],
    )
    campaign_items_df = warehouse.campaign_items
    assert rows(
        audiences.get_campaign_subclasses(warehouse, campaign_items_df), "subclass_id"
    ) == [1, 2]
    assert rows(
        audiences.get_campaign_subclasses(warehouse, campaign_items_df, code="sku"),
        "subclass_id",
    ) == [1]
    assert rows(
        audiences.get_campaign_subclasses(
            warehouse, campaign_items_df, exclude_names=["Gift box"]
        ),
        "subclass_id",
    ) == [1]


def test_winback_selects_highest_affinity_subclass_and_can_exclude_opt_outs(build):
    warehouse = build(
        articles=[dict(item_id=n, subclass_id=n) for n in (1, 2, 3)],
        members=[dict(member_id=1), dict(member_id=2, opted_out=True, phone="0002")],
        affinity_scores=[
            dict(subclass_id=1, score=4),
            dict(subclass_id=3),
            dict(subclass_id=2),
            dict(member_id=2),
        ],
        loyalty_moves=[dict(member_id=None)],
    )
    audience_df = audiences.build_winback_audience(warehouse, warehouse.articles, TODAY)
    assert rows(audience_df, "member_id", "choices", "subclass_id") == [
        (1, 3, 2),
        (2, 1, 1),
    ]
    without_opt_outs_df = audiences.build_winback_audience(
        audiences.exclude_opt_outs(warehouse), warehouse.articles, TODAY
    )
    assert rows(without_opt_outs_df, "member_id") == [1]


def test_tie_breaking_handles_full_int64_id_range(build):
    ids = [-(2**63), 2**63 - 1]
    warehouse = build(
        stores=[dict(store_id=store_id, store_code=store_id) for store_id in ids],
        articles=[dict(item_id=item_id, subclass_id=item_id) for item_id in ids],
        affinity_scores=[dict(subclass_id=subclass_id) for subclass_id in ids],
        ticket_lines=[dict(store_id=key, item_id=key) for key in ids],
        loyalty_moves=[dict(move_day="2023-06-01")],
    )
    assert (
        rows(
            audiences.build_winback_audience(warehouse, warehouse.articles, TODAY),
            "subclass_id",
        )
        == ids[:1]
    )
    assert rows(loyalty.dominant_store(warehouse, TODAY), "store_code") == ids[:1]


def test_purchase_two_months_ago_excludes_member_from_cross_sell_but_not_scored_segment(
    build,
):
    warehouse = build(
        affinity_scores=[{}],
        ticket_lines=[dict(ticket_id=1)],
        loyalty_moves=[
            dict(ticket_id=1, move_day="2024-01-20"),
            dict(ticket_id=2, move_day="2024-03-13"),
        ],
    )
    featured_df = item_lookup(warehouse, warehouse.articles.select("sku"))
    assert rows(
        segments.scored_non_buyers(
            FeaturedShoppers(warehouse, featured_df, TODAY), "any"
        ),
        "member_id",
    ) == [1]
    assert audiences.build_cross_sell_audience(warehouse, featured_df, TODAY).isEmpty()


def test_region_filter_is_applied_after_ranking_all_stores(build):
    purchases = [(1, 1, 100), (1, 2, 200), (2, 1, 100), (2, 2, 50)]
    warehouse = build(
        stores=[dict(store_id=1, store_code=111), dict(store_id=2, store_code=101)],
        articles=[dict(item_id=1, subclass_id=1), dict(item_id=2, subclass_id=2)],
        members=[dict(member_id=1), dict(member_id=2)],
        ticket_lines=[
            dict(ticket_id=n, store_id=store_id, net_amount=amount)
            for n, (_, store_id, amount) in enumerate(purchases)
        ],
        loyalty_moves=[
            dict(ticket_id=n, member_id=row[0], move_day="2023-06-01")
            for n, row in enumerate(purchases)
        ],
    )
    offers_df = validated_regional_offers(warehouse, warehouse.articles, TODAY)
    assert rows(offers_df, "member_id", "subclass_id") == [(2, 1), (2, 2)]
    assert validated_regional_offers(
        warehouse, warehouse.articles, TODAY, lapse_months=12
    ).isEmpty()


def test_shadow_audience_ignores_activity_after_as_of_date(build):
    warehouse = build(
        affinity_scores=[{}],
        ticket_lines=[{}],
        loyalty_moves=[dict(move_day="2024-01-11")],
    )
    assert rows(
        audiences.build_shadow_audience(
            warehouse, warehouse.articles, date(2024, 1, 10)
        )
    ) == [(1, 1, "LAPSED")]
    assert audiences.build_shadow_audience(
        warehouse, warehouse.articles, date(2024, 1, 11)
    ).isEmpty()


def test_winback_and_cross_sell_audiences_are_disjoint(medium):
    subclasses_df = audiences.get_campaign_subclasses(medium, medium.campaign_items)
    lapsed_ids = set(
        rows(
            audiences.build_winback_audience(medium, subclasses_df, TODAY), "member_id"
        )
    )
    active_ids = set(
        rows(
            audiences.build_cross_sell_audience(medium, subclasses_df, TODAY),
            "member_id",
        )
    )
    assert lapsed_ids and active_ids and not lapsed_ids & active_ids


def test_audience_is_independent_of_partitioning(small):
    def collect_audience(warehouse):
        subclasses_df = audiences.get_campaign_subclasses(
            warehouse, warehouse.campaign_items
        )
        return rows(
            audiences.build_campaign_audience(
                warehouse, "Flyer", subclasses_df, [(100, 199)], TODAY
            )
        )

    repartitioned_tables = {
        name: getattr(small, name).repartition(7)
        for name in ("loyalty_moves", "affinity_scores")
    }
    assert collect_audience(small) == collect_audience(
        small.replacing(
            ticket_lines=small.ticket_lines.repartition(5), **repartitioned_tables
        )
    )


def test_long_chain_of_shared_contacts_forms_one_household(build):
    ids = random.Random(4).sample(range(10, 10_000), 1000)
    linked_members = [
        dict(member_id=member_id, phone=f"{n // 2}", email=f"{(n + 1) // 2}@x.test")
        for n, member_id in enumerate(ids)
    ]
    households_df = households.assign_households(build(members=linked_members).members)
    assert set(rows(households_df, "group_id", "group_size")) == {(min(ids), 1000)}


def test_placeholder_and_empty_contacts_do_not_link_members(build):
    household_members = [
        dict(member_id=n, phone=" 20 " if n % 2 else "20", email="") for n in range(20)
    ]
    placeholder_phone_members = [
        dict(member_id=100 + n, phone="21", email=None) for n in range(21)
    ]
    email_only_members = [dict(member_id=200, phone=None, email="20")]
    households_df = households.assign_households(
        build(
            members=household_members + placeholder_phone_members + email_only_members
        ).members
    )
    assert rows(households_df, "group_size") == [1] * 22 + [20] * 20
