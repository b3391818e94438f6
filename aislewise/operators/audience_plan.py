"""Compute audience sizes and overlaps across campaigns before building the audiences."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.contacts import has_contact
from aislewise.functions.dates import months_before
from aislewise.operators.audiences import (
    get_lapsed_region_members,
    get_unpurchased_top_pairs,
)
from aislewise.operators.dimensions import StoreCodes, with_subclass_name
from aislewise.operators.joins import join_null_safe, union_by_name
from aislewise.operators.loyalty import get_scored_pairs, visits
from aislewise.policy import HIGH_SCORE
from aislewise.sources.scratch import Materializer, materialize
from aislewise.sources.warehouse import Warehouse


def calendar_audience_plan(
    warehouse: Warehouse,
    subclasses_df: DataFrame,
    store_codes: StoreCodes,
    as_of: date,
    lapse_periods: Sequence[int],
    materializer: Materializer = materialize,
) -> DataFrame:
    """Count eligible members per campaign, tier and subclass, using the rules of `build_campaign_audience`.

    `subclasses_df` contains campaign and subclass_id. The regional tier is split by the longest of the `lapse_periods`
    (in months) for which a member has been inactive. The other counts are subsets of `eligible`: members with no other
    subclass in the campaign, members also eligible for another campaign, and members who have opted out.
    """
    campaign_subclasses_df = materializer(
        subclasses_df.select("campaign", "subclass_id").distinct()
    )
    recent_visits_df = visits(warehouse, months_before(as_of, max(1, *lapse_periods)))
    last_visits_df = recent_visits_df.groupBy("member_id").agg(
        F.max("move_day").alias("last_visit")
    )
    members_df = materializer(
        warehouse.members.where(has_contact())
        .select("member_id", "opted_out")
        .join(last_visits_df, "member_id", "left")
    )

    def is_lapsed(months: int) -> Column:
        return F.col("last_visit").isNull() | (
            F.col("last_visit") < months_before(as_of, months)
        )

    unpurchased_df = get_unpurchased_top_pairs(
        warehouse, campaign_subclasses_df, visits(warehouse, months_before(as_of, 3))
    )
    affinity_pairs_df = union_by_name(
        get_scored_pairs(warehouse, HIGH_SCORE).join(
            members_df.where(is_lapsed(1)), "member_id"
        ),
        unpurchased_df.join(members_df.where(~is_lapsed(1)), "member_id"),
    )
    personalized_df = (
        join_null_safe(affinity_pairs_df, campaign_subclasses_df, ["subclass_id"])
        .withColumn("tier", F.when(is_lapsed(1), "winback").otherwise("cross_sell"))
        .groupBy("member_id", "opted_out", "campaign", "tier")
        .agg(F.collect_set("subclass_id").alias("choices"))
    )

    # The size of the collected list is bounded by the campaign calendar and the product hierarchy.
    subclass_sets_df = campaign_subclasses_df.groupBy("campaign").agg(
        F.collect_set("subclass_id").alias("choices")
    )
    all_campaigns = subclass_sets_df.agg(
        F.collect_list(F.struct("campaign", "choices"))
    ).scalar()
    lapse_periods_desc = sorted(lapse_periods, reverse=True)
    regional_tier = F.coalesce(
        *(
            F.when(is_lapsed(months), f"regional_{months}")
            for months in lapse_periods_desc
        )
    )
    regional_df = (
        members_df.join(
            get_lapsed_region_members(
                warehouse, store_codes, as_of, min(lapse_periods), materializer
            ),
            "member_id",
        )
        .withColumn("campaigns", all_campaigns)
        .select(
            "member_id", "opted_out", regional_tier.alias("tier"), F.inline("campaigns")
        )
    )

    top_priority_entry = F.min_by(
        F.struct("campaign", "tier", "choices"), F.col("tier").startswith("regional")
    )
    plan_df = (
        personalized_df.unionByName(regional_df)
        .groupBy("member_id", "opted_out", "campaign")
        .agg(top_priority_entry.alias("entry"))
        .groupBy("member_id", "opted_out")
        .agg(F.collect_list("entry").alias("entries"))
        .select(
            "opted_out", (F.size("entries") > 1).alias("elsewhere"), F.inline("entries")
        )
        .withColumn("subclass_id", F.explode("choices"))
        .groupBy("campaign", "tier", "subclass_id")
        .agg(
            F.count("*").alias("eligible"),
            F.count_if(F.size("choices") == 1).alias("sole_choice"),
            F.count_if("elsewhere").alias("also_elsewhere"),
            F.count_if("opted_out").alias("opted_out_members"),
        )
    )
    return with_subclass_name(warehouse, plan_df).select(
        *plan_df.columns[:3], "subclass_name", *plan_df.columns[3:]
    )
