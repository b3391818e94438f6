"""Build weekly audiences by matching members to a campaign's subclasses.

These functions do not apply the do-not-contact list. To apply it, pass `exclude_opt_outs(warehouse)`.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.contacts import has_contact
from aislewise.functions.dates import months_before
from aislewise.operators.dimensions import (
    StoreCodes,
    get_article_subclasses,
    get_classified_articles,
    filter_by_subclasses,
    filter_listed_articles,
)
from aislewise.operators.households import suppress_opted_out_contacts
from aislewise.operators.joins import collect_subclass_ids
from aislewise.operators.loyalty import (
    bought,
    prefilter_ticket_lines,
    get_recent_visitors,
    filter_region_members,
    get_scored_pairs,
    visits,
)
from aislewise.parallel import run_concurrently
from aislewise.policy import (
    ACTIVE,
    HIGH_SCORE,
    LAPSED,
    REGIONAL_LAPSE_MONTHS,
    TOP_SCORE,
    UNSPECIFIED_SUBCLASS_PATTERN,
)
from aislewise.sources.scratch import Materializer, materialize
from aislewise.sources.warehouse import Warehouse


def exclude_opt_outs(warehouse: Warehouse) -> Warehouse:
    """Return a warehouse with opted-out members removed and their phone numbers and emails suppressed."""
    return warehouse.replacing(
        members=suppress_opted_out_contacts(warehouse.members).where(
            ~F.col("opted_out")
        )
    )


def get_campaign_subclasses(
    warehouse: Warehouse,
    article_list_df: DataFrame,
    code: str = "stat_code",
    exclude_names: Sequence[str] = (),
) -> DataFrame:
    """Return the named subclasses of articles listed by `stat_code` or `sku`, per campaign if the list has campaigns.

    A stat code can cover unrelated variants; use `exclude_names` to filter out articles by name.
    """
    articles_df = get_classified_articles(warehouse).where(
        ~F.col("subclass_name").ilike(UNSPECIFIED_SUBCLASS_PATTERN)
    )
    if exclude_names:
        articles_df = articles_df.where(
            ~F.col("item_name").isin(*exclude_names) | F.col("item_name").isNull()
        )
    subclass_lookup_df = articles_df.select(code, "subclass_id", "subclass_name")
    return (
        filter_listed_articles(subclass_lookup_df, article_list_df, code)
        .drop(code)
        .distinct()
    )


def _with_contacts(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    return df.join(
        warehouse.members.where(has_contact()).select("member_id", "email", "phone"),
        "member_id",
    )


def _select_top_subclass_per_member(
    warehouse: Warehouse, pairs_df: DataFrame
) -> DataFrame:
    """Select each contactable member's top-scoring subclass (lowest ID on ties). `choices` is the candidate count."""
    top_subclass = F.min_by("subclass_id", F.struct(-F.col("score"), "subclass_id"))
    selected_df = pairs_df.groupBy("member_id").agg(
        F.count("*").cast("int").alias("choices"), top_subclass.alias("subclass_id")
    )
    return _with_contacts(warehouse, selected_df).select(
        "member_id", "choices", "email", "phone", "subclass_id"
    )


def get_unpurchased_top_pairs(
    warehouse: Warehouse, subclasses_df: DataFrame, movements_df: DataFrame
) -> DataFrame:
    """Return the top-scored (member, subclass) pairs with no purchase in the given loyalty movements."""
    purchased_df = bought(
        movements_df,
        prefilter_ticket_lines(warehouse, movements_df),
        get_article_subclasses(warehouse, subclasses_df),
        "subclass_id",
    )
    top_pairs_df = filter_by_subclasses(
        get_scored_pairs(warehouse, TOP_SCORE, TOP_SCORE), subclasses_df
    )
    return top_pairs_df.join(purchased_df, ["member_id", "subclass_id"], "left_anti")


def build_winback_audience(
    warehouse: Warehouse,
    subclasses_df: DataFrame,
    as_of: date,
    min_score: int = HIGH_SCORE,
) -> DataFrame:
    """Select members with an affinity for a campaign subclass and no chain visit in the last month.

    Includes members who have never visited. Each member is assigned one subclass.
    """
    candidates_df = _select_top_subclass_per_member(
        warehouse,
        filter_by_subclasses(get_scored_pairs(warehouse, min_score), subclasses_df),
    )
    return filter_lapsed_members(warehouse, candidates_df, as_of, 1)


def build_cross_sell_audience(
    warehouse: Warehouse, subclasses_df: DataFrame, as_of: date
) -> DataFrame:
    """Select last month's visitors with a top-scored campaign subclass not purchased in the chain for three months."""
    pairs_df = get_unpurchased_top_pairs(
        warehouse, subclasses_df, visits(warehouse, months_before(as_of, 3))
    )
    return _select_top_subclass_per_member(warehouse, pairs_df).join(
        get_recent_visitors(warehouse, as_of, 1), "member_id", "left_semi"
    )


def filter_lapsed_members(
    warehouse: Warehouse, members_df: DataFrame, as_of: date, months: int
) -> DataFrame:
    """Filter to members with no visit to any chain store in the last `months` months."""
    return members_df.join(
        get_recent_visitors(warehouse, as_of, months), "member_id", "left_anti"
    )


def get_lapsed_region_members(
    warehouse: Warehouse,
    store_codes: StoreCodes,
    as_of: date,
    lapse_months: int,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return the region's contactable members with no visit to any chain store in the last `lapse_months` months.

    The lapse filter runs first because lapsed members account for few of the tickets used to assign regions.
    """
    lapsed_df = filter_lapsed_members(
        warehouse, warehouse.members.where(has_contact()), as_of, lapse_months
    )
    return _with_contacts(
        warehouse,
        filter_region_members(
            warehouse, lapsed_df, store_codes, as_of, keep=materializer
        ),
    )


def build_regional_winback_audience(
    members_df: DataFrame, subclasses_df: DataFrame
) -> DataFrame:
    """Pair each member with every campaign subclass, since their current preferences are unknown."""
    offers_df = members_df.withColumn(
        "subclass_ids", collect_subclass_ids(subclasses_df)
    )
    return offers_df.select(
        "member_id", F.explode("subclass_ids").alias("subclass_id"), "email", "phone"
    )


def audience_waterfall(tier_dfs: Sequence[DataFrame]) -> DataFrame:
    """Resolve overlaps between ordered tiers. Returns a row per tier and member; `kept` flags the member's first tier."""
    numbered_dfs = [
        tier_df.select("member_id", F.lit(priority).alias("tier"))
        for priority, tier_df in enumerate(tier_dfs, 1)
    ]
    member_tiers_df = (
        reduce(DataFrame.union, numbered_dfs)
        .groupBy("member_id")
        .agg(F.collect_set("tier").alias("tiers"))
    )
    exploded_df = member_tiers_df.select(
        F.explode("tiers").alias("tier"),
        "member_id",
        F.array_min("tiers").alias("first_tier"),
    )
    return exploded_df.withColumn("kept", F.col("tier") == F.col("first_tier"))


def build_campaign_audience(
    warehouse: Warehouse,
    campaign: str,
    subclasses_df: DataFrame,
    store_codes: StoreCodes,
    as_of: date,
    lapse_months: int = REGIONAL_LAPSE_MONTHS,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Build the audience for a campaign launching the day after `as_of`, deduplicating members by tier priority.

    In priority order, the tiers are win-back and cross-sell, with one subclass per member, followed by the region's
    long-lapsed members, who are offered all subclasses.
    """
    single_subclass_array = F.array("subclass_id")
    regional_df, cross_sell_df = run_concurrently(
        warehouse.spark,
        lambda: get_lapsed_region_members(
            warehouse, store_codes, as_of, lapse_months, materializer
        ),
        lambda: materializer(
            build_cross_sell_audience(warehouse, subclasses_df, as_of)
        ),
    )
    tiers = [
        (
            "winback",
            LAPSED,
            build_winback_audience(warehouse, subclasses_df, as_of),
            single_subclass_array,
        ),
        ("cross_sell", ACTIVE, cross_sell_df, single_subclass_array),
        ("regional", LAPSED, regional_df, collect_subclass_ids(subclasses_df)),
    ]
    candidate_dfs = [
        members_df.select(
            "member_id",
            F.lit(priority).alias("place"),
            F.struct(
                F.lit(tier).alias("tier"),
                F.lit(profile).alias("profile"),
                F.size(subclass_ids).alias("offers"),
                "email",
                "phone",
                subclass_ids.alias("subclass_ids"),
            ).alias("entry"),
        )
        for priority, (tier, profile, members_df, subclass_ids) in enumerate(tiers)
    ]
    deduplicated_df = (
        reduce(DataFrame.union, candidate_dfs)
        .groupBy("member_id")
        .agg(F.min_by("entry", "place").alias("entry"))
    )
    launch_date = as_of + timedelta(1)
    return deduplicated_df.select(
        "member_id",
        F.upper(F.lit(campaign)).alias("campaign"),
        F.lit(launch_date).alias("launch_date"),
        "entry.*",
    )


def build_shadow_audience(
    warehouse: Warehouse, subclasses_df: DataFrame, as_of: date
) -> DataFrame:
    """Return the (member, subclass) pairs a campaign would have targeted on `as_of` if it had sent messages.

    Only visits in the month up to `as_of` are used, so the campaign's own effect cannot leak into its audience.
    """
    visits_df = visits(warehouse, months_before(as_of, 1), as_of)
    visitors_df = visits_df.select(
        "member_id", F.lit(ACTIVE).alias("profile")
    ).distinct()
    pairs_df = get_unpurchased_top_pairs(warehouse, subclasses_df, visits_df).select(
        "member_id", "subclass_id"
    )
    return pairs_df.join(visitors_df, "member_id", "left").fillna({"profile": LAPSED})
