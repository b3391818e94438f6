"""Member segments for a list of featured articles: existing buyers, cross-sell targets and prospects."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.contacts import (
    has_contact,
    has_usable_name,
    masked_document,
    is_chat_reachable,
)
from aislewise.functions.dates import months_before
from aislewise.operators.dimensions import get_article_subclasses, filter_by_subclasses
from aislewise.operators.loyalty import (
    bought,
    prefilter_ticket_lines,
    movements,
    get_recent_visitors,
    get_scored_pairs,
)
from aislewise.policy import HIGH_SCORE, TOP_SCORE
from aislewise.sources.scratch import Materializer, materialize
from aislewise.sources.warehouse import Warehouse

MEMBER_SUBCLASS_KEYS = ["member_id", "subclass_id"]
ARTICLE_SEGMENT_COLUMNS = ["item_id", "member_id", "sku", "subclass_id", "brand_name"]
BRAND_SEGMENT_COLUMNS = ["subclass_id", "brand_name", "member_id"]
CHAT_CONTACT_COLUMNS = ["doc_type", "doc_number", "masked_doc", "phone"]

# Minimum affinity score, per channel, for targeting a member who doesn't buy the subclass.
MIN_SCORE_BY_CHANNEL = {"any": TOP_SCORE, "chat": HIGH_SCORE}


def reachable_members(warehouse: Warehouse, channel: str = "any") -> DataFrame:
    """Return members who have not opted out and have a usable name and contact details for the channel.

    Contact details that must not be used are set to null: the phone of members who declined chat,
    and the email when `channel` is "chat".
    """
    if channel not in MIN_SCORE_BY_CHANNEL:
        raise ValueError(
            f"channel must be one of {list(MIN_SCORE_BY_CHANNEL)}, not {channel!r}"
        )
    is_chat = channel == "chat"
    is_eligible = (
        ~F.col("opted_out")
        & has_usable_name()
        & (is_chat_reachable() if is_chat else has_contact())
    )
    return warehouse.members.where(is_eligible).select(
        "member_id",
        "doc_type",
        "doc_number",
        masked_document().alias("masked_doc"),
        F.when(~F.col("has_chat").eqNullSafe(False), F.col("phone")).alias("phone"),
        F.when(F.lit(not is_chat), F.col("email")).alias("email"),
        "has_chat",
        is_chat_reachable().alias("by_chat"),
    )


@dataclass(frozen=True)
class FeaturedShoppers:
    """Last month's purchases, in any store, related to the `featured` articles returned by `item_lookup`.

    Each DataFrame keeps only the attribute its segments filter on, so even a high-volume house card has few rows.
    """

    warehouse: Warehouse
    featured: DataFrame
    as_of: date
    keep: Materializer = materialize

    @cached_property
    def purchases(self) -> DataFrame:
        """Last month's purchases of featured articles, subclasses or brands. All segments share this one sales scan.

        `item_id`, `subclass_id` and `brand_name` are each null unless that value is featured.
        """
        column_mapping = {
            f"featured_{column}": column
            for column in ("item_id", "subclass_id", "brand_name")
        }
        featured_items = self.featured.selectExpr(
            "item_id", "item_id AS featured_item_id"
        ).distinct()
        # Featured subclasses and brands are few, and each may cover a large share of articles, which would skew a join.
        featured_sets = self.featured.agg(
            F.expr(
                "struct(collect_set(subclass_id) ids, collect_set(brand_name) names)"
            )
        )
        articles = (
            self.warehouse.articles.withColumn("listed", featured_sets.scalar())
            .selectExpr(
                "item_id",
                "if(array_contains(listed.ids, subclass_id), subclass_id, NULL) AS featured_subclass_id",
                "if(array_contains(listed.names, brand_name), brand_name, NULL) AS featured_brand_name",
                "brand_name IS NOT NULL AS branded",
            )
            .join(featured_items, "item_id", "left")
        )
        moves = movements(self.warehouse, months_before(self.as_of, 1))
        matching_articles = articles.dropna("all", subset=list(column_mapping))
        member_purchases = bought(
            moves,
            prefilter_ticket_lines(self.warehouse, moves),
            matching_articles,
            *column_mapping,
            "branded",
        )
        return self.keep(member_purchases.withColumnsRenamed(column_mapping))

    def _bought(self, *columns: str) -> DataFrame:
        return (
            self.purchases.select("member_id", *columns)
            .where(F.col(columns[0]).isNotNull())
            .distinct()
        )

    @cached_property
    def subclasses(self) -> DataFrame:
        """Distinct subclass_id values of the featured articles."""
        return self.featured.select("subclass_id").distinct()

    @cached_property
    def brands(self) -> DataFrame:
        """Distinct (subclass_id, brand_name) pairs of the featured articles."""
        return self.featured.select("subclass_id", "brand_name").distinct()

    @cached_property
    def item_purchases(self) -> DataFrame:
        """Distinct (member_id, item_id) pairs for purchases of featured articles."""
        return self._bought("item_id")

    @cached_property
    def subclass_purchases(self) -> DataFrame:
        """Distinct (member_id, subclass_id, branded) rows for purchases in featured subclasses."""
        return self._bought("subclass_id", "branded")

    @cached_property
    def brand_purchases(self) -> DataFrame:
        """Distinct (member_id, brand_name) pairs for purchases of featured brands in any subclass."""
        return self._bought("brand_name")

    def scores(self, min_score: int) -> DataFrame:
        """Return member affinity scores of at least `min_score` for the featured subclasses."""
        return filter_by_subclasses(
            get_scored_pairs(self.warehouse, min_score), self.featured
        )

    def reachable(self, df: DataFrame, channel: str) -> DataFrame:
        """Filter `df` to members reachable on the channel and add their contact details."""
        return df.join(reachable_members(self.warehouse, channel), "member_id")


def item_buyers(shoppers: FeaturedShoppers) -> DataFrame:
    """For each featured article, return the chat-reachable members who already buy it."""
    buyers = shoppers.reachable(shoppers.item_purchases, "chat")
    return buyers.join(shoppers.featured, "item_id").select(
        *ARTICLE_SEGMENT_COLUMNS, *CHAT_CONTACT_COLUMNS
    )


def subclass_not_item(
    shoppers: FeaturedShoppers, min_score: int = HIGH_SCORE
) -> DataFrame:
    """For each featured article, return chat-reachable non-buyers who buy another branded article in its subclass."""
    buyers = shoppers.subclass_purchases.where("branded").join(
        shoppers.scores(min_score), MEMBER_SUBCLASS_KEYS, "left"
    )
    return (
        shoppers.reachable(buyers, "chat")
        .join(shoppers.featured, "subclass_id")
        .join(shoppers.item_purchases, ["member_id", "item_id"], "left_anti")
        .select(
            *ARTICLE_SEGMENT_COLUMNS,
            F.col("score").isNotNull().alias("high_score"),
            *CHAT_CONTACT_COLUMNS,
        )
    )


def subclass_not_item_scored(
    shoppers: FeaturedShoppers, min_score: int = HIGH_SCORE
) -> DataFrame:
    """Filter `subclass_not_item` to members with a high affinity score for the subclass."""
    return subclass_not_item(shoppers, min_score).where("high_score").drop("high_score")


def subclass_not_brand(shoppers: FeaturedShoppers) -> DataFrame:
    """For each featured subclass and brand, return chat-reachable members who buy other brands in the subclass.

    Members who buy the featured brand in any subclass are excluded.
    """
    return (
        shoppers.reachable(shoppers.subclass_purchases.where("branded"), "chat")
        .join(shoppers.brands, "subclass_id")
        .join(shoppers.brand_purchases, ["member_id", "brand_name"], "left_anti")
        .select(*BRAND_SEGMENT_COLUMNS, *CHAT_CONTACT_COLUMNS)
    )


def scored_non_buyers(
    shoppers: FeaturedShoppers, channel: str, min_score: int | None = None
) -> DataFrame:
    """For each featured subclass and brand, return high-affinity members who didn't buy the subclass last month.

    Only reachable members who visited in the last three months are included.
    """
    prospects = (
        shoppers.scores(
            MIN_SCORE_BY_CHANNEL[channel] if min_score is None else min_score
        )
        .join(shoppers.subclass_purchases, MEMBER_SUBCLASS_KEYS, "left_anti")
        .join(
            get_recent_visitors(shoppers.warehouse, shoppers.as_of, 3),
            "member_id",
            "left_semi",
        )
    )
    reachable = shoppers.reachable(prospects, channel)
    return reachable.join(shoppers.brands, "subclass_id").select(
        *BRAND_SEGMENT_COLUMNS, *CHAT_CONTACT_COLUMNS, "email"
    )


def lapsed_high_score(shoppers: FeaturedShoppers) -> DataFrame:
    """For each featured subclass and brand, return top-affinity, chat-enabled members with no visit in a month."""
    recent_visitors = get_recent_visitors(shoppers.warehouse, shoppers.as_of, 1)
    lapsed = shoppers.scores(TOP_SCORE).join(recent_visitors, "member_id", "left_anti")
    reachable = shoppers.reachable(lapsed, "any").where("has_chat")
    return reachable.join(shoppers.brands, "subclass_id").select(
        *BRAND_SEGMENT_COLUMNS, *CHAT_CONTACT_COLUMNS, "email"
    )


def audience_sizes(
    dimension_df: DataFrame,
    segments: Mapping[str, DataFrame],
    join_key: str,
    how: str = "inner",
) -> DataFrame:
    """Add one distinct member count column per segment to `dimension_df`.

    Keys missing from any segment are dropped, unless `how` is "left", which keeps them with a count of 0.
    """
    tagged_dfs = [
        df.select(join_key, "member_id", F.lit(name).alias("segment"))
        for name, df in segments.items()
    ]
    count_exprs = [
        F.count_if(F.col("segment") == name).alias(name) for name in segments
    ]
    sizes = (
        reduce(DataFrame.union, tagged_dfs)
        .distinct()
        .groupBy(join_key)
        .agg(*count_exprs)
    )
    if how == "inner":
        sizes = sizes.where(F.array_min(F.array(*segments)) > 0)
    return dimension_df.join(sizes, join_key, how).fillna(0, list(segments))


def subclass_reach_funnel(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Count active members, buyers, prospects (high-affinity non-buyers) and prospects by channel per subclass."""
    subclasses = get_article_subclasses(warehouse)
    active_members = get_recent_visitors(warehouse, as_of, 3)
    channel_flags = warehouse.members.where(~F.col("opted_out")).select(
        "member_id",
        F.col("email").isNotNull().alias("by_email"),
        F.col("phone").isNotNull().alias("by_phone"),
    )
    moves = movements(warehouse, months_before(as_of, 1))
    buyers = bought(
        moves, prefilter_ticket_lines(warehouse, moves), subclasses, "subclass_id"
    )
    is_prospect = F.col("buys").isNull()
    counts = (
        buyers.withColumn("buys", F.lit(True))
        .join(get_scored_pairs(warehouse, HIGH_SCORE), MEMBER_SUBCLASS_KEYS, "full")
        .join(active_members.join(channel_flags, "member_id", "left"), "member_id")
        .groupBy("subclass_id")
        .agg(
            F.count("buys").alias("buyers"),
            F.count_if(is_prospect).alias("prospects"),
            F.count_if(is_prospect & F.col("by_email")).alias("prospects_email"),
            F.count_if(is_prospect & F.col("by_phone")).alias("prospects_phone"),
        )
    )
    funnel = (
        subclasses.select("subclass_id")
        .distinct()
        .withColumn("active_members", active_members.agg(F.count("*")).scalar())
    )
    return funnel.join(counts, "subclass_id", "left").fillna(0)
