"""Build seven member segments, with contact lists and size summaries, from a list of featured items."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators import segments
from aislewise.operators.dimensions import with_subclass_name
from aislewise.operators.items import item_lookup
from aislewise.operators.quality import count_duplicate_keys
from aislewise.operators.segments import (
    BRAND_SEGMENT_COLUMNS,
    CHAT_CONTACT_COLUMNS,
    FeaturedShoppers,
)
from aislewise.sources.contact_lists import partitioned_export
from aislewise.sources.csv_files import ListInput, resolve_list_input
from aislewise.sources.editions import Edition, new_edition
from aislewise.sources.schemas import SKU_FILE_SCHEMA
from aislewise.sources.scratch import scratch_tables
from aislewise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ARTICLE_LABELS = [
    "item_id",
    "sku",
    "item_name",
    "brand_name",
    "subclass_id",
    "subclass_name",
]
LIST_FIELDS = [*BRAND_SEGMENT_COLUMNS, *CHAT_CONTACT_COLUMNS, "email"]


def article_segments(shoppers: FeaturedShoppers) -> dict[str, DataFrame]:
    """Return the three item-level segments, keyed by name."""
    return {
        "item_buyers": segments.item_buyers(shoppers),
        "subclass_only": segments.subclass_not_item(shoppers),
        "subclass_only_scored": segments.subclass_not_item_scored(shoppers),
    }


def subclass_segments(shoppers: FeaturedShoppers) -> dict[str, DataFrame]:
    """Return the four segments built per featured subclass and brand, keyed by name."""
    return {
        "non_buyers_any": segments.scored_non_buyers(shoppers, "any"),
        "non_buyers_chat": segments.scored_non_buyers(shoppers, "chat"),
        "subclass_not_brand": segments.subclass_not_brand(shoppers),
        "lapsed_high_score": segments.lapsed_high_score(shoppers),
    }


def _add_featured_articles(
    edition: Edition, warehouse: Warehouse, skus_df: DataFrame
) -> DataFrame:
    """Write and return the items matching the SKUs. Report unmatched SKUs, which are common in manual lists."""
    matched_df = item_lookup(warehouse, skus_df)
    edition.add(
        {
            "featured": matched_df,
            "unmatched_skus": skus_df.distinct().join(matched_df, "sku", "left_anti"),
        }
    )
    unmatched_count = edition.row_counts["unmatched_skus"]
    edition.notes["lookup_complete"] = unmatched_count == 0
    if unmatched_count:
        log.warning(
            "%d listed codes match no article; see %s",
            unmatched_count,
            edition.path("unmatched_skus"),
        )
    return edition.read("featured")


def build_featured_audiences(
    warehouse: Warehouse, skus: ListInput, as_of: date, out: str
) -> Edition:
    """Publish the seven segments for the given SKUs, two sets of contact lists and the size summaries.

    `repeated_keys` reports duplicate keys, where a member would get multiple messages about one item or subclass.
    """
    spark = warehouse.spark
    with scratch_tables(spark) as materializer, new_edition(spark, out) as edition:
        featured_df = _add_featured_articles(
            edition, warehouse, resolve_list_input(spark, skus, SKU_FILE_SCHEMA)
        )
        shoppers = FeaturedShoppers(warehouse, featured_df, as_of, materializer)
        segments_by_key = {
            "item_id": article_segments(shoppers),
            "subclass_id": subclass_segments(shoppers),
        }
        edition.add(segments_by_key["item_id"] | segments_by_key["subclass_id"])

        written_segments = {
            key: {name: edition.read(name) for name in group}
            for key, group in segments_by_key.items()
        }
        duplicate_counts = [
            count_duplicate_keys(df, ["member_id", key]).select(
                F.lit(name).alias("segment"), "*"
            )
            for key, group in written_segments.items()
            for name, df in group.items()
        ]
        item_dfs = written_segments["item_id"]
        subclass_dfs = written_segments["subclass_id"]
        non_buyers_df = with_subclass_name(warehouse, subclass_dfs["non_buyers_any"])
        edition.add(
            {
                "article_sizes": segments.audience_sizes(
                    featured_df.select(*ARTICLE_LABELS), item_dfs, "item_id"
                ),
                "subclass_sizes": segments.audience_sizes(
                    shoppers.subclasses, subclass_dfs, "subclass_id", "left"
                ),
                "repeated_keys": reduce(DataFrame.union, duplicate_counts),
                **partitioned_export(
                    "non_buyer_lists",
                    non_buyers_df,
                    ["subclass_id", "subclass_name"],
                    LIST_FIELDS,
                ),
                **partitioned_export(
                    "lapsed_list", subclass_dfs["lapsed_high_score"], [], LIST_FIELDS
                ),
            }
        )
    return edition
