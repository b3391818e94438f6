"""Shared filters and lookups for the store and article dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.policy import CHAIN_BUSINESS_UNIT
from aislewise.sources.warehouse import Warehouse

StoreCodes = Sequence[int | tuple[int, int]]

LABEL_COLUMNS = ("class_id", "class_name", "subclass_name")


def store_code_in(codes: StoreCodes) -> Column:
    """Return a predicate that matches `store_code` against a list of codes and inclusive code ranges."""
    ranges = [(entry, entry) if isinstance(entry, int) else entry for entry in codes]
    return F.col("store_code").isin(
        [code for first, last in ranges for code in range(first, last + 1)]
    )


def get_chain_stores(warehouse: Warehouse) -> DataFrame:
    """Return the stores in the chain's business unit."""
    return warehouse.stores.where(F.col("business_unit") == CHAIN_BUSINESS_UNIT)


def filter_by_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Keep the rows whose `store_id` is in `stores`."""
    return df.join(stores, "store_id", "left_semi")


def with_chain_flag(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add an `in_chain` flag, which is false for non-chain, unknown and null stores."""
    flags = get_chain_stores(warehouse).select(
        "store_id", F.lit(True).alias("in_chain")
    )
    return df.join(flags, "store_id", "left").fillna({"in_chain": False})


def get_classified_articles(warehouse: Warehouse) -> DataFrame:
    """Return the articles assigned to a subclass in the product hierarchy."""
    return warehouse.articles.where("subclass_id IS NOT NULL")


def get_article_subclasses(
    warehouse: Warehouse, subclasses: DataFrame | None = None
) -> DataFrame:
    """Return (item_id, subclass_id) for classified articles, optionally restricted to `subclasses`."""
    pairs = get_classified_articles(warehouse).select("item_id", "subclass_id")
    return pairs if subclasses is None else filter_by_subclasses(pairs, subclasses)


def filter_by_subclasses(df: DataFrame, subclasses: DataFrame) -> DataFrame:
    """Keep the rows whose `subclass_id` is in `subclasses`."""
    return df.join(
        subclasses.select("subclass_id").distinct(), "subclass_id", "left_semi"
    )


def filter_listed_articles(
    articles: DataFrame, article_list: DataFrame, join_key: str
) -> DataFrame:
    """Keep the articles that match `article_list` on `join_key`, ignoring duplicate list entries.

    If the list has a `campaign` column, return one row per article and campaign that lists it.
    """
    if "campaign" in article_list.columns:
        return (
            article_list.select("campaign", join_key)
            .distinct()
            .join(articles, join_key)
        )
    return articles.join(article_list, join_key, "left_semi")


def with_article(warehouse: Warehouse, df: DataFrame, *columns: str) -> DataFrame:
    """Add the given columns from the article dimension, dropping rows with no matching article."""
    return df.join(
        warehouse.articles.select(*dict.fromkeys(["item_id", *columns])), "item_id"
    )


def with_labels(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Append any missing `LABEL_COLUMNS` for display, looked up by subclass. All rows are preserved."""
    missing_columns = [label for label in LABEL_COLUMNS if label not in df.columns]
    first_class = F.min(
        F.when(F.col("class_id").isNotNull(), F.struct("class_id", "class_name"))
    ).alias("class")
    names = (
        get_classified_articles(warehouse)
        .groupBy("subclass_id")
        .agg(first_class, F.min("subclass_name").alias("name"))
    )
    labels = names.selectExpr("subclass_id", "class.*", "name AS subclass_name").select(
        "subclass_id", *missing_columns
    )
    return df.join(labels, "subclass_id", "left").select(*df.columns, *missing_columns)


def with_subclass_name(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add `subclass_name`, using the first spelling in sort order. Subclasses with no articles are dropped."""
    names = (
        get_classified_articles(warehouse)
        .groupBy("subclass_id")
        .agg(F.min("subclass_name").alias("subclass_name"))
    )
    return df.join(names, "subclass_id")
