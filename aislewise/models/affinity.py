"""Member-subclass affinity scores, trained on purchase history.

A logistic regression uses each member's history up to a month before the cutoff to predict their purchases in that
final month. It is trained only on members who shopped in that month, so it measures preference rather than activity,
and a lapsed member can still score high. The model is then applied to the full history, and members are bucketed
into quintiles within each subclass.
"""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import clipped_log1p, total, truncated_ratio
from aislewise.functions.dates import months_before
from aislewise.models.linear import Features, fit
from aislewise.operators.dimensions import (
    get_article_subclasses,
    get_classified_articles,
    filter_listed_articles,
)
from aislewise.operators.joins import join_null_safe, collect_subclass_ids
from aislewise.operators.loyalty import movements, purchases
from aislewise.operators.ranking import with_row_numbers
from aislewise.policy import TOP_SCORE
from aislewise.sources.editions import Edition, new_edition
from aislewise.sources.schemas import AFFINITY_SCORES_SCHEMA
from aislewise.sources.scratch import Materializer, scratch_tables
from aislewise.sources.warehouse import Warehouse

PAIR_KEYS = ["member_id", "subclass_id"]

# Purchases are counted at two points in time: "then" for training and "now" for scoring.
SNAPSHOTS = ("then", "now")

# A member's preference is smoothed toward the chain-wide share, with a prior worth this many purchases.
PRIOR_PURCHASES = 10


def _aggregate_purchase_history(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Count purchases per member and subclass at each snapshot, and flag any purchase on or after the cutoff."""
    day = F.col("move_day")
    lines = warehouse.ticket_lines.join(get_article_subclasses(warehouse), "item_id")
    member_purchases = purchases(
        movements(warehouse).select("ticket_id", "member_id", "move_day"),
        lines,
        "subclass_id",
    )
    return member_purchases.groupBy(*PAIR_KEYS).agg(
        F.count_if(day < months_before(cutoff, 1)).alias("then"),
        F.count_if(day < cutoff).alias("now"),
        F.bool_or(day >= cutoff).alias("bought_later"),
    )


def _build_candidates(history: DataFrame, subclasses: DataFrame) -> DataFrame:
    """Pair each member who has history with each subclass, adding pair, member, subclass and chain purchase counts."""

    def sum_purchases_by(level: str) -> DataFrame:
        return history.groupBy(f"{level}_id").agg(
            *(F.sum(snapshot).alias(f"{level}_{snapshot}") for snapshot in SNAPSHOTS)
        )

    pairs = (
        sum_purchases_by("member")
        .where("member_now > 0")
        .withColumn("subclass_id", collect_subclass_ids(subclasses))
        .withColumn("subclass_id", F.explode("subclass_id"))
        .join(history, PAIR_KEYS, "left")
    )
    enriched = (
        join_null_safe(pairs, sum_purchases_by("subclass"), ["subclass_id"], "left")
        .fillna(0)
        .fillna(False)
    )
    return enriched.withColumns(
        {
            f"chain_{snapshot}": history.agg(total(snapshot)).scalar()
            for snapshot in SNAPSHOTS
        }
    )


def _build_features(snapshot: str) -> Features:
    popularity = (F.col(f"subclass_{snapshot}") + 1) / (F.col(f"chain_{snapshot}") + 1)
    preference = (F.col(snapshot) + popularity * PRIOR_PURCHASES) / (
        F.col(f"member_{snapshot}") + PRIOR_PURCHASES
    )
    return {
        "taste": F.log(preference),
        "popularity": F.log(popularity),
        "purchases": clipped_log1p(snapshot),
    }


def _assign_quintiles(propensities: DataFrame, keep: Materializer) -> DataFrame:
    """Assign quintile scores from 1 to 5 within each subclass, breaking propensity ties by hash."""
    sort_order = [F.col("propensity"), F.xxhash64(*PAIR_KEYS), F.col("member_id")]
    ranked = with_row_numbers(propensities, sort_order, {"place": "subclass_id"}, keep)
    with_counts = join_null_safe(
        ranked, propensities.groupBy("subclass_id").count(), ["subclass_id"]
    )
    return with_counts.withColumn(
        "score",
        (truncated_ratio((F.col("place") - 1) * TOP_SCORE, "count") + 1).cast("int"),
    )


def train_affinity_model(warehouse: Warehouse, cutoff: date, out: str) -> Edition:
    """Score members for the subclasses in the campaign calendar, using their purchases before `cutoff`.

    Publishes `affinity_scores`, a drop-in replacement for the warehouse table, and `outcomes`, which adds whether
    the member bought the subclass on or after the cutoff.
    """
    subclasses = filter_listed_articles(
        get_classified_articles(warehouse),
        warehouse.campaign_items.select("sku"),
        "sku",
    )
    with scratch_tables(warehouse.spark) as keep, new_edition(
        warehouse.spark, out
    ) as edition:
        candidates = keep(
            _build_candidates(
                keep(_aggregate_purchase_history(warehouse, cutoff)), subclasses
            )
        )
        training_pairs = candidates.where(
            "member_then > 0 AND member_now > member_then"
        )
        model = fit(
            training_pairs,
            _build_features("then"),
            F.col("now") > F.col("then"),
            logistic=True,
        )
        features = _build_features("now")
        propensity = model.predict(features) if model.weights else features["taste"]
        scored = _assign_quintiles(
            candidates.select(
                *PAIR_KEYS, "bought_later", propensity.alias("propensity")
            ),
            keep,
        )
        edition.notes["model"] = asdict(model)
        edition.add({"outcomes": scored.select(*PAIR_KEYS, "bought_later", "score")})
        edition.add(
            {
                "affinity_scores": edition.read("outcomes").select(
                    *AFFINITY_SCORES_SCHEMA.names
                )
            }
        )
    return edition
