"""Propensity model for whether a targeted member will visit the chain during the campaign week."""

from dataclasses import asdict
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import clipped_log1p, zero_if_null
from aislewise.models.linear import Features, LinearModel, fit
from aislewise.operators.loyalty import get_scored_pairs, visit_days, visits
from aislewise.operators.measurement import in_window
from aislewise.policy import CAMPAIGN_DAYS
from aislewise.sources.editions import Edition, new_edition
from aislewise.sources.scratch import scratch_tables
from aislewise.sources.warehouse import Warehouse

EXPOSURE_KEYS = ["campaign", "launch_date", "member_id"]

# Lookback windows, in days before launch, for counting visit days.
LOOKBACK_DAYS = (7, 28, 91, 364)

# Cap on recency, also used as the default for members with no prior visits.
MAX_RECENCY_DAYS = 730


def _build_features() -> Features:
    visit_features = {
        f"visits_{days}": clipped_log1p(f"visits_{days}") for days in LOOKBACK_DAYS
    }
    return {
        **visit_features,
        "days_away": clipped_log1p("days_away"),
        "score": zero_if_null("score"),
    }


def build_exposure_features(warehouse: Warehouse, audience_df: DataFrame) -> DataFrame:
    """Build pre-launch visit features and the `returned` label per campaign, launch date and member."""

    def count_visits_within(days: int) -> Column:
        return zero_if_null(
            F.array_size(F.filter("ages", lambda lag: lag <= days))
        ).alias(f"visits_{days}")

    exposures_df = (
        audience_df.select(*EXPOSURE_KEYS, "subclass_id")
        .distinct()
        .join(get_scored_pairs(warehouse, 1), ["member_id", "subclass_id"], "left")
        .groupBy(*EXPOSURE_KEYS)
        .agg(F.max("score").alias("score"))
    )
    days_before_launch = F.filter(
        F.transform("days", lambda day: F.datediff("launch_date", day)),
        lambda lag: lag > 0,
    )
    has_returned = F.exists(
        "days", lambda day: in_window(day, "launch_date", CAMPAIGN_DAYS)
    )
    return (
        exposures_df.join(visit_days(visits(warehouse)), "member_id", "left")
        .withColumn("ages", days_before_launch)
        .select(
            *EXPOSURE_KEYS,
            has_returned.eqNullSafe(True).alias("returned"),
            "score",
            F.least(F.array_min("ages"), F.lit(MAX_RECENCY_DAYS)).alias("days_away"),
            *map(count_visits_within, LOOKBACK_DAYS),
        )
    )


def _score_exposures(exposures_df: DataFrame, model: LinearModel) -> DataFrame:
    return exposures_df.select(
        *EXPOSURE_KEYS,
        "returned",
        model.predict(_build_features()).alias("probability"),
    )


def area_under_roc(predictions_df: DataFrame) -> float:
    """Compute ROC AUC from `probability` and `label`, using every distinct probability as a threshold."""
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(predictions_df)


def score_audience(
    warehouse: Warehouse, edition: Edition, audience_df: DataFrame
) -> DataFrame:
    """Score an audience, such as next week's, with a saved model. The input uses the audience log schema."""
    model = LinearModel(**edition.notes["model"])
    return _score_exposures(
        build_exposure_features(warehouse, audience_df), model
    ).drop("returned")


def train_response_model(warehouse: Warehouse, cutoff: date, out: str) -> Edition:
    """Train on campaigns whose week ended before `cutoff`, and score those launched on or after it.

    The edition's `notes` store the model and, if both classes are present, the ROC AUC for the scored campaigns.
    """
    with scratch_tables(warehouse.spark) as materializer, new_edition(
        warehouse.spark, out
    ) as edition:
        exposures_df = materializer(
            build_exposure_features(warehouse, warehouse.audience_log)
        )
        train_df = exposures_df.where(
            F.col("launch_date") <= cutoff - timedelta(CAMPAIGN_DAYS)
        )
        model = fit(train_df, _build_features(), F.col("returned"), logistic=True)
        edition.add(
            {
                "predictions": _score_exposures(
                    exposures_df.where(F.col("launch_date") >= cutoff), model
                )
            }
        )

        predictions_df = edition.read("predictions").select(
            "probability", F.col("returned").cast("double").alias("label")
        )
        predicted_rate, observed_rate = predictions_df.agg(
            F.avg("probability"), F.avg("label")
        ).first()
        edition.notes.update(
            model=asdict(model),
            mean_probability=predicted_rate,
            returned_share=observed_rate,
        )
        if observed_rate is not None and 0 < observed_rate < 1:
            edition.notes["area_under_roc"] = area_under_roc(predictions_df)
    return edition
