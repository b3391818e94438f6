"""Forecast unit sales per article and promotional event.

The main predictor is baseline demand: the article's recent daily sales rate, multiplied by the offer's duration and
the share of chain volume it covers. A log-scale regression estimates the uplift from promotions and discounts.
"""

from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import (
    UNITS_SUM_TYPE,
    fixed_point_sum,
    clipped_log1p,
    zero_if_null,
    safe_divide,
)
from aislewise.models.linear import Features, LinearModel, fit
from aislewise.operators.dimensions import with_article
from aislewise.operators.joins import join_null_safe
from aislewise.operators.sales import daily_sales_by_event
from aislewise.policy import REPORTED_OFFER_TYPES
from aislewise.sources.editions import Edition, new_edition
from aislewise.sources.scratch import Materializer, lazily, scratch_tables
from aislewise.sources.warehouse import Warehouse

OFFER_KEYS = ["event_id", "item_id"]

# Lookback windows, in whole weeks, for an article's sales rate.
LOOKBACK_WEEKS = (4, 13, 52)

# Cap log-scale predictions so that exponentiation cannot overflow to infinity.
MAX_LOG_UNITS = 50.0


def _build_features() -> Features:
    baseline_features = {
        f"expected_{weeks}": clipped_log1p(
            safe_divide(f"units_{weeks}", 7 * weeks) * F.col("chain_days")
        )
        for weeks in LOOKBACK_WEEKS
    }
    type_indicators = {
        f"type_{code}": F.col("offer_type").eqNullSafe(code).cast("int")
        for code in REPORTED_OFFER_TYPES
    }
    discount = F.least(
        F.greatest(1 - safe_divide("offer_price", "usual_price"), F.lit(0.0)),
        F.lit(1.0),
    )
    return {
        **baseline_features,
        **type_indicators,
        "chain_days": clipped_log1p("chain_days"),
        "discount": discount,
    }


def _aggregate_offers(
    promotions_df: DataFrame, store_volume_df: DataFrame
) -> DataFrame:
    """Aggregate offer terms per event and article. `chain_days` is the duration weighted by share of chain volume."""
    duration_days = F.datediff("end_date", "start_date") + 1
    grouped_offers = join_null_safe(
        promotions_df, store_volume_df, ["store_id"], "left"
    ).groupBy(*OFFER_KEYS)
    return grouped_offers.agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.min("offer_price").alias("offer_price"),
        F.min("offer_type").alias("offer_type"),
        F.sum(F.col("store_lines").cast("double") * duration_days).alias("reach"),
    ).withColumn(
        "chain_days",
        safe_divide("reach", store_volume_df.agg(F.sum("store_lines")).scalar()),
    )


def build_offer_features(
    warehouse: Warehouse, cutoff: date, materializer: Materializer = lazily
) -> DataFrame:
    """Return `actual_units` per event and article, with sales history from before both its start and `cutoff`."""
    promotions_df = warehouse.promotions.where("start_date <= end_date")
    pre_cutoff_df = warehouse.ticket_lines.where(F.col("sale_day") < cutoff)
    store_volume_df = materializer(
        pre_cutoff_df.groupBy("store_id").agg(F.count("*").alias("store_lines"))
    )
    offers_df = materializer(
        with_article(warehouse, _aggregate_offers(promotions_df, store_volume_df))
    )

    def to_week_offset(day: Column | str) -> Column:
        return F.floor(F.datediff(day, F.lit(cutoff)) / 7)

    def to_time_bin(week_offset: Column) -> Column:
        return F.floor(week_offset / max(LOOKBACK_WEEKS))

    # Binned range join: a lookback spans at most two bins, which bounds fan-out per offer for any length of history.
    anchor_week = to_week_offset(F.least("start_date", F.lit(cutoff)))
    binned_offers_df = offers_df.withColumn(
        "era",
        F.explode(
            F.sequence(
                to_time_bin(anchor_week - max(LOOKBACK_WEEKS)),
                to_time_bin(anchor_week - 1),
            )
        ),
    )
    lag_weeks = anchor_week - F.col("week")
    history_df = (
        pre_cutoff_df.groupBy("item_id", to_week_offset("sale_day").alias("week"))
        .agg(
            fixed_point_sum("units", 3).alias("units"),
            fixed_point_sum("gross_amount", 2).alias("gross"),
        )
        .withColumn("era", to_time_bin(F.col("week")))
        .join(binned_offers_df, ["item_id", "era"])
        .where(lag_weeks.between(1, max(LOOKBACK_WEEKS)))
        .groupBy(*OFFER_KEYS)
        .agg(
            *(
                F.sum(F.when(lag_weeks <= weeks, F.col("units"))).alias(
                    f"units_{weeks}"
                )
                for weeks in LOOKBACK_WEEKS
            ),
            safe_divide(F.sum("gross"), F.sum("units")).alias("usual_price"),
        )
    )
    daily_sales_df = daily_sales_by_event(
        warehouse.ticket_lines, promotions_df, "units"
    )
    actuals_df = daily_sales_df.groupBy(*OFFER_KEYS).agg(
        F.sum("units").cast(UNITS_SUM_TYPE).alias("actual_units")
    )
    features_df = offers_df.join(actuals_df, OFFER_KEYS, "left").join(
        history_df, OFFER_KEYS, "left"
    )
    return features_df.withColumn("actual_units", zero_if_null("actual_units"))


def _predicted_units(model: LinearModel) -> Column:
    log_units = F.least(
        F.greatest(model.predict(_build_features()), F.lit(0.0)), F.lit(MAX_LOG_UNITS)
    )
    return F.expm1(log_units).alias("predicted_units")


def forecast_upcoming(warehouse: Warehouse, edition: Edition, as_of: date) -> DataFrame:
    """Forecast units for offers starting after `as_of`, using a saved model."""
    upcoming_df = build_offer_features(warehouse, as_of).where(
        F.col("start_date") > as_of
    )
    return upcoming_df.select(
        *OFFER_KEYS,
        "start_date",
        "end_date",
        _predicted_units(LinearModel(**edition.notes["model"])),
    )


def train_promo_units_model(
    warehouse: Warehouse, cutoff: date, as_of: date, out: str
) -> Edition:
    """Train on offers that ended before `cutoff`, and evaluate on those that ran between `cutoff` and `as_of`.

    The edition's `notes` store the model, the RMSE and the standard deviation of the actuals, both on a log scale.
    """
    label = clipped_log1p("actual_units")
    with scratch_tables(warehouse.spark) as materializer, new_edition(
        warehouse.spark, out
    ) as edition:
        offers_df = materializer(build_offer_features(warehouse, cutoff, materializer))
        model = fit(
            offers_df.where(F.col("end_date") < cutoff), _build_features(), label
        )
        holdout_df = offers_df.where(
            (F.col("start_date") >= cutoff) & (F.col("end_date") <= as_of)
        )
        edition.add(
            {
                "predictions": holdout_df.select(
                    *OFFER_KEYS, "actual_units", _predicted_units(model)
                )
            }
        )
        metrics_df = edition.read("predictions").agg(
            F.sqrt(F.avg((clipped_log1p("predicted_units") - label) ** 2)).alias(
                "log_error"
            ),
            F.stddev_pop(label).alias("log_spread"),
        )
        edition.notes.update(model=asdict(model), **metrics_df.first().asDict())
    return edition
