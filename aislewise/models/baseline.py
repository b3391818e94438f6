"""Baseline sales model for each (day, store, article) cell, trained on the stored baselines.

On a log scale, a cell's baseline is a chain-wide intercept plus article, store and weekday effects.
The model grows with the assortment, so it is stored as tables and applied with joins.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import clipped_log1p, zero_if_null
from aislewise.functions.dates import Month, day_before
from aislewise.operators.dimensions import get_article_subclasses
from aislewise.operators.joins import join_null_safe
from aislewise.operators.sales import (
    DAILY_SALES_KEYS,
    get_daily_baselines,
    get_ticket_lines,
)
from aislewise.sources.editions import Edition, new_edition
from aislewise.sources.schemas import BASELINES_SCHEMA
from aislewise.sources.scratch import scratch_tables
from aislewise.sources.warehouse import Warehouse

FACTORS = ("item_id", "store_id", "weekday")

# A cell's sample weight decays to 1/2 at this age in days, 1/3 at twice this age, and so on.
HALF_WEIGHT_AGE = 60

# Regularisation: each effect is shrunk toward zero, as if by zero-residual samples with this total weight.
PRIOR_WEIGHT = 0.3


def _with_weekday(cells: DataFrame) -> DataFrame:
    return cells.withColumn("weekday", F.weekday("sale_day"))


def _build_training_cells(warehouse: Warehouse, end_date: date) -> DataFrame:
    weight = 1 / (1 + F.datediff(F.lit(end_date), "sale_day") / HALF_WEIGHT_AGE)
    return _with_weekday(get_daily_baselines(warehouse, None, end_date)).withColumn(
        "weight", weight
    )


def _impute_new_article_effects(warehouse: Warehouse, effects: DataFrame) -> DataFrame:
    """Impute the subclass mean effect for articles that have no stored baseline."""
    articles = effects.join(get_article_subclasses(warehouse), "item_id", "full")
    subclass_means = articles.groupBy("subclass_id").agg(
        F.avg("effect").alias("typical")
    )
    joined = join_null_safe(articles, subclass_means, ["subclass_id"])
    return joined.select("item_id", F.coalesce("effect", "typical").alias("effect"))


def _add_effect(cells: DataFrame, edition: Edition, factor: str) -> DataFrame:
    joined = cells.join(edition.read(f"{factor}_effects"), factor, "left")
    return joined.withColumn("fitted", F.col("fitted") + zero_if_null("effect")).drop(
        "effect"
    )


def predict_baselines(edition: Edition, cells: DataFrame) -> DataFrame:
    """Add `predicted_units` to cells from any month using a stored model. Unknown factor levels get a zero effect."""
    fitted = _with_weekday(cells).withColumn("fitted", F.lit(edition.notes["level"]))
    for factor in FACTORS:
        fitted = _add_effect(fitted, edition, factor)
    return fitted.select(
        *cells.columns,
        F.greatest(F.expm1("fitted"), F.lit(0.0)).alias("predicted_units"),
    )


def fill_missing_baselines(predictions: DataFrame) -> DataFrame:
    """Return a `baselines` table that uses the stored value where present and falls back to the prediction."""
    units = F.coalesce("stored_units", F.col("predicted_units").cast("decimal(28,3)"))
    return predictions.withColumns(
        {"baseline_at": F.col("sale_day"), "baseline_units": units}
    ).to(BASELINES_SCHEMA)


def train_baseline_model(warehouse: Warehouse, month: Month, out: str) -> Edition:
    """Train on the baselines before `month`, then publish the model and predictions for cells with sales in that month.

    The edition notes record the mean absolute error of the model and of always predicting the training mean.
    """
    weight = F.col("weight")
    target = clipped_log1p("baseline")
    with scratch_tables(warehouse.spark) as keep, new_edition(
        warehouse.spark, out
    ) as edition:
        cells = keep(_build_training_cells(warehouse, day_before(month.first)))
        intercept, mean_baseline = cells.agg(
            zero_if_null(F.sum(weight * target) / F.sum(weight)),
            zero_if_null(F.avg("baseline")),
        ).first()
        edition.notes["level"] = round(intercept, 9)
        cells = cells.withColumn("fitted", F.lit(edition.notes["level"]))
        effect = F.round(
            F.sum(weight * (target - F.col("fitted"))) / (F.sum(weight) + PRIOR_WEIGHT),
            9,
        )
        for factor in FACTORS:
            effects = cells.groupBy(factor).agg(effect.alias("effect"))
            if factor == "item_id":
                effects = _impute_new_article_effects(warehouse, effects)
            edition.add({f"{factor}_effects": effects})
            cells = _add_effect(cells, edition, factor)

        sales_keys = (
            get_ticket_lines(warehouse, month.first, month.last)
            .select(*DAILY_SALES_KEYS)
            .distinct()
        )
        stored_baselines = get_daily_baselines(
            warehouse, month.first, month.last
        ).withColumnRenamed("baseline", "stored_units")
        edition.add(
            {
                "predictions": predict_baselines(
                    edition, sales_keys.join(stored_baselines, DAILY_SALES_KEYS, "left")
                )
            }
        )
        metrics = edition.read("predictions").agg(
            F.avg(F.abs(F.col("stored_units") - F.col("predicted_units"))).alias(
                "mean_absolute_error"
            ),
            F.avg(F.abs(F.col("stored_units") - float(mean_baseline))).alias(
                "constant_mean_absolute_error"
            ),
        )
        edition.notes.update(metrics.first().asDict())
    return edition
