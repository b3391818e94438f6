"""Queries that train a model on historical data, save it and return its predictions for a later period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.dates import months_before
from aislewise.models import affinity, baseline, clusters, promo_units, response
from aislewise.queries.settings import LAST_YEAR, REPORT_DATE, REPORT_MONTH
from aislewise.sources.scratch import new_scratch_path
from aislewise.sources.warehouse import Warehouse

# The response model is evaluated on campaigns from the last two weeks.
RESPONSE_CUTOFF = date(2024, 3, 7)


def member_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment last year's members into five clusters by recency, frequency and spend."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    out_dir = new_scratch_path(spark, "clusters")
    return clusters.train_member_clusters(warehouse, LAST_YEAR, out_dir).read(
        "member_clusters"
    )


def affinity_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on data up to a month ago and return member-subclass affinity scores with subsequent purchase outcomes."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    out_dir = new_scratch_path(spark, "affinity_model")
    return affinity.train_affinity_model(
        warehouse, months_before(REPORT_DATE, 1), out_dir
    ).read("outcomes")


def baseline_units_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and stored baselines for each article, store and day with sales in the report month."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    out_dir = new_scratch_path(spark, "baseline_model")
    return baseline.train_baseline_model(warehouse, REPORT_MONTH, out_dir).read(
        "predictions"
    )


def promo_units_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual units for offers that have run since the start of the report month."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    out_dir = new_scratch_path(spark, "promo_units_model")
    return promo_units.train_promo_units_model(
        warehouse, REPORT_MONTH.first, REPORT_DATE, out_dir
    ).read("predictions")


def campaign_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each targeted member's predicted visit probability and actual outcome for the latest campaigns."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    out_dir = new_scratch_path(spark, "response_model")
    return response.train_response_model(warehouse, RESPONSE_CUTOFF, out_dir).read(
        "predictions"
    )
