"""Tests that compare sketches with exact results and evaluate models on held-out data."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislewise import Month, Warehouse
from aislewise.models import affinity, baseline, clusters, promo_units, response
from aislewise.models.linear import fit
from aislewise.operators import sketches, uplift
from aislewise.operators.promotions import PromoMonth
from aislewise.plans.sales_loads import publish_buyer_sketches
from aislewise.queries.members import MEMBER_RFM_SQL
from aislewise.queries.sql_parts import PURCHASES_CTE, VISITS_CTE
from aislewise.sources.editions import current_edition
from tests.support import TODAY, to_multiset, rows, run_sql

FEBRUARY = Month(2024, 2)


@pytest.fixture(scope="module")
def exact(data_root):
    """Return a function that fetches a SQL query's rows from a generated warehouse (medium by default)."""
    return lambda sql, scale="sf0.01": run_sql(data_root / scale, sql)[1]


def test_sketches_estimate_distinct_buyers_by_month_and_month_range(
    spark, data_root, exact, tmp_path
):
    large_dir = data_root / "sf0.1"
    sketches_df = publish_buyer_sketches(
        Warehouse.from_folder(spark, str(large_dir)), str(tmp_path)
    ).read("buyer_sketches")
    winter_df = sketches.estimate_buyers_between(
        sketches_df, Month(2023, 12), FEBRUARY
    ).withColumn("period", F.lit("winter"))
    estimates = {
        row[:2]: row[2]
        for row in rows(
            sketches.estimate_buyers_by_period(sketches_df).unionByName(winter_df)
        )
    }
    exact_counts = exact(
        f"""
        WITH {PURCHASES_CTE}
        SELECT subclass_id, period, count(DISTINCT member_id)
        FROM (SELECT *, unnest([strftime(move_day, '%Y-%m'), 'all',
                                if(move_day BETWEEN '2023-12-01' AND '2024-02-29', 'winter', NULL)]) AS period
              FROM purchases)
        WHERE subclass_id IS NOT NULL AND period IS NOT NULL GROUP BY 1, 2""",
        "sf0.1",
    )
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact_counts}, rel=0.03, abs=1
    )


def test_basket_quantile_rank_error_is_within_half_a_percent(spark, data_root, exact):
    large_dir = data_root / "sf0.1"
    groups = exact(
        """
        SELECT period, loyalty, list(value ORDER BY value)
        FROM (SELECT strftime(min(sale_day), '%Y-%m') AS period, sum(net_amount)::DOUBLE AS value,
                     coalesce(ticket_id IN (SELECT ticket_id FROM loyalty_moves), false) AS loyalty
              FROM ticket_lines GROUP BY ticket_id)
        WHERE value IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""",
        "sf0.1",
    )
    estimates = rows(
        sketches.approx_basket_quantiles(Warehouse.from_folder(spark, str(large_dir)))
    )
    for row, (period, loyalty, values) in zip(estimates, groups, strict=True):
        assert row[:3] == (period, loyalty, len(values))
        for estimate, quantile in zip(
            row[3:], sketches.BASKET_QUANTILES.values(), strict=True
        ):
            low = math.floor((quantile - 0.005) * len(values))
            high = math.ceil((quantile + 0.005) * len(values))
            assert (
                values[max(low - 1, 0)]
                <= estimate
                <= values[min(high, len(values) - 1)]
            )


def test_regression_recovers_coefficients_and_handles_degenerate_input(spark):
    train_df = spark.range(200)
    features = {"x": F.col("id"), "constant": F.lit(1)}
    model = fit(train_df, features, F.col("id") * 2 + 3)
    assert (model.intercept, model.weights) == (
        pytest.approx(3, abs=0.01),
        {"x": pytest.approx(2, abs=0.001)},
    )
    assert fit(train_df, features, F.lit(7)).intercept == 7
    empty_model = fit(spark.range(0), features, F.lit(True), logistic=True)
    assert train_df.select(empty_model.predict(features)).first()[0] == 0.5


def test_clusters_are_compact_and_reproducible_from_saved_model(
    spark, medium, exact, tmp_path
):
    clustered_df = clusters.train_member_clusters(medium, 2023, str(tmp_path)).read(
        "member_clusters"
    )
    assert to_multiset(row[:4] for row in clustered_df.collect()) == to_multiset(
        row[:4] for row in exact(MEMBER_RFM_SQL)
    )

    members_pdf = clustered_df.toPandas()
    points = np.log1p(
        members_pdf[list(clusters.RFM_COLUMNS)].astype(float).clip(lower=0)
    )
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(members_pdf.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == members_pdf.cluster).mean() >= 0.98
    assert (
        distances[members_pdf.index, members_pdf.cluster].sum()
        <= 0.3 * (points.to_numpy() ** 2).sum()
    )

    model = clusters.ClusterModel.from_edition(current_edition(spark, str(tmp_path)))
    assert rows(model.assign(clustered_df.drop("cluster"))) == rows(clustered_df)


def test_affinity_scores_are_balanced_and_predictive_without_leakage(
    medium, exact, tmp_path
):
    cutoff = date(2024, 2, 20)
    edition = affinity.train_affinity_model(medium, cutoff, f"{tmp_path}/full")
    expected = exact(
        f"""
        WITH {PURCHASES_CTE}, bought AS (FROM purchases WHERE subclass_id IS NOT NULL)
        SELECT member_id, s.subclass_id, bool_or(move_day >= '{cutoff}' AND bought.subclass_id = s.subclass_id),
               bool_or(move_day >= '{cutoff}')
        FROM bought, (SELECT DISTINCT subclass_id FROM articles JOIN campaign_items USING (sku)) s
        WHERE s.subclass_id IS NOT NULL GROUP BY 1, 2 HAVING min(move_day) < '{cutoff}'"""
    )
    assert to_multiset(edition.read("outcomes").drop("score").collect()) == to_multiset(
        row[:3] for row in expected
    )

    outcomes_pdf = edition.read("outcomes").toPandas()
    assert (
        outcomes_pdf.groupby("subclass_id")
        .score.value_counts(normalize=True)
        .between(0.19, 0.21)
        .all()
    )
    active_members_pdf = outcomes_pdf[
        outcomes_pdf.member_id.isin({row[0] for row in expected if row[3]})
    ]
    purchase_rates = active_members_pdf.groupby("score").bought_later.mean()
    assert purchase_rates[5] >= 2 * purchase_rates[1]

    pre_cutoff = medium.replacing(
        loyalty_moves=medium.loyalty_moves.where(F.col("move_day") < cutoff)
    )
    pre_cutoff_edition = affinity.train_affinity_model(
        pre_cutoff, cutoff, f"{tmp_path}/blind"
    )
    scored_warehouse = medium.replacing(affinity_scores=edition.read("affinity_scores"))
    assert rows(scored_warehouse.affinity_scores) == rows(
        pre_cutoff_edition.read("affinity_scores")
    )


def test_baseline_model_outperforms_mean_and_fills_missing_cells(
    spark, medium, exact, tmp_path
):
    baseline.train_baseline_model(medium, FEBRUARY, f"{tmp_path}/full")
    edition = current_edition(spark, f"{tmp_path}/full")
    predictions_df = edition.read("predictions")
    baselines_sql = """(SELECT baseline_at::DATE AS sale_day, store_id, item_id, sum(baseline_units) AS u
                 FROM baselines GROUP BY ALL)"""
    expected_cells = exact(f"""
        SELECT DISTINCT sale_day, store_id, item_id, u
        FROM ticket_lines LEFT JOIN {baselines_sql} USING (sale_day, store_id, item_id)
        WHERE strftime(sale_day, '%Y-%m') = '2024-02'""")
    assert to_multiset(predictions_df.drop("predicted_units").collect()) == to_multiset(
        expected_cells
    )

    ((train_mean,),) = exact(
        f"SELECT avg(u) FROM {baselines_sql} WHERE sale_day < '2024-02-01'"
    )
    labeled_pdf = (
        predictions_df.select("stored_units", "predicted_units")
        .dropna()
        .toPandas()
        .astype(float)
    )
    mae = (labeled_pdf.stored_units - labeled_pdf.predicted_units).abs().mean()
    constant_mae = (labeled_pdf.stored_units - train_mean).abs().mean()
    assert mae <= 0.7 * constant_mae
    assert edition.notes["mean_absolute_error"] == pytest.approx(mae)
    assert edition.notes["constant_mean_absolute_error"] == pytest.approx(constant_mae)

    unseen_df = spark.sql(
        "SELECT DATE '2030-01-01' AS sale_day, -1L AS store_id, -1L AS item_id"
    )
    assert (
        0 < baseline.predict_baselines(edition, unseen_df).first().predicted_units < 10
    )
    imputed = medium.replacing(
        baselines=baseline.fill_missing_baselines(predictions_df)
    )
    missing_counts = [
        uplift.baseline_coverage(PromoMonth(wh, FEBRUARY)).first().missing_cells
        for wh in (medium, imputed)
    ]
    assert missing_counts[1] < missing_counts[0]

    pre_cutoff = medium.replacing(
        baselines=medium.baselines.where("baseline_at < '2024-02-01'")
    )
    pre_cutoff_df = baseline.train_baseline_model(
        pre_cutoff, FEBRUARY, f"{tmp_path}/blind"
    ).read("predictions")
    assert rows(pre_cutoff_df.drop("stored_units")) == rows(
        predictions_df.drop("stored_units")
    )


def test_promotion_forecasts_predict_held_out_sales_without_leakage(
    spark, medium, exact, tmp_path
):
    promo_units.train_promo_units_model(
        medium, FEBRUARY.first, TODAY, f"{tmp_path}/full"
    )
    edition = current_edition(spark, f"{tmp_path}/full")
    predictions_df = edition.read("predictions")
    actuals = exact(
        """
        SELECT event_id, item_id,
               (SELECT coalesce(sum(units), 0) FROM ticket_lines l WHERE l.item_id = o.item_id AND EXISTS (
                    FROM promotions p WHERE (p.event_id, p.item_id, p.store_id) = (o.event_id, l.item_id, l.store_id)
                                        AND sale_day BETWEEN p.start_date AND p.end_date))
        FROM (SELECT event_id, item_id FROM promotions JOIN articles USING (item_id) WHERE start_date <= end_date
              GROUP BY 1, 2 HAVING min(start_date) >= '2024-02-01' AND max(end_date) <= '2024-03-20') o"""
    )
    assert to_multiset(predictions_df.drop("predicted_units").collect()) == to_multiset(
        actuals
    )

    log_units = np.log1p(
        predictions_df.select("actual_units", "predicted_units")
        .toPandas()
        .astype(float)
        .clip(lower=0)
    )
    rmsle = math.sqrt(
        ((log_units.actual_units - log_units.predicted_units) ** 2).mean()
    )
    assert rmsle <= 0.75 * log_units.actual_units.std(ddof=0)
    assert edition.notes["log_error"] == pytest.approx(rmsle)
    assert (
        min(
            rows(
                promo_units.forecast_upcoming(medium, edition, TODAY), "predicted_units"
            )
        )
        >= 0
    )

    no_forecasts_df = medium.promotions.withColumn(
        "forecast_units", F.lit(None).cast("decimal(18,3)")
    )
    pre_cutoff = medium.until(date(2024, 1, 31)).replacing(promotions=no_forecasts_df)
    pre_cutoff_edition = promo_units.train_promo_units_model(
        pre_cutoff, FEBRUARY.first, TODAY, f"{tmp_path}/blind"
    )
    assert rows(pre_cutoff_edition.read("predictions").drop("actual_units")) == rows(
        predictions_df.drop("actual_units")
    )


def test_auc_is_exact_with_many_distinct_scores(spark):
    # Each positive ranks just above one negative. Any binning would tie the two and give an AUC of exactly 0.5.
    pairs = 5000
    outcomes_df = spark.range(2 * pairs).selectExpr(
        f"id / {2 * pairs} AS probability", "double(id % 2) AS label"
    )
    assert response.area_under_roc(outcomes_df.coalesce(1)) == pytest.approx(
        (pairs + 1) / (2 * pairs), abs=1e-9
    )


def test_response_model_ranks_well_without_leakage(spark, medium, exact, tmp_path):
    cutoff = date(2024, 3, 7)
    response.train_response_model(medium, cutoff, f"{tmp_path}/full")
    edition = current_edition(spark, f"{tmp_path}/full")
    predictions_df = edition.read("predictions")
    outcomes = exact(
        f"""
        WITH {VISITS_CTE}
        SELECT campaign, launch_date, member_id,
               coalesce(bool_or(move_day BETWEEN launch_date AND launch_date + 6), false)
        FROM audience_log LEFT JOIN visits USING (member_id) WHERE launch_date >= '{cutoff}' GROUP BY ALL"""
    )
    assert to_multiset(predictions_df.drop("probability").collect()) == to_multiset(
        outcomes
    )

    scored_pdf = predictions_df.toPandas()
    class_counts = Counter(scored_pdf.returned)
    auc = (
        scored_pdf.probability.rank()[scored_pdf.returned].mean()
        - (class_counts[True] + 1) / 2
    ) / class_counts[False]
    assert auc >= 0.75
    assert edition.notes["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.returned.mean(), abs=0.06
    )

    launched_on_cutoff = F.col("launch_date") == cutoff
    pre_cutoff = medium.until(date(2024, 3, 6))
    pre_cutoff_edition = response.train_response_model(
        pre_cutoff, cutoff, f"{tmp_path}/blind"
    )
    pre_cutoff_df = response.score_audience(
        pre_cutoff, pre_cutoff_edition, medium.audience_log.where(launched_on_cutoff)
    )
    assert rows(pre_cutoff_df) == rows(
        predictions_df.where(launched_on_cutoff).drop("returned")
    )
