"""Estimates of the incremental sales caused by a campaign's messages.

Audiences are not randomised: members are selected by subclass affinity, inactivity or lack of prior purchases.
Each offer is therefore compared only with unmessaged members who matched on those attributes
at launch (exact matching on strata). Confounders that the strata don't capture can still bias the estimate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import zero_if_null, total
from aislewise.operators.dimensions import filter_by_subclasses
from aislewise.operators.joins import union_by_name, within_bounds
from aislewise.operators.loyalty import get_scored_pairs, visits
from aislewise.operators.measurement import (
    OFFER_KEYS,
    join_launch_windows,
    count_control_members,
    aggregate_daily_purchases,
    exclude_audience_members,
)
from aislewise.policy import CAMPAIGN_DAYS
from aislewise.sources.scratch import Materializer, materialize
from aislewise.sources.warehouse import Warehouse

PAIR_KEYS = ["member_id", "subclass_id"]
STRATUM_KEYS = [*OFFER_KEYS, "score", "visit_band", "bought_before"]
INACTIVE_STRATUM = {"visit_band": 0, "bought_before": False}

# A member's visit band is the number of these thresholds they meet: (lookback months, minimum visit days).
VISIT_BAND_THRESHOLDS = ((3, 1), (1, 1), (1, 2), (1, 4))
PURCHASE_LOOKBACK_MONTHS = 3

# Members with no score for a subclass are matched with those who have the lowest affinity score.
MIN_SCORE = 1

# Critical value for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.96


def _lookback_start(months: int) -> Column:
    return F.add_months(F.date_sub("launch_date", 1), -months)


def _in_lookback_window(months: int) -> Column:
    return (F.col("move_day") >= _lookback_start(months)) & (
        F.col("move_day") < F.col("launch_date")
    )


def _build_stratified_offers(
    warehouse: Warehouse, messages: DataFrame, scored_pairs: DataFrame, days: int
) -> DataFrame:
    """Return the stratum and `spend` for treated offers and for controls who visited around the launch."""
    window_start = _lookback_start(
        max(PURCHASE_LOOKBACK_MONTHS, *(months for months, _ in VISIT_BAND_THRESHOLDS))
    )
    visits_in_range = visits(warehouse).where(
        within_bounds(
            "move_day", messages, window_start, F.date_add("launch_date", days)
        )
    )
    offers = messages.select(*OFFER_KEYS).distinct()

    daily_visits = visits_in_range.select("member_id", "move_day").distinct()
    threshold_flags = (
        (F.count_if(_in_lookback_window(months)) >= min_days).cast("int")
        for months, min_days in VISIT_BAND_THRESHOLDS
    )
    visit_bands = (
        join_launch_windows(
            daily_visits, offers.select("launch_date").distinct(), window_start, days
        )
        .groupBy("launch_date", "member_id")
        .agg(sum(threshold_flags).alias("visit_band"))
    )
    purchases = aggregate_daily_purchases(warehouse, visits_in_range, offers)
    spend = F.sum(F.when(F.col("move_day") >= F.col("launch_date"), F.col("net"))).cast(
        "double"
    )
    member_spend = (
        join_launch_windows(
            purchases,
            offers.select("launch_date", "subclass_id").distinct(),
            window_start,
            days,
        )
        .groupBy("launch_date", *PAIR_KEYS)
        .agg(
            F.bool_or(_in_lookback_window(PURCHASE_LOOKBACK_MONTHS)).alias(
                "bought_before"
            ),
            spend.alias("spend"),
        )
    )

    treated = messages.join(scored_pairs, PAIR_KEYS, "left").join(
        visit_bands, ["launch_date", "member_id"], "left"
    )
    control_candidates = visit_bands.join(scored_pairs, "member_id").join(
        offers, ["launch_date", "subclass_id"]
    )
    return (
        union_by_name(
            treated.withColumn("messaged", F.lit(True)),
            exclude_audience_members(control_candidates, messages),
        )
        .join(member_spend, ["launch_date", *PAIR_KEYS], "left")
        .fillna(
            {"messaged": False, "score": MIN_SCORE, "spend": 0.0, **INACTIVE_STRATUM}
        )
    )


def _compute_stratum_stats(
    warehouse: Warehouse, days: int, keep: Materializer
) -> DataFrame:
    """Compute the count, mean and variance of spend for the treated and control groups in each stratum.

    Controls with no visit around a launch are interchangeable, so only their count is needed, derived by subtraction.
    """
    first_launch = F.min("launch_date").alias("launch_date")
    messages = keep(
        warehouse.audience_log.groupBy("campaign", *PAIR_KEYS).agg(first_launch)
    )
    scored_pairs = filter_by_subclasses(
        get_scored_pairs(warehouse, MIN_SCORE), messages
    )
    observed_moments = keep(
        _build_stratified_offers(warehouse, messages, scored_pairs, days)
        .groupBy(*STRATUM_KEYS, "messaged")
        .agg(
            F.count("*").alias("count"),
            F.sum("spend").alias("sum"),
            F.sum(F.col("spend") ** 2).alias("squares"),
        )
    )
    control_counts = count_control_members(
        scored_pairs, messages, "score"
    ).withColumnRenamed("controls", "count")
    negated_active_counts = observed_moments.where("NOT messaged").select(
        *OFFER_KEYS, "score", (-F.col("count")).alias("count")
    )
    moments = union_by_name(
        observed_moments, control_counts, negated_active_counts
    ).fillna({"messaged": False, **INACTIVE_STRATUM})

    statistics = []
    for group, in_group in {
        "treated": F.col("messaged"),
        "control": ~F.col("messaged"),
    }.items():
        count, total_spend, sum_squares = (
            total(F.when(in_group, F.col(moment)))
            for moment in ("count", "sum", "squares")
        )
        mean = F.try_divide(total_spend, count)
        variance = F.try_divide(
            F.greatest(sum_squares - total_spend * mean, F.lit(0.0)), count - 1
        )
        statistics += [
            count.alias(f"{group}_count"),
            mean.alias(f"{group}_mean"),
            variance.alias(f"{group}_variance"),
        ]
    return moments.groupBy(*STRATUM_KEYS).agg(*statistics)


def campaign_incremental_sales(
    warehouse: Warehouse, days: int = CAMPAIGN_DAYS, keep: Materializer = materialize
) -> DataFrame:
    """Estimate each campaign's incremental chain sales in the offered subclasses against matched controls.

    An offer is a member-subclass pair, dated by its first message. Offers with no matched control are counted only
    in `offers`; all other columns cover the `matched_offers`. `low` and `high` bound a 95% confidence interval
    that assumes offers are independent.
    """
    strata = _compute_stratum_stats(warehouse, days, keep).where("treated_count > 0")
    matched_count = F.when(F.col("control_count") > 0, F.col("treated_count"))
    control_mean_variance = zero_if_null(
        F.try_divide("control_variance", "control_count")
    )
    variance = (
        matched_count * zero_if_null("treated_variance")
        + matched_count**2 * control_mean_variance
    )
    campaigns = strata.groupBy("campaign").agg(
        F.sum("treated_count").alias("offers"),
        total(matched_count).alias("matched_offers"),
        F.sum("control_count").alias("controls"),
        F.sum(matched_count * F.col("treated_mean")).alias("net_sales"),
        F.sum(matched_count * F.col("control_mean")).alias("expected_sales"),
        F.sqrt(F.sum(variance)).alias("standard_error"),
    )
    incremental_sales = F.col("net_sales") - F.col("expected_sales")
    margin_of_error = F.col("standard_error") * Z_SCORE_95
    amounts = {
        "net_sales": F.col("net_sales"),
        "expected_sales": F.col("expected_sales"),
        "incremental_sales": incremental_sales,
        "low": incremental_sales - margin_of_error,
        "high": incremental_sales + margin_of_error,
    }
    rounded_amounts = [
        F.round(amount, 2).alias(name) for name, amount in amounts.items()
    ]
    return campaigns.select(
        "campaign", "offers", "matched_offers", "controls", *rounded_amounts
    )


def campaign_holdout_effect(
    warehouse: Warehouse, days: int = CAMPAIGN_DAYS
) -> DataFrame:
    """Estimate incremental chain sales against the randomised holdout group, for each campaign that has one.

    Spend covers a member's offered subclasses for `days` from the planned launch. Holdout members who were messaged
    anyway stay in their assigned group (intention to treat), which keeps the groups comparable but slightly understates
    the effect. Campaign names are compared in upper case. `low` and `high` bound a 95% confidence interval.
    """
    campaign = F.upper("campaign").alias("campaign")
    launches = warehouse.audience_holdout.groupBy(campaign).agg(
        F.min("launch_date").alias("launch_date")
    )
    groups = {False: warehouse.audience_log, True: warehouse.audience_holdout}
    members = (
        union_by_name(
            *(
                df.select(campaign, *PAIR_KEYS, F.lit(is_holdout).alias("drawn"))
                for is_holdout, df in groups.items()
            )
        )
        .groupBy("campaign", "member_id")
        .agg(
            F.bool_or("drawn").alias("drawn"),
            F.collect_set("subclass_id").alias("offered"),
        )
    )
    visits_in_range = visits(warehouse).where(
        within_bounds(
            "move_day", launches, "launch_date", F.date_add("launch_date", days)
        )
    )
    purchases = join_launch_windows(
        aggregate_daily_purchases(warehouse, visits_in_range),
        launches,
        F.col("launch_date"),
        days,
    )
    offer_spend = total(
        F.when(F.array_contains("offered", F.col("subclass_id")), F.col("net"))
    ).cast("double")
    treated_spend = F.when(~F.col("drawn"), F.col("spend"))
    holdout_spend = F.when(F.col("drawn"), F.col("spend"))
    incremental_sales = (F.avg(treated_spend) - F.avg(holdout_spend)) * F.count(
        treated_spend
    )
    variance = sum(
        F.try_divide(F.var_samp(spend), F.count(spend))
        for spend in (treated_spend, holdout_spend)
    )
    margin_of_error = Z_SCORE_95 * F.sqrt(variance) * F.count(treated_spend)
    return (
        members.join(purchases, ["campaign", "member_id"], "left")
        .groupBy("campaign", "member_id", "drawn")
        .agg(offer_spend.alias("spend"))
        .groupBy("campaign")
        .agg(
            F.count(treated_spend).alias("messaged"),
            F.count(holdout_spend).alias("held_back"),
            F.avg(treated_spend).alias("messaged_spend"),
            F.avg(holdout_spend).alias("held_back_spend"),
            F.round(incremental_sales, 2).alias("incremental_sales"),
            F.round(incremental_sales - margin_of_error, 2).alias("low"),
            F.round(incremental_sales + margin_of_error, 2).alias("high"),
        )
        .where("held_back > 0")
    )
