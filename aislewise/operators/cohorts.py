"""Cohort analysis of a region's targeted members: baseline shopping behaviour and post-exposure conversion."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import (
    MONEY_SUM_TYPE,
    gross_margin,
    percent,
    total,
    truncated_percent,
)
from aislewise.operators.dimensions import StoreCodes, get_article_subclasses
from aislewise.operators.joins import join_null_safe, prefilter_by_ids
from aislewise.operators.loyalty import (
    filter_by_members,
    purchases,
    filter_region_members,
    get_spending_visits,
    visit_days,
)
from aislewise.operators.ranking import exact_median
from aislewise.sources.scratch import Materializer, materialize
from aislewise.sources.warehouse import Warehouse


def build_regional_cohort(
    warehouse: Warehouse,
    store_codes: StoreCodes,
    as_of: date,
    lookback_months: int = 6,
    keep: Materializer = materialize,
) -> DataFrame:
    """The log rows, from all campaigns, of members whose dominant store of the last `months` is in the region."""
    audience_log_df = warehouse.audience_log
    return join_null_safe(
        audience_log_df,
        filter_region_members(
            warehouse, audience_log_df, store_codes, as_of, lookback_months, keep
        ),
        ["member_id"],
    )


def cohort_behaviour(
    warehouse: Warehouse,
    cohort_df: DataFrame,
    year: int,
    keep: Materializer = materialize,
) -> DataFrame:
    """Return one row with the cohort's chain-wide monthly spend, monthly tickets and margin percentage for `year`.

    Monthly metrics are medians of medians: first across the members who purchased in each month, then across months.
    """
    visits_df = get_spending_visits(warehouse, date(year, 1, 1), date(year, 12, 31))
    cohort_visits_df = keep(
        filter_by_members(visits_df, cohort_df).select(
            "ticket_id", "member_id", F.month("move_day").alias("month")
        )
    )
    member_monthly_df = keep(
        purchases(
            cohort_visits_df,
            prefilter_by_ids(warehouse.ticket_lines, cohort_visits_df, "ticket_id"),
        )
        .groupBy("member_id", "month")
        .agg(
            F.sum("gross").cast(MONEY_SUM_TYPE).alias("monthly_spend"),
            F.count("*").cast(MONEY_SUM_TYPE).alias("monthly_tickets"),
            F.sum("net").alias("net"),
            F.sum("cost").alias("cost"),
        )
    )
    metric_cols = ["monthly_spend", "monthly_tickets"]
    monthly_medians_df = exact_median(
        member_monthly_df.unpivot("month", metric_cols, "measure", "value"),
        ["month", "measure"],
        "value",
    )
    median_exprs = [
        F.median(F.when(F.col("measure") == name, F.col("median"))).alias(name)
        for name in metric_cols
    ]
    margin_pct_df = member_monthly_df.agg(
        truncated_percent(gross_margin(F.sum("net"), F.sum("cost")), F.sum("net"))
    )
    return monthly_medians_df.agg(*median_exprs).withColumn(
        "margin_pct", margin_pct_df.scalar()
    )


def post_exposure_conversion(
    warehouse: Warehouse,
    cohort_df: DataFrame,
    start_date: date,
    keep: Materializer = materialize,
) -> DataFrame:
    """Compute conversion on offered subclasses per profile, using an open-ended window after the launch date.

    `matches` counts (audience log row, later purchase day) pairs, and `buyers` counts members with a match.
    `returners` counts members with any purchase in the chain since `start_date`, whether before or after launch.
    """
    cohort_visits_df = keep(
        filter_by_members(get_spending_visits(warehouse, start_date), cohort_df).select(
            "ticket_id", "member_id", "move_day"
        )
    )
    lines_df = prefilter_by_ids(
        warehouse.ticket_lines, cohort_visits_df, "ticket_id"
    ).join(get_article_subclasses(warehouse), "item_id")
    purchase_days_df = visit_days(
        purchases(cohort_visits_df, lines_df, "subclass_id"), "subclass_id"
    )
    last_purchases_df = purchase_days_df.groupBy("member_id").agg(
        F.max(F.array_max("days")).alias("last_purchase")
    )
    post_launch_day_count = F.array_size(
        F.filter("days", lambda day: day > F.col("launch_date"))
    )
    member_metrics_df = (
        cohort_df.groupBy("profile", "member_id", "subclass_id", "launch_date")
        .count()
        .join(purchase_days_df, ["member_id", "subclass_id"], "left")
        .groupBy("profile", "member_id")
        .agg(
            F.sum("count").alias("exposures"),
            total(F.col("count") * post_launch_day_count).alias("matches"),
        )
        .join(last_purchases_df, "member_id", "left")
    )
    profile_counts_df = member_metrics_df.groupBy("profile").agg(
        F.sum("exposures").alias("exposures"),
        F.count("*").alias("members"),
        F.sum("matches").alias("matches"),
        F.count_if(F.col("matches") > 0).alias("buyers"),
        F.count("last_purchase").alias("returners"),
    )
    return profile_counts_df.withColumns(
        {
            "match_pct": percent("matches", "exposures", 0).cast("int"),
            "buyer_pct": percent("buyers", "members", 0).cast("int"),
            "return_pct": percent("returners", "members", 0).cast("int"),
        }
    )
