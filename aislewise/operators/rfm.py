"""Recency, frequency and monetary value (RFM) metrics and scores for members."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import MONEY_SUM_TYPE
from aislewise.operators.loyalty import (
    prefilter_ticket_lines,
    purchases,
    get_spending_visits,
)
from aislewise.operators.ranking import order_statistics
from aislewise.sources.scratch import Materializer, materialize
from aislewise.sources.warehouse import Warehouse

NUM_RFM_BUCKETS = 5


def annual_rfm_metrics(warehouse: Warehouse, year: int) -> DataFrame:
    """Return recency in days as of the next January 1, tickets and spend per member who bought in the chain in `year`."""
    spending_visits = get_spending_visits(
        warehouse, date(year, 1, 1), date(year, 12, 31)
    )
    tickets = purchases(
        spending_visits.select("ticket_id", "member_id", "move_day"),
        prefilter_ticket_lines(warehouse, spending_visits),
    )
    return tickets.groupBy("member_id").agg(
        F.datediff(F.lit(date(year + 1, 1, 1)), F.max("move_day")).alias(
            "recency_days"
        ),
        F.count_distinct("ticket_id").alias("tickets"),
        F.sum("gross").cast(MONEY_SUM_TYPE).alias("spend"),
    )


def member_rfm(
    warehouse: Warehouse, year: int, materializer: Materializer = materialize
) -> DataFrame:
    """Return `annual_rfm_metrics` with a 1-5 score per measure: 1 plus the number of full quintiles ranked lower.

    A member outranks at least k quintiles if and only if their value is strictly better than the k-th quintile
    boundary, so four exact thresholds per measure avoid a global ranking of members.
    """
    rfm_metrics = materializer(annual_rfm_metrics(warehouse, year))
    score_inputs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("tickets"),
        "m_score": F.col("spend"),
    }
    values = rfm_metrics.select(
        *(expr.cast(MONEY_SUM_TYPE).alias(name) for name, expr in score_inputs.items())
    )
    rank_fns = {
        f"cut_{k}": lambda size, k=k: F.ceil(size * k / NUM_RFM_BUCKETS)
        for k in range(1, NUM_RFM_BUCKETS)
    }
    thresholds = order_statistics(
        values.unpivot([], list(score_inputs), "score", "value"),
        ["score"],
        "value",
        rank_fns,
    )
    thresholds_by_score = thresholds.agg(
        F.map_from_entries(F.collect_list(F.struct("score", F.array(*rank_fns))))
    ).scalar()

    def compute_score(name: str) -> Column:
        return sum(
            (
                (score_inputs[name] > F.col("cuts")[name][k]).cast("int")
                for k in range(NUM_RFM_BUCKETS - 1)
            ),
            F.lit(1),
        )

    return (
        rfm_metrics.withColumn("cuts", thresholds_by_score)
        .withColumns({name: compute_score(name) for name in score_inputs})
        .drop("cuts")
    )
