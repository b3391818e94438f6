"""Monthly cohort retention, with members grouped by the month of their first visit to the chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import safe_divide
from aislewise.functions.dates import Month, format_year_month
from aislewise.operators.loyalty import visits
from aislewise.sources.warehouse import Warehouse


def member_cohort_retention(warehouse: Warehouse, end_month: Month) -> DataFrame:
    """Count active, retained, reactivated and lapsed members per first-visit cohort and month through `end_month`.

    Each member is aggregated to a bounded set of active months, so even a high-volume house card is one small row.
    """
    active_months = F.collect_set(F.trunc("move_day", "month")).alias("months")
    month_sequence = F.sequence(
        "cohort", F.lit(end_month.first), F.expr("INTERVAL 1 MONTH")
    )
    is_active, was_active = (
        F.array_contains("months", F.add_months("period", -lag)) for lag in (0, 1)
    )
    return (
        visits(warehouse, last=end_month.last)
        .groupBy("member_id")
        .agg(active_months)
        .withColumn("cohort", F.array_min("months"))
        .select(
            "months",
            "cohort",
            F.posexplode(month_sequence).alias("month_number", "period"),
        )
        .groupBy("cohort", "period", "month_number")
        .agg(
            F.count("*").alias("cohort_size"),
            F.count_if(is_active).alias("active"),
            F.count_if(is_active & was_active).alias("retained"),
            F.count_if(is_active & ~was_active & (F.col("month_number") > 0)).alias(
                "reactivated"
            ),
            F.count_if(~is_active & was_active).alias("lapsed"),
        )
        .withColumns(
            {
                "cohort": format_year_month("cohort"),
                "period": format_year_month("period"),
            }
        )
        .withColumn("retention", safe_divide("active", "cohort_size"))
    )
