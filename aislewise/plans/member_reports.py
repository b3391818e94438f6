"""Reports on the full member base: profiles, audience prospects and cohort retention."""

from datetime import date

from aislewise.functions.dates import Month
from aislewise.operators import households, loyalty, retention, rfm, segments
from aislewise.parallel import run_concurrently
from aislewise.sources.editions import Edition, new_edition, publish_edition
from aislewise.sources.scratch import scratch_tables
from aislewise.sources.warehouse import Warehouse


def profile_members(warehouse: Warehouse, as_of: date, out: str) -> Edition:
    """Publish member activity, dominant stores, households, prior-year RFM scores and the subclass reach funnel."""
    spark = warehouse.spark
    tables = {
        "active_members": loyalty.active_members(warehouse, as_of),
        "dominant_store": loyalty.dominant_store(warehouse, as_of),
        "subclass_reach_funnel": segments.subclass_reach_funnel(warehouse, as_of),
    }
    with scratch_tables(spark) as materializer, new_edition(spark, out) as edition:
        run_concurrently(
            spark,
            lambda: edition.add(tables),
            lambda: edition.add(
                {"member_rfm": rfm.member_rfm(warehouse, as_of.year - 1, materializer)}
            ),
            lambda: edition.add(
                {
                    "households": households.assign_households(
                        warehouse.members, keep=materializer
                    )
                }
            ),
        )
    return edition


def publish_retention(warehouse: Warehouse, last: Month, out: str) -> Edition:
    """Publish retained, lapsed and reactivated member counts per monthly cohort, through the `last` month."""
    return publish_edition(
        warehouse.spark,
        out,
        {"cohort_retention": retention.member_cohort_retention(warehouse, last)},
    )
