"""Post-campaign measurement and comparison jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import percent
from aislewise.functions.dates import day_before
from aislewise.operators import (
    cohorts,
    comparison,
    follow_up,
    incrementality,
    measurement,
    response_curves,
)
from aislewise.operators.audience_files import accepted, parse_audience_lines
from aislewise.operators.audiences import build_shadow_audience
from aislewise.operators.dimensions import (
    StoreCodes,
    get_classified_articles,
    filter_listed_articles,
)
from aislewise.operators.measurement import Measurement
from aislewise.operators.quality import profile_values
from aislewise.parallel import run_concurrently, materialize_frames
from aislewise.plans.audience_loads import read_audience_lines
from aislewise.policy import ACTIVE, BORDER_REGION_STORES, CAMPAIGN_DAYS, LAPSED
from aislewise.sources.csv_files import (
    ListInput,
    resolve_list_input,
    filter_by_file_name,
)
from aislewise.sources.editions import Edition, new_edition, publish_edition
from aislewise.sources.schemas import CAMPAIGN_DEFINITION_FILE_SCHEMA
from aislewise.sources.scratch import Materializer, scratch_tables
from aislewise.sources.warehouse import Warehouse

# File name patterns for the first campaign's exports, by segment.
SEGMENT_FILE_PATTERNS = {LAPSED: r"\ASegm 5\.csv\z", ACTIVE: r"Segm 3\.1"}


@dataclass(frozen=True)
class Campaign:
    """A campaign's name and dates."""

    name: str
    start_date: date
    end_date: date

    @classmethod
    def parse(cls, text: str) -> "Campaign":
        """Parse a campaign from `name,yyyy-MM-dd,yyyy-MM-dd`."""
        name, start, end = text.rsplit(",", 2)
        return cls(name, date.fromisoformat(start), date.fromisoformat(end))


def _build_calendar(spark: SparkSession, campaigns: Sequence[Campaign]) -> DataFrame:
    rows = [
        F.struct(
            F.lit(campaign.name), F.lit(campaign.start_date), F.lit(campaign.end_date)
        )
        for campaign in campaigns
    ]
    return spark.tvf.inline(F.array(*rows)).toDF("campaign", "start_date", "end_date")


def _build_measurement(
    warehouse: Warehouse,
    audience: DataFrame,
    days: int | None,
    materializer: Materializer,
) -> Measurement:
    campaign_measurement = Measurement(warehouse, audience, days, materializer)
    materialize_frames(warehouse.spark, campaign_measurement, "members", "moves")
    materialize_frames(warehouse.spark, campaign_measurement, "returns", "responses")
    return campaign_measurement


def measure_campaigns(
    warehouse: Warehouse,
    out: str,
    pattern: str | None = None,
    days: int | None = CAMPAIGN_DAYS,
) -> Edition:
    """Publish return visits, buyers, sales and top subclasses for all logged audiences, or for matching campaigns."""
    spark = warehouse.spark
    with scratch_tables(spark) as materializer, new_edition(spark, out) as edition:
        campaign_measurement = _build_measurement(
            warehouse,
            measurement.filter_campaign_log(warehouse.audience_log, pattern=pattern),
            days,
            materializer,
        )
        edition.add(
            {
                "campaign_results": measurement.campaign_results(campaign_measurement),
                "conversion_by_subclass": measurement.conversion_by_subclass(
                    campaign_measurement
                ),
                "best_subclasses": measurement.conversion_summary(campaign_measurement),
            }
        )
    return edition


def follow_campaigns(
    warehouse: Warehouse, as_of: date, out: str, pattern: str | None = None
) -> Edition:
    """Publish each audience's daily response curve since launch, results to date and buyers by subclass."""
    spark = warehouse.spark
    audience = measurement.filter_campaign_log(warehouse.audience_log, pattern=pattern)
    with scratch_tables(spark) as materializer, new_edition(spark, out) as edition:
        campaign_measurement = Measurement(
            warehouse, audience, days=None, keep=materializer, last=as_of
        )
        curves = response_curves.campaign_response_curve(campaign_measurement, as_of)
        edition.add(
            {
                "response_curves": curves,
                "subclass_buyers": response_curves.subclass_buyers(
                    campaign_measurement
                ),
            }
        )
        latest = edition.read("response_curves").where(
            F.date_add("launch_date", "day_number") == as_of
        )
        edition.add({"open_ended_results": latest.drop("new_returners")})
    return edition


def measure_against_holdouts(
    warehouse: Warehouse, out: str, days: int = CAMPAIGN_DAYS
) -> Edition:
    """Publish each campaign's incremental sales, measured against its randomized holdout group."""
    effects = incrementality.campaign_holdout_effect(warehouse, days)
    return publish_edition(warehouse.spark, out, {"holdout_effects": effects})


def estimate_campaign_effects(
    warehouse: Warehouse, as_of: date, out: str, days: int = CAMPAIGN_DAYS
) -> Edition:
    """Publish lift and incremental sales relative to untargeted members, along with contact fatigue and retention."""
    with scratch_tables(warehouse.spark) as materializer:
        campaign_measurement = Measurement(
            warehouse, warehouse.audience_log, days, materializer
        )
        tables = {
            "lift_vs_untargeted": measurement.campaign_lift_vs_untargeted(
                campaign_measurement
            ),
            "incremental_sales": incrementality.campaign_incremental_sales(
                warehouse, days, materializer
            ),
            "contact_pressure": follow_up.contact_pressure(warehouse, days),
            "winback_retention": follow_up.winback_retention(warehouse, as_of, days),
        }
        return publish_edition(warehouse.spark, out, tables)


def measure_file_audience(
    warehouse: Warehouse,
    campaign: str,
    year: int,
    out: str,
    folders: Sequence[str] = (),
) -> Edition:
    """Measure a campaign over a calendar year directly from the exported files in the folder named after it.

    For lapsed members, purchases in any of their segment's subclasses are attributed to the campaign, since
    the goal was any return visit. For active members, only purchases in the offered subclass are attributed.
    """
    spark = warehouse.spark
    lines = filter_by_file_name(read_audience_lines(warehouse, folders)).where(
        F.col("folder") == campaign
    )
    lines = filter_by_file_name(lines, "|".join(SEGMENT_FILE_PATTERNS.values()))
    segment_exprs = [
        F.when(F.col("file_name").rlike(pattern), segment)
        for segment, pattern in SEGMENT_FILE_PATTERNS.items()
    ]
    audience = accepted(parse_audience_lines(lines)).select(
        F.col("folder").alias("campaign"),
        F.lit(date(year, 1, 1)).alias("launch_date"),
        F.explode(F.array_compact(F.array(*segment_exprs))).alias("profile"),
        "member_id",
        "subclass_id",
    )
    with scratch_tables(spark) as materializer, new_edition(spark, out) as edition:
        campaign_measurement = _build_measurement(
            warehouse,
            materializer(audience),
            (date(year + 1, 1, 1) - date(year, 1, 1)).days,
            materializer,
        )
        is_attributed = F.col("as_offered") | (F.col("audience.profile") == LAPSED)
        segment = F.col("profile").alias("segment")
        results = measurement.campaign_results(
            campaign_measurement, sales_match=is_attributed
        ).select(
            segment,
            "members",
            "returned",
            "buyers",
            percent("returned", "members", 0).cast("int").alias("return_pct"),
            percent("buyers", "members", 0).cast("int").alias("buyer_pct"),
            "net_sales",
            "margin",
        )
        buyers = measurement.conversion_by_subclass(campaign_measurement).select(
            segment, "subclass_id", "subclass_name", "buyers"
        )
        edition.add({"segment_results": results, "subclass_buyers": buyers})
    return edition


def compare_campaigns(warehouse: Warehouse, campaigns: ListInput, out: str) -> Edition:
    """Publish a comparison of featured article sales across campaigns, given as rows of campaign, dates and SKU."""
    spark = warehouse.spark
    with scratch_tables(spark) as materializer, new_edition(spark, out) as edition:
        tickets = materializer(
            comparison.get_featured_tickets(
                warehouse,
                resolve_list_input(spark, campaigns, CAMPAIGN_DEFINITION_FILE_SCHEMA),
            )
        )
        edition.add(
            {"campaign_comparison": comparison.campaign_comparison(warehouse, tickets)}
        )
    return edition


def compare_with_shadow(
    warehouse: Warehouse,
    targeted: Campaign,
    untargeted: Campaign,
    out: str,
    folders: Sequence[str] = (),
) -> Edition:
    """Compare a targeted campaign with an untargeted one by reconstructing the audience the latter would have had.

    Only aggregates are published. The shadow audience was never messaged, so it is neither exported nor logged.
    """
    spark = warehouse.spark
    lines = filter_by_file_name(read_audience_lines(warehouse, folders)).where(
        F.col("folder") == targeted.name
    )
    targeted_audience = accepted(parse_audience_lines(lines)).select(
        F.col("folder").alias("campaign"), "member_id", "subclass_id"
    )
    skus = warehouse.campaign_items.where(F.col("campaign") == untargeted.name).select(
        "sku"
    )
    featured_articles = filter_listed_articles(
        get_classified_articles(warehouse), skus, "sku"
    )
    shadow_audience = build_shadow_audience(
        warehouse, featured_articles, day_before(untargeted.start_date)
    )
    with scratch_tables(spark) as materializer, new_edition(spark, out) as edition:
        audiences = materializer(
            targeted_audience.union(
                shadow_audience.select(
                    F.lit(untargeted.name), "member_id", "subclass_id"
                )
            )
        )
        calendar = _build_calendar(spark, [targeted, untargeted])
        edition.add(
            {
                "audience_comparison": comparison.audience_comparison(
                    warehouse, audiences, calendar
                ),
                "audience_sizes": profile_values(
                    audiences, ["campaign"], distinct_of="member_id"
                ),
            }
        )
    return edition


def study_regional_cohort(
    warehouse: Warehouse,
    as_of: date,
    since: date,
    out: str,
    store_codes: StoreCodes = BORDER_REGION_STORES,
) -> Edition:
    """Publish a region's targeted cohort, its shopping behaviour the year before `since` and its later conversion."""
    spark = warehouse.spark
    with scratch_tables(spark) as materializer, new_edition(spark, out) as edition:
        edition.add(
            {
                "cohort": cohorts.build_regional_cohort(
                    warehouse, store_codes, as_of, keep=materializer
                )
            }
        )
        cohort = edition.read("cohort")
        run_concurrently(
            spark,
            lambda: edition.add(
                {
                    "conversion": cohorts.post_exposure_conversion(
                        warehouse, cohort, since, materializer
                    )
                }
            ),
            lambda: edition.add(
                {
                    "behaviour": cohorts.cohort_behaviour(
                        warehouse, cohort, since.year - 1, materializer
                    )
                }
            ),
        )
    return edition
