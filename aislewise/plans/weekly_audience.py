"""Weekly job that builds next week's audience, exports its contact lists and updates the audience log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators import audiences
from aislewise.operators.audience_plan import calendar_audience_plan
from aislewise.operators.dimensions import StoreCodes, with_subclass_name
from aislewise.operators.households import deduplicate_by_household, assign_households
from aislewise.operators.quality import require_row_count
from aislewise.parallel import run_concurrently
from aislewise.policy import BORDER_REGION_STORES, REGIONAL_LAPSE_MONTHS
from aislewise.sources.audience_log import AudienceLog
from aislewise.sources.contact_lists import partitioned_export
from aislewise.sources.csv_files import ListInput, resolve_list_input
from aislewise.sources.editions import Edition, new_edition, publish_edition
from aislewise.sources.schemas import (
    CAMPAIGN_SKU_FILE_SCHEMA,
    SKU_FILE_SCHEMA,
    STAT_CODE_FILE_SCHEMA,
)
from aislewise.sources.scratch import Materializer, materialize, scratch_tables
from aislewise.sources.warehouse import Warehouse

LIST_KEYS = ["tier", "subclass_id", "subclass_name"]
LIST_FIELDS = ["member_id", "subclass_id", "email", "phone", "subclass_name"]
REGIONAL_LIST_FIELDS = ["email", "phone"]

CODE_FILE_SCHEMAS = {"stat_code": STAT_CODE_FILE_SCHEMA, "sku": SKU_FILE_SCHEMA}


def _require_every_subclass(
    offers_df: DataFrame, members_df: DataFrame, subclasses_df: DataFrame
) -> None:
    require_row_count(
        "regional offers",
        offers_df,
        members_df,
        subclasses_df.select("subclass_id").distinct(),
    )


def validated_regional_offers(
    warehouse: Warehouse,
    subclasses_df: DataFrame,
    as_of: date,
    store_codes: StoreCodes = BORDER_REGION_STORES,
    lapse_months: int = REGIONAL_LAPSE_MONTHS,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return the regional tier, one row per member and subclass. Raise unless every member has every subclass.

    Only win-back members need excluding: cross-sell requires a recent visit, so it cannot overlap with this tier.
    """
    subclasses_df = materializer(subclasses_df)
    lapsed_df = audiences.get_lapsed_region_members(
        warehouse, store_codes, as_of, lapse_months, materializer
    )
    members_df = materializer(
        lapsed_df.join(
            audiences.build_winback_audience(warehouse, subclasses_df, as_of),
            "member_id",
            "left_anti",
        )
    )
    offers_df = audiences.build_regional_winback_audience(members_df, subclasses_df)
    _require_every_subclass(offers_df, members_df, subclasses_df)
    return offers_df


def build_weekly_audience(
    warehouse: Warehouse,
    campaign: str,
    codes: ListInput,
    as_of: date,
    out: str,
    log_folder: str,
    store_codes: StoreCodes = BORDER_REGION_STORES,
    exclude_names: Sequence[str] = (),
    skip_opt_outs: bool = False,
    per_household: bool = False,
    code_kind: str = "stat_code",
    lapse_months: int = REGIONAL_LAPSE_MONTHS,
    replace: bool = False,
) -> Edition:
    """Build the audience for a campaign launching the day after `as_of`, publish contact lists and log its messages.

    The log under `log_folder` is initialized from the warehouse's audience log. It is written before the lists are
    published, so every contacted member is logged, and reruns do not create duplicate entries.
    A rerun that produces different offers fails without changes, unless `replace` allows it to overwrite them.
    `code_kind` specifies whether `codes` are stat codes or SKUs. `lapse_months` is the regional inactivity threshold.
    With `per_household`, members who share contact details are deduplicated to a single recipient.
    """
    spark = warehouse.spark
    eligible_warehouse = (
        audiences.exclude_opt_outs(warehouse) if skip_opt_outs else warehouse
    )
    audience_log = AudienceLog(spark, log_folder)
    with scratch_tables(spark) as materializer, new_edition(spark, out) as edition:
        codes_df = resolve_list_input(spark, codes, CODE_FILE_SCHEMAS[code_kind])
        edition.add(
            {
                "subclasses": audiences.get_campaign_subclasses(
                    warehouse, codes_df, code_kind, exclude_names
                )
            }
        )
        subclasses_df = edition.read("subclasses")
        audience_df = audiences.build_campaign_audience(
            eligible_warehouse,
            campaign,
            subclasses_df,
            store_codes,
            as_of,
            lapse_months,
            materializer,
        )
        if per_household:
            audience_df = deduplicate_by_household(
                materializer(audience_df),
                assign_households(warehouse.members, keep=materializer),
            )
        run_concurrently(
            spark,
            lambda: edition.add({"audience": audience_df}),
            lambda: audience_log.start_from(warehouse.audience_log),
        )

        members_df = edition.read("audience")
        offers_df = members_df.withColumn("subclass_id", F.explode("subclass_ids"))
        is_regional = F.col("tier") == "regional"
        labeled_df = with_subclass_name(warehouse, offers_df)
        exports = partitioned_export(
            "contact_lists", labeled_df.where(~is_regional), LIST_KEYS, LIST_FIELDS
        )
        exports |= partitioned_export(
            "regional_lists",
            labeled_df.where(is_regional),
            LIST_KEYS,
            REGIONAL_LIST_FIELDS,
        )

        def validate_and_log() -> None:
            _require_every_subclass(
                offers_df.where(is_regional),
                members_df.where(is_regional),
                subclasses_df,
            )
            audience_log.record_audience(campaign, offers_df, replace)

        run_concurrently(spark, lambda: edition.add(exports), validate_and_log)
    return edition


def plan_audiences(
    warehouse: Warehouse,
    sku_lists: ListInput,
    as_of: date,
    out: str,
    store_codes: StoreCodes = BORDER_REGION_STORES,
    lapse_periods: Sequence[int] = (REGIONAL_LAPSE_MONTHS, 12),
) -> Edition:
    """Publish projected audience sizes and overlaps for upcoming campaigns, without updating the audience log."""
    spark = warehouse.spark
    subclasses_df = audiences.get_campaign_subclasses(
        warehouse, resolve_list_input(spark, sku_lists, CAMPAIGN_SKU_FILE_SCHEMA), "sku"
    )
    with scratch_tables(spark) as materializer:
        plan_df = calendar_audience_plan(
            warehouse, subclasses_df, store_codes, as_of, lapse_periods, materializer
        )
        return publish_edition(spark, out, {"audience_plan": plan_df})
