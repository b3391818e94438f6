"""Jobs that load audiences into the audience log and export them to files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.contacts import null_if_empty
from aislewise.operators import audience_files
from aislewise.operators.audience_files import BACKFILL_FILE_SPECS, AudienceFileSpec
from aislewise.parallel import run_concurrently
from aislewise.sources.audience_log import AudienceLog
from aislewise.sources.contact_lists import partitioned_export, read_contact_lists
from aislewise.sources.csv_files import (
    CSV_NAME_PATTERN,
    read_folder_lines,
    filter_by_file_name,
)
from aislewise.sources.editions import Edition, new_edition, publish_edition
from aislewise.sources.scratch import scratch_tables
from aislewise.sources.warehouse import Warehouse

LIST_KEYS = ["campaign", "profile", "subclass_id"]


def read_audience_lines(warehouse: Warehouse, folders: Sequence[str] = ()) -> DataFrame:
    """Read raw audience file lines from `folders`, or from the warehouse if no folders are given."""
    return (
        read_folder_lines(warehouse.spark, folders)
        if folders
        else warehouse.audience_files
    )


def profile_audience_files(
    warehouse: Warehouse,
    folders: Sequence[str] = (),
    pattern: str = CSV_NAME_PATTERN,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Count lines, rejected lines and members per folder and tag to preview a load."""
    return audience_files.profile_audience_folders(
        filter_by_file_name(read_audience_lines(warehouse, folders), pattern, exclude)
    )


def backfill_audiences(
    warehouse: Warehouse,
    out: str,
    log_folder: str,
    folders: Sequence[str] = (),
    generations: Sequence[AudienceFileSpec] = BACKFILL_FILE_SPECS,
) -> Edition:
    """Append historical audience files to the stored log, loading each file once, and publish the rejected lines."""
    spark = warehouse.spark
    audience_log = AudienceLog(spark, log_folder)
    lines = filter_by_file_name(read_audience_lines(warehouse, folders))
    lines = lines.where(F.col("folder").isin([spec.folder for spec in generations]))
    parsed = audience_files.parse_audience_lines(lines)
    with scratch_tables(spark) as materializer, new_edition(spark, out) as edition:
        records, _ = run_concurrently(
            spark,
            lambda: materializer(parsed),
            lambda: audience_log.start_from(warehouse.audience_log),
        )
        edition.add({"rejected_lines": audience_files.rejected(records)})
        audience_log.append_files(
            audience_files.build_backfill_rows(records, warehouse.members, generations)
        )
    return edition


def store_uploads(warehouse: Warehouse, log_folder: str) -> AudienceLog:
    """Upsert all uploads from the warehouse's audience log into the stored log, deduplicating messages."""
    audience_log = AudienceLog(warehouse.spark, log_folder)
    audience_log.upsert(warehouse.audience_log)
    return audience_log


def export_contact_lists(warehouse: Warehouse, out: str) -> Edition:
    """Publish emails and phones partitioned by campaign, profile and subclass, without member IDs or documents."""
    reachable = warehouse.audience_log.where("email <> '' OR phone <> ''")
    contact_lists = partitioned_export(
        "contact_lists", reachable, LIST_KEYS, ["email", "phone"]
    )
    return publish_edition(warehouse.spark, out, contact_lists)


def summarize_contact_lists(edition: Edition) -> DataFrame:
    """Read the exported contact lists and count the records, distinct emails and distinct phones in each."""
    count_exprs = [
        F.count_distinct(null_if_empty(field)).alias(f"{field}s")
        for field in ("email", "phone")
    ]
    return (
        read_contact_lists(edition, "contact_lists")
        .groupBy(*LIST_KEYS)
        .agg(F.count("*").alias("record_count"), *count_exprs)
    )
