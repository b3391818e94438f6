"""Tests for job outputs, failure recovery and idempotent reruns."""

import json
from datetime import date, datetime
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from aislewise import Month, cli
from aislewise.operators import promotions
from aislewise.operators.dimensions import LABEL_COLUMNS
from aislewise.operators.promotions import PromoMonth
from aislewise.plans import (
    audience_loads,
    campaign_reports,
    featured_audiences,
    item_reports,
    price_reports,
    promo_reports,
    sales_loads,
    weekly_audience,
)
from aislewise.queries import (
    campaigns,
    loads,
    members,
    planning,
    prices,
    quality,
    segments,
)
from aislewise.queries import promotions as promotion_queries
from aislewise.queries.settings import campaign_codes
from aislewise.sources.audience_log import AudienceLog
from aislewise.sources.contact_lists import read_contact_lists
from aislewise.sources.editions import current_edition, publish_edition
from aislewise.sources.warehouse import SchemaMismatch
from tests.support import TODAY, to_multiset, rows, run_sql, stopping_at_commit

FEBRUARY = Month(2024, 2)


@pytest.fixture(scope="module")
def agrees(data_root):
    """Return a function that checks whether a DataFrame matches a SQL query's rows on the small warehouse."""
    return lambda df, sql: to_multiset(df.collect()) == to_multiset(
        run_sql(data_root / "sf0.001", sql)[1]
    )


@pytest.fixture(scope="module")
def calendar_file(small, tmp_path_factory):
    file = tmp_path_factory.mktemp("lists") / "calendar.csv"
    small.campaign_items.toPandas().to_csv(file, index=False)
    return str(file)


@pytest.fixture(scope="module")
def audience_folders(small, tmp_path_factory):
    """Write the small warehouse's audience files to disk and return their folder paths."""
    root = tmp_path_factory.mktemp("exports")
    lines = small.audience_files.orderBy("folder", "file_name", "line_no").collect()
    for (folder, name, header), file_lines in groupby(
        lines, lambda row: (row.folder, row.file_name, row.header_text)
    ):
        (root / folder).mkdir(exist_ok=True)
        (root / folder / name).write_text(
            "\n".join([header, *(row.line_text for row in file_lines)]) + "\n"
        )
    return [str(folder) for folder in root.iterdir()]


def test_daily_report_has_refresh_date_and_publishes_atomically(
    spark, small, agrees, tmp_path
):
    output_dir = str(tmp_path)
    price_reports.publish_daily_report(small, date(2024, 3, 19), output_dir)
    with stopping_at_commit(output_dir):
        price_reports.publish_daily_report(small, TODAY, output_dir)
    assert set(
        rows(current_edition(spark, output_dir).read("days_on_hand"), "refreshed_on")
    ) == {"2024-03-19"}

    price_reports.publish_daily_report(small, TODAY, output_dir)
    edition = current_edition(spark, output_dir)
    assert len(edition.tables) == 5
    for name, count in edition.row_counts.items():
        assert rows(edition.read(name), "refreshed_on") == ["2024-03-20"] * count
        assert "date" not in dict(edition.read(name).dtypes).values()
    assert agrees(
        edition.read("active_store_count").drop("refreshed_on"),
        prices.ACTIVE_STORE_COUNT_SQL,
    )


def test_calendar_report_keeps_one_sorted_edition_per_date(
    spark, small, agrees, calendar_file, tmp_path
):
    edition = price_reports.publish_calendar_report(
        small, TODAY, calendar_file, str(tmp_path)
    )
    price_reports.publish_calendar_report(
        small, date(2024, 3, 21), calendar_file, str(tmp_path)
    )
    assert current_edition(spark, f"{tmp_path}/2024-03-20").folder == edition.folder
    assert len(edition.tables) == 6
    assert agrees(edition.read("prior_offers"), prices.CALENDAR_PRICE_REPORT_SQL)

    records = pq.read_table(edition.path("prior_offers")).to_pylist()
    sort_keys = [
        (
            -row["campaign_end"].toordinal(),
            row["campaign"],
            -row["offer_end"].toordinal(),
        )
        for row in records
    ]
    assert sort_keys == sorted(sort_keys)
    assert len(records) == edition.row_counts["prior_offers"]


def test_monthly_pack_has_seventeen_tables_matching_standalone_queries(
    small, agrees, tmp_path
):
    edition = promo_reports.publish_monthly_pack(small, FEBRUARY, TODAY, str(tmp_path))
    assert len(edition.tables) == 17
    assert all(edition.row_counts.values())
    names = "published_items promo_margin subclass_coverage promo_share_total promo_unit_share ticket_share uplift_daily"
    for name in [*names.split(), "uplift_total"]:
        actual_df = (
            edition.read(name).drop(*LABEL_COLUMNS)
            if name == "uplift_daily"
            else edition.read(name)
        )
        assert agrees(
            actual_df, getattr(promotion_queries, f"{name.upper()}_SQL")
        ), name
    assert agrees(
        edition.read("event_count"),
        f"FROM ({promotion_queries.EVENT_COUNT_SQL}) WHERE period = '2024-02'",
    )
    assert agrees(edition.read("latest_prior_offer"), prices.LATEST_PRIOR_OFFER_SQL)
    assert agrees(edition.read("item_days_on_hand"), prices.DAYS_ON_HAND_ITEM_SQL)
    assert set(rows(edition.read("median_shelf_price"), "offer_type")) == {10, 11, 12}
    coverage = edition.notes["baseline_coverage"]
    assert (
        coverage["cells"] - coverage["missing_cells"]
        == edition.row_counts["uplift_daily"]
    )


def test_article_lists_can_be_csv_files(small, calendar_file, tmp_path):
    edition = item_reports.publish_scorecard(
        small, calendar_file, Month(2023, 11), TODAY, str(tmp_path)
    )
    scorecard_df = edition.read("item_scorecard")
    conflicts_df = (
        scorecard_df.groupBy("item_id")
        .agg(F.count("basket").alias("labels"))
        .where("labels > 1")
    )
    assert (
        rows(edition.read("basket_label_conflicts"), "item_id", "label_count")
        == rows(conflicts_df)
        != []
    )
    lookup_df = item_reports.look_up_featured_lists(small, calendar_file)
    assert rows(lookup_df) == rows(
        item_reports.look_up_featured_lists(small, small.campaign_items)
    )


def test_weekly_job_logs_exported_offers_exactly_once_after_failures(
    spark, small, tmp_path
):
    output_dir = f"{tmp_path}/lists"
    log_dir = f"{tmp_path}/log"

    def run_job():
        codes = campaign_codes(small, "stat_code")
        return weekly_audience.build_weekly_audience(
            small, "Flyer 12", codes, TODAY, output_dir, log_dir
        )

    with stopping_at_commit(log_dir, skip=1):
        run_job()
    with stopping_at_commit(output_dir):
        run_job()
    edition = run_job()

    offers_df = edition.read("audience").withColumn(
        "subclass_id", F.explode("subclass_ids")
    )
    log_df = AudienceLog(spark, log_dir).read()
    assert rows(log_df) == rows(
        small.audience_log.unionByName(offers_df, allowMissingColumns=True),
        *log_df.columns,
    )
    main_cols = ["tier", "subclass_id", "member_id"]
    regional_cols = ["tier", "subclass_id", "email", "phone"]
    assert rows(read_contact_lists(edition, "contact_lists"), *main_cols) == rows(
        offers_df.where("tier <> 'regional'"), *main_cols
    )
    assert rows(read_contact_lists(edition, "regional_lists"), *regional_cols) == rows(
        offers_df.where("tier = 'regional'"), *regional_cols
    )
    headers = {
        file.read_text().partition("\n")[0]
        for file in Path(edition.path("regional_lists")).glob("*/*.csv")
    }
    assert headers == {"email,phone"}


def test_weekly_job_can_skip_opt_outs(build, tmp_path):
    opted_out_member = dict(member_id=2, opted_out=True, phone="0002", email=None)
    warehouse = build(
        members=[{}, opted_out_member],
        affinity_scores=[dict(member_id=1), dict(member_id=2)],
    )
    edition = weekly_audience.build_weekly_audience(
        warehouse,
        "Flyer 12",
        ["01"],
        TODAY,
        f"{tmp_path}/lists",
        f"{tmp_path}/log",
        skip_opt_outs=True,
    )
    assert rows(edition.read("contact_lists"), "member_id") == [1]


def test_featured_job_publishes_segments_lists_and_quality_checks(
    small, agrees, tmp_path
):
    campaign_codes(small, "sku").toPandas().to_csv(
        tmp_path / "featured.csv", index=False
    )
    edition = featured_audiences.build_featured_audiences(
        small, f"{tmp_path}/featured.csv", TODAY, f"{tmp_path}/out"
    )
    assert agrees(edition.read("item_buyers"), segments.ITEM_BUYERS_SQL)
    assert agrees(edition.read("subclass_only"), segments.SUBCLASS_NOT_ITEM_SQL)
    assert agrees(
        edition.read("subclass_only_scored"), segments.SUBCLASS_NOT_ITEM_SCORED_SQL
    )
    assert agrees(edition.read("subclass_not_brand"), segments.SUBCLASS_NOT_BRAND_SQL)
    assert agrees(edition.read("lapsed_list"), segments.LAPSED_HIGH_SCORE_SQL)
    assert agrees(edition.read("subclass_sizes"), segments.AUDIENCE_SIZES_SQL)
    any_channel_sql = f"SELECT * EXCLUDE (channel) FROM ({segments.SCORED_NON_BUYERS_SQL}) WHERE channel = 'any'"
    assert agrees(
        read_contact_lists(edition, "non_buyer_lists").drop("subclass_name"),
        any_channel_sql,
    )
    assert edition.row_counts["repeated_keys"] == 7
    assert "4100248" in rows(edition.read("unmatched_skus"))
    assert edition.notes["lookup_complete"] is False


def test_backfill_loads_each_file_once(
    spark, small, agrees, audience_folders, tmp_path
):
    output_dir = f"{tmp_path}/rejects"
    log_dir = f"{tmp_path}/log"
    with stopping_at_commit(output_dir):
        audience_loads.backfill_audiences(
            small, output_dir, log_dir, audience_folders[:1]
        )
    edition = audience_loads.backfill_audiences(
        small, output_dir, log_dir, audience_folders
    )

    log = AudienceLog(spark, log_dir)
    assert agrees(
        log.read(), f"FROM audience_log UNION ALL FROM ({loads.AUDIENCE_BACKFILL_SQL})"
    )
    line_count = small.audience_files.where("file_name LIKE '%.csv'").count()
    assert (
        log.rows_from_files().count() + edition.row_counts["rejected_lines"]
        == line_count
    )


def test_folder_input_matches_table_input(small, agrees, audience_folders, tmp_path):
    profile_df = audience_loads.profile_audience_files(
        small, audience_folders, exclude=loads.EXCLUDED_FILES
    )
    assert agrees(profile_df, loads.AUDIENCE_FOLDER_PROFILE_SQL)
    edition = campaign_reports.measure_file_audience(
        small, "Flyer 01", 2024, str(tmp_path), audience_folders
    )
    assert agrees(
        edition.read("segment_results"), campaigns.FILE_AUDIENCE_MEASUREMENT_SQL
    )
    assert edition.row_counts["subclass_buyers"] > 0


def test_measurement_filters_campaigns_by_pattern(small, agrees, tmp_path):
    edition = campaign_reports.measure_campaigns(
        small, str(tmp_path), pattern="flyer 1"
    )
    expected = {
        "campaign_results": campaigns.CAMPAIGN_MEASUREMENT_SQL,
        "conversion_by_subclass": campaigns.CONVERSION_BY_SUBCLASS_SQL,
        "best_subclasses": campaigns.CONVERSION_SUMMARY_SQL,
    }
    for name, sql in expected.items():
        assert agrees(
            edition.read(name),
            f"FROM ({sql}) WHERE campaign IN ('FLYER 10', 'FLYER 11')",
        ), name


def test_shadow_audience_is_counted_but_not_published(small, agrees, tmp_path):
    edition = campaign_reports.compare_with_shadow(
        small, campaigns.FIRST_FLYER, campaigns.SECOND_FLYER, str(tmp_path)
    )
    assert all("member_id" not in edition.read(name).columns for name in edition.tables)
    shadow_size_df = (
        edition.read("audience_sizes")
        .where("campaign = 'Flyer 02'")
        .select("distinct_member_id")
    )
    assert agrees(
        shadow_size_df,
        f"SELECT count(DISTINCT member_id) FROM ({campaigns.SHADOW_AUDIENCE_SQL})",
    )


def test_cohort_study_publishes_cohort_and_behaviour(small, agrees, tmp_path):
    edition = campaign_reports.study_regional_cohort(
        small, TODAY, date(2024, 1, 4), str(tmp_path)
    )
    assert agrees(edition.read("cohort"), campaigns.REGIONAL_COHORT_SQL)
    assert agrees(edition.read("behaviour"), campaigns.COHORT_BEHAVIOUR_SQL)


BUNDLES = {
    "audit-warehouse": (
        [],
        6,
        "repeated_messages",
        quality.AUDIENCE_DUPLICATE_KEYS_SQL,
    ),
    "audit-promotions": (
        ["--as-of", str(TODAY)],
        4,
        "promo_stock_shortfall",
        planning.PROMO_STOCK_SHORTFALL_SQL,
    ),
    "member-profile": (
        ["--as-of", str(TODAY)],
        5,
        "member_rfm",
        members.MEMBER_RFM_SQL,
    ),
    "campaign-effects": (
        ["--as-of", str(TODAY)],
        4,
        "winback_retention",
        campaigns.WINBACK_RETENTION_SQL,
    ),
}


@pytest.mark.parametrize("job", BUNDLES)
def test_report_bundle_publishes_all_tables(spark, data_root, agrees, tmp_path, job):
    options, table_count, table, sql = BUNDLES[job]
    cli.main(
        [job, "--warehouse", f"{data_root}/sf0.001", "--out", str(tmp_path), *options]
    )
    edition = current_edition(spark, str(tmp_path))
    assert sum(count > 0 for count in edition.row_counts.values()) == table_count
    assert agrees(edition.read(table), sql)


def test_every_line_is_loaded_or_quarantined(spark, small, data_root, tmp_path):
    for _ in range(2):
        sales_loads.load_ticket_lines(
            small, f"{data_root}/sf0.001/ticket_lines.parquet", str(tmp_path)
        )
    edition = current_edition(spark, str(tmp_path))
    loaded_df = sales_loads.read_loaded_lines(edition)
    quarantined_df = sales_loads.read_quarantined_lines(edition)
    assert rows(loaded_df.unionByName(quarantined_df.drop("status"))) == rows(
        small.ticket_lines
    )
    assert "loaded" not in rows(quarantined_df, "status")
    assert rows(sales_loads.read_loaded_lines(edition, FEBRUARY)) == rows(
        loaded_df.where(FEBRUARY.contains("sale_day"))
    )


def test_load_rejects_schema_mismatch(small, tmp_path):
    small.ticket_lines.withColumn("units", F.col("units").cast("double")).write.parquet(
        f"{tmp_path}/raw"
    )
    with pytest.raises(SchemaMismatch, match="units is double"):
        sales_loads.load_ticket_lines(small, f"{tmp_path}/raw", f"{tmp_path}/out")


def test_daily_sales_merge_is_idempotent_and_independent_of_cutoffs(
    small, agrees, tmp_path
):
    table_dir = str(tmp_path)
    noon = datetime(2024, 1, 15, 12)
    sales_loads.merge_daily_sales(small, table_dir, datetime(2023, 12, 1))
    with stopping_at_commit(table_dir):
        sales_loads.merge_daily_sales(small, table_dir, noon)
    for cutoff in (noon, noon, datetime(2023, 1, 1), None, None):
        table = sales_loads.merge_daily_sales(small, table_dir, cutoff)
    assert agrees(table.read(), loads.DAILY_SALES_LATE_MERGE_SQL)


def test_task_retries_do_not_duplicate_rows(spark, small, agrees, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    flaky_df = small.ticket_lines.mapInArrow(
        fail_first_attempt, small.ticket_lines.schema
    )
    edition = publish_edition(spark, f"{tmp_path}/report", {"lines": flaky_df})
    assert (
        edition.row_counts["lines"]
        == edition.read("lines").count()
        == small.ticket_lines.count()
    )
    for cutoff in (datetime(2024, 1, 1), None):
        table = sales_loads.merge_daily_sales(
            small.replacing(ticket_lines=flaky_df), f"{tmp_path}/daily", cutoff
        )
    assert agrees(table.read(), loads.DAILY_SALES_LATE_MERGE_SQL)


def test_cli_runs_job_and_prints_row_counts(spark, small, data_root, tmp_path, capsys):
    options = [
        "--month",
        "2024-02",
        "--as-of",
        "2024-03-20",
        "--offer-types",
        "10",
        "11",
        "--count-once",
    ]
    cli.main(
        [
            "monthly-pack",
            "--warehouse",
            f"{data_root}/sf0.001",
            "--out",
            str(tmp_path),
            *options,
        ]
    )
    edition = current_edition(spark, str(tmp_path))
    assert json.loads(capsys.readouterr().out)["rows"] == edition.row_counts
    expected_df = promotions.promo_sales_share(
        PromoMonth(small, FEBRUARY, [10, 11], count_once=True)
    )
    assert rows(edition.read("promo_sales_share").drop(*LABEL_COLUMNS)) == rows(
        expected_df
    )


def test_training_audience_build_and_measurement_end_to_end(spark, data_root, tmp_path):
    def run_job(job, *options):
        cli.main(
            [
                job,
                "--warehouse",
                f"{data_root}/sf0.001",
                "--out",
                f"{tmp_path}/{job}",
                *options,
            ]
        )
        return current_edition(spark, f"{tmp_path}/{job}")

    log_dir = f"{tmp_path}/log"
    codes_file = tmp_path / "codes.csv"
    cutoff = "2024-02-28"
    codes_file.write_text("stat_code\n00000086015\n00000086024\n")
    with pytest.raises(FileNotFoundError, match="no audience log"):
        run_job("measure", "--stored-log", log_dir)

    run_job("train-affinity", "--cutoff", cutoff)
    as_of_options = [
        "--until",
        cutoff,
        "--as-of",
        cutoff,
        "--learned-scores",
        f"{tmp_path}/train-affinity",
    ]
    edition = run_job(
        "weekly-audience",
        *as_of_options,
        "--campaign",
        "Trial",
        "--codes",
        str(codes_file),
        "--log-folder",
        log_dir,
    )
    results_df = run_job("measure", "--stored-log", log_dir, "--pattern", "trial").read(
        "campaign_results"
    )
    assert set(rows(results_df, "campaign", "launch_date")) == {("TRIAL", "2024-02-29")}
    assert sum(rows(results_df, "members")) == edition.row_counts["audience"]
    assert sum(rows(results_df, "returned")) > 0


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "--warehouse" in capsys.readouterr().out
