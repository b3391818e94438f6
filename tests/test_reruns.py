"""Test job reruns on changed input, and the options that correct a run or extend its scope."""

from datetime import date
from pathlib import Path

import pytest

from aislewise import Warehouse, cli
from aislewise.plans import audience_loads, sales_loads
from aislewise.sources.audience_log import AudienceChangedError, AudienceLog
from aislewise.sources.editions import current_edition
from tests.support import rows, write_table, write_warehouse


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI job on a warehouse directory and returns the published edition."""

    def run_job(name: str, warehouse_dir: str, *options: str):
        cli.main(
            [
                name,
                "--warehouse",
                warehouse_dir,
                "--out",
                f"{tmp_path}/{name}",
                *options,
            ]
        )
        return current_edition(spark, f"{tmp_path}/{name}")

    return run_job


@pytest.fixture
def weekly(run, tmp_path):
    """Provide a function that runs the weekly audience job for a list of SKUs."""

    def run_weekly_job(warehouse_dir: str, skus: list[str], *options: str):
        (tmp_path / "skus.csv").write_text("\n".join(["sku", *skus]))
        campaign_args = [
            "--campaign",
            "Flyer 12",
            "--as-of",
            "2024-03-20",
            "--log-folder",
            f"{tmp_path}/log",
        ]
        sku_args = ["--code-kind", "sku", "--codes", f"{tmp_path}/skus.csv"]
        return run(
            "weekly-audience", warehouse_dir, *campaign_args, *sku_args, *options
        )

    return run_weekly_job


def test_as_of_replay_does_not_cause_later_loads_to_skip_lines(build, tmp_path):
    late = dict(sale_day="2024-02-10", loaded_at="2024-03-01")
    on_time = dict(loaded_at="2024-02-25 20:00")
    warehouse = build(ticket_lines=[late, on_time])
    assert (
        sales_loads.merge_daily_sales(warehouse.until(date(2024, 2, 15)), str(tmp_path))
        .read()
        .count()
        == 1
    )
    table = sales_loads.merge_daily_sales(warehouse, str(tmp_path))
    assert rows(table.read(), "sale_day", "line_count", "late_lines") == [
        ("2024-02-10", 1, 1),
        ("2024-02-25", 1, 0),
    ]


def test_lines_in_new_or_appended_files_are_counted_exactly_once(spark, tmp_path):
    def write_and_merge(file_name: str, *lines: dict) -> list:
        write_table(
            tmp_path / "ticket_lines.parquet" / file_name, "ticket_lines", lines
        )
        table = sales_loads.merge_daily_sales(
            Warehouse.from_folder(spark, str(tmp_path)), f"{tmp_path}/daily"
        )
        return rows(table.read(), "sale_day", "store_id", "net_sales")

    early = dict(store_id=2, loaded_at="2024-02-25 09:00")
    other_day = ("2024-02-01", 1, 100)
    assert write_and_merge("a.parquet", {}, dict(sale_day="2024-02-01")) == [
        other_day,
        ("2024-02-25", 1, 100),
    ]
    assert write_and_merge("b.parquet", early) == [
        other_day,
        ("2024-02-25", 1, 100),
        ("2024-02-25", 2, 100),
    ]
    assert write_and_merge("b.parquet", early, early) == [
        other_day,
        ("2024-02-25", 1, 100),
        ("2024-02-25", 2, 200),
    ]


def test_backfill_after_upsert_does_not_reload_files(spark, build, tmp_path):
    # The file and its contact details are synthetic.
    header = "member_id,subclass_id,email,phone,subclass_name"
    file_metadata = dict(
        folder="Flyer 04", file_name="x, S3 - y.csv", header_text=header
    )
    warehouse = build(
        audience_files=[
            file_metadata | dict(line_text=f"{member},1,,0001,Rice")
            for member in (1, 2)
        ]
    )
    log = AudienceLog(spark, f"{tmp_path}/log")
    audience_loads.backfill_audiences(warehouse, f"{tmp_path}/out", log.table.folder)
    log.upsert(
        build(audience_log=[dict(campaign="Flyer 04", member_id=3)]).audience_log
    )
    audience_loads.backfill_audiences(warehouse, f"{tmp_path}/out", log.table.folder)
    assert rows(log.read(), "member_id") == [1, 2, 3]


def test_weekly_rerun_with_changed_audience_requires_replace(spark, weekly, tmp_path):
    warehouse_dir = write_warehouse(
        tmp_path / "warehouse",
        articles=[
            {},
            dict(item_id=2, sku="002", subclass_id=2, subclass_name="Olive oil"),
        ],
        affinity_scores=[{}, dict(subclass_id=2)],
        audience_log=[dict(campaign="Flyer 11")],
    )
    log = AudienceLog(spark, f"{tmp_path}/log")
    first_edition = weekly(warehouse_dir, ["001"])
    with pytest.raises(AudienceChangedError):
        weekly(warehouse_dir, ["002"])
    assert (
        current_edition(spark, f"{tmp_path}/weekly-audience").folder
        == first_edition.folder
    )
    assert rows(log.read(), "campaign", "subclass_id") == [
        ("FLYER 12", 1),
        ("Flyer 11", 1),
    ]

    corrected_edition = weekly(warehouse_dir, ["002"], "--replace")
    assert rows(log.read(), "campaign", "subclass_id") == [
        ("FLYER 12", 2),
        ("Flyer 11", 1),
    ]
    (partition_dir,) = Path(corrected_edition.path("contact_lists")).glob("list=*")
    assert partition_dir.name.startswith("list=winback-2-Olive_oil-")
    weekly(warehouse_dir, ["unknown"], "--replace")
    assert rows(log.read(), "campaign") == ["Flyer 11"]


def test_regional_tier_respects_lapse_months(weekly, tmp_path):
    last_visits = {1: "2023-03-19", 2: "2023-03-20"}
    warehouse_dir = write_warehouse(
        tmp_path / "warehouse",
        stores=[dict(store_code=111)],
        members=[dict(member_id=member) for member in last_visits],
        ticket_lines=[
            dict(ticket_id=member, sale_day=day) for member, day in last_visits.items()
        ],
        loyalty_moves=[
            dict(ticket_id=member, member_id=member, move_day=day)
            for member, day in last_visits.items()
        ],
    )
    audience_df = weekly(warehouse_dir, ["001"], "--lapse-months", "12").read(
        "audience"
    )
    assert rows(audience_df, "member_id", "tier") == [(1, "regional")]


def test_measurement_supports_open_ended_window(run, tmp_path):
    late_moves = [dict(move_day="2024-03-19")]
    folder = write_warehouse(
        tmp_path / "warehouse",
        audience_log=[{}],
        ticket_lines=[{}],
        loyalty_moves=late_moves,
    )
    assert rows(
        run("measure", folder).read("campaign_results"), "buyers", "net_sales"
    ) == [(0, 0)]
    assert rows(
        run("measure", folder, "--open-ended").read("campaign_results"),
        "buyers",
        "net_sales",
    ) == [(1, 100)]


def test_monthly_pack_includes_subclass_names_and_does_not_cap_finite_days_on_hand(
    run, tmp_path
):
    warehouse_dir = write_warehouse(
        tmp_path / "warehouse",
        articles=[dict(item_id=item_id, class_name="Grains") for item_id in (1, 2, 3)],
        ticket_lines=[dict(units=3), dict(item_id=3, units="0.001")],
        stock_days=[
            dict(units=200_000),
            dict(item_id=2),
            dict(item_id=3, units=10**14),
        ],
        promotions=[{}],
        baselines=[dict(baseline_units=1)],
    )
    pack = run(
        "monthly-pack", warehouse_dir, "--month", "2024-02", "--as-of", "2024-03-20"
    )
    assert rows(pack.read("item_days_on_hand"), "item_id", "days_on_hand") == [
        (1, 2_000_000),
        (2, 999_999),
        (3, 3e18),
    ]
    assert rows(pack.read("subclass_days_on_hand"), "days_on_hand") > [999_999]
    for table in ("promo_sales_share", "uplift_daily", "uplift_by_subclass"):
        assert rows(pack.read(table), "subclass_id", "class_name", "subclass_name") == [
            (1, "Grains", "Rice")
        ]
