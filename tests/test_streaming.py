"""Streaming tests on handcrafted input files, covering late data, arrival order and restarts."""

from functools import partial
from itertools import count

import pytest

from aislewise.streaming import conversions, latest_stock, member_activity, promo_sales
from aislewise.streaming.arrivals import Pace
from tests.support import TODAY, rows, stopping_at_commit, write_table


@pytest.fixture
def arrive(tmp_path):
    """Return a function that writes rows to a new Parquet file in a table's input directory."""
    file_ids = count()
    return lambda table, *records: write_table(
        tmp_path / table / f"{next(file_ids)}.parquet", table, records
    )


@pytest.fixture(params=["before the commit", "after the commit"])
def stopping(request):
    """Fail a stream just before or after a table commit. In both cases, Spark replays the batch on restart."""
    return partial(stopping_at_commit, just_after=request.param == "after the commit")


def test_late_ticket_lines_update_daily_totals_exactly_once(
    spark, build, arrive, stopping, tmp_path
):
    warehouse = build(
        promotions=[
            {},
            dict(end_date="2024-03-05"),
            dict(event_id=2),
            dict(event_id=3, offer_type=9),
        ]
    )
    folder = f"{tmp_path}/table"

    def run_stream():
        promo_sales.follow_promo_sales(
            warehouse, f"{tmp_path}/ticket_lines", folder, pace=Pace(1)
        ).awaitTermination()
        return rows(
            promo_sales.event_sales_table(spark, folder).read(),
            "event_id",
            "sale_day",
            "line_count",
            "margin",
        )

    arrive("ticket_lines", {}, dict(unit_cost=None))
    arrive("ticket_lines", dict(sale_day="2024-03-05"))
    with stopping(folder, skip=1):
        run_stream()
    arrive("ticket_lines", dict(loaded_at="2025-01-01"))
    assert (
        run_stream()
        == run_stream()
        == [
            (1, "2024-02-25", 3, 80),
            (1, "2024-03-05", 1, 40),
            (2, "2024-02-25", 3, 80),
        ]
    )


def test_late_arriving_visit_retracts_reactivation(
    spark, build, arrive, stopping, tmp_path
):
    warehouse, folder = build(), f"{tmp_path}/table"

    def run_stream():
        member_activity.follow_member_activity(
            warehouse, f"{tmp_path}/loyalty_moves", folder
        ).awaitTermination()
        return rows(
            member_activity.add_member_status(
                member_activity.member_activity_table(spark, folder).read(), TODAY
            )
        )

    arrive(
        "loyalty_moves",
        dict(move_day="2024-01-10"),
        {},
        {},
        dict(member_id=2, move_day="2023-05-05"),
    )
    lapsed_row = (2, "2023-05-05", "2023-05-05", 1, 0, "LAPSED")
    assert run_stream() == [(1, "2024-01-10", "2024-02-25", 2, 1, "ACTIVE"), lapsed_row]

    arrive(
        "loyalty_moves",
        dict(move_day="2024-01-25"),
        dict(member_id=None),
        dict(member_id=2, store_id=9),
    )
    with stopping(folder):
        run_stream()
    assert run_stream() == [(1, "2024-01-10", "2024-02-25", 3, 0, "ACTIVE"), lapsed_row]


def test_latest_stock_applies_same_day_corrections_and_ignores_older_days(
    spark, build, arrive, stopping, tmp_path
):
    warehouse, folder = build(), f"{tmp_path}/table"

    def run_stream():
        latest_stock.follow_stock(
            warehouse, f"{tmp_path}/stock_days", folder, Pace(1)
        ).awaitTermination()
        return rows(
            latest_stock.latest_stock_table(spark, folder).read(),
            "item_id",
            "stock_day",
            "units",
        )

    arrive("stock_days", dict(units=9), dict(item_id=2, units=9))
    arrive("stock_days", dict(units=None, loaded_at="2024-03-20 08:00"))
    arrive(
        "stock_days",
        dict(item_id=2, stock_day="2024-03-18", units=50, loaded_at="2024-03-21"),
    )
    with stopping(folder, skip=2):
        run_stream()
    assert run_stream() == [(1, "2024-03-19", None), (2, "2024-03-19", 9)]


def test_conversions_join_inputs_regardless_of_arrival_order(
    spark, build, arrive, stopping, tmp_path
):
    warehouse = build(audience_log=[{}, {}])
    folder = f"{tmp_path}/table"

    def run_stream():
        input_paths = f"{tmp_path}/ticket_lines", f"{tmp_path}/loyalty_moves"
        conversions.follow_conversions(
            warehouse, *input_paths, folder
        ).awaitTermination()
        return rows(
            conversions.conversions_table(spark, folder).read(),
            "first_purchase",
            "tickets",
            "net_sales",
        )

    arrive("ticket_lines", dict(ticket_id=1, net_amount=10))
    arrive("loyalty_moves", dict(ticket_id=2), dict(ticket_id=1, move_day="2024-02-29"))
    assert run_stream() == []

    arrive("ticket_lines", dict(ticket_id=2, net_amount=None))
    arrive("loyalty_moves", dict(ticket_id=1))
    with stopping(folder):
        run_stream()
    assert run_stream() == [("2024-02-25", 2, 10)]

    arrive("ticket_lines", dict(ticket_id=1, net_amount=-3))
    arrive("loyalty_moves", dict(ticket_id=1, move_day="2024-02-22"))
    assert run_stream() == [("2024-02-22", 2, 14)]


def test_batch_prunes_ledger_partitions_by_ticket_id(
    spark, build, arrive, tmp_path, monkeypatch
):
    warehouse = build(audience_log=[{}])
    folder = f"{tmp_path}/table"
    scanned_partitions = []
    original_conversion_changes = conversions.conversion_changes

    def record_scanned_partitions(ledger, batch):
        scanned_partitions.append({file.split("/")[-2] for file in ledger.inputFiles()})
        return original_conversion_changes(ledger, batch)

    def run_stream():
        input_paths = f"{tmp_path}/ticket_lines", f"{tmp_path}/loyalty_moves"
        conversions.follow_conversions(
            warehouse, *input_paths, folder
        ).awaitTermination()
        return rows(
            conversions.conversions_table(spark, folder).read(), "tickets", "net_sales"
        )

    monkeypatch.setattr(conversions, "conversion_changes", record_scanned_partitions)
    arrive(
        "ticket_lines",
        *(
            dict(ticket_id=part << conversions.RANGE_BITS, net_amount=part)
            for part in (1, 2, 3)
        ),
    )
    arrive("loyalty_moves", dict(ticket_id=3 << conversions.RANGE_BITS))
    assert run_stream() == [(1, 3)]
    arrive("loyalty_moves", dict(ticket_id=1 << conversions.RANGE_BITS))
    assert run_stream() == [(2, 4)]
    assert scanned_partitions[-1] == {"part=1"}
