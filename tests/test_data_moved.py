"""Tests for the read and shuffle volume of the promotion jobs, and their handling of nulls and duplicates."""

import pytest

from aislewise.operators import joins, sales
from aislewise.operators.hierarchy import PATH
from aislewise.plans import promo_reports
from aislewise.sources.scratch import materialize
from aislewise.streaming import promo_sales
from aislewise.streaming.arrivals import Pace
from tests.support import TODAY, rows, write_table
from tests.test_scale import FEBRUARY, generated, stages_run, execute_and_walk_plan

ROWS, STORES = 60_000, 20


@pytest.fixture
def chain(spark, build, settings):
    """Return a factory for warehouses of materialized tables, with auto-broadcast limited to tiny tables."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    stores = [dict(store_id=store) for store in range(STORES)]
    return lambda **tables: build(stores=stores).replacing(
        **{name: materialize(df) for name, df in tables.items()}
    )


def count_shuffled_records(stages: list) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)


def test_event_review_shuffles_each_input_row_about_once(spark, chain, tmp_path):
    key_exprs = dict(item_id=f"id div {STORES}", store_id=f"id % {STORES}")
    warehouse = chain(
        articles=generated(
            spark, "articles", ROWS // STORES, item_id="id", subclass_id="id % 2"
        ),
        promotions=generated(spark, "promotions", ROWS, **key_exprs),
        ticket_lines=generated(spark, "ticket_lines", ROWS, **key_exprs),
    )
    with stages_run(spark) as stages:
        edition = promo_reports.publish_event_review(
            warehouse, FEBRUARY.first, TODAY, str(tmp_path)
        )
    assert (
        rows(edition.read("promo_event_review"), "promoted_during", "rival_during")
        == [(50 * ROWS, 0)] * 2
    )
    assert count_shuffled_records(stages) < 4 * ROWS


def test_offer_join_with_few_tasks_shuffles_sales_once(spark, chain):
    warehouse = chain(
        promotions=generated(spark, "promotions", 10, item_id="id"),
        ticket_lines=generated(spark, "ticket_lines", ROWS, item_id="id"),
    )
    bounds = joins.get_bounds(warehouse.ticket_lines, "sale_day")
    joined_df = sales.join_active_offers(
        warehouse.ticket_lines,
        warehouse.promotions,
        ["item_id", "store_id"],
        *bounds,
        tasks=2,
    )
    with stages_run(spark) as stages:
        assert len(joined_df.collect()) == 10
    assert count_shuffled_records(stages) == ROWS + 10


@pytest.mark.parametrize(
    "rows_per_task, kind", [(ROWS, "ShuffledHashJoin"), (10, "SortMergeJoin")]
)
def test_offer_join_uses_sort_merge_only_for_large_build_side(
    spark, chain, settings, monkeypatch, rows_per_task, kind
):
    settings(
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
    )
    monkeypatch.setattr(joins, "ROWS_PER_TASK", rows_per_task)
    warehouse = chain(
        **{
            name: generated(spark, name, ROWS, item_id="id")
            for name in ("ticket_lines", "promotions")
        }
    )
    bounds = joins.get_bounds(warehouse.ticket_lines, "sale_day")
    joined_df = sales.join_active_offers(
        warehouse.ticket_lines,
        warehouse.promotions.drop("store_id"),
        ["item_id"],
        *bounds,
    )
    assert [
        node.nodeName()
        for node in execute_and_walk_plan(joined_df)
        if node.nodeName().endswith("Join")
    ] == [kind]
    assert joined_df.count() == ROWS


def test_event_review_handles_duplicates_null_keys_and_per_store_dates(build, tmp_path):
    warehouse = build(
        stores=[dict(store_id=store) for store in (1, 2, 3)],
        articles=[
            {},
            dict(item_id=2),
            dict(item_id=3, subclass_id=None),
            dict(item_id=4, subclass_id=2),
        ],
        promotions=[
            *[{}] * 2,
            dict(end_date="2024-02-23"),
            dict(item_id=2, store_id=2, start_date="2023-05-05"),
            *(dict(store_id=store) for store in (9, None)),
            *(dict(item_id=item, store_id=3) for item in (3, 4, 9, None)),
            dict(store_id=3, end_date=None),
            dict(event_id=None, item_id=2),
        ],
        ticket_lines=[
            *[dict(net_amount=1)] * 2,
            dict(net_amount=None),
            dict(item_id=2, net_amount=10),
            dict(store_id=2, net_amount=-200, sale_day="2024-02-15"),
            dict(item_id=2, store_id=2, net_amount=3000, sale_day="2024-03-06"),
            *(dict(store_id=store) for store in (3, 9, None)),
            *(dict(item_id=item) for item in (3, 4, 9, None)),
            *(dict(sale_day=day) for day in ("2024-02-14", "2024-03-07", None)),
        ],
    )
    edition = promo_reports.publish_event_review(
        warehouse, FEBRUARY.first, TODAY, str(tmp_path)
    )
    assert rows(
        edition.read("promo_event_review").drop(
            "subclass_name", "start_date", "end_date"
        )
    ) == [
        (None, 1, 0, 10, 0, 0, 2, 0, 12),
        (1, 1, 0, 2, 3000, -200, 10, 0, 3412),
        (1, 2, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_hierarchy_report_does_not_shuffle_tickets_once_per_level(
    spark, chain, tmp_path
):
    warehouse = chain(
        articles=generated(spark, "articles", 10, item_id="id", subclass_id="id"),
        promotions=generated(spark, "promotions", 10, item_id="id"),
        ticket_lines=generated(
            spark, "ticket_lines", ROWS, ticket_id="id", item_id="id % 10"
        ),
    )
    with stages_run(spark) as stages:
        edition = promo_reports.publish_hierarchy_report(
            warehouse, FEBRUARY, str(tmp_path)
        )
    report_df = edition.read("promo_hierarchy_report")
    assert rows(report_df, "promo_tickets") == [ROWS / 10] * 10 + [ROWS] * 4
    assert count_shuffled_records(stages) < 4.5 * ROWS


def test_hierarchy_report_counts_distinct_tickets_per_node_with_nulls_and_duplicates(
    build, tmp_path
):
    """Subclass 2 belongs to two departments; article 1 is not promoted but shares subclass 1 with one that is."""
    paths = [
        ("A", "x", 1, 1),
        ("A", "x", 1, 2),
        ("A", "y", 1, 2),
        (None, None, None, 1),
        (None, None, None, 3),
    ]
    articles = [
        dict(zip(["item_id", *PATH], (item, *path)))
        for item, path in enumerate(paths, 1)
    ]
    baskets = {1: [1, 1, 2, 3, 4, 9, None], 2: [1, 3, 3], 3: [1], None: [2, 2, 5]}
    warehouse = build(
        articles=articles,
        promotions=[dict(item_id=item) for item in (2, 2, 3, 4, 5)],
        ticket_lines=[
            *(
                dict(ticket_id=ticket, item_id=item, net_amount=1)
                for ticket in baskets
                for item in baskets[ticket]
            ),
            dict(ticket_id=4, item_id=4, net_amount=None),
            dict(ticket_id=5, store_id=None),
        ],
    )
    report_df = promo_reports.publish_hierarchy_report(
        warehouse, FEBRUARY, str(tmp_path)
    ).read("promo_hierarchy_report")
    assert rows(
        report_df,
        "level",
        *PATH,
        "promo_net",
        "category_net",
        "promo_tickets",
        "category_tickets",
    ) == [
        ("class", None, None, None, None, 2, 2, 3, 2),
        ("class", "A", "x", 1, None, 3, 7, 2, 3),
        ("class", "A", "y", 1, None, 3, 3, 2, 2),
        ("dept", None, None, None, None, 2, 2, 3, 2),
        ("dept", "A", "x", None, None, 3, 7, 2, 3),
        ("dept", "A", "y", None, None, 3, 3, 2, 2),
        ("group", None, None, None, None, 2, 2, 3, 2),
        ("group", "A", None, None, None, 6, 10, 3, 3),
        ("subclass", None, None, None, 1, 1, 1, 2, 2),
        ("subclass", "A", "x", 1, 1, 0, 4, 0, 3),
        ("subclass", "A", "x", 1, 2, 3, 3, 2, 1),
        ("subclass", "A", "y", 1, 2, 3, 3, 2, 2),
        ("total", None, None, None, None, 8, 12, 4, 4),
    ]


def test_sales_stream_reads_each_batch_twice_and_counts_promotions_once(
    spark, chain, tmp_path
):
    num_batches = 3
    input_dir = f"{tmp_path}/lines"
    table_dir = f"{tmp_path}/table"
    warehouse = chain(promotions=generated(spark, "promotions", ROWS, item_id="id"))
    generated(spark, "ticket_lines", ROWS, item_id="id").repartition(
        num_batches
    ).write.parquet(input_dir)
    with stages_run(spark) as stages:
        promo_sales.follow_promo_sales(
            warehouse, input_dir, table_dir, pace=Pace(1)
        ).awaitTermination()
    assert rows(
        promo_sales.event_sales_table(spark, table_dir).read(), "line_count"
    ) == [ROWS]
    assert sum(stage.inputRecords() for stage in stages) // ROWS == 2 + num_batches + 1


@pytest.mark.parametrize("promotion_rows", [None, ROWS])
def test_join_partition_count_scales_with_batch_size(
    spark, chain, monkeypatch, promotion_rows
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2000)
    warehouse = chain(
        **{
            name: generated(spark, name, ROWS, item_id="id")
            for name in ("ticket_lines", "promotions")
        }
    )
    totals_df = promo_sales.aggregate_event_sales(
        warehouse.ticket_lines, warehouse.promotions, promotion_rows
    )
    (join,) = (
        node
        for node in execute_and_walk_plan(totals_df)
        if node.nodeName().endswith("Join")
    )
    assert join.outputPartitioning().numPartitions() >= 2 * ROWS / 2000


def test_sales_stream_handles_empty_batches_null_keys_and_duplicates(
    spark, build, tmp_path
):
    warehouse = build(
        promotions=[
            {},
            {},
            dict(event_id=None),
            dict(item_id=None),
            dict(event_id=2, end_date=None),
        ]
    )
    input_dir = tmp_path / "lines"
    table_dir = f"{tmp_path}/table"
    batches = [
        [],
        [dict(sale_day=None)],
        [{}, {}, dict(item_id=None), dict(store_id=None)],
        [dict(net_amount=None)],
    ]
    for index, records in enumerate(batches):
        write_table(input_dir / f"{index}.parquet", "ticket_lines", records)
    promo_sales.follow_promo_sales(
        warehouse, str(input_dir), table_dir, pace=Pace(1)
    ).awaitTermination()
    assert rows(promo_sales.event_sales_table(spark, table_dir).read()) == [
        (event, "2024-02-25", 3, 3, 200, 80) for event in (None, 1)
    ]
