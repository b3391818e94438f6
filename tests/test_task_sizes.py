"""Tests that full-history jobs scale task count with input size, keeping rows per task bounded."""

import pytest

from aislewise.operators import joins, planning, prices, sales
from aislewise.plans import sales_loads
from aislewise.sources.scratch import materialize
from tests.support import TODAY, rows
from tests.test_scale import (
    generated,
    estimate_max_task_shuffle_rows,
    stages_run,
    execute_and_walk_plan,
)

ROWS, ROWS_PER_TASK = 60_000, 2000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", ROWS_PER_TASK)


def test_offer_price_history_bounds_shuffle_rows_per_task(spark, build):
    warehouse = build().replacing(
        promotions=materialize(
            generated(spark, "promotions", ROWS, item_id="id", offer_price="9")
        ),
        articles=materialize(generated(spark, "articles", ROWS, item_id="id")),
    )
    history_df = prices.offer_price_history(warehouse)
    assert 0 < estimate_max_task_shuffle_rows(history_df) < ROWS_PER_TASK
    assert history_df.count() == ROWS


def test_sales_to_offers_join_scales_partition_count_with_input_size(spark, build):
    warehouse = build().replacing(
        promotions=materialize(
            generated(spark, "promotions", ROWS, item_id="id", forecast_units="3")
        ),
        ticket_lines=materialize(generated(spark, "ticket_lines", ROWS, item_id="id")),
    )
    accuracy_df = planning.promo_forecast_accuracy(warehouse, TODAY)
    for df in (
        accuracy_df,
        sales.daily_sales_by_event(
            warehouse.ticket_lines, warehouse.promotions, "units"
        ),
    ):
        (join_node,) = (
            node
            for node in execute_and_walk_plan(df)
            if node.nodeName().endswith("Join")
        )
        assert (
            join_node.outputPartitioning().numPartitions() >= 2 * ROWS / ROWS_PER_TASK
        )
    assert rows(accuracy_df) == [(1, ROWS, 3 * ROWS, ROWS, 2 * ROWS, 2)]


def test_load_writes_in_small_tasks_without_shuffle_for_large_articles_table(
    spark, build, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.openCostInBytes": "1k",
            "spark.sql.autoBroadcastJoinThreshold": "1k",
        }
    )
    lines = generated(
        spark,
        "ticket_lines",
        ROWS,
        ticket_id="xxhash64(id)",
        item_id="nullif(id % 4 - 2, -2)",
    )
    lines.coalesce(1).write.option("parquet.block.row.count.limit", 500).parquet(
        f"{tmp_path}/raw"
    )
    articles = materialize(
        generated(spark, "articles", ROWS, item_id="id", subclass_id="nullif(id, 0)")
    )
    warehouse = build().replacing(articles=articles)
    with stages_run(spark) as stages:
        edition = sales_loads.load_ticket_lines(
            warehouse, f"{tmp_path}/raw", f"{tmp_path}/out"
        )
    write_stage = max(stages, key=lambda stage: stage.outputRecords())
    assert (
        write_stage.numTasks() >= ROWS / ROWS_PER_TASK
        and write_stage.shuffleReadRecords() == 0
    )
    assert rows(edition.read("reconciliation"), "status", "line_count") == [
        ("loaded", ROWS / 4),
        ("no_hierarchy", ROWS / 4),
        ("unknown_article", ROWS / 2),
    ]
    assert spark.conf.get("spark.sql.files.minPartitionNum") is None
