"""Test scalability and skew handling on datasets just large enough to expose problems."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from itertools import pairwise
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from aislewise import Month, Warehouse
from aislewise.operators import (
    audience_files,
    audiences,
    comparison,
    event_review,
    hierarchy,
    joins,
    loyalty,
    measurement,
    planning,
    promotions,
    quality,
    segments,
    stock,
    trends,
    uplift,
)
from aislewise.operators.promotions import PromoMonth
from aislewise.operators.ranking import exact_median
from aislewise.sources.schemas import TABLE_SCHEMAS
from aislewise.sources.scratch import lazily
from tests.support import COLUMN_DEFAULTS, TODAY, rows, write_warehouse

FEBRUARY = Month(2024, 2)
NUM_ROWS = 120_000


def skewed_id_expr(cardinality: int, seed: int) -> str:
    """Return a SQL expression for an ID that is 1 in a third of the rows and uniformly distributed otherwise."""
    return (
        f"if(pmod(hash(id, {seed}), 3) = 0, 1, pmod(hash({seed}, id), {cardinality}))"
    )


SKEWED_COLUMN_EXPRS = {
    "ticket_lines": dict(
        ticket_id=skewed_id_expr(NUM_ROWS, 1),
        item_id=skewed_id_expr(3000, 2),
        net_amount="id / 100",
    ),
    "loyalty_moves": dict(ticket_id="id", member_id=skewed_id_expr(NUM_ROWS, 3)),
    "promotions": dict(item_id=skewed_id_expr(3000, 4)),
    "stock_days": dict(item_id=skewed_id_expr(3000, 5)),
    "audience_log": dict(member_id=skewed_id_expr(20_000, 6), phone="string(hash(id))"),
    "affinity_scores": dict(member_id=skewed_id_expr(NUM_ROWS, 7)),
    "members": dict(member_id="id"),
    "articles": dict(item_id="id", sku="string(id)", subclass_id=skewed_id_expr(50, 8)),
}


def generated(spark, name: str, count: int, **column_exprs: str):
    """Generate `count` default rows for a table in 12 partitions, overriding columns with SQL expressions over `id`."""
    values = {
        column: F.lit(COLUMN_DEFAULTS.get(column))
        for column in TABLE_SCHEMAS[name].names
    }
    values |= {column: F.expr(expr) for column, expr in column_exprs.items()}
    columns = [
        values[field.name].cast(field.dataType).alias(field.name)
        for field in TABLE_SCHEMAS[name]
    ]
    return spark.range(0, count, 1, 12).select(*columns)


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory) -> Warehouse:
    warehouse_dir = tmp_path_factory.mktemp("skewed")
    tables = {}
    for name, column_exprs in SKEWED_COLUMN_EXPRS.items():
        generated(spark, name, NUM_ROWS, **column_exprs).write.parquet(
            f"{warehouse_dir}/{name}"
        )
        tables[name] = spark.read.parquet(f"{warehouse_dir}/{name}")
    return Warehouse.from_folder(spark, write_warehouse(warehouse_dir)).replacing(
        **tables
    )


def execute_and_walk_plan(df) -> Iterator:
    """Execute a DataFrame and yield each node of its final physical plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    stack = [execution.executedPlan()]
    while stack:
        node = stack.pop()
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [
                node.children().apply(index) for index in range(node.children().size())
            ]


def get_metric(node, name: str) -> int:
    return node.metrics().apply(name).value()


def get_scan_metric(df, table: str, name: str) -> int:
    """Execute a DataFrame and return a metric from its scan of `table`, which must be scanned exactly once."""
    scans = [
        node for node in execute_and_walk_plan(df) if node.nodeName().startswith("Scan")
    ]
    (scan,) = (
        node
        for node in scans
        if table in node.relation().location().rootPaths().toString()
    )
    return get_metric(scan, name)


def estimate_max_task_shuffle_rows(df) -> float:
    """Estimate the maximum number of rows that any task read from a shuffle."""
    max_rows = 0.0
    for reader, stage in pairwise(execute_and_walk_plan(df)):
        if stage.nodeName() != "ShuffleQueryStage":
            continue
        sizes = written_sizes = list(stage.mapStats().get().bytesByPartitionId())
        if reader.nodeName() == "AQEShuffleRead":
            if reader.isLocalRead():
                continue
            specs = reader.partitionSpecs()
            task_sizes = [
                specs.apply(index).dataSize() for index in range(specs.size())
            ]
            sizes = [
                size if isinstance(size, int) else size.get() for size in task_sizes
            ]
        max_rows = max(
            max_rows,
            max(sizes)
            / sum(written_sizes)
            * get_metric(stage.shuffle(), "shuffleRecordsWritten"),
        )
    return max_rows


@contextmanager
def stages_run(spark) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    sc = spark.sparkContext
    tag = uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store early.
        if sc.statusTracker().getStageInfo(stage_id):
            stages.append(jvm_context.statusStore().lastStageAttempt(stage_id))


@pytest.fixture
def as_if_large(settings):
    """Scale Spark's size thresholds down to the test data and disable skew join splits that need an extra shuffle."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "12k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "24k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


def get_distinct_dates(warehouse: Warehouse):
    dates_df = warehouse.audience_log.selectExpr(
        "campaign", "launch_date AS start_date", "launch_date + 6 AS end_date"
    )
    return dates_df.distinct()


OPERATORS = {
    "days on hand": lambda w: stock.days_on_hand_report(w, TODAY),
    "sales share": lambda w: promotions.promo_sales_share(PromoMonth(w, FEBRUARY)),
    "shares counted once": lambda w: promotions.deduplicated_promo_share(
        PromoMonth(w, FEBRUARY)
    ),
    "hierarchy": lambda w: hierarchy.promo_hierarchy_report(
        PromoMonth(w, FEBRUARY, overlap=True),
        uplift.uplift_daily(PromoMonth(w, FEBRUARY)),
        lazily,
    ),
    "class trend": lambda w: trends.class_units_trend(w, FEBRUARY, FEBRUARY),
    "event review": lambda w: event_review.promo_event_review(
        w, FEBRUARY.first, TODAY, keep=lazily
    ),
    "dominant store": lambda w: loyalty.dominant_store(w, TODAY),
    "item buyers": lambda w: segments.item_buyers(
        segments.FeaturedShoppers(w, w.articles, TODAY, lazily)
    ),
    "campaign results": lambda w: measurement.campaign_results(
        measurement.Measurement(w, w.audience_log)
    ),
    "audience comparison": lambda w: comparison.audience_comparison(
        w, w.audience_log, get_distinct_dates(w)
    ),
    "lift": lambda w: measurement.campaign_lift_vs_untargeted(
        measurement.Measurement(w, w.audience_log)
    ),
    "duplicate keys": lambda w: quality.find_duplicate_keys(
        w.audience_log, ["campaign", "member_id"]
    ),
    "median": lambda w: exact_median(w.ticket_lines, ["store_id"], "net_amount"),
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_hot_key_is_not_shuffled_to_single_task(skewed, as_if_large, operator):
    assert (
        0 < estimate_max_task_shuffle_rows(OPERATORS[operator](skewed)) < NUM_ROWS / 6
    )


def test_shuffle_estimate_detects_skewed_window(skewed, as_if_large):
    naive_df = skewed.audience_log.selectExpr(
        "*", "count(*) OVER (PARTITION BY campaign, member_id)"
    )
    assert estimate_max_task_shuffle_rows(naive_df) > NUM_ROWS / 6


def test_purchases_avoids_join_explosion_on_hot_ticket(skewed):
    lines_df = skewed.ticket_lines.withColumns(
        {"ticket_id": F.lit(1), "net_amount": F.lit(2)}
    )
    moves_df = skewed.loyalty_moves.select(
        F.lit(1).alias("ticket_id"), F.lit(1).alias("member_id")
    )
    assert rows(loyalty.purchases(moves_df, lines_df), "net") == [
        2 * NUM_ROWS * NUM_ROWS
    ]


def test_short_lookback_skips_older_ticket_files(spark, skewed, tmp_path):
    ordered_df = skewed.ticket_lines.withColumn(
        "ticket_id", (F.col("net_amount") * 100).cast("long")
    )
    ordered_df.write.parquet(f"{tmp_path}/lines")
    warehouse = skewed.replacing(ticket_lines=spark.read.parquet(f"{tmp_path}/lines"))
    df = loyalty.prefilter_ticket_lines(
        warehouse, skewed.loyalty_moves.where(F.col("ticket_id") >= NUM_ROWS - 100)
    )
    (scan,) = (
        node for node in execute_and_walk_plan(df) if node.nodeName().startswith("Scan")
    )
    assert 100 <= get_metric(scan, "numOutputRows") <= NUM_ROWS / 4


def test_outlier_ticket_ids_do_not_widen_scan_range(spark, skewed, tmp_path):
    generated(spark, "ticket_lines", NUM_ROWS, ticket_id="id").write.parquet(
        f"{tmp_path}/lines"
    )
    warehouse = skewed.replacing(ticket_lines=spark.read.parquet(f"{tmp_path}/lines"))
    ticket_id_expr = "CASE id WHEN 0 THEN -9e18 WHEN 1 THEN 9e18 WHEN 2 THEN NULL ELSE 55000 + id END"
    df = loyalty.prefilter_ticket_lines(
        warehouse, generated(spark, "loyalty_moves", 103, ticket_id=ticket_id_expr)
    )
    assert df.count() == 100
    assert get_scan_metric(df, "lines", "numOutputRows") <= NUM_ROWS / 12


def test_id_range_filter_covers_sparse_ids(spark):
    ids_df = spark.range(20_000).select(
        F.shiftright(F.xxhash64("id"), 3).alias("ticket_id")
    )
    range_filter = joins.build_id_range_filter(ids_df, "ticket_id")
    assert ids_df.where(range_filter.covers).count() == range_filter.rows == 20_000


def test_regional_tier_shuffles_only_candidate_tickets(spark, skewed, monkeypatch):
    days = "if(id % 100 = 0, DATE '2023-01-05', DATE '2024-03-01')"
    warehouse = skewed.replacing(
        ticket_lines=generated(
            spark, "ticket_lines", NUM_ROWS, ticket_id="id", sale_day=days
        ),
        loyalty_moves=generated(
            spark,
            "loyalty_moves",
            NUM_ROWS,
            ticket_id="id",
            member_id="id % 200",
            move_day=days,
        ),
        members=skewed.members.where("member_id < 200"),
    )
    lapsed_df = audiences.get_lapsed_region_members(warehouse, [101], TODAY, 6)
    shuffles = [
        node.shuffle()
        for node in execute_and_walk_plan(lapsed_df)
        if node.nodeName() == "ShuffleQueryStage"
    ]
    assert (
        max(get_metric(shuffle, "shuffleRecordsWritten") for shuffle in shuffles)
        <= NUM_ROWS / 100
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 10)
    no_broadcast_df = audiences.get_lapsed_region_members(warehouse, [101], TODAY, 6)
    assert (
        rows(lapsed_df, "member_id") == rows(no_broadcast_df, "member_id") == [0, 100]
    )


def test_join_for_ticket_with_many_members_is_distributed_across_tasks(
    spark, as_if_large
):
    lines_df = generated(spark, "ticket_lines", 40, item_id="id")
    moves_df = generated(spark, "loyalty_moves", 40_000, member_id="id").select(
        "ticket_id", "member_id"
    )
    task_rows = rows(
        loyalty.purchases(moves_df, lines_df, "item_id")
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert sum(task_rows) == 40 * 40_000 > 4 * max(task_rows)


def test_join_candidate_pairs_scale_linearly_with_history(spark, build, monkeypatch):
    def count_joined_pairs(weeks: int) -> int:
        prefix = "DATE '2020-01-06' + int(id) * "
        promo_exprs = dict(
            event_id="id",
            start_date=f"{prefix} 7",
            end_date=f"{prefix} 7 + 6",
            forecast_units="1",
        )
        warehouse = build().replacing(
            ticket_lines=generated(
                spark, "ticket_lines", 7 * weeks, sale_day=f"{prefix} 1"
            ),
            promotions=generated(spark, "promotions", weeks, **promo_exprs),
        )
        # Each sales row has one unit, so without the date predicate, total units equal the number of join key matches.
        return int(
            sum(
                rows(planning.promo_forecast_accuracy(warehouse, TODAY), "actual_units")
            )
        )

    assert count_joined_pairs(100) == 700
    monkeypatch.setattr("aislewise.operators.sales.runs_on", lambda: F.lit(True))
    assert 700 < count_joined_pairs(200) < 2.1 * count_joined_pairs(100)


@pytest.mark.parametrize("check", [False, True])
@pytest.mark.parametrize(
    "partition, form, files", [("period", "yyyy-MM", 1), ("day", "yyyy-MM-dd", 29)]
)
def test_month_filter_prunes_partitions(spark, tmp_path, check, partition, form, files):
    baselines_df = generated(
        spark, "baselines", 90, baseline_at="DATE '2024-01-01' + int(id)"
    ).coalesce(1)
    partitioned_df = baselines_df.withColumn(
        partition, F.date_format("baseline_at", form)
    )
    partitioned_df.write.partitionBy(partition).parquet(f"{tmp_path}/baselines.parquet")
    warehouse = Warehouse.from_folder(spark, str(tmp_path), check).until(
        date(2024, 3, 1)
    )
    february_df = warehouse.dated("baselines", FEBRUARY.first, FEBRUARY.last)
    assert (
        february_df.columns
        == warehouse.baselines.columns
        == TABLE_SCHEMAS["baselines"].names
    )
    assert (
        february_df.count(),
        get_scan_metric(february_df, "baselines", "numFiles"),
    ) == (29, files)


def test_fully_ingested_files_are_not_rescanned(spark, tmp_path):
    generated(spark, "ticket_lines", 120).write.parquet(
        f"{tmp_path}/ticket_lines.parquet"
    )
    warehouse = Warehouse.from_folder(spark, str(tmp_path))
    files = sorted(set(rows(warehouse.outside_files("ticket_lines", []), "file")))
    assert (
        get_scan_metric(
            warehouse.outside_files("ticket_lines", files[1:]),
            "ticket_lines",
            "numFiles",
        )
        == 1
    )


def test_promo_margin_pushes_down_date_filters_and_prunes_columns(small):
    margin_df = promotions.promo_margin(PromoMonth(small, FEBRUARY))
    scans = [
        node.metadata()
        for node in execute_and_walk_plan(margin_df)
        if node.nodeName().startswith("Scan")
    ]
    (lines_scan,) = (scan for scan in scans if "ticket_lines" in scan.apply("Location"))
    assert "GreaterThanOrEqual(sale_day,2024-02-01)" in lines_scan.apply(
        "PushedFilters"
    )
    assert "LessThanOrEqual(sale_day,2024-02-29)" in lines_scan.apply("PushedFilters")
    assert not [
        name
        for name in ("ticket_id", "gross_amount", "loaded_at")
        if name in lines_scan.apply("ReadSchema")
    ]


def test_audience_parsing_codegen_stays_under_jit_method_size_limit(
    small, settings, capsys
):
    settings({"spark.sql.adaptive.enabled": "false"})
    audience_files.accepted(
        audience_files.parse_audience_lines(small.audience_files)
    ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000
