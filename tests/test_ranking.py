import random
import statistics
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from aislewise.operators.ranking import exact_median, with_row_numbers
from aislewise.operators.rfm import member_rfm
from tests.support import rows


def test_exact_median_matches_statistics_median(spark):
    rng = random.Random(2)
    values = [
        (rng.choice([1, 2, None]), Decimal(rng.randint(-(10**6), 10**6)) / 100)
        for _ in range(3000)
    ]
    values += [
        (3, Decimal(1000) + Decimal(rng.randrange(50)) / 100) for _ in range(500)
    ]
    values += [
        (4, Decimal(-5)),
        (4, Decimal(10**9)),
        (5, Decimal(0)),
        (5, None),
        (6, None),
    ]
    groups = defaultdict(list)
    for key, value in values:
        if value is not None:
            groups[key].append(value)

    medians_df = exact_median(
        spark.createDataFrame(values, "key int, value decimal(28,2)"), ["key"], "value"
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(group) for key, group in groups.items()
    }


def test_row_numbers_match_window_function_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).selectExpr(
        "id", "if(id % 3 = 0, 0, hash(id) % 50) AS sales", "nullif(id % 4, 0) AS dept"
    )
    df = df.withColumn("chain", F.lit("all"))
    order_by = [F.desc("sales"), F.asc("id")]
    scopes = {"in_dept": "dept", "in_chain": "chain"}
    windows = {
        name: F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
        for name, key in scopes.items()
    }
    assert rows(with_row_numbers(df, order_by, scopes)) == rows(df.withColumns(windows))


def test_tied_members_get_equal_rfm_scores(build):
    amounts = [1, 1, 1, 1, 1, 2, 3, 4, 5, 6]
    warehouse = build(
        ticket_lines=[
            dict(ticket_id=member, gross_amount=amount)
            for member, amount in enumerate(amounts)
        ],
        loyalty_moves=[
            dict(ticket_id=member, member_id=member, move_day="2023-12-31")
            for member in range(10)
        ],
    )
    scores_df = member_rfm(warehouse, 2023)
    assert rows(scores_df, "m_score") == [1, 1, 1, 1, 1, 3, 4, 4, 5, 5]
    assert set(rows(scores_df, "recency_days", "r_score", "f_score")) == {(1, 1, 1)}
