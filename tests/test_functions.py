import csv
import io
import math
import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aislewise import Month
from aislewise.functions.arithmetic import (
    multiply_cost,
    gross_margin,
    rounded_ratio,
    truncated_percent,
    truncated_ratio,
)
from aislewise.functions.csv_records import split_csv_record, unquote
from aislewise.functions.dates import includes_day, months_before, runs_on


def test_ratios_match_exact_fractions(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-900, 900)) / 8, Decimal(rng.randint(-40, 40)) / 4)
        for _ in range(3000)
    ]
    pairs += [
        (Decimal(5 * 10**15 + offset), Decimal(2 * 10**15)) for offset in (-1, 0, 1)
    ]
    df = spark.createDataFrame(pairs, "a decimal(28,3), b decimal(28,3)")
    ratios_df = df.select(
        "*",
        rounded_ratio("a", "b"),
        rounded_ratio("a", "b", 1),
        truncated_ratio("a", "b"),
    )
    for a, b, *actual in ratios_df.collect():
        exact = Fraction(a) / Fraction(b) if b else None
        assert actual == (
            [round(exact), float(round(exact, 1)), math.trunc(exact)]
            if b
            else [None] * 3
        ), (a, b)


def test_truncated_percent_avoids_floating_point_error(spark):
    assert int(29 / 100 * 100) == 28
    assert spark.range(1).select(truncated_percent(29, 100)).first()[0] == 29


def test_margins_preserve_seven_decimal_places(spark):
    df = spark.sql(
        "SELECT 10::decimal(38,2) AS net, 0.0000001::decimal(38,7) AS cost, 3L AS copies"
    )
    assert df.select(gross_margin("net", multiply_cost("cost", "copies"))).first()[
        0
    ] == Decimal("9.9999997")


@pytest.mark.parametrize(
    "day, months, expected",
    [
        ("2024-03-31", 1, "2024-02-29"),
        ("2023-03-31", 1, "2023-02-28"),
        ("2024-01-10", 13, "2022-12-10"),
    ],
)
def test_months_before(day, months, expected):
    assert str(months_before(date.fromisoformat(day), months)) == expected


def test_day_set_membership_matches_date_range(spark):
    month = Month.parse("2024-03")
    bounds = [
        None,
        *(
            month.first + timedelta(offset)
            for offset in (-40, -1, 0, 1, 15, 30, 31, 70)
        ),
    ]
    cases = [
        (start, end, month.first + timedelta(day))
        for start in bounds
        for end in bounds
        for day in range(31)
    ]
    df = spark.createDataFrame(cases, "start_date date, end_date date, sale_day date")
    assert df.where(
        includes_day(month.days_between()) != runs_on().eqNullSafe(True)
    ).isEmpty()


def parse(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    return [
        row[0]
        for row in df.select(
            F.transform(split_csv_record(F.col("line")), unquote)
        ).collect()
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a,"\\ é0', max_size=5), min_size=1, max_size=5),
        min_size=40,
        max_size=40,
    )
)
def test_csv_records_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert parse(spark, buffer.getvalue().splitlines()) == [
        [field or None for field in record] for record in records
    ]


def test_malformed_quoting_parses_to_null(spark):
    # Synthetic records with intentionally malformed quoting.
    assert parse(spark, ['"open,1', 'in"side,1', '"closed"late,1', '1,"']) == [None] * 4


def test_long_records_are_not_truncated(spark):
    many_quotes = '"' + 'x""' * 100_000 + '"'
    many_fields = '"a",' * 50_000
    assert parse(spark, [many_quotes, many_fields]) == [
        ['x"' * 100_000],
        ["a"] * 50_000 + [None],
    ]
