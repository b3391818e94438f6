"""Tests for the correctness and shuffle volume of frequent itemset mining."""

import random
from fractions import Fraction

import pytest

from aislewise.operators import demand
from tests.support import rows
from tests.test_scale import generated, stages_run


def test_large_baskets_are_not_shuffled_once_per_subclass(spark, build):
    num_tickets, basket_size = 4000, 20
    item_expr = (
        f"if(id % {basket_size} < 2, id % {basket_size}, 2 + pmod(hash(id), 58))"
    )
    warehouse = build().replacing(
        ticket_lines=generated(
            spark,
            "ticket_lines",
            num_tickets * basket_size,
            ticket_id=f"id DIV {basket_size}",
            item_id=item_expr,
        ),
        articles=generated(spark, "articles", 60, item_id="id", subclass_id="id"),
    )
    with stages_run(spark) as stages:
        rules = rows(demand.basket_association_rules(warehouse, Fraction(1, 5)))
    assert ("0", 1, "Rice", num_tickets, 1, 1, 1) in rules
    assert (
        0
        < sum(stage.shuffleWriteRecords() for stage in stages)
        < num_tickets * basket_size / 4
    )
