import pytest

from aislewise.operators import quality
from tests.support import rows


def test_duplicates_include_null_keys_and_first_occurrence(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 'a'), (1, 'b'), (2, 'c'), (NULL, 'd'), (NULL, 'd') AS t(key, note)"
    )
    assert rows(quality.find_duplicate_keys(df, ["key"])) == [
        (None, "d", 2),
        (None, "d", 2),
        (1, "a", 2),
        (1, "b", 2),
    ]
    assert rows(quality.count_duplicate_keys(df, ["key"])) == [(2, 4)]
    assert rows(quality.find_conflicting_values(df, ["key"], "note")) == [(1, 2, "a|b")]
    assert rows(quality.profile_values(df, ["key"], distinct_of="note")) == [
        (None, 2, 1),
        (1, 2, 2),
        (2, 1, 1),
    ]


def test_row_count_checks_for_lookup_and_fan_out_joins(spark):
    assert rows(
        quality.check_row_count(spark.range(6), spark.range(2), spark.range(3))
    ) == [(6, 6, True)]
    with pytest.raises(quality.DataQualityError, match="lookup: 0 rows, expected 2"):
        quality.require_row_count("lookup", spark.range(0), spark.range(2))


def test_line_status_uses_first_matching_rule(build):
    lines_by_status = {
        "unknown_store": dict(store_id=9, item_id=9),
        "unknown_article": dict(item_id=9),
        "no_hierarchy": dict(item_id=2, units=None),
        "missing_measure": dict(units=None),
        "loaded": dict(units=-1),
    }
    warehouse = build(
        articles=[{}, dict(item_id=2, subclass_id=None)],
        ticket_lines=[
            dict(line, ticket_id=ticket_id)
            for ticket_id, line in enumerate(lines_by_status.values())
        ],
    )
    status_df = quality.with_line_status(warehouse, warehouse.ticket_lines)
    assert rows(status_df, "ticket_id", "status") == list(enumerate(lines_by_status))
