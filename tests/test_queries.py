"""Compare each built-in query with its reference SQL on generated, dirty and empty datasets."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from aislewise.sources.editions import publish_edition
from tests.rough_warehouse import write_dirty_warehouse
from tests.support import to_multiset, get_builtin_queries, run_sql, write_warehouse

QUERIES = get_builtin_queries()
UNSCALABLE_NODE_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|GlobalLimit|CollectLimit"


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    return {
        "generated": str(data_root / "sf0.01"),
        "rough": write_dirty_warehouse(tmp_path_factory.mktemp("rough")),
        "empty": write_warehouse(
            tmp_path_factory.mktemp("empty"), stores=[], articles=[], members=[]
        ),
    }


def find_unscalable_nodes(df) -> list[str]:
    return re.findall(
        UNSCALABLE_NODE_PATTERN, df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.fixture(scope="module")
def checked_writes():
    """Patch DataFrameWriter to fail any write with an unscalable plan, including a job's intermediate writes."""

    def with_plan_check(write_method):
        def wrapper(writer, *args, **kwargs):
            assert not find_unscalable_nodes(writer._df)
            return write_method(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method_name in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter,
                method_name,
                with_plan_check(getattr(DataFrameWriter, method_name)),
            )
        yield


def test_plan_check_detects_cross_join_on_write(spark, checked_writes, tmp_path):
    with pytest.raises(AssertionError, match="NestedLoop"):
        publish_edition(
            spark,
            str(tmp_path),
            {"pairs": spark.range(2).crossJoin(spark.range(2).toDF("other"))},
        )


@pytest.fixture(scope="module")
def results(request, spark, folders, checked_writes):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_query(name, data):
        df = QUERIES[name][0](spark, folders[data])
        return df, df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["generated", "rough", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_and_has_scalable_plan(
    results, folders, name, data
):
    df, actual = results[name, data].result()
    assert not find_unscalable_nodes(df)
    assert actual or data == "empty"

    sql = QUERIES[name][1]
    if sql:
        columns, expected = run_sql(folders[data], sql)
        assert df.columns == columns
        assert to_multiset(actual) == to_multiset(expected)
