"""Check that every query with reference SQL matches it exactly on sample, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from followthrough.plans.catalog import has_sql_statement, discover_queries
from tests.support import assert_same_rows, get_executed_plan, run_reference_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_statement(name)]

# Session and data directory fixture names for each kind of input.
INPUTS = {
    "sample": ("spark", "sample_dir"),
    "odd": ("strained_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


def _assert_scalable(df):
    plan = get_executed_plan(df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "Python", "InArrow")
        if node in plan
    ], plan


def _run_query(query, spark, data_dir):
    result = query(spark, data_dir)
    _assert_scalable(result)
    return result.toArrow()


@pytest.fixture(scope="module")
def runs(request):
    """Run all selected cases concurrently, since a single case leaves most of the machine idle.

    Also check the physical plan of every DataFrame that the queries write.
    """
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        _assert_scalable(df)
        original_init(writer, df)

    patch = pytest.MonkeyPatch()
    patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
    request.addfinalizer(patch.undo)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["kind"], case["name"]): pool.submit(
            _run_query,
            QUERIES[case["name"]],
            *map(request.getfixturevalue, INPUTS[case["kind"]])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("kind", INPUTS)
def test_query_matches_reference_sql(runs, request, kind, name):
    expected = run_reference_sql(request.getfixturevalue(INPUTS[kind][1]), name)
    assert expected.num_rows or kind == "empty"
    actual = runs.pop((kind, name)).result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def test_only_exempt_queries_lack_reference_sql():
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == {
        *(
            "load_extract",
            "stream_file_ingest",
            "identity_clusters",
            "connect_propensity",
            "process_failure_risk",
        ),
        *(
            "approx_first_touch_percentiles",
            "approx_people_contacted",
            "load_extracts",
            "queue_sweep",
        ),
    }
