"""Check that every query with a plain SQL equivalent returns the same rows as that SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from chalkline.queries.catalog import all_queries
from chalkline.queries.plain_sql import has_sql, load_sql
from tests.support import assert_matches_sql, collect_rows, run_sql

QUERIES = all_queries()
SORTED_REPORTS = [
    "top_courses_by_month",
    "top_courses_in_period",
    "top_packages_by_subject",
]
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython"
)


@pytest.fixture(scope="module")
def started(request, spark, data_dir, new_plans):
    """Yield a future per selected query, run concurrently as small inputs leave most cores idle."""
    items = [item for item in request.session.items if "started" in item.fixturenames]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in items)

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
@pytest.mark.parametrize("data_dir", [None, "made-up"], indirect=True)
def test_query_matches_reference_sql(started, new_plans, data_dir, name):
    assert_matches_sql(started[name].result(), load_sql(name), data_dir)
    assert list(filter(UNSCALABLE_OPERATOR_PATTERN.search, new_plans())) == []


def test_plan_check_detects_unscalable_operators_in_writes(spark, new_plans, tmp_path):
    spark.range(2).crossJoin(spark.range(2).toDF("other")).write.parquet(
        f"{tmp_path}/pairs"
    )
    assert list(filter(UNSCALABLE_OPERATOR_PATTERN.search, new_plans()))


@pytest.mark.parametrize("name", SORTED_REPORTS)
def test_report_row_order_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(load_sql(name), data_dir)
    assert collect_rows(QUERIES[name](spark, data_dir)) == collect_rows(expected)


def test_engagement_is_available_as_a_view(spark, data_dir):
    QUERIES["video_engagement"](spark, data_dir)
    view = spark.sql("SELECT * FROM video_engagement")
    assert_matches_sql(view.toArrow(), load_sql("video_engagement"), data_dir)
