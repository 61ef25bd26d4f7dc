"""Tests that every query with an exact, deterministic result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from featuretide.cli import available_queries
from tests.stated_results import REFERENCE_SQL
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    settings,
)

# These queries have no single correct result, so they are tested using invariants, error bounds or held-out accuracy.
TESTED_SEPARATELY = {
    "feature_job_on_broker",
    "live_progress_metrics",
    "content_audience_approx",
    "feature_value_quantiles",
    "watermark_lag_quantiles",
    "affinity_segments",
    "stream_click_scoring",
    "click_model",
    "click_model_fresh_vs_nightly",
    "learned_recommendations",
}

# Disable broadcasts for the skewed edge-case dataset so it exercises the large-table code path.
SETTINGS_BY_DATASET = {
    "small_sample": {},
    "odd_tables": NO_BROADCASTS,
    "empty_tables": {},
}
DISALLOWED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def runs(spark, request):
    """Yield a (plan, rows) future per selected case. Cases run concurrently because planning dominates the runtime."""

    def run_query(query, data_dir, conf_overrides):
        session = spark.newSession()
        with settings(session, conf_overrides):
            result = query(session, data_dir)
            return get_physical_plan(result), result.toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    cases = [(params["query"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (query, tables): pool.submit(
            run_query,
            query,
            request.getfixturevalue(tables),
            SETTINGS_BY_DATASET[tables],
        )
        for query, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS_BY_DATASET)
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, runs, query, tables):
    expected = run_sql(request.getfixturevalue(tables), REFERENCE_SQL[query])
    plan, rows = runs[query, tables].result()
    assert expected.num_rows > 0 or tables == "empty_tables"
    assert_same_rows(rows, expected)
    assert [operator for operator in DISALLOWED_OPERATORS if operator in plan] == []


def test_all_queries_are_covered():
    assert {
        query.__name__ for query in REFERENCE_SQL
    } | TESTED_SEPARATELY == available_queries().keys()
