"""Every job with a DuckDB cross-check query must match it on typical, edge-case and empty feeds."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from feedsieve import policies
from feedsieve.crosscheck import load_crosscheck_sql, has_crosscheck
from feedsieve.policies.catalogue import discover_jobs
from tests.support import assert_same_rows, get_query_plan, run_sql

JOBS = {name: job for name, job in discover_jobs().items() if has_crosscheck(job)}


@pytest.fixture(scope="module")
def comparisons(request, spark, unbroadcast, small_feeds, awkward_feeds, empty_feeds):
    """Run the selected comparisons concurrently, since each mostly waits on Spark query planning."""
    inputs = {
        "ordinary": (spark, small_feeds),
        "awkward": (unbroadcast, awkward_feeds),
        "empty": (spark, empty_feeds),
    }
    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["feeds"])
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(compare, JOBS[case[0]], *inputs[case[1]])
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["ordinary", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_crosscheck_sql(comparisons, name, feeds):
    comparisons[name, feeds].result()


def compare(job, session, data_dir):
    result_df = job(session, data_dir)
    actual = result_df.toArrow()
    expected = run_sql(load_crosscheck_sql(job), data_dir)

    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result_df)
    )
    compared_columns = [
        name for name in actual.column_names if name not in ("ingestion_dt", "payload")
    ]
    assert compared_columns == expected.column_names
    assert_same_rows(actual.select(compared_columns), expected)
    if "ingestion_dt" in actual.column_names:
        for row in actual.to_pylist():
            if row.get("error_keys"):
                assert row["ingestion_dt"] is None
            else:
                assert re.fullmatch(
                    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", row["ingestion_dt"]
                )
