"""Test that every job with a reference SQL query matches it on sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from cardwright.jobs import discover_jobs
from cardwright.plain_sql import get_job_sql
from tests.support import assert_matches_sql, executed_plan

JOBS = {name: job for name, job in discover_jobs().items() if get_job_sql(job)}

# The edge-case dataset also runs with non-default session settings. Results must not depend on any of these.
SETTINGS = {
    "sample": {},
    "awkward": {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty": {"spark.sql.ansi.enabled": "false"},
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def comparisons(request, root_session):
    """Run the selected parity checks concurrently, since jobs on tables this small spend most of their time waiting."""

    def check_parity(job_name: str, dataset: str, input_dir: str) -> None:
        spark = root_session.newSession()
        for key, value in SETTINGS[dataset].items():
            spark.conf.set(key, value)
        result_df = JOBS[job_name](spark, input_dir)
        assert not [
            operator
            for operator in UNSCALABLE_OPERATORS
            if operator in executed_plan(result_df)
        ]
        assert_matches_sql(result_df, JOBS[job_name], input_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(check_parity, *case, request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
