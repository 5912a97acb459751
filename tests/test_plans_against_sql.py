"""Tests that every plan matches its reference SQL, where one exists, and handles empty feeds."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from riskweir.plans import sql
from riskweir.plans.catalogue import PLANS
from tests.comparing import assert_same_rows, get_query_plan, run_sql

PLANS_WITH_SQL = [name for name in PLANS if sql.has_sql_file(name)]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
INSPECT_PLANS_KEY = "riskweir.tests.inspectPlans"


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    query_plan = get_query_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in query_plan]
    return df


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    """Yield a future for each selected plan. Plans run concurrently because small inputs leave most cores idle."""

    def run_plan(name: str, data_dir: str) -> pa.Table:
        session = spark.newSession()
        session.conf.set(INSPECT_PLANS_KEY, data_dir == awkward_dir)
        return assert_scalable_plan(PLANS[name](session, data_dir)).toArrow()

    def observe_with_plan_check(df: DataFrame, *args) -> DataFrame:
        should_inspect = df.sparkSession.conf.get(INSPECT_PLANS_KEY, None) == "true"
        return original_observe(
            assert_scalable_plan(df) if should_inspect else df, *args
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    original_observe = DataFrame.observe
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        # Every stage or table write counts rows with observe(), so patching it also checks intermediate query plans.
        patch.setattr(DataFrame, "observe", observe_with_plan_check)
        yield {
            (case["data"], case["name"]): pool.submit(
                run_plan, case["name"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(request, results, name, data):
    expected = run_sql(request.getfixturevalue(data), sql.load_sql(name))
    assert expected.num_rows or data == "empty_dir"
    assert_same_rows(results[data, name].result(), expected)


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", [name for name in PLANS if name not in PLANS_WITH_SQL])
def test_plan_without_reference_sql_handles_empty_feeds(results, name, data):
    assert results[data, name].result().num_rows == (
        6 if name == "learn_factor_weights" else 0
    )
