"""Tests that every query with a plain-SQL definition returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from scoreloom.named_queries import discover_queries
from scoreloom.session import DEFAULT_WORKERS
from scoreloom.sql_definitions import list_definition_names, build_sql_statement
from tests.support import assert_matches_sql, get_query_plan

QUERIES = discover_queries()
SQL_DEFINED_QUERY_NAMES = [name for name in QUERIES if name in list_definition_names()]

# Operators that evaluate a Cartesian product or serialize rows to Python workers.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)

# The only allowed Python operator: a vectorized step that pre-deduplicates heavily duplicated streaming input.
BATCH_DEDUP_OPERATOR = "MapInArrow distinct_per_batch"


def assert_scalable_plan(df):
    plan = get_query_plan(df, "simple")
    plan = plan.replace(BATCH_DEDUP_OPERATOR, "") if df.isStreaming else plan
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    return df


@pytest.fixture(scope="module")
def watched_writes():
    """Check the plan of every written, checkpointed or streamed DataFrame, since final plans only scan that output."""
    with pytest.MonkeyPatch.context() as patch:
        for name in ("write", "writeStream", "checkpoint"):
            getter = getattr(DataFrame, name).__get__
            patch.setattr(
                DataFrame,
                name,
                property(lambda df, getter=getter: getter(assert_scalable_plan(df))),
            )
        yield


@pytest.fixture(scope="module")
def checks(spark, request, watched_writes):
    """Yield futures for the selected cases, which run concurrently because a single case leaves most cores idle."""

    def check_query(name, data_dir):
        assert_matches_sql(
            assert_scalable_plan(QUERIES[name](spark, data_dir)),
            data_dir,
            build_sql_statement(name),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(DEFAULT_WORKERS)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_DEFINED_QUERY_NAMES)
def test_query_matches_sql_definition(checks, name, tables):
    checks[name, tables].result()


def test_plan_check_rejects_cross_join_on_write(spark, store, watched_writes):
    with pytest.raises(AssertionError):
        store.replace("pairs", spark.range(3).crossJoin(spark.range(3).toDF("other")))
