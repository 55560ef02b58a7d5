"""Test catalog queries against their reference SQL on sample, edge-case and empty tables."""

from typing import NamedTuple

import pyarrow as pa
import pytest

from hazegraph import crosscheck
from hazegraph.catalog import all_queries
from tests.support.compare import assert_frames_equal, run_sql
from tests.support.parallel import run_ahead

QUERIES = all_queries()
CROSSCHECKED_QUERIES = crosscheck.list_statement_names()


class QueryOutcome(NamedTuple):
    rows: pa.Table
    plan: str


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def earlier_plans(spark):
    """Capture the plans of intermediate checkpoints and writes, including in micro-batches."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "checkpoint", with_plan_capture(dataframe_cls.checkpoint)
        )
        patch.setattr(
            dataframe_cls,
            "write",
            property(with_plan_capture(dataframe_cls.write.fget)),
        )
        yield plans


@pytest.fixture(scope="module")
def outcomes(request, spark, folders, earlier_plans):
    def run_query(data: str, name: str) -> QueryOutcome:
        result = QUERIES[name](spark, folders[data])
        return QueryOutcome(
            result.toArrow(), result._jdf.queryExecution().executedPlan().toString()
        )

    with run_ahead(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", CROSSCHECKED_QUERIES)
@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_query_matches_reference_sql(outcomes, folders, data, name):
    expected = run_sql(crosscheck.get_statement(name), folders[data])
    assert expected.num_rows > 0
    assert_frames_equal(outcomes[data, name].result().rows, expected)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["empty"])
def test_query_returns_no_rows_for_empty_tables(outcomes, data, name):
    assert outcomes[data, name].result().rows.num_rows == 0


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["awkward"])
def test_plan_has_no_cartesian_product_or_row_at_a_time_udf(
    outcomes, earlier_plans, data, name
):
    for plan in [outcomes[data, name].result().plan, *earlier_plans]:
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert operator not in plan


def test_every_sql_statement_maps_to_a_documented_query():
    assert set(CROSSCHECKED_QUERIES) <= set(QUERIES)
    assert all(query.__doc__ for query in QUERIES.values())
