"""Test that every query with reference SQL returns exactly the same results as that SQL."""

from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from coverdesk.cli import JOBS
from coverdesk.reference_sql import has_sql, load_sql
from tests.comparison import assert_matches_sql
from tests.running import (
    NO_BROADCAST_CONF,
    changed_settings,
    get_physical_plan,
    run_checks_concurrently,
)

JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]

# Physical operators that indicate an all-pairs join or a row-at-a-time Python UDF.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def validate_plan(df):
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    return df


@pytest.fixture(scope="module", autouse=True)
def checked_writes(spark):
    """Validate the plan of every DataFrame a job writes, not just the one it returns."""
    with pytest.MonkeyPatch.context() as patch:
        validating_writer = property(lambda df: DataFrameWriter(validate_plan(df)))
        patch.setattr(type(spark.range(0)), "write", validating_writer)
        yield


def check_query(spark, input_dir, name):
    assert_matches_sql(
        validate_plan(JOBS[name](spark, input_dir)), load_sql(name), input_dir
    )


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, sample_dir):
        yield from run_checks_concurrently(
            request, partial(check_query, spark, sample_dir)
        )

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_matches_sql(self, outcomes, name):
        outcomes[name].result()


class TestOnRoughTablesWithShuffledJoins:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, rough_dir):
        with changed_settings(spark, NO_BROADCAST_CONF):
            yield from run_checks_concurrently(
                request, partial(check_query, spark, rough_dir)
            )

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_matches_sql(self, outcomes, name):
        outcomes[name].result()
