"""Test each job against its reference SQL on sample data, edge-case rows and empty tables."""

import inspect
import re

import pytest

from backhaul.jobs import find_jobs, load_result_sql
from tests.helpers import assert_matches_sql, get_physical_plan

JOBS = find_jobs()
JOBS_WITH_SQL = sorted(name for name, job in JOBS.items() if load_result_sql(job))
JOBS_WITHOUT_SQL = sorted(set(JOBS) - set(JOBS_WITH_SQL))
JOBS_WITH_OUTPUT_DIR = [
    name
    for name in JOBS_WITH_SQL
    if "output_dir" in inspect.signature(JOBS[name]).parameters
]

UNSCALABLE_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every write, since a job's result plan is often just a scan."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    return plans


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, written_plans, name, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = JOBS[name](spark, data_dir)
    assert not any(
        map(UNSCALABLE_OPERATORS.search, [*written_plans, get_physical_plan(result_df)])
    )
    assert_matches_sql(result_df, data_dir, load_result_sql(JOBS[name]))


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_reference_sql_accept_empty_tables(spark, empty_dir, name):
    rows = [tuple(row) for row in JOBS[name](spark, empty_dir).collect()]
    assert rows == ([(None, None, 0)] if name == "approx_distinct_customers" else [])


@pytest.mark.parametrize("name", JOBS_WITH_OUTPUT_DIR)
def test_rerun_with_same_output_dir_is_idempotent(spark, awkward_dir, out, name):
    JOBS[name](spark, awkward_dir, output_dir=out)
    rerun_df = JOBS[name](spark, awkward_dir, output_dir=out)
    assert_matches_sql(rerun_df, awkward_dir, load_result_sql(JOBS[name]))
