"""Check that each job with a SQL spec matches it exactly and avoids expensive plan operators."""

import re

import pytest

from dialstar.jobs import JOBS
from dialstar.sql_specs import spec_names
from tests.support.compare import assert_matches_spec
from tests.support.plans import get_executed_plan

SPECIFIED_JOBS = [name for name in spec_names() if name in JOBS]


@pytest.mark.parametrize("name", SPECIFIED_JOBS)
def test_large_table_path_matches_spec_on_edge_cases(spark, awkward, as_if_large, name):
    result_df = JOBS[name](spark, awkward)
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas", get_executed_plan(result_df)
    )
    assert_matches_spec(result_df, name, awkward)


@pytest.mark.samples
@pytest.mark.parametrize("name", SPECIFIED_JOBS)
def test_job_matches_spec_on_sample_tables(spark, medium_sample, name):
    assert_matches_spec(JOBS[name](spark, medium_sample), name, medium_sample)
