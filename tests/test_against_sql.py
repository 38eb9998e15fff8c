"""Check that every job with reference SQL matches DuckDB's result on the same tables."""

import pytest

from nestlake.crosscheck import has_sql, load_sql
from nestlake.jobs import JOBS
from tests.support.compare import assert_equals_sql


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if has_sql(name)])
def test_job_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_equals_sql(JOBS[name](spark, data_dir), load_sql(name), data_dir)
