"""Every job with a reference statement returns the same rows as DuckDB does."""

import os

import pytest

from tests.compare import assert_same, duckdb_result
from tillwatch.operators.reference_sql import available, reference_sql
from tillwatch.plans import jobs

NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    expected = duckdb_result(data_dir, reference_sql(name))
    assert_same(getattr(jobs, name)(spark, data_dir), expected)
