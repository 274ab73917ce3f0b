"""Each job with a plain SQL statement of its result agrees with it in DuckDB."""

from __future__ import annotations

import os

import pytest

from boletim import jobs
from boletim.plans import oracle
from tests.helpers import assert_same_rows, duck_rows, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", oracle.names())
def test_job_matches_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    actual = rows_of(getattr(jobs, name)(spark, path))
    expected = duck_rows(oracle.load(name), path)
    assert_same_rows(actual, expected)
