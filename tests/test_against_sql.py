"""Every job with a DuckDB restatement returns the same rows on sf0.01 and
on the small folder of awkward rows (nulls, copies, repeated keys) when it
is present beside the scale folders."""

from __future__ import annotations

import os

import pytest

from lotscope.plans import jobs
from lotscope.plans.sql_equivalents import ALL
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ALL))
def test_job_matches_sql(spark, folder, name):
    root = os.path.join(data_dir(), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} folder")
    assert_same_rows(getattr(jobs, name)(spark, root), root, ALL[name])
