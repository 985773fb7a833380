"""SQL-backed jobs on the small tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

from callscope.plans.sql import reference_sql
from tests.conftest import data_root
from tests.helpers import assert_same_rows
from tests.test_reference_sql import JOBS, STREAMING

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, scratch, name):
    folder = os.path.join(data_root(), "odd")
    job = JOBS[name]
    df = job(spark, folder, f"{scratch}/{name}") if name in STREAMING else job(spark, folder)
    assert_same_rows(df, folder, SQL[name])
