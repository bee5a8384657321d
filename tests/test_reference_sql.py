"""Every job with reference SQL returns what its SQL returns (DuckDB)."""

import os

import pytest
from compare import duck, same_rows

from returnrisk.plans import monitoring, queries
from returnrisk.plans.reference import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    want = [tuple(r) for r in duck(data_dir).execute(SQL[name]).fetchall()]
    job = getattr(queries, name, None) or getattr(monitoring, name)
    got = [tuple(r) for r in job(spark, data_dir).collect()]
    assert same_rows(got, want) is None, same_rows(got, want)
