"""Every job that has a reference statement returns the statement's rows."""

import pytest

from stormline.plans import reference_sql, reference_sql_names
from stormline.plans.registry import JOBS
from tests.compare import assert_same_rows
from tests.conftest import table_dirs

import os

ROOT = os.environ["TEST_DATA_DIR"]


@pytest.mark.parametrize("tables_dir", table_dirs(ROOT), ids=os.path.basename)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, tables_dir):
    job = JOBS[name]
    assert_same_rows(job(spark, tables_dir), reference_sql(name), tables_dir, tol=1e-7)
