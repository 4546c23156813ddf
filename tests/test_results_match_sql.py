"""Check that every job with a reference SQL query matches it on edge-case and regular datasets.

Physical plans must not contain a cross join or a row-at-a-time Python UDF.
"""

from __future__ import annotations

import re
from importlib import import_module
from importlib.util import find_spec

import pytest

from shelfscout.cli import available_jobs
from tests.helpers import (
    assert_same_result,
    get_physical_plan,
    run_sql,
    parametrize_datasets,
)


def jobs_with_sql():
    for name, job in available_jobs().items():
        sql_module = f"{job.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            yield pytest.param(job, sql, id=name)


@pytest.mark.parametrize(("job", "sql"), list(jobs_with_sql()))
@parametrize_datasets("awkward_tables", "small_tables")
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    expected = run_sql(data_dir, sql)
    assert expected.num_rows > 0
    result = job(spark, data_dir)
    assert_same_result(result, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
