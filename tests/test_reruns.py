"""Tests that jobs are idempotent, so a scheduler can rerun them with the same output directory."""

from __future__ import annotations

import inspect

import pytest

from shelfscout.cli import available_jobs
from shelfscout.plans import builds, serving
from tests import tiny_model
from tests.brute_force import base_weights
from tests.helpers import assert_same_rows, collect_sorted_rows

JOB_PARAMETERS = {
    name: inspect.signature(job).parameters for name, job in available_jobs().items()
}

# Excluded below: these jobs write each version to a new directory, and their own tests cover multiple releases.
RELEASE_JOBS = {
    name
    for name, job in available_jobs().items()
    if job.__module__ in (builds.__name__, serving.__name__)
}


@pytest.mark.parametrize(
    "name",
    sorted(
        {name for name in JOB_PARAMETERS if "output_dir" in JOB_PARAMETERS[name]}
        - RELEASE_JOBS
    ),
)
def test_job_is_idempotent(spark, configure, awkward_tables, tmp_path, name):
    configure({"spark.sql.shuffle.partitions": 1})
    model_path = tiny_model.write(tmp_path / "model", base_weights(awkward_tables))
    available_kwargs = {
        "output_dir": f"{tmp_path}/out",
        "steps": 1,
        "most_steps": 1,
        "model_path": model_path,
    }
    job_kwargs = {
        key: value
        for key, value in available_kwargs.items()
        if key in JOB_PARAMETERS[name]
    }
    job = available_jobs()[name]
    first_result, second_result = (
        collect_sorted_rows(job(spark, awkward_tables, **job_kwargs).drop("run_id"))
        for _ in range(2)
    )
    assert first_result
    assert_same_rows(second_result, first_result)
