"""Tests that every job with an exact result matches its DuckDB reference query."""

from __future__ import annotations

from functools import partial
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest

from reelrank.cli import get_table_jobs
from tests.support import (
    assert_same_table,
    data_dir,
    run_concurrently,
    run_sql,
    write_tables,
)


def _get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS = {name: job for name, job in get_table_jobs().items() if _get_reference_sql(job)}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def dirty_sample_dir():
    if not Path(data_dir("odd")).is_dir():
        pytest.skip("There is no copy of the sample with nulls and repeats.")
    return data_dir("odd")


@pytest.fixture(
    scope="module", params=["sample_dir", "dirty_sample_dir", "odd_dir", "empty_dir"]
)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder, request):
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    return run_concurrently(
        {
            name: partial(job, spark, folder)
            for name, job in JOBS.items()
            if name in selected_jobs
        }
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(name, folder, results):
    assert_same_table(
        results[name].result(), run_sql(_get_reference_sql(JOBS[name]), folder)
    )
