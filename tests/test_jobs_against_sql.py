"""Tests that every job with a DuckDB reference query returns the same rows as that query."""

from functools import partial

import pytest

from tests.helpers import (
    assert_same_rows,
    run_sql,
    get_reference_sql,
    submit_selected_checks,
)
from tickloom.cli import find_jobs

JOBS = {name: job for name, job in find_jobs().items() if get_reference_sql(job)}

# Dividing by a small standard deviation amplifies rounding errors.
TOLERANCE = {"standardize": 1e-7}


def compare(spark, data_dir, name):
    job = JOBS[name]
    assert_same_rows(
        job(spark, data_dir),
        run_sql(get_reference_sql(job), data_dir),
        TOLERANCE.get(name, 1e-9),
    )


@pytest.fixture(scope="module")
def on_given_tables(request, spark, medium_data):
    yield from submit_selected_checks(request, partial(compare, spark, medium_data))


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(on_given_tables, name):
    on_given_tables[name].result()
