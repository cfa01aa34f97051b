"""Every job with a DuckDB statement returns exactly the statement's rows."""

import pytest

from tests.compare import assert_same, duck
from tests.jobs import JOBS
from tripflow.plans.duckdb_sql import BY_QUERY

NAMES = sorted(BY_QUERY)


def test_every_statement_has_a_job():
    assert set(BY_QUERY) <= set(JOBS)


@pytest.fixture(scope="module")
def small_duck(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_dir, small_duck, name):
    assert_same(JOBS[name](spark, small_dir), small_duck, BY_QUERY[name])


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_dir, odd_duck, name):
    assert_same(JOBS[name](spark, odd_dir), odd_duck, BY_QUERY[name])
