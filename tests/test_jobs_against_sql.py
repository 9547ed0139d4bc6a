"""Compare each job that has a SQL equivalent with the result of running that SQL in DuckDB."""

import pytest

from remitscope.catalog import discover_jobs
from remitscope.sql import sql_file, sql_for
from tests.support.compare import assert_same_rows, run_sql

JOBS = [job for job in discover_jobs().values() if sql_file(job).exists()]
pytestmark = pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)


def assert_matches_sql(spark, job, data_dir):
    assert_same_rows(job(spark, data_dir), run_sql(sql_for(job), data_dir))


def test_matches_sql_on_sample_tables(spark, job, sample_dir):
    assert_matches_sql(spark, job, sample_dir)


def test_matches_sql_on_edge_case_tables_with_reduced_size_limits(
    spark, job, awkward_dir, shrink_limits
):
    shrink_limits()
    assert_matches_sql(spark, job, awkward_dir)


def test_matches_sql_on_empty_tables(spark, job, empty_dir):
    assert_matches_sql(spark, job, empty_dir)
