"""Every job with reference SQL returns exactly what its SQL returns, on normal and odd tables."""

from __future__ import annotations

import pytest

from feedwash import jobs
from feedwash.jobs_sql import REFERENCE_SQL

from .conftest import assert_matches_sql


def _job(name):
    return getattr(jobs, name + "_query", None) or getattr(jobs, name, None)


NAMES = sorted(n for n in REFERENCE_SQL if _job(n) is not None)


def test_most_jobs_have_sql():
    assert len(NAMES) >= 40


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf_small, name):
    assert_matches_sql(_job(name)(spark, sf_small), sf_small, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_tables(spark, odd_dir, name):
    assert_matches_sql(_job(name)(spark, odd_dir), odd_dir, REFERENCE_SQL[name])
