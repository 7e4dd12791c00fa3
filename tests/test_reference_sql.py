"""Each job with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations


import pytest

import compare
from creasekit import jobs
from creasekit.plans import sql


@pytest.mark.parametrize("job", sql.available())
def test_job_matches_reference_sql(spark, sf0001, job):
    assert compare.diff(getattr(jobs, job)(spark, sf0001), sf0001, job) is None


@pytest.mark.parametrize("job", ["clean_match_details", "clean_deliveries", "match_fact",
                                 "delivery_fact", "season_points_table", "venue_dim",
                                 "batter_strike_rates"])
def test_job_matches_reference_sql_on_odd_rows(spark, odd, job):
    assert compare.diff(getattr(jobs, job)(spark, odd), odd, job) is None


def test_every_reference_sql_names_a_job():
    for name in sql.available():
        assert hasattr(jobs, name), name
