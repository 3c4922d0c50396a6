"""Results are UTC whatever the session time zone is."""

import pytest

from helpers import same_rows
from skytrack import jobs

JOBS = ["airport_traffic", "store_reconciliation", "append_flights_by_day", "hourly_active_flights",
        "daily_flights_by_airline"]


@pytest.mark.parametrize("name", JOBS)
def test_job_ignores_session_time_zone(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    utc = getattr(jobs, name)(spark, root).collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = getattr(jobs, name)(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert same_rows(utc, shifted)
