"""Predicted arrivals, lookup history and reports from files."""

import pytest
from skytrack import jobs
from skytrack.config import PREDICTION_CUTOFF_S
from skytrack.plans import dimensions, reports, schedules
from skytrack.sources import landed


def test_predictions_halve_the_error_of_the_schedule(spark, data_dir):
    rows = jobs.arrival_prediction(spark, f"{data_dir}/sf0.1").collect()
    assert len(rows) > 1000 and len({r.flight_id for r in rows}) == len(rows)
    error = sum(abs(r.predicted_arrival_s - r.arrival_s) for r in rows)
    assert error <= 0.5 * sum(abs(r.scheduled_arrival_s - r.arrival_s) for r in rows)


def test_predictions_use_no_later_flight(spark, data_dir):
    """Without flights that arrived before the cutoff, the schedule stands; and later arrivals change nothing."""
    from pyspark.sql import functions as F

    root = f"{data_dir}/sf0.01"
    flights, notices = landed.flight_days(spark, root), landed.flight_schedules(spark, root)
    early = schedules.arrival_prediction(flights, notices, 0).collect()
    assert early and all(r.predicted_arrival_s == r.scheduled_arrival_s for r in early)
    moved = flights.withColumn("arrival_s", F.when(F.col("arrival_s") >= PREDICTION_CUTOFF_S, F.col("arrival_s") + 5000).otherwise(
        F.col("arrival_s")))
    before, after = ({r.flight_id: r.predicted_arrival_s for r in schedules.arrival_prediction(f, notices, PREDICTION_CUTOFF_S).collect()}
                     for f in (flights, moved))
    assert before == after


def test_history_over_three_refreshes(spark):
    a, b, c = ("A", None), ("B", "x"), ("C", "x")
    history = None
    for date, rows in (("2026-01-01", [a, b, b]), ("2026-01-08", [b, c]), ("2026-01-15", [a, c])):
        history = dimensions.updated_history(history, spark.createDataFrame(rows, "icao string, name string"), date)
    got = sorted((r.icao, r.name, str(r.valid_from), str(r.valid_to)) for r in history.collect())
    assert got == [("A", None, "2026-01-01", "2026-01-08"), ("A", None, "2026-01-15", "None"),
                   ("B", "x", "2026-01-01", "2026-01-15"), ("C", "x", "2026-01-08", "None")]


@pytest.mark.parametrize("days", [("2026-05-08",), ("2026-05-05", "2026-05-12")])
def test_any_days_can_be_chosen(spark, data_dir, days):
    assert jobs.reports_from_files(spark, f"{data_dir}/sf0.001", days).count() > 0
