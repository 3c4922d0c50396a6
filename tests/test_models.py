"""Models: the least-squares fit, held-out prediction error, clusters."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytrack.functions.geo import haversine_km
from skytrack.operators import lookups
from skytrack.operators.flights import latest_per_flight
from skytrack.plans import models
from skytrack.sources import landed


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    return landed.flight_days(spark, root), landed.airport_feed(spark, root)


def test_fit_matches_numpy(tables):
    flights, airports = tables
    coords = lookups.icao_coordinates(airports)
    o = coords.select(F.col("icao").alias("origin_icao"), F.col("latitude").alias("a"), F.col("longitude").alias("b"))
    d = coords.select(F.col("icao").alias("dest_icao"), F.col("latitude").alias("c"), F.col("longitude").alias("e"))
    pts = latest_per_flight(flights).join(o, "origin_icao").join(d, "dest_icao").select(
        haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("e")).alias("x"),
        (F.col("arrival_s") - F.col("departure_s")).alias("dur"),
    ).where("dur > 0 AND dur < 86400").toPandas()
    x, y = pts["x"].to_numpy(), pts["dur"].to_numpy() / 3600.0
    slope, intercept = np.polyfit(x, y, 1)
    r2 = 1 - np.sum((y - (intercept + slope * x)) ** 2) / np.sum((y - y.mean()) ** 2)
    row = models.duration_vs_distance_fit(flights, airports).first()
    assert row["n"] == len(x)
    assert row["slope_hours_per_km"] == pytest.approx(slope, rel=1e-9)
    assert row["intercept_hours"] == pytest.approx(intercept, rel=1e-9, abs=1e-9)
    assert row["r2"] == pytest.approx(r2, rel=1e-9)


def test_prediction_no_worse_than_mean_on_held_out_flights(tables):
    flights = tables[0]
    latest = latest_per_flight(flights)
    held = F.abs(F.hash("flight_id")) % 5 == 0
    model = models.fit_duration_model(latest.where(~held))
    pred = models.predict_durations(flights.join(latest.where(held).select("flight_id"), "flight_id"), model)
    scored = pred.where(F.col("actual_duration_s").isNotNull())
    train = latest.where(~held).where("arrival_s - departure_s > 0 AND arrival_s < 4102444800")
    mean_s = train.agg(F.avg(F.col("arrival_s") - F.col("departure_s"))).first()[0]
    err = scored.agg(
        F.avg(F.abs(F.col("predicted_duration_s") - F.col("actual_duration_s"))).alias("model"),
        F.avg(F.abs(F.lit(mean_s) - F.col("actual_duration_s"))).alias("mean_baseline"),
    ).first()
    assert scored.count() > 50
    # Durations in the sample tables barely depend on route or airline, so
    # the model is required not to lose to predicting the training mean.
    assert err["model"] <= err["mean_baseline"]


def test_every_flight_gets_a_prediction(tables):
    flights = tables[0]
    pred = models.duration_prediction(flights)
    assert pred.count() == flights.select("flight_id").distinct().count()
    assert pred.where(F.col("predicted_duration_s").isNull()).count() == 0


def test_clusters_cover_located_airports(tables):
    airports = tables[1]
    out = models.airport_clusters(airports, k=4)
    located = airports.where("latitude IS NOT NULL AND longitude IS NOT NULL").count()
    assert out.count() == located
    ids = {r[0] for r in out.select("cluster_id").distinct().collect()}
    assert ids <= {0, 1, 2, 3} and len(ids) >= 2


def test_no_airports_give_no_clusters(tables):
    none, some = models.airport_clusters(tables[1].limit(0)), models.airport_clusters(tables[1], k=2)
    assert none.dtypes == some.dtypes and none.isEmpty()


def test_a_flight_does_not_predict_itself(tables):
    """Another duration for one flight leaves its own prediction as it was."""
    flights = tables[0]
    one = flights.where("arrival_s < 4102444800 and departure_s is not null").agg(F.min("flight_id")).first()[0]
    longer = flights.withColumn("arrival_s", F.when(F.col("flight_id") == one, F.col("arrival_s") + 30_000).otherwise(F.col("arrival_s")))
    before, after = (models.duration_prediction(t).where(F.col("flight_id") == one).first() for t in (flights, longer))
    assert before.predicted_duration_s == after.predicted_duration_s
    assert before.actual_duration_s + 30_000 == after.actual_duration_s
