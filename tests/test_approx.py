"""Approximate statistics stay within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from skytrack.operators import lookups
from skytrack.operators.flights import latest_per_flight, valid_times
from skytrack.plans import approx
from skytrack.sources import landed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_flights_within_five_percent(spark, root):
    flights = landed.flight_days(spark, root)
    exact = {r[0]: r[1] for r in flights.groupBy("airline_icao").agg(F.count_distinct("flight_id")).collect()}
    est = {r[0]: r[1] for r in approx.approx_distinct_flights_by_airline(flights).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= math.ceil(0.05 * n)


def test_quantiles_are_values_of_the_right_rank(spark, root):
    flights, feed, details = (landed.read_landed(spark, root, t) for t in ("flight_days", "airport_feed", "airport_details"))
    got = {r[0]: r[1:] for r in approx.approx_duration_quantiles_by_continent(flights, feed, details).collect()}
    cs = lookups.icao_continent_set(lookups.airport_dimension(feed, details)).withColumnRenamed("icao", "origin_icao")
    kept = latest_per_flight(flights).where(valid_times()).select(
        "origin_icao", (F.col("arrival_s") - F.col("departure_s")).alias("d"))
    rows = kept.join(cs, "origin_icao", "left").select("continent", "d").collect()
    groups = {}
    for c, d in rows:
        groups.setdefault(c, []).append(d)
    assert set(got) == set(groups)
    for c, ds in groups.items():
        ds.sort()
        n = len(ds)
        for q, v in zip((0.5, 0.9, 0.99), got[c]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ds) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_top_routes_thresholds(spark, root):
    msgs = landed.flight_messages(spark, root)
    exact = {(r[0], r[1]): r[2] for r in approx.route_message_counts(msgs).collect()}
    total = sum(exact.values())
    got = {(r[0], r[1]): r[2] for r in approx.approx_top_routes(msgs).collect()}
    for route, n in exact.items():
        if n >= 0.001 * total:
            assert route in got
        if n < 0.0005 * total:
            assert route not in got
    for route, n in got.items():
        assert abs(n - exact[route]) <= 0.0001 * total
