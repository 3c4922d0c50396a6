"""Jobs over position reports, against plain arithmetic."""

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest

from skytrack import schemas
from skytrack.plans import positions


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def reports(spark, rows):
    """(poll, seq, flight, callsign, latitude, longitude, altitude) as a table."""
    return spark.createDataFrame([(p, s, f, None, c, la, lo, al) for p, s, f, c, la, lo, al in rows], schemas.FLIGHT_POSITIONS)


def test_near_misses_equal_all_pairs(spark):
    """Crowds at both poles, on the 180th meridian and elsewhere."""
    rng, rows = random.Random(2), []
    for seq in range(900):
        la, lo, wide = rng.choice([(90.0, 0, 180), (-90.0, 0, 180), (10, 180, 0.2), (48, 9, 0.2)])
        la = max(-90.0, min(90.0, la + rng.uniform(-0.12, 0.12)))
        lo = (lo + rng.uniform(-wide, wide) + 180) % 360 - 180
        rows.append((seq % 3, seq, f"f{seq % 500:03}", None, la, lo, rng.randrange(30000, 33000)))
    rows += [rows[0], (0, 1000, "x", None, None, None, 30000), (0, 1001, "x", None, 48.0, 9.0, None)]
    expected = {}
    for p, s, f, _, *a, h in rows[:900]:
        for q, t, g, _, *b, i in rows[:900]:
            if p == q and f < g and abs(h - i) < 1000 and km(a, b) < 9.26:
                expected[s, t] = (p, f, g, abs(h - i))
    got = positions.close_approaches(reports(spark, rows)).collect()
    assert len(got) == len(expected) > 100
    assert {(r.seq_a, r.seq_b): (r.poll_id, r.flight_a, r.flight_b, r.altitude_gap_ft) for r in got} == expected


@pytest.mark.parametrize("chunk", [3, 1_000_000])
def test_tracks_do_not_depend_on_chunks(spark, chunk):
    rng, rows, flights = random.Random(3), [], {}
    for seq in range(200):
        flight, place = f"f{rng.randrange(4)}", (rng.uniform(-60, 60), rng.uniform(-180, 180))
        callsign = rng.choice(["A", "B", None])
        rows.append((0, seq, flight, callsign, *place, 100))
        flights.setdefault(flight, []).append((seq, place, callsign))
    rows += [*rows[:20], (0, 500, "alone", "A", 1.0, 1.0, 100), (0, 501, "f0", "A", None, None, 100)]
    flights["f0"].append((501, None, "A"))
    table = reports(spark, rows).repartition(4)
    got = {r.flight_id: r for r in positions.flown_distance(table, chunk).collect()}
    assert set(got) == {f"f{i}" for i in range(4)}
    changes = set()
    for flight, track in flights.items():
        way = [place for _, place, _ in track if place]
        assert got[flight].reports == len(way)
        assert got[flight].flown_km == pytest.approx(sum(map(km, way, way[1:])))
        assert got[flight].direct_km == pytest.approx(km(way[0], way[-1]))
        named = [(seq, c) for seq, _, c in track if c]
        changes |= {(flight, t, a, b) for (_, a), (t, b) in zip(named, named[1:], strict=False) if a != b}
    found = positions.callsign_changes(table, chunk).collect()
    assert len(found) == len(changes)
    assert {(r.flight_id, r.seq, r.old_callsign, r.new_callsign) for r in found} == changes


def on_sphere(place):
    la, lo = map(math.radians, place)
    return np.array([math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la)])


def tile(point, zoom):
    la, lo = math.asin(max(-1, min(1, point[2]))), math.atan2(point[1], point[0])
    down = 0.5 - math.log(math.tan(math.pi / 4 + la / 2)) / (2 * math.pi) if abs(la) < 1.57 else float(la < 0)
    return math.floor((lo / math.pi + 1) / 2 * 2**zoom) % 2**zoom, max(0, min(2**zoom - 1, math.floor(down * 2**zoom)))


def test_heat_map_follows_every_flight_minute_by_minute(spark):
    """Tracks over the poles, over the 180th meridian and through gaps of days,
    turned point by point around the axis of their great circle."""
    rng, start, rows, expected = random.Random(4), 1_778_000_000, [], Counter()
    seq = 0
    for flight in range(12):
        at, track = start + rng.randrange(86400), []
        for _ in range(rng.choice([1, 2, 9])):
            place = rng.choice([(rng.uniform(-90, 90), rng.uniform(-180, 180)), (rng.uniform(85, 90), rng.uniform(-180, 180))])
            seq += 2
            track.append((at, place))
            rows.append((seq, f"f{flight}", at, place))
            rows.append((seq - 1, f"f{flight}", at, (0.0, 0.0)))  # replaced by the report above
            at += rng.choice([60, 600, 601, 4000, 200_000])
            at -= at % 60 * rng.randrange(2)
        for (t, a), (u, b) in zip(track, [*track[1:], (track[-1][0] + 1, track[-1][1])], strict=True):
            p, q = on_sphere(a), on_sphere(b)
            across = np.cross(np.cross(p, q), p)
            for minute in range(-(-t // 60), -(-u // 60)):
                turn = math.atan2(np.linalg.norm(np.cross(p, q)), p @ q) * (minute * 60 - t) / (u - t)
                point = p * math.cos(turn) + (across / np.linalg.norm(across) * math.sin(turn) if turn else 0)
                expected.update((zoom, *tile(point, zoom)) for zoom in range(11))
    rows += [*rows[:5], (seq + 1, "f0", start, (None, None))]
    table = spark.createDataFrame([(0, s, f, dt.datetime.fromtimestamp(t, dt.timezone.utc), None, *p, None) for s, f, t, p in rows],
                                  schemas.FLIGHT_POSITIONS)
    got = positions.traffic_heatmap(table).collect()
    assert {(r.zoom, r.tile_x, r.tile_y): r.flight_minutes for r in got} == expected


def test_nearest_airport_over_empty_regions(spark):
    rng = random.Random(5)
    airports = [(f"E{i:02}", rng.uniform(40, 50), rng.uniform(0, 10)) for i in range(40)]
    airports += [("SP", -90.0, 0.0), ("W", 0.0, -179.9), ("TIE", 45.0, 30.0), ("TIA", 45.0, 30.0)]
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)] + [(0.0, 179.9), (-89.0, 170.0), (45.1, 30.0)]
    seen = reports(spark, [(0, i, f"f{i}", None, *p, None) for i, p in enumerate(places)])
    feed = spark.createDataFrame([(None, c, "n", "c", la, lo, 0) for c, la, lo in [*airports, (None, 1.0, 1.0), ("X", None, None)]],
                                 schemas.AIRPORT_FEED)
    flights = spark.createDataFrame([], schemas.FLIGHT_DAYS)
    got = positions.nearest_landing_airport(seen, feed, flights).collect()
    assert len(got) == len(places)
    for r in got:
        distance, code = min((km(places[int(r.flight_id[1:])], a[1:]), a[0]) for a in airports)
        assert r.nearest_icao == code and r.distance_km == pytest.approx(distance)
    alone = positions.nearest_landing_airport(seen, feed.limit(0), flights).collect()
    assert len(alone) == len(places) and {(r.nearest_icao, r.distance_km) for r in alone} == {(None, None)}


def test_dense_airports_are_not_all_compared(spark):
    """In a region full of airports, a flight meets only the closest of them."""
    rng = random.Random(6)
    airports = [(f"D{i:04}", rng.uniform(40, 50), rng.uniform(0, 14)) for i in range(2000)]
    places = [(f"f{i}", rng.uniform(40, 50), rng.uniform(0, 14)) for i in range(50)]
    feed = spark.createDataFrame([(None, c, "n", "c", la, lo, 0) for c, la, lo in airports], schemas.AIRPORT_FEED)
    table = spark.createDataFrame(places, "flight_id string, latitude double, longitude double")
    met = {}
    for r in positions.airports_around(table, feed).collect():
        met.setdefault(r.flight_id, []).append((r.km, r.icao))
    assert sum(map(len, met.values())) < len(places) * len(airports) / 10
    for flight, *place in places:
        assert min(met[flight])[1] == min((km(place, a[1:]), a[0]) for a in airports)[1]
