"""The seven reports on a handful of rows that exercise each quirk."""

import pytest

from helpers import AS_OF, airlines_df, airports_dfs, flight_row, flights_df, normalise
from skytrack.config import REPORT_AS_OF
from skytrack.plans import reports
from skytrack.sources import landed

# seq, flight, ingest day, airline, origin, dest, live, departure, arrival, offset
ROWS = [
    (1, "f8", -2, "AL1", "AAAA", "BBBB", True, -180000, -170000, 3600),   # outside the window
    (2, "f7", -1, "AL2", "AAAA", "BBBB", False, -90000, -86400, 3600),    # landed, still regional
    (3, "f1", -1, "AL1", "AAAA", "BBBB", True, -46800, 3600, 0),          # stored on both days
    (4, "f1", 0, "AL1", "AAAA", "BBBB", True, -46800, 3600, 0),
    (5, "f2", 0, "AL2", "AAAA", "CCCC", True, -20000, 7461, 3600),        # two continents
    (6, "f3", 0, "AL2", "BBBB", "AAAA", True, -3600, 3600, 3600),         # on the strict boundary
    (7, "f4", 0, "AL1", "CCCC", "DDDD", True, -14400, -3600, -18000),     # landed, ongoing by offset
    (8, "f5", 0, "AL9", "CCCC", "ZZZZ", True, -1800, 1800, -18000),       # unknown airline and airport
    (9, "f6", 0, "AL2", "DDDD", "CCCC", None, None, None, -18000),        # no times yet
]
ZONES = {"AAAA": "Europe/Paris", "BBBB": "Europe/Rome", "CCCC": "America/Lima", "DDDD": "America/Nome", "ZZZZ": None}
AIRLINES = [("Alpha", "A1", "AL1"), ("Beta", "B2", "AL2")]


@pytest.fixture(scope="module")
def inputs(spark):
    flights = flights_df(spark, [flight_row(*r) for r in ROWS])
    feed, details = airports_dfs(spark, ZONES)
    return flights, feed, details, airlines_df(spark, AIRLINES)


def test_ongoing_by_airline(inputs):
    flights, _, _, airlines = inputs
    out = reports.ongoing_by_airline(flights, airlines, AS_OF).collect()
    assert normalise(out) == [("Alpha", "AL1", 3), ("Beta", "AL2", 1), (None, "AL9", 1)]


def test_regional_by_airline_counts_pairs(inputs):
    flights, feed, details, airlines = inputs
    out = reports.regional_by_airline(flights, feed, details, airlines, AS_OF).collect()
    assert normalise(out) == [("Alpha", "AL1", 4), ("Beta", "AL2", 2), ("Alpha", "AL1", 1), ("Beta", "AL2", 1)]


def test_ongoing_by_duration(inputs):
    flights = inputs[0]
    out = reports.ongoing_by_duration(flights, AS_OF).collect()
    assert normalise(out) == [("f1", 14, 0, 0), ("f1", 14, 0, 0), ("f2", 7, 37, 41), ("f4", 3, 0, 0), ("f5", 1, 0, 0)]


def test_continent_mean_duration(inputs):
    flights, feed, details, _ = inputs
    out = reports.continent_mean_duration(flights, feed, details, AS_OF).collect()
    assert normalise(out) == [("Europe", round(6.157013888888889, 6)), ("America", round(3.8760185185185185, 6)), (None, 1.0)]


def test_busiest_airline(inputs):
    flights, _, _, airlines = inputs
    assert normalise(reports.busiest_airline(flights, airlines, AS_OF).collect()) == [("Beta", "AL2", 2)]


def test_regional_leaders_tie_goes_to_smaller_code(inputs):
    flights, feed, details, airlines = inputs
    out = reports.regional_leaders(flights, feed, details, airlines, AS_OF).collect()
    assert normalise(out) == [("Europe", "Alpha", "AL1", 1)]


def test_longest_flight(inputs):
    assert normalise(reports.longest_flight(inputs[0], AS_OF).collect()) == [("f1", 14, 0, 0)]


def test_negative_duration_split(spark):
    from pyspark.sql import functions as F

    from skytrack.functions.durations import split_duration

    row = spark.range(1).select(*split_duration(F.lit(-3661).cast("bigint"))).first()
    assert tuple(row) == (-2, -2, -1)


def test_no_active_flight_gives_no_row(spark, inputs):
    flights, _, _, airlines = inputs
    later = AS_OF + 30 * 86400
    assert reports.busiest_airline(flights, airlines, later).count() == 0
    assert reports.longest_flight(flights, later).count() == 0


def test_repeated_airline_code_multiplies_rows(spark, inputs):
    flights = inputs[0]
    airlines = airlines_df(spark, AIRLINES + [("Alpha Two", "A9", "AL1")])
    out = normalise(reports.ongoing_by_airline(flights, airlines, AS_OF).collect())
    assert sorted(r for r in out if r[1] == "AL1") == [("Alpha", "AL1", 3), ("Alpha Two", "AL1", 3)]
    assert normalise(reports.busiest_airline(flights, airlines, AS_OF).collect()) == [("Beta", "AL2", 2)]


def test_window_crossing_month_and_empty_days(spark):
    from skytrack.functions.dates import as_of_days

    assert as_of_days(1780272000, 2) == ["2026-06-01", "2026-05-31"]
    empty = flights_df(spark, [])
    assert reports.recent_days_slice(empty, AS_OF).count() == 0
    assert reports.ongoing_by_airline(empty, airlines_df(spark, AIRLINES), AS_OF).count() == 0


def test_mean_duration_equals_outer_join_form(spark, data_dir):
    """The explode-and-distinct plan equals joining origin-side and
    destination-side (flight, continent, duration) rows with a full outer
    join on all three and removing repeats."""
    from pyspark.sql import functions as F

    from helpers import same_rows
    from skytrack.operators import lookups
    from skytrack.operators.flights import day_window
    from skytrack.sources import landed

    root = f"{data_dir}/sf0.01"
    flights, feed, details = (landed.read_landed(spark, root, t) for t in ("flight_days", "airport_feed", "airport_details"))
    window = day_window(flights, AS_OF).withColumn("d", F.col("arrival_s") - F.col("departure_s"))
    dim = lookups.airport_dimension(feed, details).select("icao", "continent")
    origin = window.join(dim, window.origin_icao == dim.icao, "left").select("flight_id", "continent", "d")
    dest = window.join(dim, window.dest_icao == dim.icao, "left").select("flight_id", "continent", "d")
    merged = origin.join(dest, ["flight_id", "continent", "d"], "full").distinct()
    expected = merged.groupBy("continent").agg((F.avg("d") / 3600).alias("m"))
    got = reports.continent_mean_duration(flights, feed, details, AS_OF)
    assert same_rows(got.collect(), expected.collect())


def test_snapshot_rerun_replaces_only_its_partition(spark, data_dir, tmp_folder):
    from skytrack.sources import landed

    root = f"{data_dir}/sf0.001"
    tables = [landed.read_landed(spark, root, t) for t in ("flight_days", "airport_feed", "airport_details", "airline_feed")]
    out = f"{tmp_folder}/reports"
    first = {r["report"]: r["rows"] for r in reports.report_snapshot(*tables, AS_OF, out).collect()}
    reports.report_snapshot(*tables, AS_OF - 86400, out)
    again = {r["report"]: r["rows"] for r in reports.report_snapshot(*tables, AS_OF, out).collect()}
    assert again == first and len(first) == 4
    written = spark.read.parquet(f"{out}/ongoing_by_airline")
    assert {r[0] for r in written.select("as_of").distinct().collect()} == {AS_OF, AS_OF - 86400}
    assert written.where(f"as_of = {AS_OF}").count() == first["ongoing_by_airline"]


def test_split_duration_matches_arithmetic(spark):
    import math
    import random

    from pyspark.sql import functions as F

    from skytrack.functions.durations import split_duration

    rng = random.Random(3)
    values = [rng.randrange(-200_000, 2_000_000) for _ in range(500)] + [0, -1, 3599, 3600, -3600, -3661, None]
    df = spark.createDataFrame([(v,) for v in values], "d bigint")
    got = [tuple(r) for r in df.select("d", *split_duration(F.col("d"))).collect()]
    for d, h, m, s in got:
        if d is None:
            assert (h, m, s) == (None, None, None)
            continue
        rem = int(math.fmod(d, 3600))
        assert (h, m, s) == (math.floor(d / 3600), math.floor(rem / 60), int(math.fmod(rem, 60)))


def test_snapshot_of_no_flights_replaces_the_old_one(spark, data_dir, tmp_path_factory):
    root, out = f"{data_dir}/sf0.001", str(tmp_path_factory.mktemp("snapshot"))
    flights = landed.flight_days(spark, root)
    tables = [landed.airport_feed(spark, root), landed.airport_details(spark, root), landed.airline_feed(spark, root)]
    for rows, empty in ((flights, False), (flights.limit(0), True)):
        counts = reports.report_snapshot(rows, *tables, REPORT_AS_OF, out).collect()
        assert len(counts) == 4 and all((r["rows"] == 0) == empty for r in counts)
