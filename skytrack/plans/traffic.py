"""Traffic statistics over the flight store.

Most statistics use each flight's single latest stored record, found with a
grouped ``max`` (partial aggregation on the map side, so a flight with many
records is reduced before the shuffle). Times count as valid when both are
present and arrival is before 2100; later values are corrupt (for instance
sent in milliseconds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrack.config import TRACKING_HOURS, TRACKING_START_S
from skytrack.functions.dates import utc_date
from skytrack.functions.durations import duration_s, seconds_to_hours
from skytrack.functions.geo import haversine_km
from skytrack.operators import lookups
from skytrack.operators.flights import latest_per_flight, valid_times


def _distinct_records(flights: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of stored rows, exact repeats removed (rows with
    equal seq are copies, so de-duplicating on seq is exact)."""
    return flights.select("seq", *columns).dropDuplicates(["seq"])


def daily_flights_by_airline(flights: DataFrame) -> DataFrame:
    """Distinct flights and distinct records per (ingest_date, airline_icao)."""
    return (
        _distinct_records(flights, ["ingest_date", "airline_icao", "flight_id"])
        .groupBy("ingest_date", "airline_icao")
        .agg(F.count_distinct("flight_id").alias("flight_count"), F.count(F.lit(1)).alias("record_count"))
    )


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Departures and arrivals per airport and UTC day.

    Departures and arrivals are unioned as (airport, day, 1, 0) and
    (airport, day, 0, 1) rows and summed, which needs no outer join.
    """
    kept = latest_per_flight(flights, ["origin_icao", "dest_icao", "departure_s", "arrival_s"]).where(valid_times())
    deps = kept.where(F.col("origin_icao").isNotNull()).select(
        F.col("origin_icao").alias("airport_icao"), utc_date(F.col("departure_s")).alias("day"),
        F.lit(1).alias("d"), F.lit(0).alias("a"),
    )
    arrs = kept.where(F.col("dest_icao").isNotNull()).select(
        F.col("dest_icao").alias("airport_icao"), utc_date(F.col("arrival_s")).alias("day"),
        F.lit(0).alias("d"), F.lit(1).alias("a"),
    )
    return (
        deps.unionByName(arrs)
        .groupBy("airport_icao", "day")
        .agg(F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals"))
    )


def route_counts(flights: DataFrame) -> DataFrame:
    """Flights and mean duration (valid times only) per (origin, destination)."""
    latest = latest_per_flight(flights, ["origin_icao", "dest_icao", "departure_s", "arrival_s"]).where(
        F.col("origin_icao").isNotNull() & F.col("dest_icao").isNotNull()
    )
    hours = F.when(valid_times(), seconds_to_hours(duration_s()))
    return latest.groupBy("origin_icao", "dest_icao").agg(
        F.count(F.lit(1)).alias("flight_count"), F.avg(hours).alias("mean_duration_hours")
    )


def _continent_sets(airport_feed: DataFrame, airport_details: DataFrame) -> DataFrame:
    return lookups.icao_continent_set(lookups.airport_dimension(airport_feed, airport_details))


def continent_flow_matrix(flights: DataFrame, airport_feed: DataFrame, airport_details: DataFrame) -> DataFrame:
    """Distinct flights per (origin continent, destination continent); a code
    without a continent, or a null code, is the null continent."""
    latest = latest_per_flight(flights, ["origin_icao", "dest_icao"]).select("flight_id", "origin_icao", "dest_icao")
    cs = _continent_sets(airport_feed, airport_details)
    origin = cs.select(F.col("icao").alias("origin_icao"), F.col("continent").alias("origin_continent"))
    dest = cs.select(F.col("icao").alias("dest_icao"), F.col("continent").alias("dest_continent"))
    pairs = latest.join(origin, "origin_icao", "left").join(dest, "dest_icao", "left")
    # Continent sets are distinct per code, so each (flight, pair) occurs once.
    return pairs.groupBy("origin_continent", "dest_continent").agg(F.count(F.lit(1)).alias("flight_count"))


def airline_duration_stats(flights: DataFrame) -> DataFrame:
    """Per airline: flights with valid times, shortest, longest and mean duration."""
    kept = latest_per_flight(flights, ["airline_icao", "departure_s", "arrival_s"]).where(valid_times()).withColumn(
        "_d", duration_s()
    )
    return kept.groupBy("airline_icao").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.min("_d").alias("min_duration_s"),
        F.max("_d").alias("max_duration_s"),
        seconds_to_hours(F.avg("_d")).alias("mean_duration_hours"),
    )


def longest_route_distance(flights: DataFrame, airport_feed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` flown routes with the longest great-circle distance."""
    routes = (
        latest_per_flight(flights, ["origin_icao", "dest_icao"])
        .where(F.col("origin_icao").isNotNull() & F.col("dest_icao").isNotNull())
        .groupBy("origin_icao", "dest_icao")
        .agg(F.count(F.lit(1)).alias("flight_count"))
    )
    coords = lookups.icao_coordinates(airport_feed)
    o = coords.select(F.col("icao").alias("origin_icao"), F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"))
    d = coords.select(F.col("icao").alias("dest_icao"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"))
    located = routes.join(o, "origin_icao").join(d, "dest_icao")
    dist = haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    return (
        located.select("origin_icao", "dest_icao", dist.alias("distance_km"), "flight_count")
        .orderBy(F.col("distance_km").desc(), "origin_icao", "dest_icao")
        .limit(k)
    )


def hourly_active_flights(
    spark: SparkSession, flights: DataFrame, start_s: int = TRACKING_START_S, hours: int = TRACKING_HOURS
) -> DataFrame:
    """Flights airborne (departure <= h < arrival) at each hour start h.

    A sweep: each flight adds +1 at the first hour start not before its
    departure and -1 at the first not before its arrival; the per-hour sums
    (one row per hour) are accumulated over the hour grid. Events before
    the grid fold into its first hour; events after it cannot matter.
    """
    end_s = start_s + hours * 3600
    kept = latest_per_flight(flights, ["departure_s", "arrival_s"]).where(valid_times())

    def hour_up(c: F.Column) -> F.Column:
        return F.greatest(F.ceil(c / F.lit(3600)) * 3600, F.lit(start_s)).cast("bigint")

    # A flight whose arrival is not after its departure's hour is airborne at
    # no hour start and adds nothing.
    spans = kept.select(hour_up(F.col("departure_s")).alias("up"), hour_up(F.col("arrival_s")).alias("down"))
    spans = spans.where(F.col("down") > F.col("up"))
    events = spans.select(F.col("up").alias("h"), F.lit(1).alias("delta")).unionByName(
        spans.select(F.col("down").alias("h"), F.lit(-1).alias("delta"))
    )
    deltas = events.where(F.col("h") < F.lit(end_s)).groupBy("h").agg(F.sum("delta").alias("delta"))
    # The grid has one row per hour of the span, so the running sum over it
    # is a single small task.
    grid = spark.range(hours).select((F.lit(start_s) + F.col("id") * 3600).alias("h"))
    running = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(deltas, "h", "left")
        .select("h", F.coalesce(F.col("delta"), F.lit(0)).alias("delta"))
        .select(
            F.timestamp_seconds(F.col("h")).alias("hour_start"),
            F.sum("delta").over(running).cast("bigint").alias("active_flights"),
        )
    )


def airline_rank_by_day(flights: DataFrame) -> DataFrame:
    """Dense rank of airlines within each ingest day by distinct flights."""
    counts = flights.groupBy("ingest_date", "airline_icao").agg(F.count_distinct("flight_id").alias("flight_count"))
    w = Window.partitionBy("ingest_date").orderBy(F.col("flight_count").desc())
    return counts.withColumn("rank", F.dense_rank().over(w).cast("int"))


def airline_continent_rollup(flights: DataFrame, airport_feed: DataFrame, airport_details: DataFrame) -> DataFrame:
    """Distinct flights per (origin continent, airline), per continent and in total."""
    latest = latest_per_flight(flights, ["airline_icao", "origin_icao"]).select("flight_id", "airline_icao", "origin_icao")
    cs = _continent_sets(airport_feed, airport_details).select(F.col("icao").alias("origin_icao"), "continent")
    rows = latest.join(cs, "origin_icao", "left")
    level = (
        F.when(F.grouping_id() == 0, F.lit("detail")).when(F.grouping_id() == 1, F.lit("continent")).otherwise(F.lit("total"))
    )
    return (
        rows.rollup("continent", "airline_icao")
        .agg(F.count_distinct("flight_id").alias("flight_count"), level.alias("level"))
        .select("level", "continent", "airline_icao", "flight_count")
    )


def flight_duration_anomalies(flights: DataFrame, min_flights: int = 5, tolerance: float = 0.5) -> DataFrame:
    """Flights whose duration differs from their route's median by more than
    ``tolerance`` times the median, on routes with at least ``min_flights``.

    The per-route median is an aggregate (one row per route) joined back to
    the flights, not a window, so a busy route is not sorted in one task.
    """
    kept = (
        latest_per_flight(flights, ["origin_icao", "dest_icao", "departure_s", "arrival_s"])
        .where(F.col("origin_icao").isNotNull() & F.col("dest_icao").isNotNull() & valid_times())
        .select("flight_id", "origin_icao", "dest_icao", duration_s().alias("duration_s"))
    )
    stats = kept.groupBy("origin_icao", "dest_icao").agg(
        F.count(F.lit(1)).alias("_n"), F.median("duration_s").alias("route_median_s")
    )
    return (
        kept.join(stats.where(F.col("_n") >= min_flights), ["origin_icao", "dest_icao"])
        .where(F.abs(F.col("duration_s") - F.col("route_median_s")) > F.lit(tolerance) * F.col("route_median_s"))
        .select("flight_id", "origin_icao", "dest_icao", "duration_s", "route_median_s")
    )


def flight_listing_spans(flight_list: DataFrame) -> DataFrame:
    """Per listed flight: polls, first and last listing, distinct callsigns and
    its most listed airline (ties to the smallest)."""
    listed = flight_list.select("seq", "flight_id", "poll_id", "listed_at", "callsign", "airline_icao").dropDuplicates(
        ["seq"]
    )
    return listed.groupBy("flight_id").agg(
        F.count_distinct("poll_id").alias("polls"),
        F.min("listed_at").alias("first_listed_at"),
        F.max("listed_at").alias("last_listed_at"),
        F.count_distinct("callsign").alias("callsigns"),
        F.mode("airline_icao", deterministic=True).alias("airline_icao"),
    )


def flights_on_several_days(flights: DataFrame) -> DataFrame:
    """Flights stored under more than one ingest day."""
    return (
        _distinct_records(flights, ["flight_id", "ingest_date"])
        .groupBy("flight_id")
        .agg(
            F.count_distinct("ingest_date").alias("day_count"),
            F.min("ingest_date").alias("first_date"),
            F.max("ingest_date").alias("last_date"),
            F.count(F.lit(1)).alias("record_count"),
        )
        .where(F.col("day_count") > 1)
    )


LATE_AFTER_S = 900


def arrival_delay_by_airline(flight_list: DataFrame, flight_details: DataFrame) -> DataFrame:
    """Per airline, how real arrival times compare with the estimates in the
    flight's latest detail document: flights with both times set and
    non-zero, mean delay in seconds (real minus estimated), and the share
    arriving more than 15 minutes late."""
    from skytrack.operators.documents import listed_documents
    from skytrack.operators.latest import latest_by

    docs = listed_documents(
        flight_list, flight_details,
        [
            F.col("airline.code.icao").alias("airline_icao"),
            F.col("time.real.arrival").alias("real_s"),
            F.col("time.estimated.arrival").alias("estimated_s"),
        ],
    ).select("seq", "flight_id", "airline_icao", "real_s", "estimated_s")
    latest = latest_by(docs, ["flight_id"])
    known = latest.where(
        F.col("real_s").isNotNull() & F.col("estimated_s").isNotNull()
        & (F.col("real_s") != 0) & (F.col("estimated_s") != 0)
    ).withColumn("delay", F.col("real_s") - F.col("estimated_s"))
    return known.groupBy("airline_icao").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("delay").alias("mean_delay_s"),
        (F.count(F.when(F.col("delay") > LATE_AFTER_S, 1)) / F.count(F.lit(1))).alias("late_share"),
    )
