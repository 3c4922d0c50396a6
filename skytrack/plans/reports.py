"""Flight reports over the stored flights of the last two calendar days.

Four reports reproduce the classic report set exactly, quirks included:

* :func:`ongoing_by_airline` - airlines ranked by ongoing flights;
* :func:`regional_by_airline` - same-continent flight counts per airline;
* :func:`ongoing_by_duration` - every ongoing flight, longest first;
* :func:`continent_mean_duration` - mean duration per continent.

They read each (ingest day, flight) once, so a flight stored on both days
counts on both, and "ongoing" shifts ``as_of`` by the origin's UTC offset.
Three more reports answer the questions the report set was meant to answer,
with each flight counted once and "active" meaning airborne at ``as_of`` in
plain UTC: :func:`busiest_airline`, :func:`regional_leaders` and
:func:`longest_flight`.

Aggregation always happens before the airline lookup join, so the join sees
one row per airline rather than one per flight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.functions.durations import duration_s, seconds_to_hours, split_duration
from skytrack.operators import lookups
from skytrack.operators.flights import active, day_window, latest_in_window, ongoing, recent_days
from skytrack.operators.ranking import leader_per_group, sort_desc, top_k
from skytrack.sources import lookup_files, store

Days = int | Sequence[str]  # so many days up to as_of, or these dates
COUNT_COLUMNS = ["airline_name", "airline_icao", "flight_count"]
ONGOING_COLUMNS = ["live", "utc_offset_s", "arrival_s"]
DURATION_COLUMNS = ["flight_id", "duration_hours", "duration_minutes", "duration_seconds"]


def recent_days_slice(flights: DataFrame, as_of: int) -> DataFrame:
    """Every stored row of the UTC day of ``as_of`` and the day before,
    unchanged, repeats kept."""
    return recent_days(flights, as_of, 2)


def _name_counts(counts: DataFrame, airline_feed: DataFrame) -> DataFrame:
    """Pair each count with every airline row of exactly that designator; an
    unknown designator keeps one row with a null name."""
    names = lookups.airline_names(airline_feed)
    return counts.join(names, "airline_icao", "left").select(*COUNT_COLUMNS)


def ongoing_by_airline(flights: DataFrame, airline_feed: DataFrame, as_of: int, days: Days = 2) -> DataFrame:
    """Airlines ranked by their ongoing rows in the window, two days by default."""
    window = day_window(flights, as_of, days, columns=["airline_icao", *ONGOING_COLUMNS])
    counts = (
        window.where(ongoing(as_of))
        .groupBy("airline_icao")
        .agg(F.count(F.lit(1)).alias("flight_count"))
    )
    return sort_desc(_name_counts(counts, airline_feed), "flight_count", ["airline_icao", "airline_name"])


def regional_by_airline(
    flights: DataFrame, airport_feed: DataFrame, airport_details: DataFrame | None, airline_feed: DataFrame, as_of: int,
    days: Days = 2,
) -> DataFrame:
    """Same-continent counts per (continent, airline), continent dropped.

    Every pair of window rows of one flight is matched (k rows give k*k
    pairs), each origin continent against each destination continent. The
    pairs are never materialised: per flight and continent the origin side
    is counted by airline and the destination side in total, and the join of
    the two counts multiplies them.
    """
    window = day_window(flights, as_of, days, columns=["airline_icao", "origin_icao", "dest_icao"]).select(
        "flight_id", "airline_icao", "origin_icao", "dest_icao"
    )
    continents = lookups.icao_continents(lookups.airport_dimension(airport_feed, airport_details))
    continents = continents.where(F.col("continent").isNotNull())
    origin_side = (
        window.join(continents, window.origin_icao == continents.icao, "inner")
        .groupBy("flight_id", "continent", "airline_icao")
        .agg(F.count(F.lit(1)).alias("n_origin"))
    )
    dest_side = (
        window.join(continents, window.dest_icao == continents.icao, "inner")
        .groupBy("flight_id", "continent")
        .agg(F.count(F.lit(1)).alias("n_dest"))
    )
    counts = (
        origin_side.join(dest_side, ["flight_id", "continent"], "inner")
        .groupBy("continent", "airline_icao")
        .agg(F.sum(F.col("n_origin") * F.col("n_dest")).alias("flight_count"))
    )
    return sort_desc(_name_counts(counts, airline_feed), "flight_count", ["airline_icao", "airline_name"])


def ongoing_by_duration(flights: DataFrame, as_of: int, days: Days = 2) -> DataFrame:
    """Every ongoing row of the window with its duration split, longest first."""
    window = day_window(flights, as_of, days, columns=[*ONGOING_COLUMNS, "departure_s"]).where(ongoing(as_of))
    d = duration_s()
    return (
        window.select("flight_id", d.alias("_d"))
        .orderBy(F.col("_d").desc_nulls_last(), F.col("flight_id").asc_nulls_last())
        .select("flight_id", *split_duration(F.col("_d")))
    )


def continent_mean_duration(
    flights: DataFrame, airport_feed: DataFrame, airport_details: DataFrame | None, as_of: int, days: Days = 2
) -> DataFrame:
    """Mean duration in hours per continent touched by a flight.

    Each window row yields (flight_id, continent, duration) for every
    continent of its origin and of its destination (null when a code has
    none); identical triples count once.
    """
    window = day_window(flights, as_of, days, columns=["origin_icao", "dest_icao", "departure_s", "arrival_s"])
    endpoints = window.select(
        "flight_id",
        duration_s().alias("d"),
        F.explode(F.array("origin_icao", "dest_icao")).alias("icao"),
    )
    continents = lookups.icao_continent_set(lookups.airport_dimension(airport_feed, airport_details))
    triples = (
        endpoints.join(continents, "icao", "left")
        .select("flight_id", "continent", "d")
        .distinct()
    )
    means = triples.groupBy("continent").agg(seconds_to_hours(F.avg("d")).alias("mean_duration_hours"))
    return sort_desc(means, "mean_duration_hours", ["continent"])


def _active_flights(flights: DataFrame, as_of: int, columns: list[str]) -> DataFrame:
    return latest_in_window(flights, as_of, columns=[*columns, "departure_s", "arrival_s"]).where(active(as_of))


def busiest_airline(flights: DataFrame, airline_feed: DataFrame, as_of: int) -> DataFrame:
    """The one airline with the most flights active at ``as_of``."""
    counts = _active_flights(flights, as_of, ["airline_icao"]).groupBy("airline_icao").agg(F.count(F.lit(1)).alias("flight_count"))
    top = top_k(counts, "flight_count", ["airline_icao"], 1)
    names = lookups.airline_smallest_name(airline_feed)
    return top.join(names, "airline_icao", "left").select(*COUNT_COLUMNS)


def regional_leaders(
    flights: DataFrame, airport_feed: DataFrame, airport_details: DataFrame | None, airline_feed: DataFrame, as_of: int
) -> DataFrame:
    """Per continent, the airline with the most active flights whose origin
    and destination both lie in it."""
    act = _active_flights(flights, as_of, ["airline_icao", "origin_icao", "dest_icao"]).select(
        "flight_id", "airline_icao", "origin_icao", "dest_icao"
    )
    cset = lookups.icao_continent_set(lookups.airport_dimension(airport_feed, airport_details)).where(
        F.col("continent").isNotNull()
    )
    origin = cset.select(F.col("icao").alias("origin_icao"), "continent")
    dest = cset.select(F.col("icao").alias("dest_icao"), "continent")
    regional = act.join(origin, "origin_icao").join(dest, ["dest_icao", "continent"])
    # One row per active flight and at most one per (flight, continent), so a
    # plain count is the number of distinct flights.
    counts = regional.groupBy("continent", "airline_icao").agg(F.count(F.lit(1)).alias("flight_count"))
    leaders = leader_per_group(counts, ["continent"], [F.col("flight_count").desc(), F.col("airline_icao").asc()])
    names = lookups.airline_smallest_name(airline_feed)
    return (
        leaders.join(names, "airline_icao", "left")
        .select("continent", *COUNT_COLUMNS)
        .orderBy(F.col("continent").asc_nulls_last())
    )


def longest_flight(flights: DataFrame, as_of: int) -> DataFrame:
    """The one active flight with the longest duration, split into parts."""
    act = _active_flights(flights, as_of, []).select("flight_id", duration_s().alias("_d"))
    top = act.orderBy(F.col("_d").desc(), F.col("flight_id").asc()).limit(1)
    return top.select("flight_id", *split_duration(F.col("_d")))


def report_snapshot(
    flights: DataFrame, airport_feed: DataFrame, airport_details: DataFrame | None, airline_feed: DataFrame,
    as_of: int, root: str,
) -> DataFrame:
    """Evaluate the four classic reports at ``as_of`` and write each under
    ``root/<report>/as_of=<as_of>``, replacing only that partition on a rerun.

    The two-day slice is read once and cached for the four reports. Returns
    one row per report with the number of rows written.
    """
    recent = recent_days(flights, as_of).cache()
    try:
        produced = {
            "ongoing_by_airline": ongoing_by_airline(recent, airline_feed, as_of),
            "regional_by_airline": regional_by_airline(recent, airport_feed, airport_details, airline_feed, as_of),
            "ongoing_by_duration": ongoing_by_duration(recent, as_of),
            "continent_mean_duration": continent_mean_duration(recent, airport_feed, airport_details, as_of),
        }
        for name, report in produced.items():
            # Written into its own folder, so that an empty report also
            # replaces the rows of an earlier run.
            report.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}/as_of={as_of}")
    finally:
        recent.unpersist()
    spark = flights.sparkSession
    counts = None
    for name in produced:
        part = (
            spark.read.parquet(f"{root.rstrip('/')}/{name}/as_of={as_of}")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("report"), F.lit(as_of).cast("bigint").alias("as_of"), "rows")
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def reports_from_files(
    spark: SparkSession, store_root: str, airlines_path: str, airports_path: str, days: Sequence[str], as_of: int
) -> dict[str, DataFrame]:
    """The four classic reports over chosen days (ISO dates), from the stored
    flights and the refreshed lookup files. Only those days' folders are read;
    a day without a folder adds nothing."""
    flights = store.read_days(spark, store_root, [tuple(map(int, d.split("-"))) for d in days])
    airlines, airports = lookup_files.read_airlines(spark, airlines_path), lookup_files.read_airports(spark, airports_path)
    return {
        "ongoing_by_airline": ongoing_by_airline(flights, airlines, as_of, days),
        "regional_by_airline": regional_by_airline(flights, airports, None, airlines, as_of, days),
        "ongoing_by_duration": ongoing_by_duration(flights, as_of, days),
        "continent_mean_duration": continent_mean_duration(flights, airports, None, as_of, days),
    }
