"""Lookups against the airline and airport tables.

Lookup tables hold one row per airline or airport, so they stay small next
to the flight data. Joins against them are left to Spark's size-checked
join selection (``spark.sql.autoBroadcastJoinThreshold``, re-checked on
runtime sizes by adaptive execution): a lookup that fits is broadcast and
the flight side is never shuffled; one that does not is joined by shuffle.
Only the columns a join needs are projected before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.functions.zones import ZONE_NAME_PATH, continent_of_zone


def zone_by_iata(airport_details: DataFrame) -> DataFrame:
    """(iata, zone_name): for each requested code, the zone name of its
    latest successful detail lookup; codes without a usable zone are absent."""
    usable = airport_details.select(
        "iata", "fetched_at", F.col(ZONE_NAME_PATH).alias("zone_name")
    ).where(F.col("zone_name").isNotNull())
    latest = F.max(F.struct("fetched_at", "zone_name")).alias("_z")
    return usable.groupBy("iata").agg(latest).select("iata", F.col("_z.zone_name").alias("zone_name"))


def airport_dimension(airport_feed: DataFrame, airport_details: DataFrame | None) -> DataFrame:
    """Airport rows enriched with their continent.

    One row per airport feed row whose IATA code exactly matches a code with
    a usable zone; feed rows with a null or unmatched code are dropped, and
    repeated feed rows stay repeated. Without details, ``airport_feed`` is a
    refreshed airport lookup, which has the continents already.
    """
    if airport_details is None:
        return airport_feed
    zones = zone_by_iata(airport_details)
    return airport_feed.join(zones, "iata", "inner").select(
        "iata", "icao", F.col("name").alias("airport_name"), "country",
        "latitude", "longitude", "altitude",
        continent_of_zone(F.col("zone_name")).alias("continent"),
    )


def icao_continents(airports: DataFrame) -> DataFrame:
    """(icao, continent) with one row per airport row: a code listed twice
    contributes its continent twice, as a join on the lookup would."""
    return airports.where(F.col("icao").isNotNull()).select("icao", "continent")


def icao_continent_set(airports: DataFrame) -> DataFrame:
    """Distinct (icao, continent) pairs."""
    return icao_continents(airports).distinct()


def airline_names(airline_feed: DataFrame) -> DataFrame:
    """(airline_icao, airline_name): every row of the airline feed or of a
    refreshed airline lookup, repeats included."""
    if "airline_icao" in airline_feed.columns:
        return airline_feed.where(F.col("airline_icao").isNotNull()).select("airline_icao", "airline_name")
    return airline_feed.where(F.col("icao").isNotNull()).select(
        F.col("icao").alias("airline_icao"), F.col("name").alias("airline_name")
    )


def airline_smallest_name(airline_feed: DataFrame) -> DataFrame:
    """(airline_icao, airline_name): one row per designator, its smallest name."""
    return airline_names(airline_feed).groupBy("airline_icao").agg(F.min("airline_name").alias("airline_name"))


def icao_coordinates(airport_feed: DataFrame) -> DataFrame:
    """(icao, latitude, longitude): mean coordinates per ICAO code."""
    return (
        airport_feed.where(F.col("icao").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("icao")
        .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    )
