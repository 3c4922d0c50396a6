"""Fetched feeds as JSON documents: one document per line, in a folder per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.plans import dimensions
from skytrack.sources import lookup_files
from skytrack.sources.landed import read_feed_json


def listed_flights(flight_list: DataFrame, flight_details: DataFrame) -> DataFrame:
    """Every listed flight once, with its detail document's fields where it has one.

    Nothing is filtered or repaired. Both feeds are de-duplicated on the keys
    of the join, so neither is shuffled again for it.
    """
    keys = ["poll_id", "seq"]
    listed = flight_list.select(*keys, "flight_id", "callsign", "listed_at").dropDuplicates(keys)
    details = flight_details.select(
        *keys, "fetched_at", F.col("airline.name").alias("airline_name"), F.col("airline.code.icao").alias("airline_icao"),
        F.col("airport.origin.code.icao").alias("origin_icao"), F.col("airport.destination.code.icao").alias("dest_icao"),
        F.col("airport.origin.timezone.offset").alias("utc_offset_s"),
        F.col("time.real.departure").alias("departure_s"), F.col("time.real.arrival").alias("arrival_s"),
    ).dropDuplicates(keys)
    return listed.join(details, keys, "left")


def load_feeds(spark: SparkSession, feeds: str, lookups: str) -> DataFrame:
    """Load the documents under ``feeds`` (a folder for each feed, by its name).

    Rewrites the lookup files ``airlines`` and ``airports`` under ``lookups``
    and returns the listed flights with their details.
    """
    def feed(name: str) -> DataFrame:
        return read_feed_json(spark, f"{feeds}/{name}", name)

    lookup_files.write_airlines(dimensions.refresh_airlines(feed("airline_feed")), f"{lookups}/airlines")
    lookup_files.write_airports(dimensions.refresh_airports(feed("airport_feed"), feed("airport_details")), f"{lookups}/airports")
    return listed_flights(feed("flight_list"), feed("flight_details"))
