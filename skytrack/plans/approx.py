"""Approximate statistics: sketches where exact answers need too much state.

* distinct flights per airline: HyperLogLog++ (``approx_count_distinct``);
* duration quantiles per continent: Greenwald-Khanna summaries
  (``percentile_approx``), merged across partitions;
* heavy-hitter routes of the topic: routes are few next to messages, so the
  counts are exact partial aggregates and only the threshold needs the
  message total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.functions import messages as msg
from skytrack.functions.durations import duration_s
from skytrack.operators import lookups
from skytrack.operators.flights import latest_per_flight, valid_times
from skytrack.plans.ingest import distinct_messages

# Relative standard deviation of the distinct-count sketch; the reported
# bound is 5 % of the exact count.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries (rank error at most n / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_flights_by_airline(flights: DataFrame) -> DataFrame:
    return flights.groupBy("airline_icao").agg(
        F.approx_count_distinct("flight_id", DISTINCT_RSD).cast("bigint").alias("approx_flights")
    )


def approx_duration_quantiles_by_continent(
    flights: DataFrame, airport_feed: DataFrame, airport_details: DataFrame
) -> DataFrame:
    """Median, 90th and 99th percentile duration per origin continent."""
    kept = latest_per_flight(flights, ["origin_icao", "departure_s", "arrival_s"]).where(valid_times()).select("origin_icao", duration_s().alias("d"))
    cs = lookups.icao_continent_set(lookups.airport_dimension(airport_feed, airport_details))
    rows = kept.join(cs.withColumnRenamed("icao", "origin_icao"), "origin_icao", "left")
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("continent").agg(q.alias("_q")).select(
        "continent",
        F.col("_q")[0].cast("bigint").alias("p50_s"),
        F.col("_q")[1].cast("bigint").alias("p90_s"),
        F.col("_q")[2].cast("bigint").alias("p99_s"),
    )


def route_message_counts(messages: DataFrame) -> DataFrame:
    """(origin_icao, dest_icao, message_count) over accepted messages with a route."""
    parsed = msg.with_parsed_message(messages.select("partition", "offset", "value"))
    routed = parsed.where(msg.rejection_reason().isNull()).select(
        "partition", "offset",
        F.col("_wire.aeroport_origin_icao").alias("origin_icao"),
        F.col("_wire.aeroport_destination_icao").alias("dest_icao"),
    ).where(F.col("origin_icao").isNotNull() & F.col("dest_icao").isNotNull())
    # Copies are removed from the narrow rows, so no message body is shuffled.
    return distinct_messages(routed).groupBy("origin_icao", "dest_icao").agg(F.count(F.lit(1)).alias("message_count"))


def approx_top_routes(messages: DataFrame, share: float = 0.001) -> DataFrame:
    """Routes carrying at least ``share`` of all routed accepted messages.

    The per-route counts are cached (one row per route) so the total and the
    filter read them once.
    """
    counts = route_message_counts(messages).cache()
    total = counts.agg(F.sum("message_count")).first()[0] or 0
    return counts.where(F.col("message_count") >= F.lit(share * total))
