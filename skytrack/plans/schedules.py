"""Flights against their schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.config import MAX_VALID_EPOCH_S
from skytrack.operators.flights import latest_per_flight, valid_times
from skytrack.operators.latest import latest_by

SHORTEST_CHANGE_S, LONGEST_WAIT_S = 2700, 14400
LATE_S = 900  # a departure more than this behind its schedule is late
ROUTE_PRIOR = 20  # flights that a route needs before its own figure counts as much as the general one


def valid_schedules(schedules: DataFrame) -> DataFrame:
    """(flight_id, scheduled_departure_s, scheduled_arrival_s) of each flight's last notice."""
    columns = ["scheduled_departure_s", "scheduled_arrival_s"]
    return latest_by(schedules, ["flight_id"], ["notice_id"], columns).select("flight_id", *columns)


def arrival_prediction(flights: DataFrame, schedules: DataFrame, cutoff_s: int) -> DataFrame:
    """Predicted arrival of every flight that departs at ``cutoff_s`` or later,
    beside its scheduled and its real one.

    A flight is expected to take its scheduled time, plus what flights that
    arrived before the cutoff took longer than scheduled: the median over all
    of them, and the route's own as far as it has flights. Only what is known
    at departure enters. Without such earlier flights, the schedule stands.
    """
    known = latest_per_flight(flights, ["origin_icao", "dest_icao", "departure_s", "arrival_s"]).where(valid_times()).join(
        valid_schedules(schedules).where("scheduled_departure_s is not null and scheduled_arrival_s is not null"), "flight_id")
    planned = F.col("departure_s") + F.col("scheduled_arrival_s") - F.col("scheduled_departure_s")
    past = known.where(F.col("arrival_s") < cutoff_s).select("origin_icao", "dest_icao", (F.col("arrival_s") - planned).alias("longer"))

    def median():
        return F.percentile_approx("longer", 0.5, 10_000).cast("double")

    general = past.agg(median()).first()[0]
    asked = known.where(F.col("departure_s") >= cutoff_s)
    shown = ["flight_id", "scheduled_arrival_s", "arrival_s"]
    if general is None:
        return asked.select(*shown, F.col("scheduled_arrival_s").cast("double").alias("predicted_arrival_s"))
    routes = past.groupBy("origin_icao", "dest_icao").agg(median().alias("own"), F.count(F.lit(1)).alias("n"))
    n = F.coalesce("n", F.lit(0))
    longer = (n * F.coalesce("own", F.lit(0.0)) + ROUTE_PRIOR * F.lit(general)) / (n + ROUTE_PRIOR)
    return asked.join(routes, ["origin_icao", "dest_icao"], "left").select(*shown, (planned + longer).alias("predicted_arrival_s"))


def departure_delay_by_airport(flight_details: DataFrame, schedules: DataFrame) -> DataFrame:
    """Per origin airport: flights, their mean delay at departure and the share
    that left more than 15 minutes late. A flight's real departure is that of
    its last document that has one."""
    departed = flight_details.select(
        F.col("identification.id").alias("flight_id"), "seq", F.col("time.real.departure").alias("departure_s"),
        F.col("airport.origin.code.icao").alias("airport_icao")).where("flight_id is not null and departure_s != 0")
    delay = F.col("departure_s") - F.col("scheduled_departure_s")
    return latest_by(departed, ["flight_id"]).join(valid_schedules(schedules), "flight_id").select(
        "airport_icao", delay.alias("delay_s")).where("airport_icao is not null and delay_s is not null").groupBy("airport_icao").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("delay_s").alias("mean_delay_s"),
        F.avg((F.col("delay_s") > LATE_S).cast("int")).alias("late_share"))


def missed_connections(
    flights: DataFrame, schedules: DataFrame, shortest_s: int = SHORTEST_CHANGE_S, longest_s: int = LONGEST_WAIT_S
) -> DataFrame:
    """Per airport and airline: connections between its flights that the
    schedule offered, and those lost because less than the shortest change was
    left between real arrival and real departure.

    Flights meet in slices of scheduled time as long as the span in which one
    may leave, so an arrival looks into two slices, however long the history.
    """
    known = latest_per_flight(flights, ["airline_icao", "origin_icao", "dest_icao", "departure_s", "arrival_s"]).where(
        F.col("departure_s").isNotNull() & (F.col("arrival_s") < MAX_VALID_EPOCH_S)).join(
        valid_schedules(schedules).where("scheduled_departure_s is not null and scheduled_arrival_s is not null"), "flight_id")
    width = max(longest_s - shortest_s, 1)
    due, leaves = F.col("scheduled_arrival_s"), F.col("scheduled_departure_s")
    slices = F.sequence(F.floor((due + shortest_s) / width), F.floor((due + longest_s) / width))
    arriving = known.select("airline_icao", F.col("dest_icao").alias("airport_icao"), F.explode(slices).alias("slice"),
                            F.col("flight_id").alias("first"), due, "arrival_s")
    leaving = known.select("airline_icao", F.col("origin_icao").alias("airport_icao"), F.floor(leaves / width).alias("slice"),
                           F.col("flight_id").alias("second"), leaves, "departure_s")
    offered = arriving.join(leaving, ["airline_icao", "airport_icao", "slice"]).where(
        (leaves - due).between(shortest_s, longest_s) & (F.col("first") != F.col("second")))
    return offered.groupBy("airport_icao", "airline_icao").agg(
        F.count(F.lit(1)).alias("connections"), F.count_if(F.col("departure_s") - F.col("arrival_s") < shortest_s).alias("missed"))
