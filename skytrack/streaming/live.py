"""Live views for the operations desk: the map, alerts on late departures, and
alarms for flights that fall silent.

Each keeps what it knows in a keyed table, so a restart goes on from it, and
reading a stream again from its beginning changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrack.config import MAX_VALID_EPOCH_S
from skytrack.functions.messages import with_parsed_message
from skytrack.plans.positions import with_next
from skytrack.plans.schedules import LATE_S, valid_schedules
from skytrack.streaming.monitors import accepted
from skytrack.streaming.sinks import KeyedTable

POSITION = {"latitude": "double", "longitude": "double", "altitude": "integer", "reported_at": "timestamp"}
ROUTE = {"airline_icao": "string", "origin_icao": "string", "dest_icao": "string"}


def _struct(fields: dict[str, str]) -> T.StructType:
    out = T.StructType()
    for name, kind in fields.items():
        out = out.add(name, kind)
    return out


NEWS = _struct({"flight_id": "string", "about": "string", **POSITION, **ROUTE})


def map_table(path: str) -> KeyedTable:
    """Each flight's latest position and latest route, in a row each."""
    return KeyedTable(path, NEWS, ["flight_id", "about"], ["at", "source"])


def map_news(positions: DataFrame, messages: DataFrame) -> DataFrame:
    """What two streams (or tables) say about flights, as rows of ``map_table``.
    They are ordered by ``seq``, or by offset and topic partition."""
    def empty(fields: dict[str, str]) -> list[F.Column]:
        return [F.lit(None).cast(kind).alias(name) for name, kind in fields.items()]

    seen = positions.where("latitude is not null and longitude is not null").select(
        "flight_id", F.lit("position").alias("about"), "latitude", "longitude", "altitude", "reported_at", *empty(ROUTE),
        F.col("seq").alias("at"), F.lit(0).cast("bigint").alias("source"))
    told = accepted(messages).select(
        F.col("id_flight").alias("flight_id"), F.lit("route").alias("about"), *empty(POSITION), "airline_icao",
        F.col("aeroport_origin_icao").alias("origin_icao"), F.col("aeroport_destination_icao").alias("dest_icao"),
        F.col("offset").alias("at"), F.col("partition").cast("bigint").alias("source"))
    return seen.unionByName(told)


def live_map(news: DataFrame) -> DataFrame:
    """One row per flight with a position, with its airline and route as far as they are known."""
    def latest(about: str, fields: dict[str, str]) -> F.Column:
        return F.max(F.when(F.col("about") == about, F.struct(*fields))).alias(about)

    return news.groupBy("flight_id").agg(latest("position", POSITION), latest("route", ROUTE)).where(
        "position is not null").select("flight_id", "position.*", "route.*")


ALERTS = _struct({"flight_id": "string", "airline_icao": "string", "origin_icao": "string", "delay_s": "long", "alerted_at": "timestamp"})


def alert_table(path: str) -> KeyedTable:
    """One alert per flight, from its first late message."""
    return KeyedTable(path, ALERTS, ["flight_id"], ["before", "source"])


def delay_alerts(messages: DataFrame, schedules: DataFrame) -> DataFrame:
    """Messages of flights that departed more than 15 minutes behind their
    last schedule, as rows of ``alert_table``."""
    departed = accepted(messages).where(F.col("departure") < MAX_VALID_EPOCH_S)
    delay = F.col("departure") - F.col("scheduled_departure_s")
    return departed.join(valid_schedules(schedules), F.col("id_flight") == F.col("flight_id")).where(delay > LATE_S).select(
        "flight_id", "airline_icao", F.col("aeroport_origin_icao").alias("origin_icao"), delay.alias("delay_s"),
        F.col("timestamp").alias("alerted_at"), (-F.col("offset")).alias("before"), (-F.col("partition")).cast("bigint").alias("source"))


class DelayWatch:
    """``foreachBatch`` callback: compares each batch with the schedules as
    they are then, and keeps the alerts."""

    def __init__(self, table: KeyedTable, schedules: Callable[[SparkSession], DataFrame]):
        self.table, self.schedules = table, schedules

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table(delay_alerts(batch, self.schedules(batch.sparkSession)), batch_id)


SILENCE_US = 1_800_000_000  # half an hour, in microseconds
SIGNALS = _struct({"flight_id": "string", "about": "string", "seq": "long", **POSITION, "arrival_s": "long"})


def signal_table(path: str) -> KeyedTable:
    """All reports of each flight, since a late one can fill any silence, and its latest expected arrival."""
    return KeyedTable(path, SIGNALS, ["flight_id", "about", "seq"], ["at", "source"])


def signals(positions: DataFrame, messages: DataFrame) -> DataFrame:
    """What two streams (or tables) say about silences, as rows of ``signal_table``.
    Any message that is a JSON object with a usable arrival counts."""
    zero = F.lit(0).cast("long")
    seen = positions.select("flight_id", F.lit("report").alias("about"), "seq", *POSITION, F.lit(None).cast("long").alias("arrival_s"),
                            zero.alias("at"), zero.alias("source"))
    told = with_parsed_message(messages).where(F.col("_is_object") & F.col("_wire.id_flight").isNotNull() & (
        F.col("_wire.arrival") < MAX_VALID_EPOCH_S)).select(
        F.col("_wire.id_flight").alias("flight_id"), F.lit("arrival").alias("about"), zero.alias("seq"),
        *[F.lit(None).cast(kind).alias(name) for name, kind in POSITION.items()], F.col("_wire.arrival").alias("arrival_s"),
        F.col("offset").alias("at"), F.col("partition").cast("long").alias("source"))
    return seen.unionByName(told)


def lost_flights(heard: DataFrame) -> DataFrame:
    """Silences of more than half an hour that began well before the flight was
    due, given the rows of ``signal_table``.

    The newest report of any flight is the present. So an alarm is there as soon
    as the silence is long enough; the flight's next report adds when it was
    found again, and a late report from within the silence takes it back.
    """
    reports = heard.where("about = 'report'").select("flight_id", F.struct(
        F.unix_micros("reported_at").alias("at"), "seq", "reported_at", "latitude", "longitude", "altitude").alias("here"))
    now = reports.agg(F.max("here.at")).first()[0]
    arrivals = heard.where("about = 'arrival'").select("flight_id", "arrival_s")
    silent_at = F.col("here.at") + SILENCE_US
    silences = with_next(reports, "at").where(F.coalesce("next.at", F.lit(now).cast("long")) > silent_at)
    return silences.join(arrivals, "flight_id").where(silent_at < F.col("arrival_s") * 1_000_000).select(
        "flight_id", F.col("here.reported_at").alias("lost_at"), "here.latitude", "here.longitude", "here.altitude",
        F.col("next.reported_at").alias("found_at"), "arrival_s")
