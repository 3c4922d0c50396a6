"""Data-quality checks across the feeds, the topic and the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.functions import messages as msg
from skytrack.functions.dates import epoch_seconds, utc_date
from skytrack.operators.scan import max_before
from skytrack.plans.ingest import distinct_messages


def unknown_airline_codes(flights: DataFrame, airline_feed: DataFrame) -> DataFrame:
    """Designators of stored records that the airline list does not know."""
    records = flights.select("seq", "airline_icao", "flight_id")
    known = airline_feed.where(F.col("icao").isNotNull()).select(F.col("icao").alias("airline_icao")).distinct()
    return (
        records.join(known, "airline_icao", "left_anti")
        .dropDuplicates(["seq"])
        .groupBy("airline_icao")
        .agg(F.count(F.lit(1)).alias("record_count"), F.count_distinct("flight_id").alias("flight_count"))
    )


def unknown_airport_codes(flights: DataFrame, airport_feed: DataFrame) -> DataFrame:
    """ICAO codes of stored records unknown to the airport list, by role."""
    uses = flights.select(
        "seq", "flight_id",
        F.explode(
            F.array(
                F.struct(F.col("origin_icao").alias("code"), F.lit(1).alias("o"), F.lit(0).alias("d")),
                F.struct(F.col("dest_icao").alias("code"), F.lit(0).alias("o"), F.lit(1).alias("d")),
            )
        ).alias("u"),
    ).select("seq", "flight_id", F.col("u.code").alias("airport_icao"), "u.o", "u.d")
    known = airport_feed.where(F.col("icao").isNotNull()).select(F.col("icao").alias("airport_icao")).distinct()
    return (
        uses.where(F.col("airport_icao").isNotNull())
        .join(known, "airport_icao", "left_anti")
        .dropDuplicates(["seq", "o"])
        .groupBy("airport_icao")
        .agg(
            F.sum("o").cast("bigint").alias("as_origin"),
            F.sum("d").cast("bigint").alias("as_destination"),
            F.count_distinct("flight_id").alias("flight_count"),
        )
    )


def resent_messages(messages: DataFrame) -> DataFrame:
    """Per flight key, messages that repeat an earlier message's exact value."""
    m = distinct_messages(messages.select("partition", "offset", "key", "value")).where(
        F.col("key").isNotNull() & F.col("value").isNotNull() & (F.octet_length("value") > 0)
    )
    return (
        m.groupBy("key")
        .agg(F.count(F.lit(1)).alias("message_count"), F.count_distinct("value").alias("distinct_values"))
        .select(
            msg.decode_text(F.col("key")).alias("flight_id"), "message_count", "distinct_values",
            (F.col("message_count") - F.col("distinct_values")).alias("resent"),
        )
        .where(F.col("resent") > 0)
    )


def late_messages(messages: DataFrame, threshold_s: float = 3600.0) -> DataFrame:
    """Messages created more than ``threshold_s`` before the newest earlier
    message of their partition (by offset)."""
    m = distinct_messages(messages.select("partition", "offset", "timestamp")).select(
        "partition", "offset", F.unix_micros("timestamp").alias("_us"), "timestamp"
    )
    with_prev = max_before(m, "partition", "offset", "_us", "_prev_us")
    lateness = (F.col("_prev_us") - F.col("_us")) / F.lit(1e6)
    return with_prev.select(
        "partition", "offset", F.col("timestamp").alias("message_ts"), lateness.alias("lateness_s")
    ).where(F.col("lateness_s") > F.lit(threshold_s))


def listed_without_details(flight_list: DataFrame, flight_details: DataFrame) -> DataFrame:
    """Listed flights for which no detail document was landed."""
    listed = flight_list.select("poll_id", "seq", "flight_id", "listed_at").dropDuplicates(["poll_id", "seq"])
    return listed.join(flight_details.select("poll_id", "seq"), ["poll_id", "seq"], "left_anti")


def poll_coverage(flight_list: DataFrame, flight_details: DataFrame) -> DataFrame:
    """Per poll: listed flights, those with a document, and those complete
    enough to publish."""
    listed = flight_list.select("poll_id", "seq", "listed_at").dropDuplicates(["poll_id", "seq"])
    docs = flight_details.select(
        "poll_id", "seq", F.lit(True).alias("_doc"),
        msg.complete(
            F.col("airline.code.icao"), F.col("airport.origin.code.iata"), F.col("airport.destination.code.iata")
        ).alias("_complete"),
    ).dropDuplicates(["poll_id", "seq"])
    joined = listed.join(docs, ["poll_id", "seq"], "left")
    return joined.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count(F.col("_doc")).alias("with_details"),
        F.count(F.when(F.col("_complete"), 1)).alias("complete"),
        F.min("listed_at").alias("first_listed_at"),
        F.max("listed_at").alias("last_listed_at"),
    )


def store_reconciliation(messages: DataFrame, flights: DataFrame) -> DataFrame:
    """Per UTC day: flights published on the topic, flights stored, and those
    only on one side. Computed by grouping a union of both sides, so no
    outer join is needed; repeated messages do not change a flight's maximum."""
    parsed = msg.with_parsed_message(messages.select("timestamp", "value"))
    published = parsed.where(msg.rejection_reason().isNull()).select(
        utc_date(epoch_seconds(F.col("timestamp"))).alias("day"),
        F.col("_wire.id_flight").alias("flight_id"), F.lit(1).alias("p"), F.lit(0).alias("s"),
    )
    stored = flights.select(F.col("ingest_date").alias("day"), "flight_id", F.lit(0).alias("p"), F.lit(1).alias("s"))
    per_flight = published.unionByName(stored).groupBy("day", "flight_id").agg(
        F.max("p").alias("p"), F.max("s").alias("s")
    )
    return per_flight.groupBy("day").agg(
        F.sum("p").cast("bigint").alias("published"),
        F.sum("s").cast("bigint").alias("stored"),
        F.count(F.when((F.col("p") == 1) & (F.col("s") == 0), 1)).alias("missing"),
        F.count(F.when((F.col("p") == 0) & (F.col("s") == 1), 1)).alias("unexpected"),
    )


def fetch_latency_by_poll(flight_list: DataFrame, flight_details: DataFrame) -> DataFrame:
    """Per poll: documents fetched, and the mean and largest delay in seconds
    between listing a flight and fetching its document."""
    listed = flight_list.select("poll_id", "seq", "listed_at").dropDuplicates(["poll_id", "seq"])
    docs = flight_details.select("poll_id", "seq", "fetched_at").dropDuplicates(["poll_id", "seq"])
    delay_us = F.unix_micros("fetched_at") - F.unix_micros("listed_at")
    return (
        listed.join(docs, ["poll_id", "seq"])
        .groupBy("poll_id")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            (F.avg(delay_us) / F.lit(1e6)).alias("mean_latency_s"),
            (F.max(delay_us) / F.lit(1e6)).alias("max_latency_s"),
        )
    )

