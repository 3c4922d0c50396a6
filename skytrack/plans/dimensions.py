"""Airline and airport lookup tables: refresh and health checks.

The refresh jobs rebuild each lookup from its fetched list and replace the
previous file whole (see ``skytrack.sources.lookup_files``). The airport
refresh adds each airport's continent from its time-zone detail lookup,
joined on the IATA code that was requested; airports without a usable zone
are dropped, and :func:`airports_without_zone` lists them with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.functions.zones import ZONE_NAME_PATH, continent_of_zone
from skytrack.operators.lookups import airport_dimension


def refresh_airlines(airline_feed: DataFrame) -> DataFrame:
    """One lookup row per feed row, values unchanged (nothing is filtered,
    trimmed or de-duplicated)."""
    return airline_feed.select(
        F.col("name").alias("airline_name"), F.col("code").alias("airline_code"), F.col("icao").alias("airline_icao")
    )


def refresh_airports(airport_feed: DataFrame, airport_details: DataFrame) -> DataFrame:
    """Feed rows whose IATA code has a usable zone, with their continent."""
    return airport_dimension(airport_feed, airport_details)


def _lookup_summary(airport_details: DataFrame) -> DataFrame:
    """Per requested IATA code: attempts, whether any attempt returned a
    document, and whether any returned a zone name."""
    return airport_details.groupBy("iata").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("airport").isNotNull()).alias("any_document"),
        F.max(F.col(ZONE_NAME_PATH).isNotNull()).alias("any_zone"),
    )


def airport_lookup_attempts(airport_details: DataFrame) -> DataFrame:
    """Number of airports per (outcome, attempts): 'ok' when some attempt
    gave a zone name, 'no_zone' when documents came back without one,
    'failed' otherwise."""
    outcome = (
        F.when(F.col("any_zone"), F.lit("ok")).when(F.col("any_document"), F.lit("no_zone")).otherwise(F.lit("failed"))
    )
    return (
        _lookup_summary(airport_details)
        .select(outcome.alias("outcome"), F.col("attempts").cast("bigint").alias("attempts"))
        .groupBy("outcome", "attempts")
        .agg(F.count(F.lit(1)).alias("airports"))
    )


def airports_without_zone(airport_feed: DataFrame, airport_details: DataFrame) -> DataFrame:
    """Feed rows (repeats kept) the airport refresh drops, with the reason:
    'no_iata', 'lookup_failed' or 'no_zone'."""
    summary = _lookup_summary(airport_details)
    joined = airport_feed.join(summary, "iata", "left")
    reason = (
        F.when(F.col("iata").isNull(), F.lit("no_iata"))
        .when(~F.coalesce(F.col("any_document"), F.lit(False)), F.lit("lookup_failed"))
        .when(~F.col("any_zone"), F.lit("no_zone"))
    )
    return joined.select(
        "iata", "icao", F.col("name").alias("airport_name"), reason.alias("reason"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
    ).where(F.col("reason").isNotNull())


def dimension_key_conflicts(airline_feed: DataFrame, airport_feed: DataFrame) -> DataFrame:
    """ICAO codes on more than one row of the airline or airport list."""

    def conflicts(feed: DataFrame, dimension: str) -> DataFrame:
        row = F.struct(*[F.col(c) for c in feed.columns])
        return (
            feed.where(F.col("icao").isNotNull())
            .groupBy(F.col("icao").alias("code"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(row).alias("distinct_rows"))
            .where(F.col("row_count") > 1)
            .select(F.lit(dimension).alias("dimension"), "code", "row_count", "distinct_rows")
        )

    return conflicts(airline_feed, "airline").unionByName(conflicts(airport_feed, "airport"))


def updated_history(history: DataFrame | None, refresh: DataFrame, date: str) -> DataFrame:
    """The history of a lookup after its ``refresh`` of ``date`` (ISO).

    A version is a distinct row of the lookup, with the date of the first
    refresh that had it (``valid_from``) and of the first one that lacked it
    (``valid_to``, null while it is valid). A version that comes back later is
    opened anew.
    """
    columns, day = refresh.columns, F.lit(date).cast("date")
    now = refresh.distinct().select(*columns, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("here"))
    if history is None:
        return now.select(*columns, day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    valid = history.where("valid_to is null").select(*columns, "valid_from", F.lit(False).alias("here"))
    # Grouping takes nulls as equal, which a join on the columns would not.
    merged = valid.unionByName(now).groupBy(*columns).agg(F.min("valid_from").alias("valid_from"), F.max("here").alias("here"))
    return merged.select(*columns, F.coalesce("valid_from", day).alias("valid_from"), F.when(~F.col("here"), day).alias(
        "valid_to")).unionByName(history.where("valid_to is not null"))


def airline_lookup_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Listings (designator, name, code) that only one of two refreshed airline
    lookups has, for designators that both know."""
    def listings(lookup: DataFrame, side: str) -> DataFrame:
        return lookup.where(F.col("airline_icao").isNotNull()).select(
            "airline_icao", "airline_name", "airline_code", F.lit(side).alias("change"))

    rows = listings(before, "removed").unionByName(listings(after, "added"))
    sides = F.size(F.collect_set("change"))
    both = rows.groupBy("airline_icao").agg(sides.alias("n")).where("n = 2").select("airline_icao")
    return rows.groupBy("airline_icao", "airline_name", "airline_code").agg(sides.alias("n"), F.min("change").alias("change")).where(
        "n = 1").join(both, "airline_icao", "left_semi").select("airline_icao", "change", "airline_name", "airline_code")


def clean_lookups(flight_details: DataFrame, airline_feed: DataFrame, airport_feed: DataFrame, airport_details: DataFrame) -> DataFrame:
    """(kind, icao, label): one name per airline code and one continent per
    airport code, of all codes that the lists or the flights' documents use.

    The label that most documents give with a code wins. Codes without one
    there take the smallest that the lists give. Empty strings are no values.
    """
    def entry(kind: str, icao: str, label: str) -> F.Column:
        text = continent_of_zone(F.col(label)) if kind == "airport" else F.col(label)
        return F.struct(F.lit(kind).alias("kind"), F.col(icao).alias("icao"), text.alias("label"))

    said = flight_details.select("seq", F.array(
        entry("airline", "airline.code.icao", "airline.name"),
        entry("airport", "airport.origin.code.icao", "airport.origin.timezone.name"),
        entry("airport", "airport.destination.code.icao", "airport.destination.timezone.name"),
    ).alias("said")).dropDuplicates(["seq"]).select(F.inline("said"))
    zones = airport_details.select("iata", F.col(ZONE_NAME_PATH).alias("zone")).distinct()
    listed = airline_feed.select(F.inline(F.array(entry("airline", "icao", "name")))).unionByName(
        airport_feed.select("iata", "icao").join(zones, "iata", "left").select(F.inline(F.array(entry("airport", "icao", "zone")))))
    counted = said.groupBy("kind", "icao", "label").agg(F.count(F.lit(1)).alias("n")).unionByName(listed.withColumn("n", F.lit(0).cast("long")))
    best = F.min(F.when(F.col("label") != "", F.struct(-F.col("n"), "label")))
    return counted.where("icao != ''").groupBy("kind", "icao").agg(best.alias("best")).select("kind", "icao", "best.label")
