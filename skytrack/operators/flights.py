"""Filters and slices over stored flight records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.config import MAX_VALID_EPOCH_S
from skytrack.functions.dates import as_of_days
from skytrack.operators.latest import latest_by


def union_days(frames: list[DataFrame], schema=None) -> DataFrame:
    """Stack any number of frames by column name; none gives an empty frame
    of ``schema``."""
    if not frames:
        if schema is None:
            raise ValueError("a schema is needed to union no frames")
        from pyspark.sql import SparkSession

        return SparkSession.getActiveSession().createDataFrame([], schema)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def recent_days(flights: DataFrame, as_of: int, days: int | Sequence[str] = 2) -> DataFrame:
    """Rows stored on the UTC day of ``as_of`` or the ``days - 1`` days before,
    or on the given dates.

    Calendar days, not a rolling window. The predicate is on ``ingest_date``
    and on the ``year/month/day`` partition columns, so a day-partitioned
    store is pruned to those folders and a flat file is pruned by row-group
    statistics. Rows read from single day folders have only the date.
    """
    dates = as_of_days(as_of, days) if isinstance(days, int) else days
    by_date = F.col("ingest_date").isin([F.lit(d).cast("date") for d in dates])
    parts = F.lit(False)
    for d in dates:
        y, m, dd = (int(x) for x in d.split("-"))
        one = (F.col("year") == y) & (F.col("month") == m) & (F.col("day") == dd)
        parts = parts | one
    foldered = {"year", "month", "day"} <= set(flights.columns)
    return flights.where(by_date & parts if foldered else by_date)


def day_window(flights: DataFrame, as_of: int, days: int | Sequence[str] = 2, columns: list[str] | None = None) -> DataFrame:
    """The reports' input: the latest record per (ingest_date, flight_id),
    restricted to the recent days. A flight stored on both days keeps a row
    for each. ``columns`` names the fields the caller needs."""
    return latest_by(recent_days(flights, as_of, days), ["ingest_date", "flight_id"], columns=columns)


def latest_in_window(flights: DataFrame, as_of: int, days: int = 2, columns: list[str] | None = None) -> DataFrame:
    """Each flight's single latest record among the recent days."""
    return latest_by(recent_days(flights, as_of, days), ["flight_id"], columns=columns)


def latest_per_flight(flights: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each flight's single latest record over the whole store."""
    return latest_by(flights, ["flight_id"], columns=columns)


def ongoing(as_of: int) -> Column:
    """Still flying under the producer's clock: live, and ``as_of`` shifted by
    the origin's offset is before arrival. Strict; nulls fail."""
    return F.coalesce(F.col("live"), F.lit(False)) & F.coalesce(
        F.lit(as_of) + F.col("utc_offset_s") < F.col("arrival_s"), F.lit(False)
    )


def active(as_of: int) -> Column:
    """Airborne at ``as_of`` in plain UTC: departure <= as_of < arrival."""
    return F.coalesce((F.col("departure_s") <= F.lit(as_of)) & (F.lit(as_of) < F.col("arrival_s")), F.lit(False))


def valid_times() -> Column:
    """Both times present and arrival before 2100 (later values are corrupt)."""
    return (
        F.col("departure_s").isNotNull()
        & F.col("arrival_s").isNotNull()
        & (F.col("arrival_s") < F.lit(MAX_VALID_EPOCH_S))
    )
