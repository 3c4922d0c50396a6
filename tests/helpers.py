"""Shared test helpers: rows built by the tests and result comparison."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import SparkSession

from skytrack import schemas

AS_OF = 1778414400  # 2026-05-10 12:00 UTC
DAY = 86400


def day_of(offset_days: int) -> dt.date:
    return (dt.datetime.fromtimestamp(AS_OF, tz=dt.timezone.utc) + dt.timedelta(days=offset_days)).date()


def flight_row(seq, flight, day_offset, airline, origin, dest, live, dep, arr, offset):
    """A store row; times are seconds relative to AS_OF, dates relative to its day."""
    date = day_of(day_offset)
    ingest_s = int(dt.datetime(date.year, date.month, date.day, tzinfo=dt.timezone.utc).timestamp()) + 3600
    return (
        flight, airline, origin[1:], origin, dest[1:], dest, live,
        None if dep is None else AS_OF + dep, None if arr is None else AS_OF + arr,
        None if offset is None else str(offset), offset, seq, ingest_s, date, date.year, date.month, date.day,
    )


def flights_df(spark: SparkSession, rows):
    return spark.createDataFrame(rows, schemas.FLIGHT_DAYS)


def airports_dfs(spark: SparkSession, zones: dict[str, str | None], extra_feed=()):
    """Airport feed and detail rows: one airport per ICAO code, with a
    successful lookup giving ``zones[icao]`` or failed lookups for None."""
    feed, details = [], []
    t0 = dt.datetime(2026, 5, 3, tzinfo=dt.timezone.utc)
    for i, (icao, zone) in enumerate(zones.items()):
        iata = icao[1:]
        feed.append((iata, icao, f"Airport {icao}", "Country", 10.0 + i, 20.0 + i, 100 * i))
        if zone is None:
            for attempt in (1, 2, 3):
                details.append((iata, attempt, t0 + dt.timedelta(minutes=attempt), None))
        else:
            details.append((iata, 1, t0, ((((zone, 0, "Z"),),),)))
    feed.extend(extra_feed)
    return (
        spark.createDataFrame(feed, schemas.AIRPORT_FEED),
        spark.createDataFrame(details, schemas.AIRPORT_DETAILS),
    )


def airlines_df(spark: SparkSession, rows):
    return spark.createDataFrame(rows, schemas.AIRLINE_FEED)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def _coarse(row):
    return tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in row)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def same_rows(a, b) -> bool:
    """Equal as multisets of rows; floats agree to a relative 1e-9."""
    left = sorted((tuple(_norm_exact(x) for x in r) for r in a), key=_coarse)
    right = sorted((tuple(_norm_exact(x) for x in r) for r in b), key=_coarse)
    if len(left) != len(right):
        return False
    return all(len(p) == len(q) and all(_close(x, y) for x, y in zip(p, q)) for p, q in zip(left, right))


def _norm_exact(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v
