"""Dates, hours and date parts derived from epoch seconds.

Every expression here is plain epoch arithmetic, so results are UTC whatever
the session time zone is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, floored (also before 1970)."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def utc_date(epoch_s: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(epoch_s / F.lit(86400)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * 3600)


def date_parts(date: Column) -> list[Column]:
    """Year, month and day of a date, as stored in the unpadded partition folders."""
    return [F.year(date).alias("year"), F.month(date).alias("month"), F.dayofmonth(date).alias("day")]


def as_of_days(as_of: int, days: int = 2) -> list[str]:
    """The UTC date of ``as_of`` and the ``days - 1`` calendar days before it."""
    import datetime as dt

    first = dt.datetime.fromtimestamp(as_of, tz=dt.timezone.utc).date()
    return [(first - dt.timedelta(days=i)).isoformat() for i in range(days)]
