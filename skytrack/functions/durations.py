"""Duration arithmetic on epoch seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration_s(departure: str = "departure_s", arrival: str = "arrival_s") -> Column:
    """Arrival minus departure in seconds; negative values are kept."""
    return F.col(arrival) - F.col(departure)


def split_duration(d: Column) -> list[Column]:
    """Seconds to (hours, minutes, seconds); hours do not wrap at 24.

    Hours are floored; minutes and seconds use the remainder with the sign
    of ``d`` (Spark's ``%``), so -3661 s gives (-2, -2, -1).
    """
    rem = d % 3600
    return [
        F.floor(d / 3600).cast("bigint").alias("duration_hours"),
        F.floor(rem / 60).cast("bigint").alias("duration_minutes"),
        (rem % 60).cast("bigint").alias("duration_seconds"),
    ]


def seconds_to_hours(c: Column) -> Column:
    return c / F.lit(3600.0)
