"""Landed tables: the raw feeds, the topic as landed and the flight store.

Each table sits in a folder as ``<name>.parquet`` (a file or a directory of
part files). Readers always pass the declared schema, so Spark never infers
types and only the selected columns are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrack import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(schemas.LANDED[name]).parquet(table_path(root, name))


def read_feed_json(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a feed landed as JSON lines (one document per line) with the
    declared schema of table ``name``; a malformed line gives nulls."""
    return spark.read.schema(schemas.LANDED[name]).option("mode", "PERMISSIVE").json(path)


def airline_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "airline_feed")


def airport_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "airport_feed")


def airport_details(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "airport_details")


def flight_list(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "flight_list")


def flight_details(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "flight_details")


def flight_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "flight_messages")


def flight_days(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "flight_days")


def flight_schedules(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "flight_schedules")


def flight_positions(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "flight_positions")


def positions_stream(spark: SparkSession, root: str) -> DataFrame:
    """The position reports as a stream. As a pattern, the path may be one file or a folder of part files."""
    path = f"{root.rstrip('/')}/flight_positions.parque[t]"
    return spark.readStream.schema(schemas.FLIGHT_POSITIONS).option("maxBytesPerTrigger", str(1 << 30)).parquet(path)
