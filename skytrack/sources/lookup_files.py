"""Lookup tables as comma-separated files with a header.

Values are written exactly: leading and trailing spaces are kept, a double
quote is escaped by doubling it, an empty string is written as ``""`` and a
null as a control character, so reading a file back gives exactly the rows written.
Each write replaces the previous file whole. A lookup holds one row per
airline or airport, so it is written as a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrack import schemas

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\x01",  # a control character, so no name or code equals it
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _write(df: DataFrame, header: list[str], path: str) -> None:
    renamed = df.toDF(*header)
    renamed.repartition(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def _read(spark: SparkSession, schema, path: str) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue="", multiLine=True).csv(path)


def write_airlines(airlines: DataFrame, path: str) -> None:
    """Write (airline_name, airline_code, airline_icao) under header Name, Code, ICAO."""
    _write(airlines.select(*schemas.AIRLINES.fieldNames()), schemas.AIRLINES_CSV_HEADER, path)


def read_airlines(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, schemas.AIRLINES, path)


def write_airports(airports: DataFrame, path: str) -> None:
    """Write the airport lookup under header iata, icao, name, country,
    latitude, longitude, altitude, continent."""
    _write(airports.select(*schemas.AIRPORTS.fieldNames()), schemas.AIRPORTS_CSV_HEADER, path)


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, schemas.AIRPORTS, path)
