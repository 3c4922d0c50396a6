"""Declared schemas of every table the jobs read or write.

Nothing is inferred: readers pass these schemas so that a file with a
missing or null-typed column cannot change a job's types.
"""

from pyspark.sql import types as T

S, L, I, B, D = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DoubleType()
TS, DT = T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CODES = _struct(("iata", S), ("icao", S))
DETAIL_ZONE = _struct(("name", S), ("offsetHours", S), ("offset", I))
ENDPOINT = _struct(("code", CODES), ("timezone", DETAIL_ZONE))
TIME_PAIR = _struct(("departure", L), ("arrival", L))

AIRLINE_FEED = _struct(("name", S), ("code", S), ("icao", S))

AIRPORT_FEED = _struct(
    ("iata", S), ("icao", S), ("name", S), ("country", S),
    ("latitude", D), ("longitude", D), ("altitude", I),
)

AIRPORT_DETAILS = _struct(
    ("iata", S), ("attempt", I), ("fetched_at", TS),
    ("airport", _struct(("pluginData", _struct(("details", _struct(
        ("timezone", _struct(("name", S), ("offset", I), ("abbr", S))),
    )))))),
)

FLIGHT_LIST = _struct(
    ("poll_id", L), ("seq", L), ("flight_id", S), ("callsign", S),
    ("airline_icao", S), ("listed_at", TS),
)

FLIGHT_DETAILS = _struct(
    ("poll_id", L), ("seq", L), ("fetched_at", TS),
    ("identification", _struct(("id", S), ("callsign", S))),
    ("airline", _struct(("name", S), ("code", CODES))),
    ("airport", _struct(("origin", ENDPOINT), ("destination", ENDPOINT))),
    ("time", _struct(("real", TIME_PAIR), ("estimated", TIME_PAIR))),
)

# The columns of a message topic as Spark's Kafka source exposes them.
MESSAGE_ENVELOPE = _struct(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S),
    ("partition", I), ("offset", L), ("timestamp", TS), ("timestampType", I),
)

# One flight record on the wire: the JSON object a message value carries.
WIRE_FIELDS = [
    ("id_flight", S), ("airline_icao", S),
    ("aeroport_origin_iata", S), ("aeroport_origin_icao", S),
    ("aeroport_destination_iata", S), ("aeroport_destination_icao", S),
    ("live", B), ("departure", L), ("arrival", L),
    ("offsetHours", S), ("offset", I),
]
WIRE_RECORD = _struct(*WIRE_FIELDS)

# Wire name -> stored (canonical) name, in record order.
WIRE_TO_CANONICAL = {
    "id_flight": "flight_id",
    "airline_icao": "airline_icao",
    "aeroport_origin_iata": "origin_iata",
    "aeroport_origin_icao": "origin_icao",
    "aeroport_destination_iata": "dest_iata",
    "aeroport_destination_icao": "dest_icao",
    "live": "live",
    "departure": "departure_s",
    "arrival": "arrival_s",
    "offsetHours": "utc_offset_label",
    "offset": "utc_offset_s",
}
RECORD_COLUMNS = list(WIRE_TO_CANONICAL.values())

FLIGHT_RECORD = _struct(
    ("flight_id", S), ("airline_icao", S), ("origin_iata", S), ("origin_icao", S),
    ("dest_iata", S), ("dest_icao", S), ("live", B), ("departure_s", L),
    ("arrival_s", L), ("utc_offset_label", S), ("utc_offset_s", I),
)

# The flight store: one record per (ingest_date, flight_id) after upsert,
# partitioned on disk by year, month and day of ingest_date.
STORE_EXTRA = [("seq", L), ("ingest_s", L), ("ingest_date", DT), ("year", I), ("month", I), ("day", I)]
FLIGHT_DAYS = _struct(*[(f.name, f.dataType) for f in FLIGHT_RECORD.fields], *STORE_EXTRA)
STORE_COLUMNS = FLIGHT_DAYS.fieldNames()
PARTITION_COLUMNS = ["year", "month", "day"]

# One row per schedule notice of a flight; the highest notice is its valid one.
FLIGHT_SCHEDULES = _struct(
    ("notice_id", L), ("flight_id", S), ("published_at", TS), ("scheduled_departure_s", L), ("scheduled_arrival_s", L),
)

# Position reports of airborne flights; rows with the same seq are copies.
FLIGHT_POSITIONS = _struct(
    ("poll_id", L), ("seq", L), ("flight_id", S), ("reported_at", TS), ("callsign", S),
    ("latitude", D), ("longitude", D), ("altitude", I),
)

# Lookup tables as the refresh jobs publish them.
AIRLINES = _struct(("airline_name", S), ("airline_code", S), ("airline_icao", S))
AIRPORTS = _struct(
    ("iata", S), ("icao", S), ("airport_name", S), ("country", S),
    ("latitude", D), ("longitude", D), ("altitude", I), ("continent", S),
)

# Header names of the lookup CSV files, in column order.
AIRLINES_CSV_HEADER = ["Name", "Code", "ICAO"]
AIRPORTS_CSV_HEADER = ["iata", "icao", "name", "country", "latitude", "longitude", "altitude", "continent"]

LANDED = {
    "airline_feed": AIRLINE_FEED,
    "airport_feed": AIRPORT_FEED,
    "airport_details": AIRPORT_DETAILS,
    "flight_list": FLIGHT_LIST,
    "flight_details": FLIGHT_DETAILS,
    "flight_messages": MESSAGE_ENVELOPE,
    "flight_days": FLIGHT_DAYS,
    "airline_feed_next": AIRLINE_FEED,
    "airport_feed_next": AIRPORT_FEED,
    "flight_schedules": FLIGHT_SCHEDULES,
    "flight_positions": FLIGHT_POSITIONS,
}
