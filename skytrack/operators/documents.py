"""Flight detail documents to flat flight records.

A detail document is nested and any branch may be null. Field access on a
null struct yields null, so extraction needs no presence tests, except for
the times: both real times are kept only when both are set and non-zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.functions.dates import epoch_seconds
from skytrack.functions.messages import complete
from skytrack.operators.fill import fill_forward

RECORD_OUT = [
    "poll_id", "seq", "flight_id", "airline_icao", "origin_iata", "origin_icao", "dest_iata", "dest_icao",
    "live", "departure_s", "arrival_s", "utc_offset_label", "utc_offset_s",
]


def listed_documents(flight_list: DataFrame, flight_details: DataFrame, fields: list[Column] | None = None) -> DataFrame:
    """Each listed flight with its detail document, matched on (poll_id, seq).

    ``fields`` are the document columns to keep (default: the raw structs
    the extraction reads). They are projected before repeated landings are
    dropped, so only the leaf fields used are read from Parquet. Rows with
    equal ``seq`` are copies, so de-duplicating on (poll_id, seq) is exact
    and leaves both sides partitioned on the join key. Flights without a
    document are dropped.
    """
    if fields is None:
        fields = [F.col(c) for c in ("fetched_at", "airline", "airport", "time")]
    listed = flight_list.select("poll_id", "seq", "flight_id").dropDuplicates(["poll_id", "seq"])
    docs = flight_details.select("poll_id", "seq", *fields).dropDuplicates(["poll_id", "seq"])
    return listed.join(docs, ["poll_id", "seq"], "inner")


def _times_present() -> Column:
    dep, arr = F.col("time.real.departure"), F.col("time.real.arrival")
    return dep.isNotNull() & arr.isNotNull() & (dep != 0) & (arr != 0)


def group_columns() -> dict[str, tuple[Column, list[tuple[str, Column]]]]:
    """Field groups of a document: presence test and member fields."""
    return {
        "airline": (
            F.col("airline").isNotNull() & F.col("airline.code").isNotNull(),
            [("airline_icao", F.col("airline.code.icao"))],
        ),
        "origin": (
            F.col("airport.origin").isNotNull(),
            [
                ("origin_iata", F.col("airport.origin.code.iata")),
                ("origin_icao", F.col("airport.origin.code.icao")),
                ("utc_offset_label", F.col("airport.origin.timezone.offsetHours")),
                ("utc_offset_s", F.col("airport.origin.timezone.offset")),
            ],
        ),
        "destination": (
            F.col("airport.destination").isNotNull(),
            [
                ("dest_iata", F.col("airport.destination.code.iata")),
                ("dest_icao", F.col("airport.destination.code.icao")),
            ],
        ),
        "times": (
            _times_present(),
            [("departure_s", F.col("time.real.departure")), ("arrival_s", F.col("time.real.arrival"))],
        ),
    }


def _live(fetched_s: Column) -> Column:
    """Not yet arrived at fetch time, on the origin's local clock; null when
    the offset or the arrival is unknown. An offset of 0 is a real offset."""
    return fetched_s + F.col("utc_offset_s") < F.col("arrival_s")


def record_fields() -> list[Column]:
    """The flat record fields of a detail document, and its fetch time."""
    fields = [epoch_seconds(F.col("fetched_at")).alias("_fetched_s")]
    for name, (present, members) in group_columns().items():
        for col_name, value in members:
            fields.append((F.when(present, value) if name == "times" else value).alias(col_name))
    return fields


def extract_records(flight_list: DataFrame, flight_details: DataFrame) -> DataFrame:
    """Flat records, one per listed flight with a document, before the
    completeness check."""
    flat = listed_documents(flight_list, flight_details, record_fields())
    return flat.withColumn("live", _live(F.col("_fetched_s"))).select(*RECORD_OUT, "_fetched_s")


def keep_complete(records: DataFrame) -> DataFrame:
    """Records whose id, airline and both IATA codes are non-null and non-empty."""
    return records.where(complete(F.col("flight_id"), F.col("airline_icao"), F.col("origin_iata"), F.col("dest_iata")))


def carry_forward(flight_list: DataFrame, flight_details: DataFrame) -> DataFrame:
    """Records where an absent field group takes the values of the latest
    earlier document of the same poll that had it (seq order).

    A present group with null members still overwrites. The fill runs as a
    chunked parallel scan (:func:`skytrack.operators.fill.fill_forward`), so a
    poll with very many documents is not processed by a single task.
    """
    groups = group_columns()
    packed = listed_documents(
        flight_list, flight_details,
        [
            epoch_seconds(F.col("fetched_at")).alias("_fetched_s"),
            *[
                F.when(present, F.struct(*[v.alias(n) for n, v in members])).alias(f"_g_{name}")
                for name, (present, members) in groups.items()
            ],
        ],
    )
    filled = fill_forward(packed, "poll_id", "seq", [f"_g_{name}" for name in groups])
    members = [F.col(f"_g_{name}.{n}").alias(n) for name, (_, ms) in groups.items() for n, _ in ms]
    flat = filled.select("poll_id", "seq", "flight_id", "_fetched_s", *members)
    return flat.withColumn("live", _live(F.col("_fetched_s"))).select(*RECORD_OUT, "_fetched_s")

