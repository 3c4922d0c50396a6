"""Decoding, parsing and validating flight messages.

A message value is UTF-8 text holding one JSON object with the wire fields
of ``skytrack.schemas.WIRE_RECORD``. Parsing is permissive: an absent key
gives null, and a field whose JSON type does not fit (a quoted number, say)
gives null without losing the other fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrack import schemas

# The four wire fields a record needs before it may be stored.
REQUIRED_WIRE_FIELDS = ["id_flight", "airline_icao", "aeroport_origin_iata", "aeroport_destination_iata"]
REQUIRED_FIELDS = ["flight_id", "airline_icao", "origin_iata", "dest_iata"]

# Reasons a landed message cannot be stored.
REASON_EMPTY = "empty"
REASON_MALFORMED = "malformed"
REASON_INCOMPLETE = "incomplete"
REASONS = [REASON_EMPTY, REASON_MALFORMED, REASON_INCOMPLETE]


def decode_text(col: Column | str) -> Column:
    """Binary to text, reading the bytes as UTF-8."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


# Only what the JSON standard allows.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _seal(text: Column) -> Column:
    return F.hex(F.xxhash64(text))


def parse_wire(text: Column, record: T.StructType = schemas.WIRE_RECORD) -> Column:
    """Parse message text as the first of two elements of a JSON array.

    The second one carries a hash of the text. It is only found in its place
    if the text is one JSON value: text that closes the array by itself can't
    hold its own hash. A field whose JSON type does not fit becomes null and
    leaves the others.
    """
    sealed = F.concat(F.lit("["), text, F.lit(',{"id_flight":"'), _seal(text), F.lit('"}]'))
    return F.from_json(sealed, T.ArrayType(record), STRICT_JSON)


def is_json_object(parsed: Column, text: Column) -> Column:
    """True when ``text``, given to ``parse_wire``, is exactly one JSON object in UTF-8."""
    whole = (F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & (F.get(parsed, F.lit(1))["id_flight"] == _seal(text))
    return F.coalesce(whole & F.is_valid_utf8(text), F.lit(False))


def non_empty(col: Column) -> Column:
    """Non-null and not the empty string, compared exactly (no trimming)."""
    return col.isNotNull() & (col != F.lit(""))


def complete(*cols: Column) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & non_empty(c)
    return out


def with_parsed_message(messages: DataFrame, record: T.StructType = schemas.WIRE_RECORD) -> DataFrame:
    """Add ``_text`` (decoded value), ``_wire`` (parsed struct) and ``_is_object``.

    The parse runs exactly once per message. It is produced through a
    generator (``inline`` of a one-element array built by ``transform``), so
    later filters and projections read the parsed struct instead of having
    the optimizer substitute - and re-run - the JSON parse into each
    reference.
    """
    text = decode_text(F.col("value"))
    parsed = F.transform(
        F.array(parse_wire(text, record)),
        lambda both: F.struct(F.get(both, F.lit(0)).alias("_wire"), is_json_object(both, text).alias("_is_object")),
    )
    return messages.select("*", text.alias("_text"), F.inline(parsed))


def canonical_fields(wire: str = "_wire", is_object: str = "_is_object") -> list[Column]:
    """The eleven record fields under canonical names; all null for non-objects."""
    out = []
    for wire_name, canonical in schemas.WIRE_TO_CANONICAL.items():
        value = F.when(F.col(is_object), F.col(f"{wire}.{wire_name}"))
        out.append(value.alias(canonical))
    return out


def rejection_reason(value: str = "value", wire: str = "_wire", is_object: str = "_is_object") -> Column:
    """Why a message cannot be stored, or null when it can."""
    raw = F.col(value)
    fields_ok = complete(*[F.col(f"{wire}.{name}") for name in REQUIRED_WIRE_FIELDS])
    return (
        F.when(raw.isNull() | (F.octet_length(raw) == 0), F.lit(REASON_EMPTY))
        .when(~F.col(is_object), F.lit(REASON_MALFORMED))
        .when(~fields_ok, F.lit(REASON_INCOMPLETE))
    )


def encode_record(record_cols: list[Column]) -> Column:
    """Serialise a record as UTF-8 JSON bytes, writing null fields out."""
    return F.encode(F.to_json(F.struct(*record_cols), {"ignoreNullFields": "false"}), "UTF-8")
