"""Parsing, validating and encoding flight messages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from skytrack import schemas

T0 = dt.datetime(2026, 5, 10, 8, 0, 0, 500000, tzinfo=dt.timezone.utc)


def wire(**over):
    # Made-up flight record for the test.
    rec = {
        "id_flight": "0a1b2c3d", "airline_icao": "K7V", "aeroport_origin_iata": "HB1",
        "aeroport_origin_icao": "EHB1", "aeroport_destination_iata": "QX2", "aeroport_destination_icao": "AQX2",
        "live": True, "departure": 1778400000, "arrival": 1778410000, "offsetHours": "2:00", "offset": 7200,
    }
    rec.update(over)
    return rec


# (offset, value bytes or None, expected reason)
CASES = [
    (1, json.dumps(wire()).encode(), None),
    (2, json.dumps(wire()).replace('"departure": 1778400000', '"departure": "1778400000"').encode(), None),
    (3, json.dumps(wire())[:60].encode(), "malformed"),                       # truncated
    (4, b"", "empty"),
    (5, None, "empty"),
    (6, b"<html><body>upstream error</body></html>", "malformed"),
    (7, b"null", "malformed"),
    (8, b"[1, 2]", "malformed"),
    (9, json.dumps(wire(airline_icao="")).encode(), "incomplete"),
    (10, json.dumps({k: v for k, v in wire().items() if k != "aeroport_destination_iata"}).encode(), "incomplete"),
    (11, json.dumps(wire(airline_icao=" k7v ")).encode(), None),             # padded, lower case: a value
    (12, json.dumps(wire(departure=1778400000123, arrival=2147483648)).encode(), None),
    (13, json.dumps({k: v for k, v in wire().items() if k not in ("live", "offsetHours")}).encode(), None),
    (14, json.dumps(wire(id_flight=None)).encode(), "incomplete"),
    (15, b"   ", "malformed"),                                                # blank text
    (16, b"{}", "incomplete"),
    (17, json.dumps(wire()).encode() + b" trailing", "malformed"),
    (18, json.dumps(wire()).encode() * 2, "malformed"),
    (19, json.dumps(wire()).encode() + b"}", "malformed"),
    (20, json.dumps(wire()).encode() + b"<html>", "malformed"),
    (21, json.dumps(wire()).encode() + b"], {}", "malformed"),
    (22, json.dumps(wire()).encode() + b",null", "malformed"),
    (23, json.dumps(wire()).encode() + b",null] junk", "malformed"),
    (24, json.dumps(wire()).encode() + b',{"id_flight":"0"}] junk', "malformed"),
    (25, json.dumps(wire()).replace('"', "'").encode(), "malformed"),
    (26, json.dumps(wire(offsetHours="\xe9"), ensure_ascii=False).encode("latin-1"), "malformed"),
    (27, json.dumps(wire(departure=float("nan"))).encode(), "malformed"),
    (0, b" " + json.dumps(wire()).encode() + b"\n", None),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(b"0a1b2c3d", v, "flights", 0, off, T0, 0) for off, v, _ in CASES]
    rows.append(rows[0])  # an exact repeat of the first message
    return spark.createDataFrame(rows, schemas.MESSAGE_ENVELOPE)


def test_field_typing_rules_on_random_messages(spark):
    """Each wire field, absent or of any JSON type, parses by the stated
    rules: string fields keep the text of any scalar, number fields keep
    in-range whole numbers only, ``live`` keeps booleans only."""
    import random

    from skytrack.functions import messages as msg

    rng = random.Random(5)
    string_fields = [n for n, t in schemas.WIRE_FIELDS if t == T.StringType()]
    choices = [None, "ABC", "", " x ", 17, 2.5, True, False, "1778400000"]
    records = []
    for i in range(300):
        rec = {}
        for name, dtype in schemas.WIRE_FIELDS:
            if rng.random() < 0.2:
                continue  # absent
            if dtype == T.LongType():
                rec[name] = rng.choice([None, 1778400000, 1778400000123, 2 ** 70, "1778400000", 2.5, True])
            elif dtype == T.IntegerType():
                rec[name] = rng.choice([None, 7200, -10800, 0, 2 ** 40, "3600", 1.5])
            elif dtype == T.BooleanType():
                rec[name] = rng.choice([None, True, False, "true", 1])
            else:
                rec[name] = rng.choice(choices)
        records.append(rec)

    def expected(rec):
        out = []
        for name, dtype in schemas.WIRE_FIELDS:
            v = rec.get(name)
            if v is None:
                out.append(None)
            elif name in string_fields:
                out.append(v if isinstance(v, str) else json.dumps(v))
            elif dtype == T.BooleanType():
                out.append(v if isinstance(v, bool) else None)
            else:
                bits = 63 if dtype == T.LongType() else 31
                ok = isinstance(v, int) and not isinstance(v, bool) and -(2 ** bits) <= v < 2 ** bits
                out.append(v if ok else None)
        return tuple(out)

    rows = [(b"k", json.dumps(r).encode(), "flights", 0, i, T0, 0) for i, r in enumerate(records)]
    df = msg.with_parsed_message(spark.createDataFrame(rows, schemas.MESSAGE_ENVELOPE))
    got = {r["offset"]: tuple(r["w"]) for r in df.select("offset", F.col("_wire").alias("w"), "_is_object").collect()}
    for i, rec in enumerate(records):
        assert got[i][: len(schemas.WIRE_FIELDS)] == expected(rec), (rec, got[i])
