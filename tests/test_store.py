"""Day-partitioned store: append, upsert, compaction and lookup files."""

import os

from helpers import  normalise
from skytrack import schemas
from skytrack.sources import lookup_files

ROWS = [
    (10, "f1", 0, "AL1", "AAAA", "BBBB", True, -3600, 3600, 0),
    (11, "f1", 0, "AL1", "AAAA", "BBBB", None, None, None, 0),      # newer, without times: replaces
    (12, "f2", -1, "AL2", "AAAA", "CCCC", True, -3600, 3600, 0),
    (9, "f2", -1, "AL2", "AAAA", "CCCC", False, -7200, -10, 0),     # older, stored late
]


def test_lookup_csv_round_trip(spark, tmp_folder):
    rows = [
        (' Société "Aérienne", Ltd ', "", "K7V"),
        ("Plain", None, None),
        ("Trailing  ", "XY", "k7v"),
        ("Plain", None, None),
    ]
    airlines = spark.createDataFrame(rows, schemas.AIRLINES)
    path = f"{tmp_folder}/airlines"
    lookup_files.write_airlines(airlines, path)
    lookup_files.write_airlines(airlines, path)  # replaces the file whole
    back = lookup_files.read_airlines(spark, path).collect()
    assert sorted(normalise(back), key=str) == sorted(rows, key=str)
    header = open(next(f"{path}/{f}" for f in os.listdir(path) if f.endswith(".csv"))).readline().strip()
    assert header == "Name,Code,ICAO"


def test_feed_landed_as_json(spark, tmp_folder):
    import json

    from skytrack.sources import landed

    # Made-up airline rows for the test, one of them a broken line.
    path = f"{tmp_folder}/airlines.json"
    with open(path, "w") as out:
        out.write(json.dumps({"name": "Alpha, Inc.", "code": "A1", "icao": "AL1"}) + "\n")
        out.write(json.dumps({"name": "Beta", "code": None, "icao": "AL2"}) + "\n")
        out.write('{"name": "Broken' + "\n")
    rows = landed.read_feed_json(spark, path, "airline_feed").collect()
    assert [tuple(r) for r in rows[:2]] == [("Alpha, Inc.", "A1", "AL1"), ("Beta", None, "AL2")]
    assert tuple(rows[2]) == (None, None, None)


def test_lookup_values_with_newlines_and_backslashes(spark, tmp_folder):
    rows = [("Two\nlines", "A1", "AAA"), ("\\N", "A2", "AAB"), (None, "", None), ('"quoted", name', "A3", "AAC")]
    airlines = spark.createDataFrame(rows, schemas.AIRLINES)
    lookup_files.write_airlines(airlines, f"{tmp_folder}/airlines")
    assert sorted(map(str, lookup_files.read_airlines(spark, f"{tmp_folder}/airlines").collect())) == sorted(
        map(str, airlines.collect()))
