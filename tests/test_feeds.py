"""Feeds loaded from JSON documents, which the test makes up."""

import json

from skytrack.plans.feeds import load_feeds
from skytrack.sources import lookup_files


def test_documents_arrive_unchanged(spark, tmp_path):
    listed = [{"poll_id": 1, "seq": 2**62 + i, "flight_id": f"f{i}", "callsign": c, "listed_at": "2026-05-04T10:00:00.123456Z"}
              for i, c in enumerate([' "é",\n', "", None, "K"])]
    details = [
        {"poll_id": 1, "seq": 2**62, "fetched_at": "2026-05-04T10:00:01.000001Z", "airline": {"name": "A, \"B\"", "code": {"icao": " x"}},
         "airport": {"origin": {"code": {"icao": "EHB1"}, "timezone": {"offset": -3600}}}, "time": {"real": {"departure": 0}}},
        {"poll_id": 1, "seq": 2**62 + 1, "airline": None, "airport": {}},
        {"poll_id": 2, "seq": 2**62 + 2, "airline": {"name": "of another poll"}},
    ]
    zone = {"pluginData": {"details": {"timezone": {"name": "Europe/X"}}}}
    feeds = {
        "flight_list": [*listed, listed[0]], "flight_details": [*details, details[0]],
        "airline_feed": [{"name": "É, \"q\" ", "code": "", "icao": None}],
        "airport_feed": [{"iata": "HB1", "icao": "EHB1", "name": "Hub", "latitude": 0.1}, {"iata": "HB2", "name": "No zone"}],
        "airport_details": [{"iata": "HB1", "attempt": 1, "fetched_at": "2026-05-03T00:00:00Z", "airport": zone}],
    }
    for name, rows in feeds.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.json").write_text("".join(json.dumps(r, ensure_ascii=False) + "\n" for r in rows), encoding="utf-8")
    got = load_feeds(spark, str(tmp_path), str(tmp_path / "lookups")).orderBy("seq").selectExpr(
        "seq", "callsign", "unix_micros(listed_at) % 1000000", "unix_micros(fetched_at) % 1000000", "airline_name", "airline_icao",
        "origin_icao", "dest_icao", "utc_offset_s", "departure_s", "arrival_s").collect()
    nothing = (None,) * 8
    assert [tuple(r) for r in got] == [
        (2**62, ' "é",\n', 123456, 1, 'A, "B"', " x", "EHB1", None, -3600, 0, None),
        (2**62 + 1, "", 123456, *nothing), (2**62 + 2, None, 123456, *nothing), (2**62 + 3, "K", 123456, *nothing)]
    assert [tuple(r) for r in lookup_files.read_airlines(spark, str(tmp_path / "lookups/airlines")).collect()] == [('É, "q" ', "", None)]
    airports = lookup_files.read_airports(spark, str(tmp_path / "lookups/airports")).collect()
    assert [(r.icao, r.latitude, r.continent) for r in airports] == [("EHB1", 0.1, "Europe")]
