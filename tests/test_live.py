"""The live map, delay alerts and the keyed tables behind them."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import same_rows
from skytrack import jobs, schemas
from skytrack.sources import landed, topic
from skytrack.streaming import live

ACCEPTED = b'{"id_flight":"%s","airline_icao":"A","aeroport_origin_iata":"B","aeroport_destination_iata":"C","departure":%d}'


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_either_stream_first_gives_the_same_map(spark, root, tmp_path_factory):
    positions, messages = landed.flight_positions(spark, root), landed.flight_messages(spark, root)
    maps = []
    for order in ((positions, messages.limit(0)), (positions.limit(0), messages)), ((positions.limit(0), messages), (positions, messages.limit(0))):
        table = live.map_table(str(tmp_path_factory.mktemp("map")))
        for number, (seen, told) in enumerate(order):
            table(live.map_news(seen, told), number)
        maps.append(live.live_map(table.read(spark)).collect())
    assert maps[0] and same_rows(*maps) and same_rows(maps[0], jobs.stream_live_map(spark, root).collect())


def test_alerts_outlast_a_restart(spark, root, tmp_path_factory):
    """The same topic is read twice in small batches, the second time from its beginning."""
    source = topic.land(landed.flight_messages(spark, root), str(tmp_path_factory.mktemp("topic")), 300)
    path, runs = str(tmp_path_factory.mktemp("alerts")), []
    for name in ("first", "second"):
        table = live.alert_table(path)
        watch = live.DelayWatch(table, lambda session: landed.flight_schedules(session, root))
        topic.read_stream(spark, source, 300).writeStream.foreachBatch(watch).option(
            "checkpointLocation", str(tmp_path_factory.mktemp(name))).trigger(availableNow=True).start().awaitTermination()
        runs.append(table.read(spark).collect())
    assert runs[0] and same_rows(*runs) and same_rows(runs[0], jobs.stream_delay_alerts(spark, root).collect())


def test_one_alert_from_the_first_late_message(spark):
    """Made-up messages of three flights; the second one is rescheduled."""
    rows = [(b"", ACCEPTED % (f.encode(), d), "t", 0, o, None, 0) for o, f, d in (
        (3, "a", 2000), (2, "a", 1901), (1, "a", 1900), (4, "b", 5000), (5, "c", 5_000_000_000))]
    messages = spark.createDataFrame(rows, schemas.MESSAGE_ENVELOPE)
    notices = spark.createDataFrame([(1, "a", None, 1000, 1), (2, "b", None, 1000, 1), (3, "b", None, 4500, 1), (4, "c", None, 1, 1)],
                                    schemas.FLIGHT_SCHEDULES)
    late = live.delay_alerts(messages, notices).collect()
    assert sorted((r.flight_id, r.delay_s, -r.before) for r in late) == [("a", 901, 2), ("a", 1000, 3)]


def test_silent_flights_raise_alarms_that_late_reports_take_back(spark, tmp_path_factory):
    """Made-up reports, at minutes after noon; all flights are due at 14:00."""
    noon = dt.datetime(2026, 5, 10, 12, tzinfo=dt.timezone.utc)
    due = int(noon.timestamp()) + 7200
    messages = spark.createDataFrame([(b"", b'{"id_flight":"%s","arrival":%d}' % (f, due), "t", 0, i, None, 0) for i, f in enumerate((b"a", b"b"))]
                                     + [(b"", b'{"id_flight":"c","arrival":"%d"}' % due, "t", 0, 9, None, 0)], schemas.MESSAGE_ENVELOPE)
    table = live.signal_table(str(tmp_path_factory.mktemp("signals")))

    def after(number, *reports):
        rows = [(0, seq, flight, noon + dt.timedelta(minutes=m), None, None, None, 7) for seq, flight, m in reports]
        table(live.signals(spark.createDataFrame(rows, schemas.FLIGHT_POSITIONS), messages if number == 0 else messages.limit(0)), number)
        minutes = F.expr("(unix_seconds(lost_at) - %d) div 60" % (due - 7200)), F.expr("(unix_seconds(found_at) - %d) div 60" % (due - 7200))
        return sorted(tuple(r) for r in live.lost_flights(table.read(spark)).select("flight_id", *minutes).collect())

    assert after(0, (1, "a", 0), (2, "b", 10), (3, "c", 0), (4, "b", 30)) == []
    assert after(1, (5, "b", 31)) == [("a", 0, None)]
    assert after(2, (6, "a", 40), (7, "b", 50)) == [("a", 0, 40)]
    assert after(3, (8, "a", 20)) == []
    assert after(4, (9, "b", 95), (9, "b", 95)) == [("a", 40, None), ("b", 50, 95)]
    assert after(5, (10, "c", 300)) == [("a", 40, None), ("b", 50, 95)]  # b was nearly due
