"""Runners: one per job, each taking ``(spark, root)``.

``root`` is a folder holding the landed tables as ``<name>.parquet``. A
runner reads what its job needs with declared schemas and returns the job's
result as a DataFrame; nothing is collected to the driver. Report runners
take ``as_of`` (UTC epoch seconds) and default to
``skytrack.config.REPORT_AS_OF``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skytrack.config import DEFAULT_HUB_ICAO, PREDICTION_CUTOFF_S, REFRESH_DATES, REPORT_AS_OF, REPORT_DAYS
from skytrack.plans import approx, dimensions, ingest, models, network, positions, quality, reports, schedules, traffic
from skytrack.session import scratch_folder
from skytrack.sources import landed, lookup_files, store, topic
from skytrack.streaming import ingest as stream_ingest
from skytrack.streaming import live, monitors, sinks, watermark

log = logging.getLogger(__name__)


# -- reports ---------------------------------------------------------------

def recent_days_slice(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Stored records of the UTC day of as_of and the day before, unchanged."""
    return reports.recent_days_slice(landed.flight_days(spark, root), as_of)


def ongoing_by_airline(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Airlines ranked by ongoing flights of the last two days (origin-offset clock, both days counted)."""
    return reports.ongoing_by_airline(landed.flight_days(spark, root), landed.airline_feed(spark, root), as_of)


def regional_by_airline(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Same-continent flight counts per airline over the last two days, landed flights included."""
    return reports.regional_by_airline(
        landed.flight_days(spark, root), landed.airport_feed(spark, root),
        landed.airport_details(spark, root), landed.airline_feed(spark, root), as_of,
    )


def ongoing_by_duration(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Every ongoing flight of the last two days with its duration in hours, minutes and seconds, longest first."""
    return reports.ongoing_by_duration(landed.flight_days(spark, root), as_of)


def continent_mean_duration(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Mean flight duration in hours per continent touched, over the last two days."""
    return reports.continent_mean_duration(
        landed.flight_days(spark, root), landed.airport_feed(spark, root), landed.airport_details(spark, root), as_of
    )


def busiest_airline(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """The airline with the most flights airborne at as_of (latest record per flight)."""
    return reports.busiest_airline(landed.flight_days(spark, root), landed.airline_feed(spark, root), as_of)


def regional_leaders(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """Per continent, the airline with the most airborne flights inside it."""
    return reports.regional_leaders(
        landed.flight_days(spark, root), landed.airport_feed(spark, root),
        landed.airport_details(spark, root), landed.airline_feed(spark, root), as_of,
    )


def longest_flight(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """The airborne flight with the longest duration at as_of."""
    return reports.longest_flight(landed.flight_days(spark, root), as_of)


def reports_from_files(
    spark: SparkSession, root: str, days: tuple[str, ...] = REPORT_DAYS, as_of: int = REPORT_AS_OF
) -> DataFrame:
    """The reports run on chosen day folders and refreshed lookup files; returns the mean duration per continent."""
    folder = scratch_folder(spark, "files")
    lookup_files.write_airlines(dimensions.refresh_airlines(landed.airline_feed(spark, root)), f"{folder}/airlines")
    airports = dimensions.refresh_airports(landed.airport_feed(spark, root), landed.airport_details(spark, root))
    lookup_files.write_airports(airports, f"{folder}/airports")
    store.upsert(landed.flight_days(spark, root), f"{folder}/flights")
    found = reports.reports_from_files(spark, f"{folder}/flights", f"{folder}/airlines", f"{folder}/airports", days, as_of)
    returned = found.pop("continent_mean_duration")
    for name, report in found.items():
        report.write.parquet(f"{folder}/reports/{name}")
    return returned


# -- ingest ----------------------------------------------------------------
# Jobs with a sink write into a new folder under the cluster's checkpoint
# folder and return what they wrote, read back.

BATCH_CAP = 1000


def _landed_topic(root: str) -> topic.TopicSource:
    # As a pattern, the path may be one file or a folder of part files.
    return topic.TopicSource(path=f"{root.rstrip('/')}/flight_messages.parque[t]")


def parse_flight_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every landed message decoded into typed flight fields, with whether it can be stored."""
    return ingest.parse_flight_messages(landed.flight_messages(spark, root))


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot be stored, with the reason, written to a quarantine table."""
    rejected = ingest.quarantine_bad_messages(landed.flight_messages(spark, root))
    out = scratch_folder(spark, "quarantine")
    rejected.write.mode("overwrite").partitionBy("reason").parquet(out)
    # With a schema, a table without bad messages reads as an empty one.
    stored = spark.read.schema(rejected.schema).parquet(out).select(*ingest.QUARANTINE_COLUMNS)
    for row in ingest.rejected_per_reason(stored).collect():
        log.info("%s messages rejected as %s", row["rejected"], row["reason"])
    return stored


def append_flights_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted message appended to the store under its UTC ingest day."""
    out = scratch_folder(spark, "store")
    store.append_by_day(ingest.append_flights_by_day(landed.flight_messages(spark, root)), out)
    return store.read_store(spark, out)


def compact_flight_days(spark: SparkSession, root: str) -> DataFrame:
    """The store compacted to the latest record per flight and ingest day."""
    out = scratch_folder(spark, "store")
    store.append_by_day(landed.flight_days(spark, root), out)
    store.compact(spark, out)
    return store.read_store(spark, out)


def produce_flight_messages(spark: SparkSession, root: str) -> DataFrame:
    """Listed flights with their detail documents, flattened into complete records and published as messages."""
    records = ingest.feed_records(landed.flight_list(spark, root), landed.flight_details(spark, root))
    out = scratch_folder(spark, "records")
    records.write.mode("overwrite").parquet(out)
    published = spark.read.schema(records.schema).parquet(out)
    target = topic.TopicSource(path=scratch_folder(spark, "topic"))
    topic.publish(ingest.records_to_messages(published), target)
    return published.drop("_fetched_s")


def flight_master_table(spark: SparkSession, root: str) -> DataFrame:
    """One clean record per flight from all its messages, repaired and with gaps filled from earlier ones."""
    return ingest.flight_master_table(landed.flight_messages(spark, root))


def carry_forward_fields(spark: SparkSession, root: str) -> DataFrame:
    """As the producer, with absent field groups inheriting the previous document's values within a poll."""
    return ingest.carry_forward_fields(landed.flight_list(spark, root), landed.flight_details(spark, root))


def ingest_flight_stream(spark: SparkSession, root: str) -> DataFrame:
    """The topic ingested as a stream and upserted into the day-partitioned store."""
    out, ck = scratch_folder(spark, "store"), scratch_folder(spark, "stream-checkpoint")
    query, _ = stream_ingest.start_ingest(spark, _landed_topic(root), out, ck)
    query.awaitTermination()
    return store.read_store(spark, out)


def ingest_restart_replay(spark: SparkSession, root: str) -> DataFrame:
    """The stream ingest stopped, then replayed from the earliest offset with a
    new checkpoint and capped batches; the store ends as one full run leaves it."""
    sources = topic.land_lanes(landed.flight_messages(spark, root), scratch_folder(spark, "topic"), BATCH_CAP)

    def ingest_twice(source: topic.TopicSource, out: str) -> None:
        checkpoints = [scratch_folder(spark, "stream-checkpoint") for _ in range(2)]
        stream_ingest.ingest_with_restart(spark, source, out, *checkpoints, max_per_batch=BATCH_CAP)

    out = scratch_folder(spark, "store")
    stream_ingest.ingest_lanes(spark, sources, out, scratch_folder(spark, "lanes"), ingest_twice)
    return store.read_store(spark, out)


def first_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Optional ingest mode keeping only the first accepted record of each micro-batch."""
    source = topic.land(landed.flight_messages(spark, root), scratch_folder(spark, "topic"), BATCH_CAP)
    out = scratch_folder(spark, "store")
    query, _ = stream_ingest.start_ingest(
        spark, source, out, scratch_folder(spark, "stream-checkpoint"), first_per_batch=True, landed_batches=True
    )
    query.awaitTermination()
    return store.read_store(spark, out)


def feed_to_store(spark: SparkSession, root: str) -> DataFrame:
    """Producer and stream ingest end to end: feed documents to topic to store."""
    records = ingest.feed_records(landed.flight_list(spark, root), landed.flight_details(spark, root))
    folder = scratch_folder(spark, "topic")
    topic.publish(ingest.records_to_messages(records), topic.TopicSource(path=folder), BATCH_CAP * 10)
    out, ck = scratch_folder(spark, "store"), scratch_folder(spark, "stream-checkpoint")
    query, _ = stream_ingest.start_ingest(spark, topic.TopicSource(path=folder), out, ck)
    query.awaitTermination()
    return store.read_store(spark, out)


# -- lookups ---------------------------------------------------------------

def refresh_airlines(spark: SparkSession, root: str) -> DataFrame:
    """The airline lookup file rebuilt from the fetched airline list."""
    path = scratch_folder(spark, "airlines")
    lookup_files.write_airlines(dimensions.refresh_airlines(landed.airline_feed(spark, root)), path)
    return lookup_files.read_airlines(spark, path)


def refresh_airports(spark: SparkSession, root: str) -> DataFrame:
    """The airport lookup file rebuilt from the fetched airport list, with continents from time-zone lookups."""
    path = scratch_folder(spark, "airports")
    airports = dimensions.refresh_airports(landed.airport_feed(spark, root), landed.airport_details(spark, root))
    lookup_files.write_airports(airports, path)
    return lookup_files.read_airports(spark, path)


def airport_lookup_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Airports per lookup outcome (ok, no zone, failed) and number of attempts."""
    return dimensions.airport_lookup_attempts(landed.airport_details(spark, root))


def airports_without_zone(spark: SparkSession, root: str) -> DataFrame:
    """Airports the airport refresh drops, with the reason."""
    return dimensions.airports_without_zone(landed.airport_feed(spark, root), landed.airport_details(spark, root))


def dimension_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """ICAO codes on more than one row of the airline or airport list."""
    return dimensions.dimension_key_conflicts(landed.airline_feed(spark, root), landed.airport_feed(spark, root))


def airport_lookup_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of the airport lookup's rows, with the dates between which it was valid."""
    folder, history = scratch_folder(spark, "history"), None
    for name, date in zip(("airport_feed", "airport_feed_next"), REFRESH_DATES, strict=True):
        refresh = landed.read_landed(spark, root, name).withColumnRenamed("name", "airport_name")
        dimensions.updated_history(history, refresh, date).write.parquet(f"{folder}/{date}")
        history = spark.read.parquet(f"{folder}/{date}")
    return history


def airline_lookup_changes(spark: SparkSession, root: str) -> DataFrame:
    """Airline names and codes that only one of two refreshes of the lookup file has, per designator."""
    path, seen = scratch_folder(spark, "airlines"), scratch_folder(spark, "airlines-before")
    lookup_files.write_airlines(dimensions.refresh_airlines(landed.airline_feed(spark, root)), path)
    lookup_files.read_airlines(spark, path).write.parquet(seen)  # what the next refresh is about to replace
    lookup_files.write_airlines(dimensions.refresh_airlines(landed.read_landed(spark, root, "airline_feed_next")), path)
    return dimensions.airline_lookup_changes(spark.read.parquet(seen), lookup_files.read_airlines(spark, path))


def clean_lookups(spark: SparkSession, root: str) -> DataFrame:
    """One name per airline code and one continent per airport code."""
    return dimensions.clean_lookups(landed.flight_details(spark, root), landed.airline_feed(spark, root),
                                    landed.airport_feed(spark, root), landed.airport_details(spark, root))


# -- positions and schedules -----------------------------------------------

def close_approaches(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of flights that came closer than the separation minimum in the same poll."""
    return positions.close_approaches(landed.flight_positions(spark, root))


def flown_distance(spark: SparkSession, root: str) -> DataFrame:
    """Per flight, the distance flown along its reports and the direct one."""
    return positions.flown_distance(landed.flight_positions(spark, root))


def callsign_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of callsign during a flight."""
    return positions.callsign_changes(landed.flight_positions(spark, root))


def traffic_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Minutes that flights spent over each map tile, at eleven zoom levels."""
    return positions.traffic_heatmap(landed.flight_positions(spark, root))


def approach_time_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Per destination, how long flights spend within 40 nautical miles before they land."""
    return positions.approach_time_by_airport(
        landed.flight_positions(spark, root), landed.flight_days(spark, root), landed.airport_feed(spark, root))


def nearest_landing_airport(spark: SparkSession, root: str) -> DataFrame:
    """Per flight, the airport nearest to where it was last seen, beside its planned destination."""
    return positions.nearest_landing_airport(
        landed.flight_positions(spark, root), landed.airport_feed(spark, root), landed.flight_days(spark, root))


def arrival_prediction(spark: SparkSession, root: str, cutoff_s: int = PREDICTION_CUTOFF_S) -> DataFrame:
    """Arrival of each flight, predicted at its departure from earlier flights and schedules."""
    return schedules.arrival_prediction(landed.flight_days(spark, root), landed.flight_schedules(spark, root), cutoff_s)


def departure_delay_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Per origin airport, flights, their mean delay at departure and the share over 15 minutes late."""
    return schedules.departure_delay_by_airport(landed.flight_details(spark, root), landed.flight_schedules(spark, root))


def missed_connections(spark: SparkSession, root: str) -> DataFrame:
    """Per airport and airline, connections that the schedule offered and those that were missed."""
    return schedules.missed_connections(landed.flight_days(spark, root), landed.flight_schedules(spark, root))


# -- traffic statistics ----------------------------------------------------

def daily_flights_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Distinct flights and records per airline and ingest day."""
    return traffic.daily_flights_by_airline(landed.flight_days(spark, root))


def airport_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Departures and arrivals per airport and UTC day."""
    return traffic.airport_traffic(landed.flight_days(spark, root))


def route_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flights and mean duration per origin and destination pair."""
    return traffic.route_counts(landed.flight_days(spark, root))


def continent_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Flights between each origin continent and destination continent."""
    return traffic.continent_flow_matrix(
        landed.flight_days(spark, root), landed.airport_feed(spark, root), landed.airport_details(spark, root)
    )


def airline_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per airline, flights and their shortest, longest and mean duration."""
    return traffic.airline_duration_stats(landed.flight_days(spark, root))


def longest_route_distance(spark: SparkSession, root: str) -> DataFrame:
    """The twenty flown routes with the longest great-circle distance."""
    return traffic.longest_route_distance(landed.flight_days(spark, root), landed.airport_feed(spark, root))


def hourly_active_flights(spark: SparkSession, root: str) -> DataFrame:
    """Flights airborne at each hour start of the tracked fortnight."""
    return traffic.hourly_active_flights(spark, landed.flight_days(spark, root))


def airline_rank_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of airlines within each ingest day by distinct flights."""
    return traffic.airline_rank_by_day(landed.flight_days(spark, root))


def airline_continent_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Flights per origin continent and airline, with continent subtotals and a grand total."""
    return traffic.airline_continent_rollup(
        landed.flight_days(spark, root), landed.airport_feed(spark, root), landed.airport_details(spark, root)
    )


def flight_duration_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Flights whose duration is far from their route's median."""
    return traffic.flight_duration_anomalies(landed.flight_days(spark, root))


def flight_listing_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per listed flight: polls, first and last listing, callsigns and most listed airline."""
    return traffic.flight_listing_spans(landed.flight_list(spark, root))


def flights_on_several_days(spark: SparkSession, root: str) -> DataFrame:
    """Flights stored under more than one ingest day."""
    return traffic.flights_on_several_days(landed.flight_days(spark, root))


# -- data quality ----------------------------------------------------------

def unknown_airline_codes(spark: SparkSession, root: str) -> DataFrame:
    """Airline designators of stored records unknown to the airline list."""
    return quality.unknown_airline_codes(landed.flight_days(spark, root), landed.airline_feed(spark, root))


def unknown_airport_codes(spark: SparkSession, root: str) -> DataFrame:
    """Airport codes of stored records unknown to the airport list, by role."""
    return quality.unknown_airport_codes(landed.flight_days(spark, root), landed.airport_feed(spark, root))


def resent_messages(spark: SparkSession, root: str) -> DataFrame:
    """Per flight key, messages repeating an earlier message's value."""
    return quality.resent_messages(landed.flight_messages(spark, root))


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages created over an hour before the newest earlier message of their partition."""
    return quality.late_messages(landed.flight_messages(spark, root))


def listed_without_details(spark: SparkSession, root: str) -> DataFrame:
    """Listed flights without a landed detail document."""
    return quality.listed_without_details(landed.flight_list(spark, root), landed.flight_details(spark, root))


def poll_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per poll, listed flights, those with a document, and those complete enough to publish."""
    return quality.poll_coverage(landed.flight_list(spark, root), landed.flight_details(spark, root))


def store_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, flights published on the topic against flights in the store."""
    return quality.store_reconciliation(landed.flight_messages(spark, root), landed.flight_days(spark, root))


# -- approximate statistics ------------------------------------------------

def approx_distinct_flights_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct flights per airline (HyperLogLog)."""
    return approx.approx_distinct_flights_by_airline(landed.flight_days(spark, root))


def approx_duration_quantiles_by_continent(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per origin continent."""
    return approx.approx_duration_quantiles_by_continent(
        landed.flight_days(spark, root), landed.airport_feed(spark, root), landed.airport_details(spark, root)
    )


def approx_top_routes(spark: SparkSession, root: str) -> DataFrame:
    """Routes carrying at least 0.1% of the routed messages, with their counts."""
    return approx.approx_top_routes(landed.flight_messages(spark, root))


# -- streaming monitors ----------------------------------------------------
# Each monitor runs as a stream over the landed topic until it has read all
# of it, writing its updates to a table that is then read back.

def _run(spark: SparkSession, stream: DataFrame, sink, mode: str = "append") -> None:
    """Run a stream through ``sink`` until it has read all there is."""
    checkpoint = scratch_folder(spark, "monitor-checkpoint")
    stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()


def _monitor(spark: SparkSession, stream: DataFrame, keys: list[str], schema, groups: bool = False) -> DataFrame:
    path = scratch_folder(spark, "monitor")
    if groups:
        _run(spark, stream, sinks.Changelog(path), "update")
        return sinks.read_latest_groups(spark, path, schema, keys)
    table = sinks.KeyedTable(path, schema, keys)
    _run(spark, stream, table, "update")
    return table.read(spark)


def _topic_stream(spark: SparkSession, root: str) -> DataFrame:
    return topic.read_stream(spark, _landed_topic(root))


def stream_flights_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: distinct flights per airline and hour of message time."""
    return _monitor(spark, monitors.flights_per_hour(_topic_stream(spark, root)),
                    ["window_start", "airline_icao"], monitors.HOURLY_FLIGHTS)


def stream_departures_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: departing flights per origin in one-hour windows sliding every 15 minutes."""
    return _monitor(spark, monitors.departures_sliding(_topic_stream(spark, root)),
                    ["window_start", "origin_icao"], monitors.SLIDING_DEPARTURES)


def stream_flight_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: tracking sessions per flight, split by silences of 30 minutes or more."""
    return _monitor(spark, monitors.flight_sessions(_topic_stream(spark, root)),
                    ["flight_id"], monitors.SESSIONS, groups=True)


def stream_latest_flight_state(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: latest state per flight, upserted as messages arrive."""
    return _monitor(spark, monitors.latest_flight_state(_topic_stream(spark, root)), ["flight_id"], monitors.FLIGHT_STATE)


def stream_live_flights_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Per airline, flights whose latest message says they are live."""
    return monitors.live_flights_by_airline(stream_latest_flight_state(spark, root))


def stream_dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: the first copy of every distinct message."""
    return _monitor(spark, monitors.first_copies(_topic_stream(spark, root)), ["flight_id", "value_text"],
                    monitors.FIRST_COPIES)


def stream_rejected_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: rejected messages per hour and reason."""
    return _monitor(spark, monitors.rejected_per_hour(_topic_stream(spark, root)), ["window_start", "reason"],
                    monitors.REJECTED_HOURLY)


def stream_live_map(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: each flight's latest position with its airline and route, from two streams."""
    table = live.map_table(scratch_folder(spark, "map"))
    _run(spark, live.map_news(landed.positions_stream(spark, root), _topic_stream(spark, root)), table)
    return live.live_map(table.read(spark))


def stream_delay_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: one alert per flight that departed more than 15 minutes behind its schedule."""
    table = live.alert_table(scratch_folder(spark, "alerts"))
    _run(spark, _topic_stream(spark, root), live.DelayWatch(table, lambda session: landed.flight_schedules(session, root)))
    return table.read(spark)


def stream_lost_flights(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: an alarm for each flight that falls silent for over 30 minutes while it should be in the air."""
    table = live.signal_table(scratch_folder(spark, "signals"))
    _run(spark, live.signals(landed.positions_stream(spark, root), _topic_stream(spark, root)), table)
    return live.lost_flights(table.read(spark))


WATERMARK_DELAY_S = 3600


def stream_watermark_drops(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: messages per hour and those a one-hour watermark would drop as late."""
    folder = scratch_folder(spark, "topic")
    source = topic.land(landed.flight_messages(spark, root), folder, BATCH_CAP)
    path, ck = scratch_folder(spark, "watermark"), scratch_folder(spark, "monitor-checkpoint")
    query = (
        topic.read_landed_batches(spark, source).writeStream
        .foreachBatch(watermark.WatermarkDrops(path, WATERMARK_DELAY_S))
        .option("checkpointLocation", ck).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return watermark.read_drops(spark, path)


# -- route network and models ----------------------------------------------

def airport_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected networks of airports linked by any flown route."""
    return network.airport_components(landed.flight_days(spark, root))


def airport_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of airports in the directed route network."""
    return network.airport_pagerank(landed.flight_days(spark, root))


def hops_from_hub(spark: SparkSession, root: str, hub: str = DEFAULT_HUB_ICAO) -> DataFrame:
    """Fewest flights from the hub airport to every reachable airport."""
    return network.hops_from_hub(landed.flight_days(spark, root), hub)


def duration_vs_distance_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of duration on great-circle distance."""
    return models.duration_vs_distance_fit(landed.flight_days(spark, root), landed.airport_feed(spark, root))


def duration_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Predicted duration of every flight from its route and airline."""
    return models.duration_prediction(landed.flight_days(spark, root))


def airport_clusters(spark: SparkSession, root: str) -> DataFrame:
    """K-means regions of airports by position."""
    return models.airport_clusters(landed.airport_feed(spark, root))


def report_snapshot(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    """The four classic reports written as tables partitioned by as_of."""
    return reports.report_snapshot(
        landed.flight_days(spark, root), landed.airport_feed(spark, root), landed.airport_details(spark, root),
        landed.airline_feed(spark, root), as_of, scratch_folder(spark, "reports"),
    )


# -- feed operations -------------------------------------------------------

def fetch_latency_by_poll(spark: SparkSession, root: str) -> DataFrame:
    """Per poll, documents fetched and the delay between listing and fetching."""
    return quality.fetch_latency_by_poll(landed.flight_list(spark, root), landed.flight_details(spark, root))


def arrival_delay_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Per airline, real against estimated arrival times."""
    return traffic.arrival_delay_by_airline(landed.flight_list(spark, root), landed.flight_details(spark, root))
