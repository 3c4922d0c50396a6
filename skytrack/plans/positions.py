"""What position reports tell: near misses, distances flown, callsigns,
where the traffic is, and how flights come in to land.

Rows that repeat a ``seq`` are copies of one report.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrack.config import EARTH_RADIUS_KM, MAX_VALID_EPOCH_S
from skytrack.functions.geo import haversine_km
from skytrack.operators.flights import latest_per_flight
from skytrack.operators.latest import latest_by
from skytrack.operators.lookups import icao_coordinates

SEPARATION_KM = 9.26  # 5 nautical miles
SEPARATION_FT = 1000
CELLS = 4  # side of a grid cell, in separations
APPROACH_KM = 74.08  # 40 nautical miles
ZOOMS = 10  # zoom levels of the heat map below the whole world
MINUTE_US, DAY_US = 60_000_000, 86_400_000_000
FINEST_KM, LEVELS = 12.5, 11  # grid cells of 12.5 km, each level's twice as wide; one of the last holds the Earth
CHUNK = 1_000_000  # of ``seq``: reports of one flight that a task reads in a row


def close_approaches(positions: DataFrame, within_km: float = SEPARATION_KM, within_ft: int = SEPARATION_FT) -> DataFrame:
    """Pairs of flights closer than the separation minimum in the same poll.

    Reports meet in the cells of a grid in space, not on the map, so the 180th
    meridian and the poles are like any other place. Height is a fourth side of
    the cells. One flight of a pair stays in its own cell and the other goes to
    all cells within reach, so each pair meets in exactly one.
    """
    reports = positions.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("altitude").isNotNull()).select(
        "poll_id", "seq", "flight_id", "latitude", "longitude", "altitude").dropDuplicates(["seq"])
    lat, lon = F.radians("latitude"), F.radians("longitude")
    space = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    places = {name: (c * EARTH_RADIUS_KM, within_km) for name, c in space.items()} | {"h": (F.col("altitude"), within_ft)}

    def cell(value: Column, reach: float) -> Column:
        return F.floor(value / (CELLS * reach))

    own = reports.select("poll_id", *[cell(v, r).alias(n) for n, (v, r) in places.items()], *[
        F.col(c).alias(f"{c}_a") for c in reports.columns[1:]])
    near = reports
    for name, (value, reach) in places.items():
        # A straight line is never longer than the way along the surface.
        near = near.withColumn(name, F.explode(F.sequence(cell(value - reach, reach), cell(value + reach, reach))))
    near = near.select("poll_id", *places, *[F.col(c).alias(f"{c}_b") for c in reports.columns[1:]])
    distance = haversine_km(*map(F.col, ("latitude_a", "longitude_a", "latitude_b", "longitude_b")))
    return own.join(near, ["poll_id", *places]).where("flight_id_a < flight_id_b").select(
        "poll_id", "seq_a", "seq_b", F.col("flight_id_a").alias("flight_a"), F.col("flight_id_b").alias("flight_b"),
        distance.alias("distance_km"), F.abs(F.col("altitude_a") - F.col("altitude_b")).alias("altitude_gap_ft"),
    ).where((F.col("distance_km") < within_km) & (F.col("altitude_gap_ft") < within_ft))


def _way(a: Column, b: Column) -> Column:
    return haversine_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"])


def flown_distance(positions: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Per flight with two reports or more: the way along its reports, and the
    direct one from the first to the last.

    The way is summed within chunks of ``seq`` and then from chunk to chunk, so
    a very long track is not one task.
    """
    place = F.struct("seq", "latitude", "longitude")
    located = positions.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "flight_id", F.floor(F.col("seq") / chunk).alias("chunk"), place.alias("here"))
    steps = located.withColumn("last", F.lag("here").over(Window.partitionBy("flight_id", "chunk").orderBy("here.seq")))
    # A copy of a report has the same seq as the one before it, and lies no way off.
    chunks = steps.groupBy("flight_id", "chunk").agg(
        F.count(F.when(F.col("last").isNull() | (F.col("last.seq") != F.col("here.seq")), 1)).alias("reports"),
        F.coalesce(F.sum(_way(F.col("last"), F.col("here"))), F.lit(0.0)).alias("km"),
        F.min("here").alias("first"), F.max("here").alias("end"))
    before = F.lag("end").over(Window.partitionBy("flight_id").orderBy("chunk"))
    joined = chunks.withColumn("gap", F.coalesce(_way(before, F.col("first")), F.lit(0.0)))
    return joined.groupBy("flight_id").agg(
        F.sum("reports").alias("reports"), F.sum(F.col("km") + F.col("gap")).alias("flown_km"),
        F.min("first").alias("first"), F.max("end").alias("end"),
    ).where("reports > 1").select("flight_id", "reports", "flown_km", _way(F.col("first"), F.col("end")).alias("direct_km"))


def callsign_changes(positions: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Reports whose callsign differs from the flight's last known one, with
    both. As above, chunks hand their last callsign on to the next one."""
    named = positions.where(F.col("callsign").isNotNull()).select(
        "flight_id", F.floor(F.col("seq") / chunk).alias("chunk"), "seq", "reported_at", "callsign").dropDuplicates(["seq"])
    ends = named.groupBy("flight_id", "chunk").agg(F.max_by("callsign", "seq").alias("end"))
    handed = ends.select("flight_id", "chunk", F.lag("end").over(Window.partitionBy("flight_id").orderBy("chunk")).alias("handed"))
    inside = F.lag("callsign").over(Window.partitionBy("flight_id", "chunk").orderBy("seq"))
    return named.withColumn("inside", inside).join(handed, ["flight_id", "chunk"]).select(
        "flight_id", "seq", F.col("reported_at").alias("changed_at"), F.coalesce("inside", "handed").alias("old_callsign"),
        F.col("callsign").alias("new_callsign")).where("old_callsign != new_callsign")


def _located(positions: DataFrame) -> DataFrame:
    return positions.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def _in_space(latitude: str, longitude: str) -> list[Column]:
    """The point on the unit sphere, as three coordinates."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def with_next(reports: DataFrame, time: str) -> DataFrame:
    """(flight_id, here, next) from (flight_id, here): each report with the
    flight's following one, null after its last.

    ``here`` is a struct that sorts by time; ``time`` is its field with the
    microseconds. Reports meet their next one within a day, and the days of a
    flight are linked by their ends, so a very long track is not one task.
    """
    dated = reports.select("flight_id", F.floor(F.col(f"here.{time}") / DAY_US).alias("day"), "here")
    following = F.lead("here").over(Window.partitionBy("flight_id", "day").orderBy("here")).alias("next")
    within = dated.select("flight_id", "here", following).where("next is not null")
    days = dated.groupBy("flight_id", "day").agg(F.max("here").alias("here"), F.min("here").alias("first"))
    across = days.select("flight_id", "here", F.lead("first").over(Window.partitionBy("flight_id").orderBy("day")).alias("next"))
    return within.unionByName(across)


def minute_points(positions: DataFrame) -> DataFrame:
    """(flight_id, minute, x, y, z): where each flight was at every full minute
    from its first report to its last, on the unit sphere.

    Between two reports a flight moves along the great circle at constant speed.
    """
    newest = F.max(F.struct("seq", "latitude", "longitude")).alias("p")
    reports = _located(positions).groupBy("flight_id", F.unix_micros("reported_at").alias("at")).agg(newest).select(
        "flight_id", F.struct("at", "p.latitude", "p.longitude").alias("here"))
    # The next report's own minute belongs to it; a flight's last report has only its own.
    start, stop = F.ceil(F.col("here.at") / MINUTE_US), F.ceil(F.col("next.at") / MINUTE_US) - 1
    legs = with_next(reports, "at").select(
        "flight_id", "here", F.coalesce("next", "here").alias("next"), start.alias("start"),
        F.coalesce(stop, F.floor(F.col("here.at") / MINUTE_US)).alias("stop"),
    ).where("start <= stop").withColumn("angle", _way(F.col("here"), F.col("next")) / EARTH_RADIUS_KM)
    points = legs.withColumn("minute", F.explode(F.sequence("start", "stop")))
    part = (F.col("minute") * MINUTE_US - F.col("here.at")) / (F.col("next.at") - F.col("here.at"))
    still = F.col("angle") < 1e-12
    a = F.when(still, 1.0).otherwise(F.sin((1 - part) * F.col("angle")) / F.sin("angle"))
    b = F.when(still, 0.0).otherwise(F.sin(part * F.col("angle")) / F.sin("angle"))
    ends = zip("xyz", _in_space("here.latitude", "here.longitude"), _in_space("next.latitude", "next.longitude"), strict=True)
    return points.withColumns({"a": a, "b": b}).select(
        "flight_id", "minute", *[(F.col("a") * p + F.col("b") * q).alias(n) for n, p, q in ends])


def traffic_heatmap(positions: DataFrame, zooms: int = ZOOMS) -> DataFrame:
    """(zoom, tile_x, tile_y, flight_minutes): minutes that flights spent over
    each Web Mercator tile. Only the finest tiles are counted from points; the
    others are sums of the four tiles below them."""
    side = 1 << zooms
    east = F.pmod(F.floor((F.degrees(F.atan2("y", "x")) + 180) / 360 * side), F.lit(side))
    # North of the map's edge the tile would lie above its first row, and so on.
    south = (1 - F.atanh(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("z")))) / F.lit(math.pi)) / 2
    row = F.least(F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), south)) * side), F.lit(side - 1))
    tiles = minute_points(positions).groupBy(east.alias("x"), row.alias("y")).agg(F.count(F.lit(1)).alias("n"))
    up = F.expr(f"{zooms} - zoom")
    return tiles.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(zooms)))).groupBy(
        "zoom", F.call_function("shiftright", "x", up).cast("int").alias("tile_x"),
        F.call_function("shiftright", "y", up).cast("int").alias("tile_y")).agg(F.sum("n").alias("flight_minutes"))


def approach_time_by_airport(
    positions: DataFrame, flights: DataFrame, airport_feed: DataFrame, within_km: float = APPROACH_KM
) -> DataFrame:
    """Per destination: flights seen to come in, and the mean time from their
    first report near it (after the last one further away) to their landing.

    Both reports are found by aggregates, which each task begins on its own
    rows, instead of a window over whole flights.
    """
    landed = latest_per_flight(flights, ["dest_icao", "arrival_s"]).where(F.col("arrival_s") < MAX_VALID_EPOCH_S)
    goals = landed.join(icao_coordinates(airport_feed).toDF("dest_icao", "to_latitude", "to_longitude"), "dest_icao").select(
        "flight_id", "dest_icao", "arrival_s", "to_latitude", "to_longitude")
    distance = haversine_km(*map(F.col, ("latitude", "longitude", "to_latitude", "to_longitude")))
    judged = _located(positions).select("flight_id", "seq", "reported_at", "latitude", "longitude").join(goals, "flight_id").select(
        "flight_id", "dest_icao", "arrival_s", "seq", "reported_at", (distance <= within_km).alias("near"))
    away = judged.where("not near").groupBy("flight_id").agg(F.max("seq").alias("away"))
    begun = judged.where("near").join(away, "flight_id").where("seq > away").groupBy("flight_id").agg(
        F.min(F.struct("seq", "reported_at", "dest_icao", "arrival_s")).alias("b"))
    lasted = F.col("b.arrival_s") - F.unix_micros("b.reported_at") / 1e6
    return begun.groupBy(F.col("b.dest_icao").alias("airport_icao")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg(lasted).alias("mean_approach_s"))


def airports_around(places: DataFrame, airport_feed: DataFrame) -> DataFrame:
    """(flight_id, km, icao): airports around each place of (flight_id,
    latitude, longitude), the nearest one always among them.

    Places and airports meet in grids in space. For each place, the finest grid
    is taken that has an airport in the place's cell: the nearest one is then no
    further away than that cell's diagonal. Airports go to all wider cells
    within that reach, so each place meets the airports around it in one cell.
    Where airports are dense the cells are small, so the number of airports that
    a place is compared with hardly depends on how many there are.
    """
    # Of airports at one place, all equally close, the smallest code counts.
    airports = _located(airport_feed).where(F.col("icao").isNotNull()).groupBy(
        F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude")).agg(F.min("icao").alias("icao"))
    axes, wide, level = ["x", "y", "z"], ["x_", "y_", "z_"], F.col("level")
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")

    def cells(latitude: str, longitude: str) -> list[Column]:
        return [F.floor((c + 1) * EARTH_RADIUS_KM / FINEST_KM).alias(n) for n, c in zip(axes, _in_space(latitude, longitude), strict=True)]

    def wider(by: Column) -> list[Column]:
        return [F.call_function("shiftright", F.col(n), by.cast("int")).alias(w) for n, w in zip(axes, wide, strict=True)]

    taken = airports.select(*cells("to_latitude", "to_longitude")).distinct().select("*", levels).select("level", *wider(level)).distinct()
    placed = places.select("flight_id", "latitude", "longitude", *cells("latitude", "longitude"))
    finest = placed.select(*axes).distinct().select("*", levels).select("*", *wider(level)).join(
        taken, ["level", *wide], "left_semi").groupBy(*axes).agg(F.min("level").alias("level"))
    width, around = FINEST_KM * F.pow(F.lit(2.0), level), airports.select("*", levels)
    for n, c in zip(wide, _in_space("to_latitude", "to_longitude"), strict=True):
        # A cell's diagonal is 1.733 times its side; a little more is for rounding.
        ends = [F.floor(((c + 1) * EARTH_RADIUS_KM + reach * width) / (4 * width)) for reach in (-1.74, 1.74)]
        around = around.withColumn(n, F.explode(F.sequence(*ends)))
    distance = haversine_km(*map(F.col, ("latitude", "longitude", "to_latitude", "to_longitude")))
    return placed.join(finest, axes).select("flight_id", "latitude", "longitude", "level", *wider(level + 2)).join(
        around, ["level", *wide]).select("flight_id", distance.alias("km"), "icao")


def nearest_landing_airport(positions: DataFrame, airport_feed: DataFrame, flights: DataFrame) -> DataFrame:
    """Per flight, its last position, the airport nearest to it, however far
    away, and the planned destination."""
    last = latest_by(_located(positions), ["flight_id"], ["seq"], ["reported_at", "altitude", "latitude", "longitude"])
    nearest = airports_around(last, airport_feed).groupBy("flight_id").agg(F.min(F.struct("km", "icao")).alias("n"))
    planned = latest_per_flight(flights, ["dest_icao"]).select("flight_id", F.col("dest_icao").alias("planned_icao"))
    return last.join(nearest, "flight_id", "left").join(planned, "flight_id", "left").select(
        "flight_id", F.col("reported_at").alias("last_seen_at"), "altitude", F.col("n.icao").alias("nearest_icao"),
        F.col("n.km").alias("distance_km"), "planned_icao")
