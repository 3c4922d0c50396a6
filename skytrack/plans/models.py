"""Models over the flight store and the airport list.

* :func:`duration_vs_distance_fit` - ordinary least squares of duration in
  hours on great-circle distance, from Spark's numerically stable covariance
  and variance aggregates (one pass, merged across partitions).
* :func:`duration_prediction` - a smoothed median-duration model: a
  route's median is shrunk towards its airline's, which is shrunk towards
  the overall median, in proportion to how few flights back each.
* :func:`airport_clusters` - K-means regions of airports on the unit sphere
  (Spark ML), so clusters do not break at the antimeridian.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.config import MAX_VALID_EPOCH_S
from skytrack.functions.durations import duration_s
from skytrack.functions.geo import haversine_km
from skytrack.operators import lookups
from skytrack.operators.flights import latest_per_flight

MAX_FIT_DURATION_S = 86_400
QUANTILE_ACCURACY = 10_000
PREDICTION_COLUMNS = ["airline_icao", "origin_icao", "dest_icao", "departure_s", "arrival_s"]


def _located_flights(flights: DataFrame, airport_feed: DataFrame) -> DataFrame:
    coords = lookups.icao_coordinates(airport_feed)
    o = coords.select(F.col("icao").alias("origin_icao"), F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"))
    d = coords.select(F.col("icao").alias("dest_icao"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"))
    latest = latest_per_flight(flights, ["origin_icao", "dest_icao", "departure_s", "arrival_s"])
    return latest.join(o, "origin_icao").join(d, "dest_icao")


def duration_vs_distance_fit(flights: DataFrame, airport_feed: DataFrame) -> DataFrame:
    """One row: n, intercept_hours, slope_hours_per_km, r2."""
    rows = _located_flights(flights, airport_feed).select(
        haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("x"),
        duration_s().alias("d"),
    ).where(F.col("d").isNotNull() & (F.col("d") > 0) & (F.col("d") < MAX_FIT_DURATION_S))
    rows = rows.select("x", (F.col("d") / F.lit(3600.0)).alias("y"))
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
    )
    slope = F.col("cxy") / F.col("vx")
    return agg.select(
        "n",
        (F.col("my") - slope * F.col("mx")).alias("intercept_hours"),
        slope.alias("slope_hours_per_km"),
        (F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def _known_duration(df: DataFrame) -> F.Column:
    return (
        F.col("departure_s").isNotNull() & F.col("arrival_s").isNotNull()
        & (F.col("arrival_s") < F.lit(MAX_VALID_EPOCH_S)) & (duration_s() > 0)
    )


def fit_duration_model(train: DataFrame, prior_weight: float = 5.0) -> dict:
    """Per-route, per-airline and overall median durations of flights with
    known times, each with its number of flights.

    Medians minimise the absolute error and resist corrupt outliers; they are
    taken from bounded-size quantile sketches (``percentile_approx``), so a
    route carrying a large share of all flights needs no more memory than
    any other. Each table has one row per key, so applying the model is a
    pair of lookup joins.
    """
    t = train.where(_known_duration(train)).select("airline_icao", "origin_icao", "dest_icao", duration_s().alias("d"))

    def med(col: str) -> F.Column:
        return F.percentile_approx(col, 0.5, QUANTILE_ACCURACY).cast("double")

    overall = t.agg(med("d").alias("overall_s"), F.count(F.lit(1)).alias("n_overall"))
    airline = t.groupBy("airline_icao").agg(med("d").alias("a_med"), F.count(F.lit(1)).alias("a_n"))
    route = t.groupBy("origin_icao", "dest_icao").agg(med("d").alias("r_med"), F.count(F.lit(1)).alias("r_n"))
    return {"overall": overall, "airline": airline, "route": route, "prior_weight": prior_weight}


def predict_durations(flights: DataFrame, model: dict) -> DataFrame:
    """Predicted duration for every flight (its latest stored record): the
    route median shrunk towards the airline median, itself shrunk towards
    the overall median, each weighted by its number of flights."""
    m = float(model["prior_weight"])
    overall = model["overall"].first()
    mean_all = float(overall["overall_s"]) if overall and overall["overall_s"] is not None else None
    latest = latest_per_flight(flights, PREDICTION_COLUMNS)
    joined = latest.join(model["airline"], "airline_icao", "left").join(model["route"], ["origin_icao", "dest_icao"], "left")

    def shrink(value: str, count: str, prior: F.Column) -> F.Column:
        n = F.coalesce(F.col(count), F.lit(0))
        return (F.coalesce(F.col(value), F.lit(0.0)) * n + F.lit(m) * prior) / (n + F.lit(m))

    airline_pred = shrink("a_med", "a_n", F.lit(mean_all))
    prediction = shrink("r_med", "r_n", airline_pred)
    basis = F.when(F.col("r_n").isNotNull(), F.lit("route")).when(F.col("a_n").isNotNull(), F.lit("airline")).otherwise(
        F.lit("overall")
    )
    known = F.when(_known_duration(latest), duration_s())
    return joined.select(
        "flight_id", "airline_icao", "origin_icao", "dest_icao",
        F.round(prediction).cast("bigint").alias("predicted_duration_s"),
        known.alias("actual_duration_s"),
        basis.alias("basis"),
    )


def duration_prediction(flights: DataFrame) -> DataFrame:
    """Predict every flight from the other half of all flights, split by a hash
    of their ids, so no flight's own duration is in its prediction."""
    half = F.pmod(F.xxhash64("flight_id"), F.lit(2))
    latest = latest_per_flight(flights, PREDICTION_COLUMNS)
    first, second = (predict_durations(flights.where(half == i), fit_duration_model(latest.where(half != i))) for i in (0, 1))
    return first.unionByName(second)


def airport_clusters(airport_feed: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """A cluster id for every airport row with coordinates; none if there is no such row."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    located = airport_feed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = located.select(
        "iata", "icao", F.col("name").alias("airport_name"), "latitude", "longitude",
        (F.cos(lat) * F.cos(lon)).alias("ux"), (F.cos(lat) * F.sin(lon)).alias("uy"), F.sin(lat).alias("uz"),
    )
    if points.isEmpty():
        return points.drop("ux", "uy", "uz").withColumn("cluster_id", F.lit(0))
    features = VectorAssembler(inputCols=["ux", "uy", "uz"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster_id").fit(features)
    return model.transform(features).select(
        "iata", "icao", "airport_name", "latitude", "longitude", F.col("cluster_id").cast("int")
    )
