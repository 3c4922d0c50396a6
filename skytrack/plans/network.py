"""The route network: airports as vertices, flown routes as edges.

The network is derived from the whole store in one pass, a grouped
``distinct`` of (origin, destination) with one row per route, so it is
small next to the flights; each algorithm then
iterates joins and aggregations over it. Iterations cut their lineage with
``checkpoint()`` into the cluster's checkpoint folder, and only scalars
(a change count, a largest change, a dangling total) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.config import DEFAULT_HUB_ICAO
from skytrack.session import checkpoint_root


def _stable(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def endpoint_pairs(flights: DataFrame) -> DataFrame:
    """Distinct (origin_icao, dest_icao) pairs, nulls included: the one pass
    over the store that every network job needs. It holds one row per
    route, so it is checkpointed and reused for vertices and edges."""
    return _stable(flights.select("origin_icao", "dest_icao").distinct())


def vertices(pairs: DataFrame) -> DataFrame:
    """(airport_icao): every non-null origin or destination code."""
    return (
        pairs.select(F.explode(F.array("origin_icao", "dest_icao")).alias("airport_icao"))
        .where(F.col("airport_icao").isNotNull())
        .distinct()
    )


def routes(pairs: DataFrame) -> DataFrame:
    """(src, dst): distinct directed routes with both codes known."""
    return pairs.where(F.col("origin_icao").isNotNull() & F.col("dest_icao").isNotNull()).select(
        F.col("origin_icao").alias("src"), F.col("dest_icao").alias("dst")
    )


def airport_components(flights: DataFrame) -> DataFrame:
    """Connected components of the undirected route network.

    Min-label propagation with pointer jumping: every round a vertex takes
    the smallest label among itself and its neighbours, then the label of
    its label. Labels only decrease and the smallest code of a component
    spreads through it; the rounds stop when no label changes.
    """
    pairs = endpoint_pairs(flights)
    verts = _stable(vertices(pairs))
    r = routes(pairs).where(F.col("src") != F.col("dst"))
    edges = _stable(r.unionByName(r.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = _stable(verts.select("airport_icao", F.col("airport_icao").alias("label")))
    while True:
        offered = edges.join(labels.withColumnRenamed("airport_icao", "src"), "src").select(
            F.col("dst").alias("airport_icao"), "label"
        )
        lowest = labels.unionByName(offered).groupBy("airport_icao").agg(F.min("label").alias("label"))
        hop = lowest.select(F.col("airport_icao").alias("label"), F.col("label").alias("jump"))
        jumped = lowest.join(hop, "label", "left").select(
            "airport_icao", F.least(F.col("label"), F.coalesce(F.col("jump"), F.col("label"))).alias("label")
        )
        jumped = _stable(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "airport_icao").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "airport_icao", F.col("label").alias("component_icao"), "component_size"
    )


def airport_pagerank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-12, max_rounds: int = 1000
) -> DataFrame:
    """PageRank of the directed route network (distinct routes, no self
    loops), the rank of dangling airports spread evenly over all airports.
    Iterates from 1/N until the largest change is below ``tolerance``."""
    pairs = endpoint_pairs(flights)
    verts = _stable(vertices(pairs))
    n = verts.count()
    if n == 0:
        return verts.select("airport_icao", F.lit(None).cast("double").alias("rank"))
    edges = routes(pairs).where(F.col("src") != F.col("dst"))
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    weighted = _stable(edges.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("w")))
    nodes = _stable(
        verts.join(outdeg.withColumnRenamed("src", "airport_icao"), "airport_icao", "left").select(
            "airport_icao", F.col("outdeg").isNull().alias("dangling")
        )
    )
    ranks = _stable(nodes.select("airport_icao", "dangling", F.lit(1.0 / n).alias("rank")))
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        contrib = (
            weighted.join(ranks.select(F.col("airport_icao").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("airport_icao"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = ranks.join(contrib, "airport_icao", "left").select(
            "airport_icao", "dangling",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        new = _stable(new)
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))).alias("dangling_mass"),
        ).first()
        ranks = new.drop("_old")
        dangling_mass = stats["dangling_mass"] or 0.0
        if stats["delta"] < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {stats['delta']} after {max_rounds} rounds")
    return ranks.select("airport_icao", "rank")


def hops_from_hub(flights: DataFrame, hub: str = DEFAULT_HUB_ICAO) -> DataFrame:
    """Fewest directed flights from ``hub`` to every reachable airport
    (breadth-first search, one join per level)."""
    spark: SparkSession = flights.sparkSession
    pairs = endpoint_pairs(flights)
    present = vertices(pairs).where(F.col("airport_icao") == F.lit(hub)).limit(1).count() > 0
    schema = "airport_icao string, hops int"
    if not present:
        return spark.createDataFrame([], schema)
    edges = _stable(routes(pairs))
    reached = _stable(spark.createDataFrame([(hub, 0)], schema))
    frontier = reached
    level = 0
    while True:
        level += 1
        nxt = (
            edges.join(frontier.select(F.col("airport_icao").alias("src")), "src")
            .select(F.col("dst").alias("airport_icao"))
            .distinct()
            .join(reached, "airport_icao", "left_anti")
            .select("airport_icao", F.lit(level).alias("hops"))
        )
        nxt = _stable(nxt)
        if nxt.limit(1).count() == 0:
            break
        reached = _stable(reached.unionByName(nxt))
        frontier = nxt
    return reached
