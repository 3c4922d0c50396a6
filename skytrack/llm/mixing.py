"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, how often it should enter the mix. Among all rates
that meet every source's token target, entropy balancing takes those closest
to 1: exponentially tilted by document size, with one multiplier per source.
Newton steps on the convex dual find the multipliers. Rates are then rounded
to whole copies.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrack.llm.tables import let, stable

WEIGHTS = (5, 2, 1)
SLICES = 64  # parts that the documents which may close a gap are dealt into
STEPS = 50  # enough to halve the first bracket below the rounding
WORD = r"[^ \t-\r]++"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: int) -> DataFrame:
    """(source, source_size, docs, target): the total is shared by weight, but
    no source gets more than ``most`` times its size; what it can't take goes
    to the others. Weights repeat over the sources in code point order, null
    last. The windows hold one row per source."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    shared = sources.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), place % len(weights)))
    # From the source that fills up first to the last: it is full if its share
    # of what the earlier ones left exceeds its limit.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = shared.withColumn("limit", F.col("source_size") * float(most)).withColumn(
        "left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
    ranked = ranked.withColumn("full", F.col("limit") <= F.col("left") * F.col("weight") / F.sum("weight").over(rest))
    free = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    spare = F.sum("source_size").over(everything) - F.coalesce(
        F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    return ranked.select(
        "source", "source_size", "docs", "full",
        F.when(F.col("full"), F.col("limit")).otherwise(spare * F.col("weight") / free).alias("target"))


def rate(tilt: Column, size: Column, most: int) -> Column:
    """Tilted rate between 0 and ``most``; it is 1 where the tilt is 0."""
    return most / (1 + (most - 1) * F.exp(-tilt * size))


def solve_tilts(sizes: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """(of, tilt) per source that isn't full: the root of the dual's gradient.

    The gradient needs only how many documents of which size a source has.
    Sizes are counted in classes less than 1% wide, a few hundred per source
    however large it is, so all Newton steps of a source run within one row.
    The root stays in a bracket, halved whenever a step would leave it.
    """
    size = F.col("size")
    shift = F.greatest(F.length(F.bin("size")) - 8, F.lit(0))
    classes = sizes.where("size > 0").groupBy("source", F.call_function("shiftright", size, shift).alias("c"), shift.alias(
        "s")).agg(F.sum("size").alias("words"), F.avg("size").alias("mean"))
    listed = classes.groupBy(F.col("source").alias("of")).agg(F.array_sort(F.collect_list(F.struct("mean", "words"))).alias("classes"))
    known = listed.join(targets.where("not full"), F.col("source").eqNullSafe(F.col("of")))
    mean, target = F.col("source_size") / F.col("docs"), F.col("target")
    share = target / F.col("source_size")

    def gradient(tilt: Column) -> Column:
        def add(total: Column, c: Column) -> Column:
            r = rate(tilt, c["mean"] / mean, most)
            return F.struct((total["got"] + c["words"] * r).alias("got"),
                            (total["slope"] + c["words"] * r * (1 - r / most) * c["mean"] / mean).alias("slope"))
        return F.aggregate("classes", F.struct(F.lit(0.0).alias("got"), F.lit(0.0).alias("slope")), add)

    def newton(state: Column, _: Column) -> Column:
        tilt = state["tilt"]

        def move(g: Column) -> Column:
            low = F.when(g["got"] < target, tilt).otherwise(state["low"])
            high = F.when(g["got"] < target, state["high"]).otherwise(tilt)
            step = tilt + F.try_divide(target - g["got"], g["slope"])
            inside = (step > low) & (step < high)
            return F.struct(low.alias("low"), high.alias("high"),
                            F.when(inside, step).otherwise((low + high) / 2).alias("tilt"))
        return let(gradient(tilt), move)

    start = F.struct(F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"),
                     F.log((most - 1) * share / (most - share)).alias("tilt"))
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, newton, lambda state: state["tilt"])
    # Rounded, so that sums added in another order give the same mix.
    return known.select("of", F.round(solved, 6).alias("tilt"))


def size_class() -> Column:
    return F.length(F.bin("size"))


def can_change(most: int) -> Column:
    """Whether taking a document once more or once less brings its source closer to the target."""
    return F.col("id").isNotNull() & (F.col("size") > 0) & (F.col("size") <= F.abs("gap")) & F.when(
        F.col("gap") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)


def gap_closers(rounded: DataFrame, most: int, turn: int) -> DataFrame:
    """(of, in_class, gap, slices, chosen): groups of documents to take once
    more or once less, so that each source's words come closer to its target.

    In every size class, documents with twice the words of the gap are dealt
    into slices by their id. The largest slices that still fit the gap are
    taken in turn. That leaves about a thirtieth of it, or less than any
    document that could close it.
    """
    gaps = rounded.groupBy("source").agg(
        (F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap")).withColumnRenamed("source", "of")
    able = rounded.join(gaps, F.col("source").eqNullSafe(F.col("of"))).where(can_change(most)).select(
        "of", "gap", "id", "size", size_class().alias("in_class"))
    words = able.groupBy(F.col("of").alias("of_"), F.col("in_class").alias("in_class_")).agg(F.sum("size").alias("words"))
    slices = F.ceil(F.greatest(F.col("words") / (2 * F.abs("gap")), F.lit(1.0)) * SLICES)
    dealt = able.join(words, F.col("of").eqNullSafe(F.col("of_")) & (F.col("in_class") == F.col("in_class_"))).withColumn(
        "slices", slices).withColumn("slice", F.floor(uniform("id", turn) * F.col("slices"))).where(F.col("slice") < SLICES)
    parts = dealt.groupBy("of", "in_class", "slice", "slices").agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
    part = F.struct("words", "in_class", "slice", "slices")
    pick = F.aggregate(
        F.reverse(F.array_sort(F.collect_list(part))),
        F.struct(F.abs(F.first("gap")).alias("left"), F.array().cast(
            "array<struct<words:bigint,in_class:int,slice:bigint,slices:bigint>>").alias("taken")),
        lambda a, d: F.when(d["words"] <= a["left"], F.struct(
            (a["left"] - d["words"]).alias("left"), F.array_append(a["taken"], d).alias("taken"))).otherwise(a),
        lambda a: a["taken"])
    return parts.groupBy("of").agg(F.first("gap").alias("gap"), pick.alias("taken")).select("of", "gap", F.inline("taken")).groupBy(
        "of", "in_class", "gap", "slices").agg(F.collect_list("slice").alias("chosen"))


def uniform(id_col: str, seed: int) -> Column:
    """A number in [0, 1) that depends on the id only."""
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = 3,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: (id, size, source_size, target, rate,
    copies, taken), sizes in words; ``taken`` is copies times size.

    A null source is a source of its own. Null and empty texts have size 0
    and keep rate 1. Rows that repeat an id get as many copies each. The
    same input always gives the same mix.
    """
    sizes = stable(docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = stable(source_targets(sizes, weights, most))
    tilts = solve_tilts(sizes, targets, most)
    solved = stable(targets.join(tilts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of"), "source_size", "target", "full", "docs", "tilt"))
    exact = F.when(F.col("size") == 0, 1.0).when(F.col("full"), float(most)).otherwise(
        rate(F.col("tilt"), F.col("size") * F.col("docs") / F.col("source_size"), most))
    rated = sizes.join(solved, F.col("source").eqNullSafe(F.col("of"))).withColumn("rate", exact)
    rounded = stable(rated.withColumn(
        "copies", F.floor(F.col("rate") + uniform("id", 1)).cast("long")).drop("of", "tilt", "full", "docs"))
    for turn in count(2):
        changes = stable(gap_closers(rounded, most, turn))
        if changes.isEmpty():
            break
        chosen = can_change(most) & F.array_contains("chosen", F.floor(uniform("id", turn) * F.col("slices")))
        change = F.when(chosen, F.signum("gap").cast("long")).otherwise(0)
        rounded = stable(rounded.join(
            changes, F.col("source").eqNullSafe(F.col("of")) & (size_class() == F.col("in_class")), "left"
        ).withColumn("copies", F.col("copies") + change).select(*rounded.columns))
    return rounded.select(
        F.col("id").alias(id_col), "size", "source_size", "target", "rate", "copies", (F.col("copies") * F.col("size")).alias("taken"))
