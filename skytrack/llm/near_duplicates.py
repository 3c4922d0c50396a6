"""Near-duplicate documents by ProbMinHash.

A document is the multiset of its ``shingle`` word windows; weights are how
often each occurs. Two documents are similar by their probability Jaccard
index, which equals the plain Jaccard index when no shingle repeats. Each
shingle is a Poisson process of arrivals with its weight as rate, and a
signature component keeps the shingle that arrives there first. Components
are banded; documents that share a band are compared exactly, and links of
``threshold`` or more join documents into groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrack.llm.tables import append_arrow, free_name, stable
from skytrack.llm.texts import (
    BASE, CHUNK_TEXT_BITS, WHITESPACE_WORDS, Words, mix, range_hashes, split_words, text_chunks, window_hashes, window_starts,
)

BANDS, ROWS = 24, 5  # a pair at 0.8 shares no band with probability 0.00007
SMALL = 16  # documents in a bucket that are all compared with each other
CELL = 1000  # documents with one shingle that a task pairs with each other
SECOND_BASE = 0xC2B2AE3D27D4EB4F


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every shingle, sorted by both. A text of fewer
    words than ``size`` is one shingle."""
    start = window_starts(words, size)
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    text = np.concatenate((words.text[start], short))
    value = np.concatenate((window_hashes(words, start, size),
                            range_hashes(words.hash, words.first[short], words.first[short + 1])))
    # One sort instead of two: the text's index takes the top bits, and the
    # hash keeps the others, as many in every chunk.
    bits = np.uint64(CHUNK_TEXT_BITS)
    value = np.sort((value >> bits) | (text.astype(np.uint64) << (np.uint64(64) - bits)))
    text = (value >> (np.uint64(64) - bits)).astype(np.int64)
    return text, value << bits


def signatures(text: np.ndarray, value: np.ndarray, weight: np.ndarray, texts: int, size: int) -> np.ndarray:
    """ProbMinHash signatures, one row of ``size`` shingle hashes per text.

    All shingles advance together, one arrival each per turn. A shingle stops
    as soon as its next arrival is later than every component's first one.
    """
    first = np.full(texts * size, np.inf)
    owner = np.zeros(texts * size, np.uint64)
    state, time, rate = mix(value ^ np.uint64(BASE)), np.zeros(len(value)), weight.astype(float)
    while len(text):
        state = mix(state + np.uint64(BASE))
        uniform = ((state >> np.uint64(11)).astype(float) + 0.5) / 2.0**53
        time = time - np.log(uniform) / rate
        slot = text * size + (mix(state ^ np.uint64(SECOND_BASE)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, slot, time)
        wins = first[slot] == time
        owner[slot[wins]] = value[wins]
        go = time < first.reshape(texts, size).max(1)[text]
        text, value, state, time, rate = text[go], value[go], state[go], time[go], rate[go]
    return owner.reshape(texts, size)


def _sketch(size: int):
    """Content hashes, and band hashes of texts with words."""
    ones = np.arange(1, BANDS + 1, dtype=np.uint64)

    def run(batch: pa.RecordBatch):
        one, two, bands = [], [], []
        for _, texts in text_chunks(batch.column("text")):
            words = split_words(texts, WHITESPACE_WORDS)
            one.append(range_hashes(words.hash, words.first[:-1], words.first[1:]))
            two.append(range_hashes(words.hash, words.first[:-1], words.first[1:], SECOND_BASE))
            text, value = shingles(words, size)
            fresh = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(value, prepend=np.uint64(1)) != 0))
            weight = np.diff(np.append(fresh, len(text)))
            signed = signatures(text[fresh], value[fresh], weight, len(texts), BANDS * ROWS)
            keys = np.zeros((len(texts), BANDS), np.uint64)
            for r in range(ROWS):
                keys = mix(keys * np.uint64(BASE) + signed[:, r::ROWS])
            keys = mix(keys ^ ones)
            bands += [k if n else None for k, n in zip(keys.view(np.int64), np.diff(words.first), strict=True)]
        return np.concatenate(one).view(np.int64), np.concatenate(two).view(np.int64), bands

    return run


def _shingle_lists(size: int):
    """Sorted 32-bit shingle hashes of a text, repeats included, as bytes."""
    def run(batch: pa.RecordBatch):
        out = []
        for _, texts in text_chunks(batch.column("text")):
            text, value = shingles(split_words(texts, WHITESPACE_WORDS), size)
            low = (mix(value) >> np.uint64(32)).astype(np.uint32)
            cuts = np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
            out += [np.sort(low[a:b]).tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
        return (out,)

    return run


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Exact index of two sorted shingle lists: the sum over shared shingles i
    of 1 / sum over all j of max(a_j / a_i, b_j / b_i)."""
    def counted(x):
        at = np.flatnonzero(np.concatenate(([True], x[1:] != x[:-1])))
        return x[at], np.diff(np.append(at, len(x))).astype(float)

    if not len(a) or not len(b):
        return 0.0
    (va, wa), (vb, wb) = counted(a), counted(b)
    at = np.minimum(np.searchsorted(vb, va), len(vb) - 1)
    shared = vb[at] == va
    x, y = wa[shared], wb[at[shared]]
    if not len(x):
        return 0.0
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    # With shingles in the order of their ratio, the left term of the maximum
    # is the larger one from i on, and the right term before i.
    from_here = np.cumsum(x[::-1])[::-1] + (wa.sum() - x.sum())
    before = np.cumsum(y) - y + (wb.sum() - y.sum())
    return float((1 / (from_here / x + before / y)).sum())


def _similarity(batch: pa.RecordBatch):
    pairs = zip(batch.column("left_shingles"), batch.column("right_shingles"), strict=True)
    return ([probability_jaccard(np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32))
             for a, b in pairs],)


def connect(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, label): the smallest node each node is connected to, given
    (node, label) so far and links (a, b).

    Only groups that a link joins take part in the search. Every turn a group
    takes its neighbours' smallest label and then that label's own label, so
    labels travel far in few turns; it ends when a turn changes nothing."""
    def group_of(side: str, name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(side), F.col("label").alias(name))

    joined = links.join(group_of("a", "x"), "a").join(group_of("b", "y"), "b").where("x != y").select("x", "y")
    both = stable(joined.union(joined.select("y", "x")).distinct())
    groups = both.groupBy(F.col("x").alias("old")).agg(F.min("y").alias("y")).select("old", F.least("old", "y").alias("label"))
    while True:
        offered = both.join(groups.select(F.col("old").alias("y"), "label"), "y").groupBy(
            F.col("x").alias("old")).agg(F.min("label").alias("offer"))
        lower = groups.join(offered, "old").select("old", "label", F.least("label", "offer").alias("new"))
        # The label's own group has to follow too, or groups joined by a link
        # between two others would stay apart.
        roots = lower.where("new < label").groupBy("label").agg(F.min("new").alias("root"))
        turned = stable(lower.join(roots, "label", "left").select(
            "old", F.least("new", "root").alias("label"), F.col("label").alias("before")))
        groups = turned.select("old", "label")
        if turned.where("label < before").isEmpty():
            break
    renamed = groups.select(F.col("old").alias("label"), F.col("label").alias("new"))
    return stable(nodes.join(renamed, "label", "left").select("node", F.coalesce("new", "label").alias("label")))


def _pairs_within(labelled: DataFrame) -> DataFrame:
    """(node, pivot): all pairs of a bucket that are not in one group yet."""
    other = labelled.select(F.col("band").alias("own"), F.col("node").alias("pivot"), F.col("label").alias("other"))
    return labelled.join(other, F.expr("band = own and node < pivot and label != other")).select("node", "pivot")


def _shares(batch: pa.RecordBatch):
    """Different shingles of a text, the share of its weight each has, and
    their number if none repeats."""
    found = [np.unique(np.frombuffer(s.as_buffer(), np.uint32), return_counts=True) for s in batch.column("shingles")]
    return ([v.view(np.int32) for v, _ in found], [n / n.sum() for _, n in found],
            [len(n) if n.max(initial=0) == 1 else None for _, n in found])


def _pairs_by_rare_shingles(apart: DataFrame, lists: DataFrame, threshold: float) -> DataFrame:
    """(node, pivot): all pairs of different groups that can be similar by
    ``threshold``, given (node, label) and the documents' shingle lists.

    If shares u and v of two documents' weights are not in the other one,
    their index is at most 1 / (1 + u / (1 - u) + v / (1 - v)). With all
    shingles in one order, rarest first, nothing ahead of the first shingle
    that two documents share is in both. So they only have to meet at shingles
    where the shares ahead still allow the threshold; what is common to
    thousands of pages rarely is among them. If no shingle repeats, what is left
    of either document also has to be enough for its part of the union.
    """
    room = 1 / threshold - 1 + 1e-9
    parts = append_arrow(
        apart.join(lists.withColumnRenamed("id", "node"), "node"), _shares, "shingle array<int>, part array<double>, size int"
    ).select("node", "label", "size", F.inline(F.arrays_zip("shingle", "part")))
    # Shingles of one group only are in no pair, so they come first of all.
    shared = parts.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("label").alias("low"), F.max("label").alias("high")
    ).where("low < high").select("shingle", "n")
    own = Window.partitionBy("node")
    rest = F.sum("part").over(own.orderBy(F.desc("n"), F.desc("shingle")).rowsBetween(Window.unboundedPreceding, 0))
    # A shingle that occurs often is dealt over a grid of side x side tasks.
    met = stable(parts.join(shared, "shingle").withColumn("rest", rest).withColumn("room", room + 1 - 1 / F.col("rest")).where("room >= 0").select(
        "shingle", "node", "label", "room", "size", (F.col("rest") * F.col("size")).alias("remains"), F.ceil(F.sqrt(F.col("n") / CELL)).cast("int").alias("side")))
    place, every = F.pmod(F.xxhash64("node"), F.col("side")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("side") - 1))
    left = met.select("shingle", "node", "label", "room", "size", "remains", place.alias("row"), every.alias("column"))
    right = met.select("shingle", F.col("node").alias("pivot"), F.col("label").alias("other"), F.col("room").alias("left_over"),
                       F.col("size").alias("other_size"), F.col("remains").alias("other_remains"),
                       every.alias("row"), place.alias("column"))
    # What two documents share is at least this part of their sizes together.
    part = threshold / (1 + threshold)
    enough = f"coalesce(least(remains, other_remains) + 1e-6D >= {part!r}D * (size + other_size), true)"
    return left.join(right, ["shingle", "row", "column"]).where(
        f"node < pivot and label != other and room + left_over >= {room!r} and {enough}"
    ).select("node", "pivot")


def duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, group_id, group_size): one row per distinct id; ``group_id`` is
    the smallest id of the group.

    Exact copies (equal words) are one document for the search. In each band
    bucket all documents are first compared with its most typical one, which
    joins most copies. What is still apart in a bucket of up to ``SMALL``
    documents is then compared pair by pair. Larger buckets take one more
    pivot; documents still apart in them are then compared with all that share
    enough of their rare shingles. Texts that are null or without
    words, and rows without an id, stay alone (the latter are left out). Rows
    repeating an id count as one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketches = stable(append_arrow(texts, _sketch(shingle), "one long, two long, bands array<long>").drop("text"))
    copies = sketches.where("bands is not null").groupBy("one", "two").agg(F.min("id").alias("node"))
    # Any copy has the bands of the representative.
    keys = sketches.where("bands is not null").join(copies.select(F.col("node").alias("id")), "id", "left_semi")
    keys = keys.dropDuplicates(["id"]).select(
        F.col("id").alias("node"), F.posexplode("bands").alias("slot", "band"))
    shared = keys.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = stable(keys.join(shared, "band").withColumn("weight", F.sum("n").over(Window.partitionBy("node"))))
    members = buckets.select(F.col("node").alias("id")).distinct()
    lists = stable(append_arrow(
        texts.join(members, "id", "left_semi").dropDuplicates(["id"]), _shingle_lists(shingle), "shingles binary"
    ).drop("text"))

    def links_among(pairs: DataFrame) -> DataFrame:
        compared = append_arrow(
            pairs.distinct().join(lists.select(F.col("id").alias("node"), F.col("shingles").alias("left_shingles")), "node")
            .join(lists.select(F.col("id").alias("pivot"), F.col("shingles").alias("right_shingles")), "pivot"),
            _similarity, "similarity double")
        return stable(compared.where(F.col("similarity") >= threshold).select(
            F.col("node").alias("a"), F.col("pivot").alias("b")))

    # What an edited copy doesn't share with its original is rare, so the
    # original is in the larger buckets. Taken as pivot, it finds all its copies.
    central = F.min_by("node", F.struct(-F.col("weight"), "node")).alias("pivot")
    pairs = buckets.join(buckets.groupBy("band").agg(central), "band").where("node != pivot").select("node", "pivot")
    nodes = connect(members.select(F.col("id").alias("node"), F.col("id").alias("label")), links_among(pairs))

    # XOR with a number orders the ids anew, so each band has a pivot of its own.
    labelled = stable(buckets.select("band", "slot", "n", "node").join(nodes, "node"))
    other = F.min_by(F.struct(F.col("node").alias("pivot"), F.col("label").alias("other")),
                     F.col("node").bitwiseXOR(F.xxhash64("slot"))).alias("p")
    mixed = labelled.where(f"n > {SMALL}").groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"), other)
    pairs = labelled.join(mixed.where("low < high").select("band", "p.*"), "band").where("label != other").select("node", "pivot")
    nodes = connect(nodes, links_among(pairs.union(_pairs_within(labelled.where(f"n <= {SMALL}")))))
    large = buckets.where(f"n > {SMALL}").join(nodes, "node")
    mixed = large.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    apart = stable(large.join(mixed, "band", "left_semi").select("node", "label").distinct())
    if not apart.isEmpty():
        links = links_among(_pairs_by_rare_shingles(apart, lists, threshold))
        if not links.isEmpty():
            nodes = connect(nodes, links)
    grouped = copies.join(nodes, "node", "left").select(
        "one", "two", F.coalesce("label", "node").alias("group_id"))
    found = sketches.join(grouped, ["one", "two"], "left").select(
        "id", F.when(F.col("bands").isNotNull(), F.col("group_id")).otherwise(F.col("id")).alias("group_id")
    ).groupBy("id").agg(F.min("group_id").alias("group_id"))
    sizes = found.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return found.join(sizes, "group_id").select(F.col("id").alias(id_col), "group_id", "group_size")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Keep the document with the smallest id of each group, once, and every
    document without an id. Options are those of ``duplicate_groups``."""
    groups = duplicate_groups(docs, id_col=id_col, **options)
    gone, alone = free_name(docs, "gone"), free_name(docs, "alone")
    extra = groups.where(F.col(id_col) != F.col("group_id")).select(F.col(id_col).alias(gone))
    kept = docs.join(extra, F.col(id_col) == F.col(gone), "left_anti")
    number = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    return kept.withColumn(alone, number).dropDuplicates([id_col, alone]).drop(alone)
