"""The trie of conversation prefixes: which turns do conversations share?

Training on a conversation costs the tokens of all its turns. Conversations
that begin alike (a common system prompt, regenerated answers, edited
follow-ups) can share the work for their common beginning, and the trie tells
how much that saves.

Every prefix gets a 128-bit digest. Most are those of one conversation only,
and those need no grouping. A count-min sketch over all digests finds them: an
estimate of one is never too low, so it proves that the prefix occurs once.
Such tails become nodes where they are; only prefixes that may be shared
travel to be grouped exactly. A crowded sketch sends more of them, and never
changes a result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrack.llm.tables import append_arrow, stable

ROWS = 3  # of counters in the sketch
WIDTHS = (16, 25)  # least and most bits of a row's width: at most 12 MB are sent to all tasks
BUCKET = 4096  # bytes of one part of a bitmap
HEAVY = 1000  # a node with this fraction of all prefixes is joined apart from the others
PIECE = 1024  # ids written into one piece of a list


def _running(rows: DataFrame, **values: tuple) -> DataFrame:
    """Add running aggregates along each conversation, this row included.

    A value is (aggregate, column, how to add two results). The rows of one
    conversation may lie in several parts; what earlier parts add up to is
    carried into the later ones. Parts are ranges of the sorted table, so only
    one conversation a part can have others, and their sums are few.
    """
    own = Window.partitionBy("conv", "part").orderBy("turn", "one", "two").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv", "part").agg(*[f(c).alias(f"_{n}") for n, (f, c, _) in values.items()])
    carried = sums.select("conv", "part", *[f(f"_{n}").over(earlier).alias(f"_{n}") for n, (f, _, _) in values.items()])
    carried = carried.where(" and ".join(f"_{n} is not null" for n in values))
    local = rows.select("*", *[f(c).over(own).alias(n) for n, (f, c, _) in values.items()])
    return local.join(F.broadcast(carried), ["conv", "part"], "left").select(
        *rows.columns, *[F.coalesce(add(F.col(n), F.col(f"_{n}")), n).alias(n) for n, (_, _, add) in values.items()])


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv, depth, a, b, up_a, up_b, before, size): every prefix of every
    conversation with its digest and that of the prefix one turn shorter, the
    characters of the earlier turns and those of the last one."""
    sorted_turns = turns.repartitionByRange("conv", "turn", "one", "two")
    parts = stable(sorted_turns.withColumn("part", F.spark_partition_id()))

    def plus(x: Column, y: Column) -> Column:
        return x + y

    placed = _running(parts, depth=(F.sum, F.lit(1), plus), upto=(F.sum, F.col("size"), plus))
    # A digest is the exclusive or of all turns, each hashed with its place.
    marked = placed.select("*", F.xxhash64("depth", "one", "two").alias("x"), F.xxhash64("two", "depth", "one").alias("y"))
    digested = _running(marked, a=(F.bit_xor, F.col("x"), Column.bitwiseXOR), b=(F.bit_xor, F.col("y"), Column.bitwiseXOR))
    return digested.select(
        "conv", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("up_a"),
        F.col("b").bitwiseXOR(F.col("y")).alias("up_b"), (F.col("upto") - F.col("size")).alias("before"), "size")


def _slots(a: np.ndarray, b: np.ndarray, bits: int) -> list[np.ndarray]:
    """The counter of each row of the sketch that a digest falls on."""
    mask = (1 << bits) - 1
    return [(k << bits) + (((a >> (k * 13)) ^ (b >> (k * 7))) & mask) for k in range(ROWS)]


def _crowded(prefixes: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of the sketch's counters that count more than one prefix."""
    def place(batch: pa.RecordBatch):
        return (np.stack(_slots(np.asarray(batch.column("a")), np.asarray(batch.column("b")), bits), 1).tolist(),)

    counted = append_arrow(prefixes.select("a", "b"), place, "slots array<int>").select(
        F.explode("slots").alias("slot")).groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    found = counted.groupBy(F.expr(f"slot div {8 * BUCKET}").alias("bucket")).agg(
        F.bitmap_construct_agg(F.expr(f"slot % {8 * BUCKET}")).alias("bits"))
    out = np.zeros(-(-(ROWS << bits) // (8 * BUCKET)) * BUCKET, np.uint8)
    for row in found.toLocalIterator():
        out[row["bucket"] * BUCKET :][:BUCKET] = np.frombuffer(row["bits"], np.uint8)
    return out


def _screen(prefixes: DataFrame, total: int) -> DataFrame:
    """Add ``shared`` and ``up_shared``: whether the sketch leaves it open that
    another conversation has the prefix, and the one a turn shorter."""
    bits = min(max(total.bit_length() + 2, WIDTHS[0]), WIDTHS[1])
    crowded = prefixes.sparkSession.sparkContext.broadcast(_crowded(prefixes, bits))

    def estimate(batch: pa.RecordBatch):
        def open_(a: str, b: str) -> np.ndarray:
            slots = _slots(np.asarray(batch.column(a)), np.asarray(batch.column(b)), bits)
            return np.all([(crowded.value[s >> 3] >> (s & 7)) & 1 for s in slots], axis=0)

        return open_("a", "b"), open_("up_a", "up_b") | (np.asarray(batch.column("depth")) == 1)

    return append_arrow(prefixes, estimate, "shared boolean, up_shared boolean")


def _with_node(rows: DataFrame, nodes: DataFrame, total: int) -> DataFrame:
    """Join each prefix with its node. Nodes that hold more than 1/HEAVY of
    all rows are fewer than HEAVY, so they are sent to all tasks, and no task
    gets all rows of one of them."""
    least = total // HEAVY
    heavy = F.broadcast(nodes.where(F.col("n_convs") > least))
    return rows.join(heavy, ["a", "b"]).unionByName(
        rows.join(heavy.select("a", "b"), ["a", "b"], "left_anti").join(nodes.where(F.col("n_convs") <= least), ["a", "b"]))


def prefix_trie(
    conversations: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """(nodes, ends) of the trie over one row per turn.

    ``nodes`` has one row per different sequence of first turns, the empty one
    (the root) included: ``a`` and ``b`` (its digest), ``conv_id`` (the smallest
    conversation that begins so), ``depth``, ``parent_conv_id`` (the parent's
    ``conv_id``, null for the root), ``n_convs``, ``n_children``, ``n_leaves``
    (ends of branches below it, itself if it is one) and ``saved_chars`` (in it
    and below it, characters that conversations repeat). ``ends`` has one row
    per conversation: (a, b, conv_id), the node that it ends at.

    Turns follow ``turn_col``, null first; equal ones follow a hash of their
    content, and repeated rows are turns of their own. A null role or text is
    like an empty one. ``ids`` may list further conversations that have no
    turns. Rows without an id are left out. No conversation, no node.
    """
    def filled(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    turns = conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
        F.xxhash64(filled(role_col), filled(text_col)).alias("one"),
        F.xxhash64(filled(text_col), F.lit(1), filled(role_col)).alias("two"), F.length(filled(text_col)).cast("long").alias("size"))
    prefixes = stable(_prefixes(turns))
    known = prefixes.groupBy("conv").agg(F.max("depth").alias("length"), F.sum("size").alias("chars"))
    if ids is not None:
        listed = ids.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv")).distinct()
        known = known.join(listed, "conv", "full")
    lengths = stable(known.na.fill(0))
    total = prefixes.count() + lengths.count()

    screened = _screen(prefixes, total).join(lengths.select("conv", "length"), "conv")
    screened = stable(screened.withColumn("last", F.expr("depth = length")).drop("length"))
    none = F.lit(0).cast("long")
    roots = lengths.select("conv", none.alias("depth"), *[none.alias(c) for c in ("a", "b", "up_a", "up_b", "before", "size")],
                           F.lit(True).alias("shared"), F.lit(False).alias("up_shared"), F.expr("length = 0").alias("last"))
    alone = screened.where("not shared")
    open_rows = screened.where("shared").unionByName(roots)
    groups = stable(open_rows.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("first"), F.min("last").alias("all_end")))
    met = stable(_with_node(open_rows, groups, total))

    # A conversation that comes first at a prefix does so at all longer ones.
    # ``own`` is where that starts, ``old`` the characters before it, ``above``
    # who comes first just before, and ``leaf`` whether a branch ends with it.
    path = met.select("conv", "depth", "before", "first", F.expr("last and all_end and first = conv").alias("leaf")).unionByName(
        alone.select("conv", "depth", "before", F.col("conv").alias("first"), F.col("last").alias("leaf")))
    scalars = stable(path.groupBy("conv").agg(
        F.min(F.expr("if(first = conv, depth, null)")).alias("own"), F.min(F.expr("if(first = conv, before, null)")).alias("old"),
        F.max(F.expr("if(first != conv, struct(depth, first), null)")).alias("above"), F.max(F.col("leaf").cast("long")).alias("leaf")
    ).join(lengths.select("conv", "chars"), "conv").select(
        "conv", "own", F.coalesce("old", "chars").alias("old"), F.col("above.first").alias("above"), "leaf"))

    parent = F.expr("if(own < depth, conv, above)")
    parts = met.join(scalars, "conv").select(
        "a", "b", "n_convs", "first", "depth", F.when(F.expr("first = conv"), parent).alias("parent"), none.alias("children"), "leaf",
        F.greatest(F.col("old") - F.col("before"), none).alias("saved"))
    as_children = met.where("first = conv and depth > 0").select("up_a", "up_b").unionByName(
        alone.where("up_shared").select("up_a", "up_b")).groupBy("up_a", "up_b").agg(F.count(F.lit(1)).alias("children"))
    gone = [F.lit(None).cast("long").alias(c) for c in ("n_convs", "first", "depth", "parent")]
    parts = parts.unionByName(as_children.select(
        F.col("up_a").alias("a"), F.col("up_b").alias("b"), *gone, "children", none.alias("leaf"), none.alias("saved")))
    shared_nodes = parts.groupBy("a", "b").agg(
        F.min("first").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent_conv_id"),
        F.max("n_convs").alias("n_convs"), F.sum("children").alias("n_children"), F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_chars")).where("conv_id is not null")

    def tail(rows: DataFrame, above: Column) -> DataFrame:
        one = F.lit(1).cast("long")
        return rows.select(
            "a", "b", F.col("conv").alias("conv_id"), "depth", above.alias("parent_conv_id"), one.alias("n_convs"),
            F.expr("if(last, 0L, 1L)").alias("n_children"), one.alias("n_leaves"), none.alias("saved_chars"))

    nodes = shared_nodes.unionByName(tail(alone.where("not up_shared"), F.col("conv"))).unionByName(
        tail(alone.where("up_shared").join(scalars, "conv"), parent))
    ends = screened.where("last").unionByName(roots.where("last")).select("a", "b", F.col("conv").alias("conv_id"))
    return nodes, ends


def _digest(batches):
    """SHA-256 of each node's sorted pieces. One hash is open at a time, so a
    list may be longer than a task's memory."""
    key, state = None, None
    for batch in batches:
        done = []
        for a, b, text in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
            if (a, b) == key:
                state.update(b"," + text.encode())
                continue
            if state is not None:
                done.append((*key, state.hexdigest()))
            key, state = (a, b), hashlib.sha256(text.encode())
        yield _digests(done)
    if state is not None:
        yield _digests([(*key, state.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digest = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())], ["a", "b", "digest"])


def end_digests(ends: DataFrame) -> DataFrame:
    """(a, b, digest): per node, the SHA-256 of the ids of the conversations
    that end there, ascending and joined by commas. Tasks write the ids of a
    long list piece by piece before one of them reads the pieces in order."""
    piece = F.expr(f"conv_id div {PIECE} - if(conv_id % {PIECE} < 0, 1, 0)").alias("piece")
    pieces = ends.groupBy("a", "b", piece).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece").mapInArrow(_digest, "a long, b long, digest string")
