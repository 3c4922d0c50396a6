"""Benchmark decontamination with suffix arrays over the training texts.

Each task builds suffix arrays over its share of the documents and looks up
every suffix of the benchmark items in them by binary search. Neighbouring
finds join into the longest verbatim matches, with their locations. Going
through a document, a match starts where the one before it can't go on, so
text that repeats itself has few matches and not all pairs of places.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.llm.tables import append_arrow, free_name, without
from skytrack.llm.texts import LOWER_ALNUM_WORDS, split_words, text_chunks, window_starts

# Benchmark text sent to the executors at a time. A larger benchmark is
# searched block by block; the documents stay where they are.
BLOCK_BYTES = 8 << 20

MATCHES = "n_words long, matches array<struct<item_id:string,start:int,length:int>>"


class TestSuffixes:
    """The suffixes of a block of benchmark items, cut to ``window`` words.

    Words are numbered in the order of their hashes, and a suffix is a byte
    string of such numbers, so byte order is suffix order. An item of fewer
    than ``window`` words counts as one window.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = split_words(pa.array([t for _, t in items], pa.large_string()).cast(pa.large_binary()),
                            LOWER_ALNUM_WORDS)
        sizes = np.diff(words.first)
        self.window = window
        self.ids = [i for i, _ in items]
        self.vocabulary = np.unique(words.hash)
        short = np.flatnonzero((sizes > 0) & (sizes < window))
        self.start = np.sort(np.concatenate((window_starts(words, window), words.first[short])))
        self.item = words.text[self.start]
        self.length = np.minimum(sizes[self.item], window)
        self.shortest = int(self.length.min(initial=window))
        numbers = np.searchsorted(self.vocabulary, words.hash).astype(">u4") + 1
        low = suffix_keys(numbers, self.start, self.length, window, 0)
        high = suffix_keys(numbers, self.start, self.length, window, 0xFFFFFFFF)
        # Equal suffixes are looked up once: ``kind`` numbers the different ones.
        self.low, first, self.kind = np.unique(low, return_index=True, return_inverse=True)
        self.high, self.words = high[first], self.length[first]
        # The kind one word further in the same item, -1 at its end.
        self.after = np.full(len(self.kind), -1)
        goes_on = (np.diff(self.start) == 1) & (np.diff(self.item) == 0)
        self.after[:-1][goes_on] = self.kind[1:][goes_on]
        # Suffixes by kind and item: a pair is one kind in one item.
        self.order = np.lexsort((self.item, self.kind))
        kind, item = self.kind[self.order], self.item[self.order]
        begins = np.flatnonzero((np.diff(kind, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0))
        self.pair, self.pair_item = np.append(begins, len(kind)), item[begins]
        self.pairs_of = np.searchsorted(kind[begins], np.arange(len(self.low) + 1))


def suffix_keys(numbers: np.ndarray, start: np.ndarray, length: np.ndarray, window: int, fill: int) -> np.ndarray:
    """``length`` word numbers from each start as byte strings, filled up to ``window``."""
    offset = np.arange(window)
    rows = np.full((len(start), window), fill, ">u4")
    inside = offset < length[:, None]
    rows[inside] = numbers[(start[:, None] + offset)[inside]]
    return rows.view(f"S{4 * window}").ravel()


def find_matches(texts: pa.Array, tests: TestSuffixes) -> tuple[np.ndarray, dict[int, list[dict]]]:
    """Words per text, and the maximal verbatim matches of each text that has any."""
    words = split_words(texts, LOWER_ALNUM_WORDS)
    counts, found = np.diff(words.first), defaultdict(list)
    if not len(words.hash) or not len(tests.start):
        return counts, found
    number = np.searchsorted(tests.vocabulary, words.hash)
    known = tests.vocabulary[np.minimum(number, len(tests.vocabulary) - 1)] == words.hash
    # A suffix can only match if its first words all occur in the benchmark.
    unknown = np.concatenate(([0], np.cumsum(~known)))
    start = window_starts(words, tests.shortest)
    start = start[unknown[start + tests.shortest] == unknown[start]]
    if not len(start):
        return counts, found
    numbers = np.where(known, number + 1, 0).astype(">u4")
    left = words.first[words.text[start] + 1] - start
    keys = suffix_keys(numbers, start, np.minimum(left, tests.window), tests.window, 0)
    order = np.argsort(keys, kind="stable")
    keys, suffixes = keys[order], start[order]
    low, high = np.searchsorted(keys, tests.low, "left"), np.searchsorted(keys, tests.high, "right")
    times = high - low
    kind = np.repeat(np.arange(len(low)), times)
    if not len(kind):
        return counts, found
    at = suffixes[np.arange(len(kind)) - np.repeat(np.cumsum(times) - times, times) + low[kind]]
    # Each find counts once for every item that has the suffix.
    items = tests.pairs_of[kind + 1] - tests.pairs_of[kind]
    pair = np.arange(items.sum()) - np.repeat(np.cumsum(items) - items - tests.pairs_of[kind], items)
    at, kind = np.repeat(at, items), np.repeat(kind, items)
    by = np.lexsort((at, tests.pair_item[pair], words.text[at]))
    before, places = None, np.zeros(0, np.int64)
    for place, k, p in zip(at[by].tolist(), kind[by].tolist(), pair[by].tolist(), strict=True):
        doc, item = int(words.text[place]), int(tests.pair_item[p])
        # ``places`` are those in the item where the match so far may stand. It
        # ends when none of them goes on like the document.
        if before == (doc, item, place - 1):
            places = places[tests.after[places] == k] + 1
        if before != (doc, item, place - 1) or not len(places):
            places = tests.order[tests.pair[p] : tests.pair[p + 1]]
            found[doc].append({"item_id": tests.ids[item], "start": int(place - words.first[doc]), "length": int(tests.words[k])})
        else:
            found[doc][-1]["length"] += 1
        before = (doc, item, place)
    return counts, found


def _search(text_col: str, shared, earlier: str | None):
    def run(batch: pa.RecordBatch):
        counts, matches = [], [None] * batch.num_rows
        for at, texts in text_chunks(batch.column(text_col)):
            n, found = find_matches(texts, shared.value)
            counts.append(n)
            for row, spans in found.items():
                matches[at + row] = spans
        if earlier:
            before = batch.column(earlier).to_pylist()
            matches = [(a or []) + (b or []) for a, b in zip(before, matches, strict=True)]
        return np.concatenate(counts), [m or [] for m in matches]

    return run


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_share: float = 0.05,
    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Documents with ``n_words``, ``n_hit`` (words inside a window of
    ``window`` words that also stands in a benchmark item), ``matches``
    (longest verbatim matches), ``item_ids`` (sorted) and ``contaminated``:
    hits make up at least ``min_share`` of the words.

    Case of A-Z and ASCII punctuation are ignored. Texts and items that are
    null or without words match nothing. Repeated items count once by id.
    Input columns named like the new ones are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("id"),
                             F.col(item_text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    out = without(docs, "n_words", "matches")
    for k in range(blocks):
        block = items if blocks == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k)
        shared = spark.sparkContext.broadcast(TestSuffixes([tuple(r) for r in block.collect()], window))
        if k:
            out = out.withColumnRenamed("matches", "earlier_matches").drop("n_words")
        out = append_arrow(out, _search(text_col, shared, "earlier_matches" if k else None), MATCHES)
        out = out.drop("earlier_matches")
    covered = F.aggregate(
        F.array_sort(F.transform("matches", lambda m: F.struct(
            m["start"].alias("start"), (m["start"] + m["length"]).alias("end")))),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit")),
        lambda a, m: F.struct(
            F.greatest(a["end"], m["end"]).alias("end"),
            (a["hit"] + F.greatest(F.lit(0), m["end"] - F.greatest(a["end"], m["start"]))).alias("hit")),
        lambda a: a["hit"].cast("long"),
    )
    out = without(out, "n_hit", "item_ids", "contaminated").withColumns({
        "n_hit": covered, "item_ids": F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))})
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * min_share))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, with their own columns.
    Options are those of ``benchmark_matches``."""
    own = free_name(docs, "own_columns")
    marked = benchmark_matches(docs.withColumn(own, F.struct(*[F.col(f"`{c}`") for c in docs.columns])), benchmark, **options)
    return marked.where(~F.col("contaminated")).select(f"{own}.*")
