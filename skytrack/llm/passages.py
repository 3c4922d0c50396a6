"""Substring de-duplication: remove passages that occurred before.

Every window of ``length`` consecutive words gets a Rabin-Karp hash. Spark
gathers equal hashes; the earliest occurrence (smallest id, then smallest
start) stays and every other one is marked. Marked windows merge into
maximal intervals, whose words are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.llm.tables import append_arrow, without
from skytrack.llm.texts import (
    WHITESPACE_WORDS, merge_spans, mix, split_words, text_chunks, window_hashes, window_starts,
)

ANCHOR = 3  # words per anchor, see _anchors
BUCKET_BYTES = 6 << 20
MARKS = "bucket long, windows binary, id long, spans binary"


def _pack(values: np.ndarray) -> bytes:
    """Differences with the bytes of equal weight side by side: small steps
    leave long runs of zeros, which the shuffle's compression removes."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpack(raw: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    steps = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(kind).ravel()
    return np.cumsum(steps, dtype=kind)


def _anchors(hashes: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """Smallest of ``span`` neighbouring hashes from each start. Equal windows
    have equal anchors, and overlapping windows mostly share one, so a run of
    windows meets its copies in one bucket instead of being strewn over all."""
    low, width = hashes, 1
    while width * 2 <= span:
        low, width = np.minimum(low[:-width], low[width:]), width * 2
    return np.minimum(low[starts], low[starts + span - width])


def _spans(text: np.ndarray, start: np.ndarray, length: int) -> list[tuple[int, bytes]]:
    """(text, packed intervals) for marked windows sorted by text and start."""
    out = []
    cuts = np.flatnonzero(np.diff(text)) + 1
    for s, t in zip(np.split(start, cuts), text[np.concatenate(([0], cuts))] if len(text) else [], strict=False):
        out.append((int(t), np.stack(merge_spans(s, s + length), 1).astype(np.int32).tobytes()))
    return out


def _windows_of(length: int, buckets: int):
    anchor = min(ANCHOR, length)

    def run(batches):
        for batch in batches:
            ids = np.asarray(batch.column("id"))
            for at, texts in text_chunks(batch.column("text")):
                by_id = np.argsort(ids[at : at + len(texts)], kind="stable")
                own = ids[at : at + len(texts)][by_id]
                words = split_words(texts.take(pa.array(by_id)), WHITESPACE_WORDS)
                starts = window_starts(words, length)
                if not len(starts):
                    continue
                hashes = window_hashes(words, starts, length)
                grams = window_hashes(words, np.arange(len(words.hash) - anchor + 1), anchor)
                bucket = (mix(_anchors(grams, starts, length - anchor + 1)) % np.uint64(buckets)).astype(np.int64)
                text = words.text[starts]
                start = (starts - words.first[text]).astype(np.int32)
                # Within this chunk only the first of equal windows travels on.
                order = np.argsort(hashes)
                fresh = np.concatenate(([True], np.diff(hashes[order]) != 0))
                firsts = np.minimum.reduceat(order, np.flatnonzero(fresh))
                mine = np.empty(len(order), np.int64)
                mine[order] = firsts[np.cumsum(fresh) - 1]
                again = (own[text] != own[text[mine]]) | (start != start[mine])
                rows = [(int(bucket[0] + t) % buckets, None, int(own[t]), s) for t, s in
                        _spans(text[again], start[again], length)]
                firsts.sort()
                firsts = firsts[np.argsort(bucket[firsts], kind="stable")]
                cuts = np.flatnonzero(np.diff(bucket[firsts])) + 1
                for part in np.split(firsts, cuts):
                    packed = hashes[part].tobytes() + _pack(own[text[part]]) + _pack(start[part])
                    rows.append((int(bucket[part[0]]), packed, None, None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True),
                     (pa.int64(), pa.binary(), pa.int64(), pa.binary()), strict=True)],
                    ["bucket", "windows", "id", "spans"])

    return run


def _repeats_of(length: int):
    def run(table: pa.Table) -> pa.Table:
        known = table.filter(table["windows"].is_null())
        packed = [np.frombuffer(p, np.uint8) for p in table["windows"].drop_null().to_pylist()]
        ids, spans = known["id"].to_pylist(), known["spans"].to_pylist()
        if packed:
            n = [len(p) // 20 for p in packed]
            hashes = np.concatenate([p[: 8 * k].view(np.uint64) for p, k in zip(packed, n, strict=True)])
            doc = np.concatenate([_unpack(p[8 * k : 16 * k], np.int64) for p, k in zip(packed, n, strict=True)])
            start = np.concatenate([_unpack(p[16 * k :], np.int32) for p, k in zip(packed, n, strict=True)])
            order = np.argsort(hashes)
            same = np.diff(hashes[order]) == 0
            shared = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
            shared = shared[np.lexsort((start[shared], doc[shared], hashes[shared]))]
            fresh = np.concatenate(([True], np.diff(hashes[shared]) != 0))[: len(shared)]
            first = shared[fresh][np.cumsum(fresh) - 1]
            again = shared[(doc[shared] != doc[first]) | (start[shared] != start[first])]
            again = again[np.lexsort((start[again], doc[again]))]
            for t, s in _spans(doc[again], start[again], length):
                ids.append(t)
                spans.append(s)
        return pa.table({"id": pa.array(ids, pa.int64()), "spans": pa.array(spans, pa.binary())})

    return run


def repeated_spans(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans): word intervals of each document that lie in windows seen
    earlier, as a list of packed int32 (start, end) pairs that may overlap."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(
        "id is not null and text is not null")
    # Buckets follow the amount of text, so each fits in a task's memory.
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    marks = texts.mapInArrow(_windows_of(length, size // BUCKET_BYTES + 1), MARKS)
    return (
        marks.groupBy("bucket").applyInArrow(_repeats_of(length), "id long, spans binary")
        .groupBy("id").agg(F.collect_list("spans").alias("spans"))
    )


def _cut(text_col: str):
    def run(batch: pa.RecordBatch):
        total, gone, cuts, kept = [], [], [], []
        for text, spans in zip(batch.column(text_col), batch.column("removed_spans"), strict=True):
            words = (text.as_py() or "").encode().split()
            if spans.is_valid:
                pairs = np.frombuffer(b"".join(spans.as_py()), np.int32).reshape(-1, 2)
                start, end = merge_spans(*pairs[np.argsort(pairs[:, 0], kind="stable")].T)
                edges = [0, *np.stack((start, end), 1).ravel().tolist(), len(words)]
                left = [w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in words[a:b]]
                cuts.append([{"start": a, "end": b} for a, b in zip(edges[1:-1:2], edges[2:-1:2], strict=True)])
            else:
                left = words
                cuts.append([])
            total.append(len(words))
            gone.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
        return total, gone, kept, cuts

    return run


def remove_repeated_passages(
    docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents with ``n_words``, ``n_removed``, ``kept_text`` (the words
    left, joined by one space) and ``removed`` (word intervals, end exclusive).

    Windows are judged on the input, not on what is left. A text that is null
    or shorter than ``length`` words loses nothing. Rows that repeat an id
    are copies of one document and do not count against each other; documents
    without an id neither lose words nor cause others to. Input columns named
    like the new ones are replaced.
    """
    spans = repeated_spans(docs, length, id_col, text_col).select(
        F.col("id").alias("_span_id"), F.col("spans").alias("removed_spans"))
    base = without(docs, "_span_id", "removed_spans")
    joined = base.join(spans, F.col(id_col).cast("long") == F.col("_span_id"), "left").drop("_span_id")
    return append_arrow(
        joined, _cut(text_col),
        "n_words long, n_removed long, kept_text string, removed array<struct<start:int,end:int>>",
    ).drop("removed_spans")
