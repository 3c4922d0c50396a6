"""Periodic runs: stretches of a text that repeat themselves over and over.

A run with period ``q`` is a stretch whose words equal those ``q`` places
later. Seen as a table of all pairs of places, it is a line on the diagonal
of lag ``q``. A run of at least ``periods`` periods and ``words`` words has a
line of a guaranteed length, so some k-gram of that length stands at both
ends of a lag. Such k-grams are the seeds. Each is extended to the whole line;
a table of the furthest place covered on each diagonal keeps later seeds of
the same line from being extended again.

With k at least the lag, the next occurrence of a k-gram inside a run is
exactly one smallest period away. So only neighbouring occurrences are paired,
and a text that repeats one word a million times has a million pairs, not
their square. Longer periods take longer k-grams, doubling from one scale to
the next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skytrack.llm.tables import append_arrow
from skytrack.llm.texts import WHITESPACE_WORDS, RangeHash, Words, merge_spans, mix, split_words, text_chunks


def _seeds(words: Words, grams: RangeHash, k: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """(lag, place) of neighbouring occurrences of a k-gram within one text,
    in texts of at least ``shortest`` words, sorted by lag and place."""
    sizes = np.diff(words.first)
    counts = np.where(sizes >= max(shortest, k), sizes - k + 1, 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    start = np.arange(len(text)) + np.repeat(words.first[:-1] - (np.cumsum(counts) - counts), counts)
    value = grams(start, start + k) ^ mix(text.astype(np.uint64))
    # Most k-grams occur once. A plain sort finds the others; only they are put in order with their places.
    ordered = np.sort(value)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return start[:0], start[:0]
    found = again[np.minimum(np.searchsorted(again, value), len(again) - 1)] == value
    start, value = start[found], value[found]
    order = np.argsort(value, kind="stable")
    start, value = start[order], value[order]
    pair = value[1:] == value[:-1]
    lag, place = np.diff(start)[pair], start[:-1][pair]
    order = np.lexsort((place, lag))
    return lag[order], place[order]


def find_runs(words: Words, least_words: int, periods: int) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, sorted; ``start`` counts
    the text's words from 0."""
    grams, sizes, runs = RangeHash(words.hash), np.diff(words.first), []
    longest, shorter, k = int(sizes.max(initial=0)), 0, -(-least_words * (periods - 1) // periods)
    while longest >= max(least_words, periods * (shorter + 1)):
        lag, place = _seeds(words, grams, k, max(least_words, periods * (shorter + 1)))
        fits = (lag > shorter) & (lag <= k)
        lag, place = lag[fits], place[fits]
        # Seeds side by side on a diagonal are one line, entered at its first seed and left at its last.
        fresh = np.ones(len(lag), bool)
        fresh[1:] = (np.diff(lag) != 0) | (np.diff(place) != 1)
        heads = np.flatnonzero(fresh)
        tails = np.append(heads[1:], len(lag))[: len(heads)] - 1
        covered: dict[int, int] = {}
        for q, start, end in zip(lag[heads].tolist(), place[heads].tolist(), (place[tails] + k).tolist(), strict=True):
            if start < covered.get(q, 0):
                continue
            text = int(words.text[start])
            low, high = int(words.first[text]), int(words.first[text + 1]) - q
            while start > low and words.hash[start - 1] == words.hash[start - 1 + q]:
                start -= 1
            while end < high and words.hash[end] == words.hash[end + q]:
                end += 1
            covered[q] = end
            if end - start + q >= max(least_words, periods * q):
                runs.append((text, start - low, end - start + q, q))
        shorter, k = k, 2 * k
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def _collapse(text_col: str, least_words: int, periods: int):
    def run(batch: pa.RecordBatch):
        total, found, left = [], [], []
        for _, texts in text_chunks(batch.column(text_col)):
            words = split_words(texts, WHITESPACE_WORDS)
            runs = find_runs(words, least_words, periods)
            cuts = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).tolist()
            total += np.diff(words.first).tolist()
            del words
            for value, a, b in zip(texts, cuts, cuts[1:], strict=False):
                kept, own = value.as_buffer().to_pybytes().split(), runs[a:b, 1:]
                if b > a:
                    spare = own[:, 0] + own[:, 2]
                    order = np.argsort(spare, kind="stable")
                    start, end = merge_spans(spare[order], (own[:, 0] + own[:, 1])[order])
                    edges = [0, *np.stack((start, end), 1).ravel().tolist(), len(kept)]
                    kept = [w for x, y in zip(edges[::2], edges[1::2], strict=True) for w in kept[x:y]]
                left.append(b" ".join(kept).decode())
                found.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in own.tolist()])
        return total, found, left

    return run


def collapse_runs(docs: DataFrame, least_words: int = 24, periods: int = 3, text_col: str = "text") -> DataFrame:
    """Documents with ``n_words``, ``runs`` and ``collapsed_text``.

    ``runs`` lists every maximal stretch of at least ``least_words`` words and
    ``periods`` (3 or more) times its smallest period: start (in words, from 0),
    length and period, ordered by start and period. Runs may overlap.
    ``collapsed_text`` has the words, joined by one space, that no run contains
    after its own first period.

    A null or empty text has no words and no runs, and an empty collapsed text.
    Texts are searched whole, however long; a task holds one very long text at
    a time, at about 20 times its size. Rows that repeat are treated alike.
    Input columns named like the new ones are replaced.
    """
    if periods < 3 or least_words < periods:
        raise ValueError("periods must be at least 3, and least_words no smaller")
    return append_arrow(docs, _collapse(text_col, least_words, periods),
                        "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string")
