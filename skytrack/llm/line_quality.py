"""Document quality from its lines.

A conditional random field labels every line good or bad from what the line
and its neighbours look like. The document's quality is the mean of the
lines' probabilities, weighted by length and then calibrated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.llm.crf import ChainModel, Chains, fit, join_chains
from skytrack.llm.tables import append_arrow, bounded_sample
from skytrack.llm.texts import WHITESPACE_WORDS, byte_buffer, split_words, text_chunks

NEWLINE = 10
BINS = 12

# Byte classes whose share of a line is a feature.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "symbol": b"#*$%&|<>{}[]\\^~_=+@/",
    "stress": b"!?",
    "sentence": b".,;:",
}


def _share_bin(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Bins of a share that are narrow near 0."""
    share = np.clip(part / np.maximum(whole, 1), 0, 1)
    return np.minimum(np.sqrt(share) * BINS, BINS - 1).astype(np.int64)


def line_features(texts: pa.Array) -> tuple[Chains, np.ndarray, np.ndarray]:
    """Chains of lines (one per text), the text of each line and its length in bytes."""
    raw, offsets = byte_buffer(texts)
    data = np.frombuffer(raw, np.uint8)
    breaks = np.flatnonzero(data == NEWLINE)
    start = np.sort(np.concatenate((offsets[:-1], breaks + 1)), kind="stable")
    # A line starts with each text and after each newline, also at a text's
    # end; sorting keeps equal starts apart by counting newlines per text.
    lines = np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1
    text = np.repeat(np.arange(len(texts)), lines)
    first = np.diff(text, prepend=-1) != 0
    end = np.append(start[1:] - 1, 0)
    last = np.append(first[1:], True)
    end[last] = offsets[1:]
    size = np.maximum(end - start, 0)

    words = split_words(texts, WHITESPACE_WORDS)
    line = np.searchsorted(start, words.start, "right") - 1
    n = len(start)
    count = np.bincount(line, minlength=n)

    def share_of(table: bytes) -> np.ndarray:
        member = np.zeros(256, np.int64)
        member[list(table)] = 1
        total = np.concatenate(([0], np.cumsum(member[data])))
        return _share_bin(total[start + size] - total[start], size)

    # Words equal to an earlier word of the same text.
    order = np.lexsort((words.hash, words.text))
    repeat = np.zeros(len(order), np.int64)
    repeat[order[1:]] = (np.diff(words.hash[order]) == 0) & (np.diff(words.text[order]) == 0)
    long_words = (words.end - words.start) > 5
    columns = [share_of(table) for table in CLASSES.values()]
    columns += [
        _share_bin(np.bincount(line, repeat, n), count),
        _share_bin(np.bincount(line, long_words, n), count),
        np.minimum(np.log2(count + 1), BINS - 1).astype(np.int64),
        np.minimum(size / np.maximum(count, 1), BINS - 1).astype(np.int64),
    ]
    own = np.stack(columns, 1) + np.arange(len(columns)) * BINS
    width = len(columns) * BINS
    # The neighbours' features; a line at a text's edge has one for the edge.
    before = np.where(first[:, None], 3 * width, np.roll(own, 1, 0) + width)
    after = np.where(last[:, None], 3 * width + 1, np.roll(own, -1, 0) + 2 * width)
    feature = np.concatenate((own, before, after), 1)
    return Chains(np.repeat(np.arange(n), feature.shape[1]), feature.ravel(), first), text, size


FEATURES = 3 * (len(CLASSES) + 4) * BINS + 2


def raw_scores(model: ChainModel, texts: pa.Array) -> np.ndarray:
    """Log odds of the length-weighted mean probability that a line is good."""
    chains, text, size = line_features(texts)
    good, weight = model.marginals(model.scores(chains), chains.first)[:, 1], size + 1.0
    mean = np.bincount(text, good * weight, len(texts)) / np.bincount(text, weight, len(texts))
    mean = np.clip(mean, 1e-6, 1 - 1e-6)
    return np.log(mean / (1 - mean))


def calibrate(score: np.ndarray, label: np.ndarray, turns: int = 50) -> np.ndarray:
    """Slope and offset of a logistic curve, by Newton steps with a weak pull
    towards slope 1 and offset 0."""
    x, fit_ = np.stack((score, np.ones(len(score))), 1), np.array([1.0, 0.0])
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ fit_, -30, 30)))
        slope = x.T @ (p - label) + fit_ - [1, 0]
        fit_ -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
    return fit_


def train(texts: list[str], label: list[int]) -> tuple[ChainModel, np.ndarray]:
    column, label = pa.array(texts, pa.large_string()), np.array(label)
    parts, of_line = [], []
    for at, chunk in text_chunks(column):
        chains, text, _ = line_features(chunk)
        parts.append(chains)
        of_line.append(label[at + text])
    model = fit(join_chains(parts), np.concatenate(of_line), 2, FEATURES, epochs=15, batch=2000, rate=0.1, decay=1e-4)
    return model, calibrate(np.concatenate([raw_scores(model, chunk) for _, chunk in text_chunks(column)]), label)


def _score(text_col: str, shared):
    def run(batch: pa.RecordBatch):
        model, curve = shared.value
        out = []
        for _, texts in text_chunks(batch.column(text_col)):
            out.append(1 / (1 + np.exp(-np.clip(raw_scores(model, texts) * curve[0] + curve[1], -30, 30))))
        return (np.concatenate(out),)

    return run


def score_quality(
    docs: DataFrame, labels: DataFrame, sample_docs: int = 4000, sample_chars: int = 50_000,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> DataFrame:
    """Documents with ``score``: the probability, 0 to 1, that the document's
    label is 1. Null texts are scored like empty ones.

    The model learns from at most ``sample_docs`` rows of ``labels`` (0 or 1;
    others are ignored), chosen by id; of texts longer than ``sample_chars``
    characters it reads the whole lines up to there. All texts are scored
    whole. With nothing to learn from, or one label
    only, every document gets the mean label (0.5 if there is none). An input
    column ``score`` is replaced.
    """
    chosen = bounded_sample(labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("_label_id"), F.col(label_col).cast("int").alias("label")), sample_docs, "_label_id")
    # Bounded by sample_docs, so it can go to every task.
    text = F.col(text_col)
    lines = F.regexp_replace(F.substring(text, 1, sample_chars), r"\n[^\n]*+\z", "")
    rows = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_label_id")).where(text.isNotNull()).select(
        F.when(F.length(text) > sample_chars, lines).otherwise(text).alias("text"), "label").collect()
    if len({r.label for r in rows}) < 2:
        mean = float(rows[0].label) if rows else 0.5
        return append_arrow(docs, lambda b: ([mean] * len(b),), "score double")
    model = docs.sparkSession.sparkContext.broadcast(train([r.text for r in rows], [r.label for r in rows]))
    return append_arrow(docs, _score(text_col, model), "score double")
