"""Words of many texts at once, as numpy arrays.

Arrow hands a column of strings over as one byte buffer with offsets. The
functions here find word boundaries and hash words and word windows for all
texts of a batch in a few array operations, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 32
WHITESPACE = b" \t\n\x0b\x0c\r"

# Byte maps for ``bytes.translate``: everything between words becomes a space.
WHITESPACE_WORDS = bytes(SPACE if b in WHITESPACE else b for b in range(256))
LOWER_ALNUM_WORDS = bytes(
    b if chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b >= 0x80
    else b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    else SPACE
    for b in range(256)
)

CHUNK_BYTES = 2 << 20
CHUNK_TEXT_BITS = 16  # a chunk has fewer than 2**16 texts


@dataclass
class Words:
    """Words of consecutive texts: byte range, text index and hash of each
    word, and the index of each text's first word (plus the total)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into slices of about ``limit`` bytes (a longer
    text stands alone), each with the row it starts at. Nulls become ''."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    ends = np.cumsum(np.asarray(pc.binary_length(texts)))
    at, done = 0, 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
        upto = min(upto, at + (1 << CHUNK_TEXT_BITS) - 1)
        yield at, texts.slice(at, upto - at)
        done, at = int(ends[upto - 1]), upto


def byte_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenated bytes of a large_binary array and the offset of each text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = bytes(memoryview(raw)[offsets[0] : offsets[-1]]) if raw is not None and offsets[-1] > offsets[0] else b""
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, at least ``count`` of them."""
    return _powers(base, max(1 << 16, 1 << max(count - 1, 1).bit_length()))[:count]


class RangeHash:
    """Rabin-Karp hashes of values[start:end] for many ranges: differences of
    one running polynomial sum, shifted back to the range's own origin."""

    def __init__(self, values: np.ndarray, base: int = BASE):
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(base, len(values)), out=self.total[1:])
        self.back = powers(pow(base, -1, 1 << 64), len(values) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.back[start])


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = BASE) -> np.ndarray:
    return RangeHash(values, base)(start, end)


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
BLOCK_BYTES = 4 << 20


def _byte_range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """``range_hashes`` of the bytes' values, for ranges sorted by start and
    end. Only one block of bytes is widened to numbers at a time, so a very
    long text needs a few bytes of memory per byte."""
    low, high, back = (np.empty(len(start), np.uint64) for _ in range(3))
    total, inverse = np.zeros(1, np.uint64), pow(BASE, -1, 1 << 64)
    for at in range(0, len(data), BLOCK_BYTES):
        block = data[at : at + BLOCK_BYTES]
        begun, ended = np.searchsorted(start, (at, at + len(block))), np.searchsorted(end, (at + 1, at + len(block) + 1))
        shift = np.array([pow(BASE, at, 1 << 64)], np.uint64)
        sums = np.concatenate((total, total + np.cumsum(BYTE_VALUES[block] * powers(BASE, len(block)) * shift)))
        places = start[slice(*begun)] - at
        low[slice(*begun)] = sums[places]
        back[slice(*begun)] = powers(inverse, len(block))[places] * np.array([pow(inverse, at, 1 << 64)], np.uint64)
        high[slice(*ended)] = sums[end[slice(*ended)] - at]
        total = sums[-1:]
    return mix((high - low) * back)


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Find and hash the words of all texts; ``table`` maps bytes between
    words to a space. A word never runs across two texts."""
    raw, offsets = byte_buffer(texts)
    data = np.frombuffer(raw.translate(table), np.uint8)
    inside = data != SPACE
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    begins[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    stops[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(start, offsets)
    return Words(
        data, start, end, np.repeat(np.arange(len(texts)), np.diff(first)),
        _byte_range_hashes(data, start, end), first,
    )


def window_starts(words: Words, length: int) -> np.ndarray:
    """Index of the first word of every ``length``-word window inside one text."""
    if len(words.text) < length:
        return np.zeros(0, np.int64)
    return np.flatnonzero(words.text[: len(words.text) - length + 1] == words.text[length - 1 :])


def window_hashes(words: Words, starts: np.ndarray, length: int, base: int = BASE) -> np.ndarray:
    """Rabin-Karp hash of the ``length`` words from each start."""
    return range_hashes(words.hash, starts, starts + length, base)


def merge_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge ranges sorted by start (touching ones too) into maximal ranges."""
    if not len(start):
        return start, end
    reach = np.maximum.accumulate(end)
    fresh = np.concatenate(([True], start[1:] > reach[:-1]))
    return start[fresh], reach[np.concatenate((np.flatnonzero(fresh)[1:] - 1, [len(start) - 1]))]
