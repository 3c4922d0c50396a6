"""Secret scanning by compression novelty.

Known credential formats are matched by pattern. Beyond those, a string in a
sensitive context (next to a word such as ``token`` or ``credential``, or to
another such string, as in the lines of a key) is reported if a zstandard
compressor, primed with the text around it and with common identifiers, still
needs almost as many bytes for it as for random characters of the same kind:
names and prose shrink, random keys do not.
"""

from __future__ import annotations

import random
import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.llm.tables import append_arrow, masked
from skytrack.llm.texts import text_chunks

ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

# Words that make their surroundings sensitive.
SENSITIVE = re.compile(
    rb"password|passwd|passphrase|secret|token|api[_-]?key|credential|private[ _-]?key|access[ _-]?key|bearer"
    rb"|authorization|signature|client[_-]?id", re.IGNORECASE)
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")

# Identifiers and values that often stand beside such words and are no secrets.
IDENTIFIERS = b"""
password passwd passphrase secret token api_key apikey api-key credential credentials private_key access_key
secret_key client_id client_secret authorization bearer signature session_id user_id username default_password
example_password changeme your_api_key_here your-secret-here placeholder undefined required optional
access_token refresh_token id_token csrf_token token_type expires_in grant_type application/json
https://www.example.com/path/index.html getElementById addEventListener configuration environment production
development abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 xxxxxxxxxxxxxxxx 0000000000000000
----------------================________________
"""
NEAR = 40  # bytes between a sensitive word and a candidate, on either side
ADJOINING = 2  # bytes between the lines of one key
ALPHABETS = [b"0123456789", b"0123456789abcdef", b"0123456789ABCDEF",
             b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"]
AROUND = 400  # bytes of text on each side that prime the compressor
KEYWORDS = (b"password", b"passwd", b"passphrase", b"secret", b"token", b"api", b"credential", b"key", b"bearer",
            b"authorization", b"signature", b"client")


def novelty(text: bytes, start: int, end: int) -> float:
    """Compressed bytes that text[start:end] adds when the text around it and
    the identifier list are known, against those that as many random
    characters of its alphabet would add."""
    known = zstandard.ZstdCompressionDict(
        IDENTIFIERS + text[max(0, start - AROUND) : start] + b"\n" + text[end : end + AROUND],
        dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False, write_checksum=False,
                                      write_dict_id=False)
    value, empty = text[start:end], len(packer.compress(b""))
    alphabet = next(a for a in ALPHABETS if not value.strip(a) and not value.translate(None, a))
    chance = bytes(random.Random(end - start).choices(alphabet, k=end - start))
    return (len(packer.compress(value)) - empty) / (len(packer.compress(chance)) - empty)


def is_words(value: bytes) -> bool:
    """Whether all parts between symbols are letters of one case, or with a capital in front."""
    parts = re.findall(rb"[A-Za-z0-9]+", value)
    return all(p.isalpha() and (p.islower() or p.isupper() or p.istitle()) for p in parts)


def in_context(text: bytes) -> list[tuple[int, int]]:
    """Long strings near a sensitive word, and those that adjoin one of them,
    unless they are words."""
    words = [m.span() for m in SENSITIVE.finditer(text)]
    strings = [m.span() for m in CANDIDATE.finditer(text)]
    near, at = [], 0
    for start, end in strings:
        while at < len(words) and words[at][1] + NEAR < start:
            at += 1
        near.append(at < len(words) and words[at][0] <= end + NEAR)
    for order in (range(1, len(strings)), range(len(strings) - 2, -1, -1)):
        for i in order:
            j = i - 1 if order.step > 0 else i + 1
            first, second = min(i, j), max(i, j)
            near[i] |= near[j] and strings[second][0] - strings[first][1] <= ADJOINING
    return [s for s, n in zip(strings, near, strict=True) if n and not is_words(text[slice(*s)])]


def find_secrets(text: bytes, min_novelty: float) -> list[tuple[int, int, str, float]]:
    """(start, end, kind, novelty) of every secret, in bytes, ordered by start and kind."""
    spans = [(m.start(), m.end(), "hex", 1.0) for m in HEX.finditer(text)]
    if b"AKIA" in text:
        spans += [(m.start(), m.end(), "access", 1.0) for m in ACCESS.finditer(text)]
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        spans += [(m.start(), m.end(), "assign", 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        known = sorted(s[:2] for s in spans)
        at = 0
        for start, end in in_context(text):
            while at < len(known) and known[at][1] <= start:
                at += 1
            if at == len(known) or known[at][0] >= end:
                score = novelty(text, start, end)
                if score >= min_novelty:
                    spans.append((start, end, "novel", min(score, 1.0)))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _scan(text_col: str, min_novelty: float):
    def run(batch: pa.RecordBatch):
        out = []
        for _, texts in text_chunks(batch.column(text_col)):
            for value in texts:
                text = value.as_py()
                found = find_secrets(text, min_novelty)
                if found and not text.isascii():
                    places = {b: len(text[:b].decode()) for s in found for b in s[:2]}
                    found = [(places[s], places[e], kind, score) for s, e, kind, score in found]
                out.append([dict(zip(("start", "end", "kind", "novelty"), s, strict=True)) for s in found])
        return (out,)

    return run


def scan_secrets(docs: DataFrame, min_novelty: float = 0.75, text_col: str = "text") -> DataFrame:
    """Documents with ``secrets``: spans in characters (end exclusive), each
    with its kind (assign, access, hex or novel) and novelty, ordered by
    start and kind. A null or empty text has none. An input column named
    ``secrets`` is replaced."""
    return append_arrow(docs, _scan(text_col, min_novelty),
                        "secrets array<struct<start:int,end:int,kind:string,novelty:double>>")


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]", text_col: str = "text", **options) -> DataFrame:
    """The documents with every secret replaced by ``mask``; overlapping
    secrets are replaced once."""
    found = scan_secrets(docs, text_col=text_col, **options)
    return found.withColumn(text_col, masked(F.col(text_col), F.col("secrets"), mask)).drop("secrets")
