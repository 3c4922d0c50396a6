import hashlib
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa

from skytrack.llm.jobs import periodic_runs
from skytrack.llm.periodic_runs import collapse_runs
from skytrack.llm.texts import BYTE_VALUES, WHITESPACE_WORDS, range_hashes, split_words


def runs_by_hand(words):
    """Every maximal stretch with each period, kept under its smallest one."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(24, 3 * q):
                found.setdefault((at, end + q - at), q)
            at = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_text(rng):
    out = []
    for _ in range(rng.randint(1, 5)):
        alphabet = rng.choice([1, 2, 3, 50])
        unit = [f"w{rng.randrange(alphabet)}" for _ in range(rng.randint(1, rng.choice([4, 20, 60])))]
        out += (unit * rng.randint(1, 9))[: rng.randint(1, 400)]
    return out


def test_runs_match_brute_force(spark):
    rng = random.Random(3)
    texts = {i: made_up_text(rng) for i in range(400)}
    # A period in which all short word groups come more than once.
    x, y = ([f"{c}{i}" for i in range(20)] for c in "xy")
    texts[1000] = (x + x + y + x + y + y + x + x + y + y) * 3 + x[:7]
    texts[1001] = ["0"] * 5000
    rows = [(i, "\n \t".join(words), "kept") for i, words in texts.items()] + [(2000, None, "kept"), (2001, " \n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(rows) and got[2000].runs == [] and got[2000].collapsed_text == "" and got[2001].n_words == 0
    for i, words in texts.items():
        runs = runs_by_hand(words)
        assert [tuple(r) for r in got[i].runs] == runs, i
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert got[i].collapsed_text == " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert got[i].n_words == len(words)
    assert any(len(r.runs) > 1 for r in got.values()) and got[1000].runs[0].period == 200

    for r in periodic_runs(docs).collect():
        runs = [tuple(x) for x in got[r.doc_id].runs]
        top = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=None)
        assert (r.start, r.length, r.period) == (top or (None,) * 3)
        assert r.exponent_milli == (1000 * top[1] // top[2] if top else None) and r.n_runs == len(runs)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "text string")).count() == 0


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    text = "a bb " + "c" * 50 + "  dd\ne" + "f" * 9
    texts = pa.array([text, "", "bb"], pa.large_binary())
    whole = split_words(texts, WHITESPACE_WORDS)
    assert (whole.hash == range_hashes(BYTE_VALUES[whole.data], whole.start, whole.end)).all()
    for size in (1, 7, 16):
        monkeypatch.setattr("skytrack.llm.texts.BLOCK_BYTES", size)
        assert (split_words(texts, WHITESPACE_WORDS).hash == whole.hash).all()
    assert len(np.unique(whole.hash)) == len(whole.hash) - 1
