import random
from collections import Counter

import numpy as np
import pytest

from skytrack.llm.near_duplicates import drop_near_duplicates, duplicate_groups, probability_jaccard, signatures


def shingle_counts(text, size=5):
    words = text.split()
    if len(words) < size:
        return Counter([tuple(words)] if words else [])
    return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def similarity(x, y):
    """The defining double sum; the plain Jaccard index if no shingle repeats."""
    if max([*x.values(), *y.values()]) == 1:
        return len(x.keys() & y.keys()) / len(x.keys() | y.keys())
    keys = set(x) | set(y)
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in keys) for i in set(x) & set(y))


def groups_by_hand(texts, threshold=0.8):
    counts = {i: shingle_counts(t or "") for i, t in texts.items()}
    label = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if i < j and counts[i] and counts[j] and similarity(counts[i], counts[j]) >= threshold:
                old, new = sorted((label[i], label[j]), reverse=True)
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def made_up_texts(rng, bases=12):
    texts = {}
    for _ in range(bases):
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(3, 150))]
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"e{rng.randint(0, 99)}"
            texts[len(texts) * 7 + 3] = " ".join(copy)
    return texts


def test_exact_similarity_is_the_defining_sum():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = (np.sort(rng.integers(0, 12, rng.integers(1, 30))).astype(np.uint32) for _ in range(2))
        assert probability_jaccard(a, b) == pytest.approx(similarity(Counter(a.tolist()), Counter(b.tolist())))


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(2)
    value = rng.integers(1, 2**63, 60).astype(np.uint64)
    a, b = rng.integers(0, 4, 60), rng.integers(0, 4, 60)
    size = 4096
    signed = signatures(np.repeat([0, 1], [(a > 0).sum(), (b > 0).sum()]),
                        np.concatenate((value[a > 0], value[b > 0])), np.concatenate((a[a > 0], b[b > 0])), 2, size)
    exact = similarity(Counter(dict(enumerate(a.tolist()))) + Counter(), Counter(dict(enumerate(b.tolist()))) + Counter())
    assert (signed[0] == signed[1]).mean() == pytest.approx(exact, abs=0.04)


def test_groups_match_brute_force(spark):
    texts = made_up_texts(random.Random(4))
    texts |= {9001: None, 9002: "", 9003: " ", 9004: "Hi.", 9005: "Hi.\n", 9006: "w1 " * 3000}
    rows = [*texts.items(), (9004, "Hi."), (None, "Hi.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = duplicate_groups(docs).collect()
    assert {r.doc_id: r.group_id for r in got} == groups_by_hand(texts)
    sizes = Counter(r.group_id for r in got)
    assert len(got) == len(texts) and all(r.group_size == sizes[r.group_id] for r in got)


def test_copies_among_many_pages_of_one_template(spark):
    # All pages share the template only. Two with little else are alike enough.
    template = [f"t{k}" for k in range(200)]
    texts = {i: template + [f"p{i}x{k}" for k in range(16 if i in (123, 321) else 40)] for i in range(500)}
    sets = {i: set(zip(*(words[k:] for k in range(5)), strict=False)) for i, words in texts.items()}
    links = [(i, j) for i in sets for j in sets if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert links == [(123, 321)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in duplicate_groups(docs).collect()}
    assert got == {i: i for i in texts} | {321: 123}


def test_edited_copies_of_one_original(spark):
    # Copies are alike through the original only, and its id says nothing.
    rng = random.Random(8)
    original = [f"o{k}" for k in range(100)]
    texts = {i: list(original) for i in range(400)}
    for i in texts:
        for _ in range(0 if i == 222 else rng.randint(1, 3)):
            texts[i][rng.randrange(100)] = f"e{rng.randrange(10**6)}"
    texts = {i: " ".join(words) for i, words in texts.items()}
    got = {r.doc_id: r.group_id for r in duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == groups_by_hand(texts)


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d e f", "x"), (2, "a b c d e f", "y"), (2, "a b c d e f", "y"), (None, "a b c d e f", "z"),
            (None, None, "z"), (7, None, "x"), (8, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, group_id string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.group_id) for r in kept.collect()) == [(0, "z"), (0, "z"), (2, "y"), (7, "x"), (8, "x")]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
