import hashlib
import random
from collections import defaultdict

import pytest

from skytrack.llm import prefix_trie
from skytrack.llm.jobs import prefix_nodes


def trie_by_hand(conversations):
    """The nodes' defining properties, from {conv_id: [(role, text), ...]}."""
    members = defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def made_up_conversations(rng, count):
    """Chat turns invented for the test."""
    out = {}
    for c in rng.sample(range(5000), count):
        start = list(out[rng.choice(list(out))]) if out and rng.random() < 0.8 else []
        cut = start[: rng.randint(0, len(start))]
        out[c] = cut + [(rng.choice(["user", "assistant"]), "é" * rng.randint(0, 3)) for _ in range(rng.randint(0, 3))]
    return out


@pytest.mark.parametrize("widths", [(16, 25), (16, 3)])  # the second sketch has 8 counters a row, so it is crowded
def test_nodes_match_their_definition(spark, monkeypatch, widths):
    monkeypatch.setattr(prefix_trie, "WIDTHS", widths)
    conversations = made_up_conversations(random.Random(5), 150)
    conversations[7777] = [("user", str(i)) for i in range(300)]
    conversations[7778] = conversations[7777][:299]
    rows = [(c, i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*conversations, *conversations, None]], "conv_id long")
    got = [tuple(r) for r in prefix_nodes(turns, ids).collect()]
    assert len(got) == len(set(got)) and set(got) == trie_by_hand(conversations)


@pytest.mark.parametrize("merge", ["true", "false"])
def test_one_long_conversation_may_lie_in_several_parts(spark, merge):
    """Null turns come first, and repeated rows are turns of their own."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, merge)
    rows = [(1, None, "user", "first", "x"), *[(1, i, "user", f"{i}", "x") for i in range(4000)], (2, 5, "user", "first", "x"),
            (2, 6, "user", "same", "x"), (2, 6, "user", "same", "x"), (None, 1, "user", "no id", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string").repartition(7)
    conversations = {1: [("user", "first"), *[("user", str(i)) for i in range(4000)]],
                     2: [("user", t) for t in ("first", "same", "same")]}
    got = {(r.conv_id, r.depth): r for r in prefix_nodes(turns).collect()}
    spark.conf.set(setting, before)
    assert len(got) == 4001 + 1 + 2
    assert got[1, 1].n_convs == 2 and got[1, 1].saved_tokens == 5 and got[1, 1].n_children == 2
    assert got[2, 2].parent_conv_id == 1 and got[2, 3].parent_conv_id == 2 and got[2, 3].n_children == 0
    assert got[1, 4001].ends_sha256 == hashlib.sha256(b"1").hexdigest()
    assert max(d for c, d in got if c == 1) == len(conversations[1])


def test_no_conversations(spark):
    assert prefix_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
