"""Route-network jobs against plain-Python versions on built graphs."""

from collections import deque

import numpy as np
import pytest

from helpers import flight_row, flights_df
from skytrack.plans import network

# (origin, dest) per stored row; None for an unknown code, repeats and a self loop included
EDGES = [
    ("EHB1", "AAA1"), ("AAA1", "BBB1"), ("BBB1", "EHB1"), ("EHB1", "AAA1"), ("BBB1", "CCC1"),
    ("DDD1", "EEE1"), ("EEE1", "EEE1"), ("FFF1", None), (None, "GGG1"), ("CCC1", "HHH1"), ("AAA1", "HHH1"),
]


@pytest.fixture(scope="module")
def flights(spark):
    rows = []
    for i, (o, d) in enumerate(EDGES):
        r = list(flight_row(i, f"f{i}", 0, "AL1", o or "XNONE", d or "XNONE", True, 0, 60, 0))
        r[3] = o
        r[5] = d
        rows.append(tuple(r))
    return flights_df(spark, rows)


def _vertices():
    return sorted({v for e in EDGES for v in e if v})


def test_components(flights):
    parent = {v: v for v in _vertices()}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for o, d in EDGES:
        if o and d:
            a, b = find(o), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for v in _vertices():
        groups.setdefault(find(v), []).append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r[0]: (r[1], r[2]) for r in network.airport_components(flights).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(flights):
    verts = _vertices()
    idx = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    edges = {(o, d) for o, d in EDGES if o and d and o != d}
    out = {v: [d for o, d in edges if o == v] for v in verts}
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        new = np.zeros(n)
        for v, targets in out.items():
            for t in targets:
                new[idx[t]] += r[idx[v]] / len(targets)
        dangling = sum(r[idx[v]] for v in verts if not out[v])
        new = 0.15 / n + 0.85 * (new + dangling / n)
        done = np.max(np.abs(new - r)) < 1e-12
        r = new
        if done:
            break
    got = {row[0]: row[1] for row in network.airport_pagerank(flights).collect()}
    assert set(got) == set(verts)
    for v in verts:
        assert got[v] == pytest.approx(r[idx[v]], abs=1e-10)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def _bfs(hub):
    adj = {}
    for o, d in EDGES:
        if o and d:
            adj.setdefault(o, set()).add(d)
    seen = {hub: 0}
    q = deque([hub])
    while q:
        v = q.popleft()
        for w in adj.get(v, ()):
            if w not in seen:
                seen[w] = seen[v] + 1
                q.append(w)
    return seen


def test_hops_from_hub(flights):
    got = {r[0]: r[1] for r in network.hops_from_hub(flights, "EHB1").collect()}
    assert got == _bfs("EHB1")


def test_hops_from_absent_hub_is_empty(flights):
    assert network.hops_from_hub(flights, "NOPE").count() == 0
    assert {r[0]: r[1] for r in network.hops_from_hub(flights, "FFF1").collect()} == {"FFF1": 0}
