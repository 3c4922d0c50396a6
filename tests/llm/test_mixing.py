import random
import re
from collections import defaultdict

import pytest

from skytrack.llm import jobs
from skytrack.llm.mixing import mix_sources


def targets_by_hand(size_of, weights=(5, 2, 1), most=3):
    """Share by weight; cut what exceeds the limit and share it again."""
    order = sorted(size_of, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), float(sum(size_of.values())), set(order)
    while left > 1e-9 and open_:
        total, extra = sum(weight[s] for s in open_), 0.0
        for s in sorted(open_, key=str):
            target[s] += left * weight[s] / total
            if target[s] >= most * size_of[s]:
                extra += target[s] - most * size_of[s]
                target[s] = most * size_of[s]
                open_.discard(s)
        left = extra
    return target


def check(rows, got, slack):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, _, t in rows}
    source = {i: s for i, s, _ in rows}
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, s, _ in rows:
        sizes[s] += size[i]
    targets = targets_by_hand(sizes)
    assert len(got) == len(rows)
    for r in got:
        assert r.size == size[r.doc_id] and r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size
        taken[source[r.doc_id]] += r.taken
    for s, target in targets.items():
        assert abs(taken[s] - target) <= slack * target + 5, (s, taken[s], target)


def test_meets_targets(spark):
    rng = random.Random(1)
    names = ["b", "a", "é", "Z", None, "tiny", ""]
    rows = [(i, rng.choice(names[:5]), "w " * int(rng.paretovariate(1) * 5)) for i in range(600)]
    rows += [(700, "tiny", "one two\tthree"), (701, "", None), (702, "", "  ")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    got = mix_sources(docs).collect()
    check(rows, got, 0.01)
    again = mix_sources(docs.repartition(3)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, "a b"), (1, "x", "a"), (1, "x", "a"), (2, None, None)],
                                 "doc_id long, source string, text string")
    assert len(mix_sources(docs).collect()) == 4
    assert mix_sources(docs.limit(0)).count() == 0
    assert [r.taken for r in mix_sources(docs.where("text is null")).collect()] == [0]


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    table = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    check([tuple(r) for r in table.collect()], jobs.source_mix(spark, folder).collect(), 0.01)


def test_short_documents_close_the_gap_of_a_long_one(spark):
    # The long document is taken once or twice, half a million words off its share.
    rows = [(0, "a", "w " * 1_000_000), *[(i, "a", "w " * 300) for i in range(1, 10_001)], (20_000, "b", "w " * 800_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(6)
    got = [r for r in mix_sources(docs, weights=(15, 1)).collect() if r.doc_id <= 10_000]
    assert abs(sum(r.taken for r in got) - got[0].target) <= 300
