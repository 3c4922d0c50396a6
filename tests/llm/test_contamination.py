import random
import re

from skytrack.llm import jobs
from skytrack.llm.contamination import benchmark_matches, remove_contaminated

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute(text, items, window):
    words, hit, ids = words_of(text), set(), set()
    for item_id, item in items:
        test = words_of(item)
        n = min(window, len(test))
        windows = {tuple(test[s : s + n]) for s in range(len(test) - n + 1)} if n else set()
        for s in range(len(words) - n + 1 if n else 0):
            if tuple(words[s : s + n]) in windows:
                hit.update(range(s, s + n))
                ids.add(str(item_id))
    return len(words), len(hit), sorted(ids)


def made_up(rng, count, most):
    return [rng.choice([" ", ", ", "-\n"]).join(rng.choices("to Be or NOT é 7".split(), k=rng.randint(0, most)))
            for _ in range(count)]


def test_matches_brute_force(spark):
    rng = random.Random(3)
    items = [*enumerate(made_up(rng, 15, 12)), (98, None), (99, "?!"), (3, "to be or not")]
    rows = [*enumerate(made_up(rng, 120, 60)), (500, None), (501, ""), (None, "to be or not"), (7, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for options in ({}, {"block_bytes": 40}):
        for r in benchmark_matches(docs, bench, window=6, **options).collect():
            n, hit, ids = brute(r.text, items, 6)
            assert (r.n_words, r.n_hit, r.item_ids) == (n, hit, ids)
            assert r.contaminated == (hit > 0 and 20 * hit >= n)


def test_reports_longest_match(spark):
    docs = spark.createDataFrame([(1, "x y a b c d e f z")], "doc_id long, text string")
    bench = spark.createDataFrame([("q", "w a b c d e f v")], "item_id string, text string")
    match = benchmark_matches(docs, bench, window=4).first().matches
    assert [tuple(m) for m in match] == [("q", 2, 6)]


def test_text_that_repeats_itself(spark):
    docs = spark.createDataFrame([(1, "0 " * 100_000), (2, "1 " + "0 " * 20)], "doc_id long, text string")
    bench = spark.createDataFrame([("q", "0 " * 1000), ("r", "0 " * 15)], "item_id string, text string")
    long, short = benchmark_matches(docs, bench).orderBy("doc_id").collect()
    assert long.n_hit == 100_000 and long.item_ids == ["q", "r"] and len(long.matches) < 100_000 / 900 + 100_000 / 3
    assert short.n_hit == 20 and (short.matches[0].start, short.matches[0].length) == (1, 20)


def test_the_longest_of_several_places_counts(spark):
    docs = spark.createDataFrame([(1, "x a b c d e y")], "doc_id long, text string")
    bench = spark.createDataFrame([("q", "a b c u a b c d e v a b c w")], "item_id string, text string")
    assert [tuple(m) for m in benchmark_matches(docs, bench, window=3).first().matches] == [("q", 1, 5)]


def test_removal_keeps_columns_and_handles_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d", 5), (2, "e f g h", 6)], "doc_id long, text string, n_hit int")
    bench = spark.createDataFrame([(1, "A b. c D")], "item_id long, text string")
    assert [tuple(r) for r in remove_contaminated(docs, bench).collect()] == [(2, "e f g h", 6)]
    assert remove_contaminated(docs, bench.limit(0)).count() == 2
    assert remove_contaminated(docs.limit(0), bench).count() == 0


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = jobs.benchmark_contamination(spark, folder).collect()
    assert len(got) == len(texts) and any(r.contaminated for r in got)
    for r in got:
        n, hit, ids = brute(texts[r.doc_id], items, 13)
        assert (r.n_words, r.n_hit, r.n_items) == (n, hit, len(ids))
