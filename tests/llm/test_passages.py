import hashlib
import random
import re

from skytrack.llm import jobs
from skytrack.llm.passages import remove_repeated_passages


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def kept_words(rows, length):
    """Brute force: {id: words left} with every window compared as text."""
    seen, out = set(), {}
    for i, text in sorted({r for r in rows if r[0] is not None}):
        words = words_of(text)
        gone = set()
        for s in range(len(words) - length + 1):
            window = tuple(words[s : s + length])
            if window in seen:
                gone.update(range(s, s + length))
            seen.add(window)
        out[i] = [w for k, w in enumerate(words) if k not in gone]
    return out


def test_matches_brute_force(spark):
    rng = random.Random(5)
    parts = [" ".join(rng.choices("a b c dé e".split(), k=rng.randint(1, 9))) for _ in range(12)]
    rows = [(i, rng.choice([" ", "\n", "\t ", " "]).join(rng.choices(parts, k=rng.randint(0, 9)))) for i in range(80)]
    rows += [(90, None), (91, ""), (92, "  \n "), (93, "a"), rows[3], rows[3], (None, rows[4][1]), (-5, rows[6][1])]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for length in (3, 6):
        got = remove_repeated_passages(docs, length).collect()
        assert len(got) == len(rows)
        expected = kept_words(rows, length)
        for r in got:
            left = words_of(r.text) if r.doc_id is None else expected[r.doc_id]
            assert r.kept_text == " ".join(left), r.doc_id
            assert r.n_words - r.n_removed == len(left)
            assert sum(s.end - s.start for s in r.removed) == r.n_removed


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "x " * 50, "mine")], "doc_id int, text string, N_Words string")
    row = remove_repeated_passages(docs, 20).first()
    assert (row.n_words, row.n_removed) == (50, 49)
    assert remove_repeated_passages(docs.limit(0), 20).count() == 0


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    expected = {i: hashlib.sha256(" ".join(w).encode()).hexdigest() for i, w in kept_words(rows, 20).items()}
    assert {r.doc_id: r.kept_sha256 for r in jobs.repeated_passages(spark, folder).collect()} == expected
