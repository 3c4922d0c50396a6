import re
from collections import Counter

from skytrack.llm import jobs
from skytrack.llm.quality_rules import keep_good, quality_verdicts


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def same_counts(texts, got):
    assert len(got) == len(texts)
    for r in got:
        expected = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, r.doc_id
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r.base_failed and r.kept)


def test_counts_of_odd_texts(spark):
    texts = ["a a a a", "a b c a b c", "a b c", "x", "", None, " \n\t", "é# *é|\n\né# *é|\r\n é# *é|", "a b " * 900,
             "p q r s p q r t u q r s", "\x1c\x85 a\x0bb\x0cc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    same_counts(dict(enumerate(texts)), quality_verdicts(docs).collect())
    assert quality_verdicts(docs.limit(0)).count() == 0


def test_whole_table_and_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = jobs.quality_rules(spark, folder).collect()
    same_counts({r.doc_id: r.text for r in docs.collect()}, got)
    label = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    judged = [r for r in got if not r.base_failed and label.get(r.doc_id) is not None]
    assert sum(r.kept == (label[r.doc_id] == 1) for r in judged) > 0.95 * len(judged)
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in got if r.kept}


def test_repeated_words_of_very_long_texts(spark):
    from pyspark.sql import functions as F

    from skytrack.llm.quality_rules import repeated_words
    from skytrack.llm.tables import let

    words = [str(i) for i in range(3_000_000)]
    texts = [(1, " ".join(words)), (2, " ".join(words[:70_000] + words[5:10])), (3, " ".join(words[:60_000] + words[5:10]))]
    got = spark.createDataFrame(texts, "id long, text string").select("id", let(F.split("text", " "), repeated_words).alias("n"))
    assert {r.id: r.n for r in got.collect()} == {1: 0, 2: 10, 3: 10}


def test_keeps_columns_named_like_helpers(spark):
    docs = spark.createDataFrame([(1, "a b", 5)], "doc_id long, text string, kept_row int")
    assert keep_good(docs).columns == docs.columns and keep_good(docs).count() == 0
