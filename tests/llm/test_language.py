from collections import Counter

from pyspark.sql import functions as F

from skytrack.llm import jobs
from skytrack.llm.language import label_languages
from skytrack.llm.tables import sample_per_value


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = jobs.language_labels(spark, folder).collect()
    assert len(got) == len(known)
    held = [r for r in got if r.held_out and known[r.doc_id]]
    assert len(held) > 150 and sum(r.lang_pred == known[r.doc_id] for r in held) > 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in got)


def test_switches_and_odd_texts(spark):
    # Made-up sentences, repeated so that there is something to learn from.
    north = "the weather in the north is cold and the river is frozen"
    south = "el tiempo en el sur es bueno y la playa está llena"
    rows = [(i, (north if i % 2 else south) + f" {i}", "en" if i % 2 else "es") for i in range(60)]
    rows += [(100, f"{north} {south.upper()}", None), (101, None, None), (102, "12 — … 34", "en"), (103, "", None),
             (None, south, None), (1, rows[1][1], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("Score", F.lit("x"))
    got = label_languages(docs, F.col("doc_id") < 60).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert [(s.start, s.end, s.lang) for s in by_id[100].lang_runs] == [(0, 12, "en"), (12, 24, "es")]
    assert [by_id[i].lang_pred for i in (101, 102, 103, None)] == ["und", "und", "und", "es"]
    assert by_id[101].score == 0.0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert label_languages(docs, F.lit(True)).first().lang_pred == "und"
    assert label_languages(docs.limit(0), F.lit(True)).count() == 0


def test_learns_from_long_texts_and_rare_languages(spark):
    north = "the weather in the north is cold and the river is frozen "
    south = "el tiempo en el sur es bueno y la playa está llena "
    rows = [(i, north * 500, "en") for i in range(300)] + [(1000 + i, south * 500, "es") for i in range(3)] + [(2000, south, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in label_languages(docs, F.lit(True), sample_docs=40).collect()}
    assert got[2000] == got[1001] == "es" and got[5] == "en"


def test_the_sample_has_rare_values_and_a_bound(spark):
    rows = [(i, "often" if i % 100 else "rare", i) for i in range(20_000)] + [(None, "none", 1), (-1, None, 1)]
    table = spark.createDataFrame(rows, "id long, lang string, number long")
    found = Counter(r.lang for r in sample_per_value(table, "lang", 900, "id").collect())
    assert found["rare"] == 200 and 200 < found["often"] < 400 and found["none"] == 1 and None not in found
    many = spark.range(20_000).selectExpr("id", "cast(id as string) as lang")
    assert 50 < sample_per_value(many, "lang", 100, "id").count() < 200
