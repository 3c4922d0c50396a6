from skytrack.llm import jobs
from skytrack.llm.line_quality import line_features, score_quality
from skytrack.llm.texts import text_chunks

import pyarrow as pa


def test_lines_are_those_of_split():
    texts = ["a b\n\nc", "", None, "\n", "é\nx y z", "end\n"]
    _, chunk = next(text_chunks(pa.array(texts)))
    chains, text, size = line_features(chunk)
    lines = [(i, len(line.encode())) for i, t in enumerate(texts) for line in (t or "").split("\n")]
    assert list(zip(text.tolist(), size.tolist(), strict=True)) == lines
    assert len(chains.first) == len(lines)


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    label = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    got = jobs.quality_scores(spark, folder).collect()
    assert len(got) == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = [r for r in got if r.held_out and label.get(r.doc_id) is not None]
    assert len(held) > 60 and sum(r.predicted == label[r.doc_id] for r in held) > 0.93 * len(held)
    good, bad = ([r.score for r in held if label[r.doc_id] == k] for k in (1, 0))
    assert sum(g > b for g in good for b in bad) > 0.97 * len(good) * len(bad)


def test_odd_rows_and_labels(spark):
    docs = spark.createDataFrame([(1, "x\ny", "s"), (2, None, "s"), (None, "", "s"), (1, "x\ny", "s")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0), (3, 7)], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, labels).collect()] == [1.0] * 4
    assert [r.score for r in score_quality(docs, labels.limit(0)).collect()] == [0.5] * 4
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in score_quality(docs, labels).collect())
    assert score_quality(docs.limit(0), labels).count() == 0


def test_learns_from_long_texts(spark):
    # Made-up lines: prose counts as good, shouting as bad.
    good, bad = "The river was calm that morning, and nobody spoke.\n", "BUY NOW!!! $$$ CLICK HERE >>> FREE\n"
    rows = [(i, (good if i % 2 else bad) * 2000) for i in range(60)] + [(100, good * 5), (101, bad * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    assert got[100] > 0.7 and got[101] < 0.3
