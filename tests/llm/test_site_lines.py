from collections import defaultdict

from skytrack.llm import jobs
from skytrack.llm.site_lines import drop_site_lines


def by_hand(rows, ratio, min_pages):
    pages = defaultdict(set)
    for _, host, text in rows:
        if text is not None:
            pages[host].add(text)
    counts = defaultdict(int)
    for host, texts in pages.items():
        for text in texts:
            for line in {x.strip(" ") for x in text.split("\n")} - {""}:
                counts[host, line] += 1
    return {i: text if text is None else "\n".join(
        x for x in text.split("\n")
        if (n := counts.get((host, x.strip(" ")), 0)) < min_pages or n <= ratio * len(pages[host])
    ) for i, host, text in rows}


def test_matches_brute_force(spark):
    rows = [(i, "ab"[i % 2], f"menu\n page {i} \n\nby {i % 3}\nmenu ") for i in range(40)]
    rows += [(50, "c", "menu\nalone"), (51, None, None), (52, "a", ""), (53, "b", "menu"), *((60 + i, "a", "copy") for i in range(30))]
    rows += [(100 + i, None, f"null host\n{i}") for i in range(6)]
    docs = spark.createDataFrame(rows, "id long, host string, text string").repartition(4)
    got = {r.id: r.text for r in drop_site_lines(docs, 0.4, 3, host_col="host").collect()}
    assert got == by_hand(rows, 0.4, 3)
    assert got[60] == "copy" and got[53] == "" and got[100] == "0"


def test_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "s", "a\nb", "x")], "doc_id int, source string, text string, N_lines_removed string")
    assert [tuple(r) for r in drop_site_lines(docs).collect()] == [(1, "s", "a\nb", 0)]
    assert drop_site_lines(docs.limit(0)).count() == 0


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text").collect()]
    assert {r.doc_id: r.text for r in jobs.site_lines(spark, folder).collect()} == by_hand(rows, 0.1, 5)
