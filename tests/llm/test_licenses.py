import re

from skytrack.llm import jobs
from skytrack.llm.licenses import PHRASES, detect_licenses, gate, rules

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def phrases_by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


TEXTS = [
    "MIT License", "the mit-license, MIT LICENSE.", "admit license mit licenses cc byte cc  by", "", None, " . ",
    "GNU Lesser General Public License v2.1", "GNU GENERAL\nPublic License, version 3", "é CC-BY é CC BY. cc by",
    "Licensed under the Apache License, Version 2.0.", "MITİ license mit lİcense", "x " * 3000 + "mit license",
]


def test_phrases_match_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    for r in detect_licenses(docs).collect():
        assert (r.n_words, sorted((s.start, s.label) for s in r.phrases)) == phrases_by_hand(r.text), r.text


def test_rules_add_versions_and_suppress_inner_findings(spark):
    assert len(rules()) > 200
    texts = ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: BSD-3-Clause",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
             "Licensed under CC BY-NC 4.0.", "no terms at all"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in detect_licenses(docs).collect()}
    assert [got[i].labels for i in range(5)] == [["apache", "apache-2.0"], ["bsd-3-clause"], ["mit"],
                                                 ["cc-by", "cc-by-nc-4.0"], []]
    assert [(d.start, d.end, d.priority) for d in got[0].detections] == [(0, 8, 0.95)]
    assert got[4].score == 0.0 and detect_licenses(docs.limit(0)).count() == 0


def shortest_match(pattern):
    pattern = re.sub(r"[^)\]]\?", "", pattern)
    while "(" in pattern:
        pattern = re.sub(r"\(([^()]*)\)(\??)", lambda m: "" if m[2] else min(m[1].split("|"), key=len), pattern)
    return re.sub(r"\[(.)[^]]*\]", r"\1", min(pattern.split("|"), key=len))


def test_no_finding_is_passed_over(spark):
    pieces = re.compile("|".join(gate()))
    assert [p for p in [*PHRASES, *[shortest_match(r[3]) for r in rules()]] if not pieces.search(p)] == []
    texts = {"see CC_BY": ["cc-by"], "3-Clause BSD": ["bsd-3-clause"], "MIT No Attribution": ["mit-0"],
             "in the public\ndomain": ["public-domain"]}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.labels for r in detect_licenses(docs).collect()} == texts


def test_whole_table(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = jobs.license_labels(spark, folder).collect()
    assert len(got) == len(texts) and any(r.n_base for r in got)
    for r in got:
        n, found = phrases_by_hand(texts[r.doc_id])
        starts = [s for s, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            n, len(found), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
