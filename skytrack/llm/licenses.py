"""License detection by ordered signature rules.

A rule is a pattern over words, a label and a priority. Texts without any
piece that some rule requires are passed over early, and each rule also needs
its own keyword. Where findings overlap, one that lies inside another of at least its
priority is dropped: "apache license" inside "licensed under the apache
license version 2 0" says nothing more.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.llm.tables import let, without

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases whose label always counts, wherever the words stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# License names as they read in lower case without punctuation: label,
# a word that the name always contains, and the pattern of the name.
NAMES = """
agpl-3.0 | affero | gnu affero general public license( version 3)?
gpl-1.0 | gnu | gnu general public license (version |v)1
gpl-2.0 | gnu | gnu general public license (version |v)2
gpl-3.0 | gnu | gnu general public license (version |v)3
lgpl-2.0 | library | gnu library general public license( (version |v)2)?
lgpl-2.1 | lesser | gnu lesser general public license (version |v)2 1
lgpl-3.0 | lesser | gnu lesser general public license (version |v)3
gfdl | documentation | gnu free documentation license( version 1 [123])?
apache-1.0 | apache | apache (software )?license (version |v)?1 0
apache-1.1 | apache | apache (software )?license (version |v)?1 1
apache-2.0 | apache | apache (software )?license (version |v)?2( 0)?
mit | mit | mit licen[cs]e
mit | expat | expat licen[cs]e
mit-0 | attribution | mit no attribution( license)?
isc | isc | isc licen[cs]e
bsd-1-clause | bsd | (1|one) clause bsd( license)?
bsd-2-clause | bsd | ((2|two) clause|simplified|freebsd) bsd( license)?|bsd (2|two) clause( license)?
bsd-3-clause | bsd | ((3|three) clause|new|revised|modified) bsd( license)?|bsd (3|three) clause( license)?
bsd-4-clause | bsd | ((4|four) clause|original) bsd( license)?|bsd (4|four) clause( license)?
bsd | bsd | bsd( style)? licen[cs]e
mpl-1.0 | mozilla | mozilla public license (version |v)?1 0
mpl-1.1 | mozilla | mozilla public license (version |v)?1 1
mpl-2.0 | mozilla | mozilla public license (version |v)?2 0
epl-1.0 | eclipse | eclipse public license (version |v)?1 0
epl-2.0 | eclipse | eclipse public license (version |v)?2 0
cddl-1.0 | distribution | common development and distribution license( (version |v)?1 0)?
cpl-1.0 | common | common public license( (version |v)?1 0)?
eupl-1.1 | union | european union public licen[cs]e (version |v)?1 1
eupl-1.2 | union | european union public licen[cs]e (version |v)?1 2
artistic-1.0 | artistic | artistic license 1 0
artistic-2.0 | artistic | artistic license 2 0
artistic | artistic | artistic license
zlib | zlib | zlib( libpng)? licen[cs]e
libpng | libpng | libpng licen[cs]e
bsl-1.0 | boost | boost software license( (version |v)?1 0)?
busl-1.1 | business | business source license( (version |v)?1 1)?
sspl-1.0 | server | server side public license( (version |v)?1)?
elastic-2.0 | elastic | elastic license( 2 0)?
unlicense | unlicense | unlicense
wtfpl | want | do what the fuck you want to public license
python-2.0 | python | python( software foundation)? license( (version |v)?2)?
php-3.01 | php | php license( (version |v)?3 01?)?
ruby | ruby | ruby license
postgresql | postgresql | postgresql licen[cs]e
openssl | openssl | openssl license
ofl-1.1 | font | (sil )?open font license( (version |v)?1 1)?
afl-3.0 | academic | academic free license( (version |v)?3 0)?
osl-3.0 | open | open software license( (version |v)?3 0)?
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
ncsa | illinois | university of illinois( ncsa)? open source license
upl-1.0 | universal | universal permissive license( (version |v)?1 0)?
odbl-1.0 | database | open database license
odc-by | commons | open data commons attribution license
cc0-1.0 | cc0 | cc0( 1 0)?( universal)?
cc0-1.0 | zero | creative commons zero
cc-by-4.0 | cc | cc by 4 0
cc-by-3.0 | cc | cc by 3 0
cc-by-sa-4.0 | cc | cc by sa 4 0
cc-by-sa-3.0 | cc | cc by sa 3 0
cc-by-nc-4.0 | cc | cc by nc 4 0
cc-by-nc-3.0 | cc | cc by nc 3 0
cc-by-nd-4.0 | cc | cc by nd 4 0
cc-by-nc-sa-4.0 | cc | cc by nc sa 4 0
cc-by-nc-nd-4.0 | cc | cc by nc nd 4 0
cc-by-nc-nd | creative | creative commons attribution non ?commercial no ?derivatives?( [1-4] [05])?
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike( [1-4] [05])?
cc-by-nc | creative | creative commons attribution non ?commercial( [1-4] [05])?
cc-by-sa | creative | creative commons attribution share ?alike( [1-4] [05])?
cc-by-nd | creative | creative commons attribution no ?derivatives?( [1-4] [05])?
cc-by | creative | creative commons attribution( [1-4] [05])?
all-rights-reserved | reserved | all rights reserved
public-domain | domain | (in|into|to) the public domain
"""

# How a license is invoked: priority, pattern before the name, after it.
FORMS = (
    (0.95, r"(licen[cs]ed|released|distributed|available|published)( to you)? under( the)?( terms of( the)?)? ", ""),
    (0.90, r"(subject to|governed by|permitted under)( the)?( terms of( the)?)? ", ""),
    (0.60, "", ""),
)

# Wording from license texts, and tags that name a license by its identifier.
TEXTS = """
mit | charge | 0.9 | permission is hereby granted free of charge to any person obtaining a copy of this software
isc | fee | 0.9 | permission to use copy modify and( or)? distribute this software for any purpose with or without fee
bsd | binary | 0.8 | redistribution and use in source and binary forms with or without modification are permitted
zlib | altered | 0.9 | altered source versions must be plainly marked as such
gpl | redistribute | 0.8 | you can redistribute it and or modify it under the terms of the gnu general public license
unlicense | unencumbered | 0.9 | free and unencumbered software released into the public domain
"""
TAG = 1.0, "spdx license identifier "
def rules() -> list[tuple[str, str, float, str]]:
    """(label, keyword, priority, pattern), highest priority first."""
    out = []
    for line in NAMES.strip().splitlines():
        label, keyword, name = (x.strip() for x in line.split("|", 2))
        out += [(label, keyword, p, f"{before}({name}){after}") for p, before, after in FORMS]
    for label in dict.fromkeys(x[0] for x in out):
        out.append((label, "spdx", TAG[0], TAG[1] + label.replace("-", " ").replace(".", " ")))
    for line in TEXTS.strip().splitlines():
        label, keyword, priority, pattern = (x.strip() for x in line.split("|", 3))
        out.append((label, keyword, float(priority), pattern))
    return sorted(out, key=lambda r: -r[2])


def required(pattern: str) -> str:
    """The longest piece of text that every match of ``pattern`` contains."""
    before = None
    while before != pattern:
        before, pattern = pattern, re.sub(r"\([^()]*\)\??", "\n", pattern)
    return max(re.split(r"\n|\[[^]]*\]|.\?", pattern), key=len)


def gate() -> list[str]:
    """Pieces of text of which every phrase and every finding has one."""
    pieces = {p: p for p in PHRASES}
    for line in [*NAMES.strip().splitlines(), *TEXTS.strip().splitlines()]:
        keyword, pattern = line.split("|")[1].strip(), re.split(r" \| (?:[\d.]+ \| )?", line, maxsplit=2)[2]
        # A choice between whole names has only the keyword in common.
        plain = re.sub(r"\([^()]*\)", "", re.sub(r"\([^()]*\)", "", pattern))
        pieces[pattern] = keyword if "|" in plain else required(pattern)
    words = {"licen" if "licen" in p else p for p in pieces.values()}
    return sorted(w for w in words if not any(o != w and o in w for o in words))


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def places(words: Column, pattern: Column) -> Column:
    """(start, end) in words of every match of ``pattern`` in a text whose
    words stand between single spaces, one at each end."""
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))

    def spans(found: Column) -> Column:
        between = F.split(words, whole)
        return F.aggregate(
            F.sequence(F.lit(0), F.size(found) - 1),
            F.struct(F.lit(-1).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
            lambda a, k: let(a["at"] + spaces(F.get(between, k)), lambda start: let(
                start + spaces(F.get(found, k)), lambda last: F.struct(
                    last.alias("at"),
                    F.array_append(a["spans"], F.struct(start.alias("start"), (last + 1).alias("end"))).alias("spans")))),
            lambda a: a["spans"])

    nothing = F.array().cast("array<struct<start:int,end:int>>")
    return let(F.regexp_extract_all(words, whole, F.lit(0)), lambda f: F.when(F.size(f) > 0, spans(f)).otherwise(nothing))


def labelled(spans: Column, label: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(label).alias("label")))


def detections(words: Column) -> Column:
    """Findings of all rules, without those inside a finding of at least
    their priority (of two equal findings the first rule's stays)."""
    table = F.array(*[F.struct(
        F.lit(i).alias("rule"), F.lit(label).alias("label"), F.lit(f" {keyword}" if keyword != "mit" else " mit ").alias("keyword"),
        F.lit(priority).alias("priority"), F.lit(pattern).alias("pattern"))
        for i, (label, keyword, priority, pattern) in enumerate(rules())])
    found = F.flatten(F.transform(
        F.filter(table, lambda r: F.contains(words, r["keyword"])),
        lambda r: F.transform(places(words, r["pattern"]), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), r["label"].alias("label"),
            r["priority"].alias("priority"), r["rule"].alias("rule")))))
    return let(found, lambda f: F.filter(f, lambda d: ~F.exists(f, lambda o: (
        (o["start"] <= d["start"]) & (o["end"] >= d["end"]) & (o["priority"] >= d["priority"]) & (
            (o["end"] - o["start"] > d["end"] - d["start"]) | (o["rule"] < d["rule"]))))))


def detect_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Documents with ``n_words``, ``phrases`` (places of the base phrases,
    with labels), ``detections`` (label, place and priority of what the rules
    find), ``labels`` (all, sorted) and ``score`` (highest priority, else 0).

    Words are runs of ASCII letters and digits and of other characters; case
    of A-Z is ignored. Null and empty texts have no words and no labels.
    Input columns named like the new ones are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = without(docs, "n_words", "phrases", "detections", "labels", "score", "_words")
    joined = F.concat(F.lit(" "), F.regexp_replace(text, SEPARATORS, " "), F.lit(" "))
    spaced = base.withColumn("_words", F.regexp_replace(joined, "^ +| +$", " "))

    def scanned(words: Column) -> Column:
        phrases = F.flatten(F.array(*[labelled(places(words, F.lit(p)), label) for p, label in PHRASES.items()]))
        return F.struct(phrases.alias("phrases"), detections(words).alias("detections"))

    found = F.when(F.col("_words").rlike("(?i)" + "|".join(gate())), let(F.translate("_words", UPPER, LOWER), scanned))
    kinds = "array<struct<start:int,end:int,label:string>>", "array<struct<start:int,end:int,label:string,priority:double,rule:int>>"
    out = spaced.withColumn("_found", found).withColumns({
        "n_words": F.greatest(spaces(F.col("_words")) - 1, F.lit(0)).cast("long"),
        "phrases": F.coalesce("_found.phrases", F.array().cast(kinds[0])),
        "detections": F.coalesce("_found.detections", F.array().cast(kinds[1])),
    }).drop("_found", "_words")
    return out.withColumns({
        "labels": F.array_sort(F.array_distinct(F.concat(
            F.transform("phrases", lambda s: s["label"]), F.transform("detections", lambda s: s["label"])))),
        "score": F.coalesce(F.array_max(F.transform("detections", lambda s: s["priority"])), F.lit(0.0))})
