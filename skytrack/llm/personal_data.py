"""Personal data by weak supervision.

E-mail and IP addresses, payment cards and international phone numbers have a
form that proves them. Names, dates, addresses and national numbers do not: a
date may be a birthday or a release. For those, several labelers look at each
candidate's form, at lists of names, and at the words around it, and vote or
abstain. Expectation-maximisation estimates from their agreement how far each
can be trusted. The resulting probabilities train the final classifier, which
also knows the words that no labeler lists.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.llm.quality_rules import RuleModel, learn_rules
from skytrack.llm.tables import let, masked, stable

# Forms that prove themselves. A match can't begin inside a run of characters
# that failed before, so no part of a long text is read again and again.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
GATES = {"email": "@", "phone": "+"}  # characters without which a text has no such match

# Common given names and forms of address, in the languages of the corpus.
NAMES = (
    "James|John|Robert|Michael|William|David|Richard|Joseph|Thomas|Charles|Mary|Patricia|Jennifer|Linda|Elizabeth|Barbara"
    "|Susan|Jessica|Sarah|Karen|Anna|Maria|Emma|Laura|Julia|Peter|Paul|Hans|Klaus|Stefan|Andreas|Sabine|Petra|Monika|Jean"
    "|Pierre|Michel|Marie|Sophie|Camille|Carlos|Juan|Luis|Miguel|Carmen|Ana|Pablo|Lucia|Mohammed|Ahmed|Fatima|Wei|Yuki"
)
TITLES = r"Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Don|Doña"
STREETS = r"Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Square"

# Forms that need a judgement.
CANDIDATES = {
    "name": rf"\b(?:(?:{TITLES})\b\.? |(?:{NAMES})\b ?)\p{{Lu}}\p{{L}}++(?: \p{{Lu}}\p{{L}}++)?+",
    "street": rf"\b[0-9]{{1,5}} \p{{Lu}}\p{{L}}++ (?:{STREETS})\b",
    "date": r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    "national_id": r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
    "bank_account": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+\b",
    "local_phone": r"(?<![0-9+] ?)(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
}
KINDS = (*FORMS, *CANDIDATES)

PERSONAL = (
    r"name|born|birth|dob|phone|tel|mobile|call|fax|ssn|social security|passport|account|iban|address|lives|living|resident"
    r"|contact|patient|customer|employee|applicant|married|geboren|wohnhaft|telefon|née?|adresse|naissance|nacid[oa]|teléfono"
)
PUBLIC = (
    r"version|release[ds]?|isbn|page|article|section|figure|published|updated|copyright|since|price|total|order|build|deadline"
    r"|until|valid|meeting|founded|stand|ausgabe|publié|mise à jour|publicado|edición"
)
UNITS = r"^ ?(?:%|percent|pages|items|units|points|kg|km|usd|eur|€|\$)"

BEFORE, AFTER = 40, 20  # characters of context on either side, as far as the neighbouring match
BLOCK = 128
TRAITS, BUCKETS = 4, 256


def running_total(steps: Column) -> Column:
    """Each element of an array of numbers plus all before it. Blocks have
    sums of their own, so long arrays don't take the square of their length."""
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda a, x: a + x)

    def joined(blocks: Column) -> Column:
        return let(F.transform(blocks, total), lambda sums: F.flatten(F.transform(blocks, lambda block, b: let(
            total(F.slice(sums, 1, b)), lambda base: F.transform(block, lambda _, i: base + total(F.slice(block, 1, i + 1)))))))

    return let(F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK)), lambda b: F.slice(
        steps, (b * BLOCK + 1).cast("int"), BLOCK)), joined)


def matches(text: Column, pattern: str) -> Column:
    """All matches, leftmost first and without overlap: start and end in
    characters, the value, and the text before and after it."""
    def placed(found: Column) -> Column:
        def spans(gaps: Column) -> Column:
            steps = F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.length(m))
            return let(running_total(steps), lambda ends: F.transform(found, lambda m, i: F.struct(
                (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("value"),
                F.lower(F.right(F.get(gaps, i), F.lit(BEFORE))).alias("before"),
                F.lower(F.left(F.get(gaps, i + 1), F.lit(AFTER))).alias("after"))))

        return let(F.split(text, pattern, -1), spans)

    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")
    return F.when(text.rlike(pattern), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def doubled(i: Column) -> Column:
        d = F.substring(digits, -i - 1, F.lit(1)).cast("int") * (1 + i % 2)
        return F.when(d > 9, d - 9).otherwise(d)

    places = F.transform(F.sequence(F.lit(0), F.length(digits) - 1), doubled)
    return F.aggregate(places, F.lit(0), lambda a, x: a + x) % 10 == 0


PROOFS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?(?:\.|$)){4}$"),
    "card": lambda value: let(_digits(value), lambda d: F.when(F.length(d).between(13, 19), _passes_luhn(d)).otherwise(False)),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _votes(kind: str, span: Column, company: Column) -> Column:
    """What each labeler says: 1 for personal, -1 for not, 0 for neither."""
    def vote(for_it: Column, against: Column) -> Column:
        return F.when(against, -1).when(for_it, 1).otherwise(0)

    never = F.lit(False)
    return F.array(
        F.lit(0 if kind in ("name", "date") else 1),
        vote(F.concat(span["value"], F.lit(" "), span["before"]).rlike(rf"(?i)\b(?:{NAMES}|{TITLES})\b"), never),
        vote(span["before"].rlike(rf"\b(?:{PERSONAL})\b"), span["before"].rlike(rf"\b(?:{PUBLIC})\b")),
        vote(never, span["after"].rlike(UNITS)),
        vote(never, _digits(span["value"]).rlike(r"^(?:([0-9])\1+|0?123456789?0?)$")),
        vote(company, never))


def _traits(kind: str, span: Column) -> Column:
    """What the classifier sees: the kind, the value's shape and the words next to it, as small numbers."""
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(span["value"], "[0-9]", "9"), r"\p{Lu}", "A"), r"\p{Ll}+", "a")
    words = (F.lit(kind), shape, F.regexp_extract(span["before"], r"(\p{L}+)\P{L}*$", 1), F.regexp_extract(span["after"], r"^\P{L}*(\p{L}+)", 1))
    return F.array(*[F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int") for w in words])


def candidate_spans(text: Column) -> Column:
    """Proven and possible personal data of a text, by kind and start."""
    text = F.coalesce(text, F.lit(""))

    def described(kind: str, spans: Column, company: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(kind in FORMS).alias("proven"),
            _votes(kind, s, company).alias("votes"), _traits(kind, s).alias("traits")))

    def found(kind: str) -> Column:
        spans = F.filter(matches(text, FORMS[kind]), lambda s: PROOFS[kind](s["value"]))
        return F.when(F.contains(text, F.lit(GATES[kind])), spans).otherwise(F.filter(spans, lambda s: F.lit(False))) if (
            kind in GATES) else spans

    def all_kinds(proven: Column) -> Column:
        company = F.size(proven) > 0
        return F.concat(proven, *[described(k, matches(text, p), company) for k, p in CANDIDATES.items()])

    return let(F.concat(*[described(k, found(k), F.lit(True)) for k in FORMS]), all_kinds)


class SpanClassifier:
    """Naive Bayes over the traits of spans, trained on probabilities."""

    def __init__(self, spans: DataFrame, labelers: RuleModel):
        rated = spans.select("traits", labelers.posterior(F.col("votes")).alias("p"))
        counts = rated.select("p", F.posexplode("traits").alias("trait", "bucket")).groupBy("trait", "bucket").agg(
            F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()  # at most TRAITS * BUCKETS rows
        yes, no = (1 + sum(r[side] for r in counts if r["trait"] == 0) for side in ("yes", "no"))
        self.odds = math.log(yes / no)
        self.weights = [[0.0] * BUCKETS for _ in range(TRAITS)]
        for r in counts:
            # A trait seen once or twice says little, so both sides start with one span.
            self.weights[r["trait"]][r["bucket"]] = math.log((r["yes"] + yes / (yes + no)) / yes) - math.log((r["no"] + no / (yes + no)) / no)

    def probability(self, traits: Column) -> Column:
        odds = sum((F.get(F.array(*map(F.lit, w)), F.get(traits, F.lit(t))) for t, w in enumerate(self.weights)), F.lit(self.odds))
        return 1 / (1 + F.exp(-odds))


def train_classifier(found: DataFrame) -> SpanClassifier:
    """Learn how far to trust the labelers, and from them the classifier,
    given a table with the ``candidate_spans`` of all texts as ``found``."""
    spans = found.select(F.inline("found"))
    return SpanClassifier(spans, learn_rules(spans, 6))


def _accepted(found: Column, classifier: SpanClassifier, least: float) -> Column:
    rated = F.transform(found, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["proven"].alias("proven"),
        F.when(s["proven"], 1.0).otherwise(classifier.probability(s["traits"])).alias("probability")))
    return F.filter(rated, lambda s: s["probability"] >= least)


def personal_spans(docs: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``personal``), one row per row of ``docs``.

    ``personal`` lists spans in characters (end exclusive) by kind, as in
    ``KINDS``, and start: those whose form proves them, and candidates whose
    probability is at least ``least``. Spans of different kinds may overlap. A
    null or empty text has none, and rows that repeat are treated alike.
    """
    found = stable(docs.select(F.col(id_col), candidate_spans(F.col(text_col)).alias("found")))
    return found.select(id_col, _accepted(F.col("found"), train_classifier(found), least).alias("personal"))


def mask_personal_data(docs: DataFrame, mask: str = "[PERSONAL]", least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents with all personal data replaced by ``mask``."""
    spans = candidate_spans(F.col(text_col))
    classifier = train_classifier(stable(docs.select(spans.alias("found"))))
    by_start = F.array_sort(F.transform(_accepted(spans, classifier, least), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    return docs.withColumn(text_col, let(by_start, lambda s: masked(F.col(text_col), s, mask)))
