import random
import re

import pytest
from pyspark.sql import functions as F

from skytrack.llm.personal_data import FORMS, mask_personal_data, personal_spans, running_total


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def digits(value):
    return re.sub("[^0-9]", "", value)


# The plain patterns, each with what a match has to fulfil.
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
}


def proven_by_hand(text):
    return [(k, m.start(), m.end()) for k, (p, holds) in PLAIN.items() for m in re.finditer(p, text or "") if holds(m[0])]


def made_up_text(rng):
    """Invented addresses and numbers, whole, broken and run together."""
    parts = ["a@b.c", "x_y@d-e.f.g", "@", ".", "-", " ", "+", "_", "1.2.3.4", "300.1.1.1", "007.08.0.255", "4111 1111-1111 1111",
             "4111111111111112", "79927398713", "+1 (017) 555-7713", "+49.30.1234", "é", "𝒳", "\n", "0", "12", "word", "(", ")"]
    return "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))


def test_proven_forms_match_plain_patterns(spark):
    rng = random.Random(6)
    texts = dict(enumerate([None, "", "a@b.c " * 700, *[made_up_text(rng) for _ in range(1500)]]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    for r in personal_spans(docs).collect():
        assert [(s.kind, s.start, s.end) for s in r.personal if s.proven] == proven_by_hand(texts[r.doc_id]), texts[r.doc_id]
    assert {k for t in texts.values() for k, *_ in proven_by_hand(t)} == set(FORMS)


def test_context_decides_about_dates_and_names(spark):
    """All people and dates are invented."""
    rng, rows = random.Random(1), []
    for i in range(600):
        day = f"{rng.randint(1930, 2020)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
        if i % 2:
            rows.append((i, f"The patient {rng.choice(['Mary', 'Hans', 'Luis'])} Tarvel was born {day} and can be reached at p{i}@mail.test today."))
        else:
            rows.append((i, f"The new version of the tool was {rng.choice(['released', 'published', 'updated'])} {day} with many small repairs."))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    dates = {r.doc_id: any(s.kind == "date" for s in r.personal) for r in personal_spans(docs).collect()}
    assert sum(found == bool(i % 2) for i, found in dates.items()) >= 0.95 * len(dates)
    text = mask_personal_data(docs).where("doc_id = 1").first().text
    assert text == "The patient [PERSONAL] was born [PERSONAL] and can be reached at [PERSONAL] today."


@pytest.mark.parametrize("size", [1, 128, 129, 1000])
def test_running_total(spark, size):
    steps = [i % 7 for i in range(size)]
    row = spark.createDataFrame([(steps,)], "steps array<int>").select(running_total(F.col("steps")).alias("t")).first()
    assert row.t == [sum(steps[: i + 1]) for i in range(size)]


def test_empty_table(spark):
    assert personal_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
