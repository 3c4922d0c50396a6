"""Quality rules combined by weak supervision.

Each rule votes good (1) or bad (-1) or abstains (0). How far a rule can be
trusted is not set by hand: expectation-maximisation estimates, from how the
rules agree over the whole corpus, how often each one votes which way on good
and on bad documents. The posterior probability of being good replaces the
usual demand that every rule passes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.llm.tables import free_name, let, stable

SPACES = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def count_char(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


PACKED_WORDS = 1 << 16  # up to here, a window's hash keeps 48 bits beside its place


def repeated_words(words: Column) -> Column:
    """Number of words inside a 3-word window that occurs at least twice.

    Sorting brings equal windows together. Each window is one number: its hash
    above, its position in the low bits. In longer texts too few bits would be
    left for the hash, so there it stands beside the position.
    """
    def covered(places: Column) -> Column:
        return let(places, lambda p: F.size(
            F.array_union(F.array_union(p, F.transform(p, lambda x: x + 1)), F.transform(p, lambda x: x + 2))))

    def windows(value) -> Column:
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), value))

    def packed(bits: Column) -> Column:
        return covered(let(windows(lambda i: _numbered(words, i, bits)), lambda w: repeated_places(w, bits)))

    def paired(sorted_windows: Column) -> Column:
        def equal(x: Column, y: Column) -> Column:
            return F.coalesce(x["hash"] == y["hash"], F.lit(False))

        return F.transform(F.filter(sorted_windows, lambda x, i: equal(x, F.get(sorted_windows, i + 1)) | equal(
            x, F.get(sorted_windows, i - 1))), lambda x: x["place"])

    long_text = let(windows(lambda i: F.struct(_window(words, i).alias("hash"), i.alias("place"))), paired)
    return F.when(F.size(words) < 4, 0).when(F.size(words) > PACKED_WORDS, covered(long_text)).otherwise(
        let(F.length(F.bin(F.size(words))), packed))


def _window(words: Column, i: Column) -> Column:
    return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))


def _numbered(words: Column, i: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", F.call_function("shiftright", _window(words, i), bits), bits).bitwiseOR(i.cast("long"))


def repeated_places(windows: Column, bits: Column) -> Column:
    """Positions of the windows that have an equal neighbour in sorted order."""
    def equal(x: Column, y: Column) -> Column:
        return F.coalesce(F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0, F.lit(False))

    repeated = F.filter(windows, lambda x, i: equal(x, F.get(windows, i + 1)) | equal(x, F.get(windows, i - 1)))
    return F.transform(repeated, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1))


def measure(text: Column) -> Column:
    """Struct of counts the rules look at; a null text counts like ''."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    words = F.array_remove(F.split(text, SPACES), "")
    return let(words, lambda w: let(lines, lambda x: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        sum((count_char(text, c) for c in SYMBOLS[1:]), count_char(text, SYMBOLS[0])).cast("long").alias("n_symbols"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        F.size(x).cast("long").alias("n_lines"),
        (count_char(text, "!") + count_char(text, "?")).cast("long").alias("n_stress"),
        (count_char(text, ".") + count_char(text, ",")).cast("long").alias("n_stops"),
    )))


def votes(m: Column) -> dict[str, Column]:
    """Each rule's vote, given the measures."""
    def rule(bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    n = F.greatest(m["n_words"], F.lit(1))
    marks = m["n_symbols"] + m["n_stress"]
    return {
        "length": rule(m["n_words"] < 50, m["n_words"].between(80, 100_000)),
        "symbols": rule(m["n_symbols"] > 0.1 * n, m["n_symbols"] <= 0.01 * n),
        "marks": rule(marks > 0.08 * m["word_chars"], marks <= 0.02 * m["word_chars"]),
        "word_length": rule(~(m["word_chars"] / n).between(2.5, 12), (m["word_chars"] / n).between(3, 8)),
        "repeated_lines": rule(m["n_dup_lines"] > 0.5 * m["n_lines"], m["n_dup_lines"] == 0),
        "repeated_words": rule(m["n_repeat_words"] > 0.3 * n, m["n_repeat_words"] <= 0.1 * n),
        "stress": rule(m["n_stress"] > 0.1 * n, m["n_stress"] <= 0.03 * n),
        "sentences": rule((m["n_stops"] < 0.01 * n) | (m["n_stops"] > 0.6 * n), m["n_stops"].between(0.03 * n, 0.3 * n)),
    }


class RuleModel:
    """P(vote | good) and P(vote | bad) per rule, and the share of good documents."""

    def __init__(self, rules: int):
        # The start only says that rules are right more often than wrong.
        self.good = [{-1: 0.1, 0: 0.2, 1: 0.7} for _ in range(rules)]
        self.bad = [{-1: 0.4, 0: 0.2, 1: 0.4} for _ in range(rules)]
        self.share = 0.8

    def posterior(self, votes: Column) -> Column:
        """Probability that a document with these votes (an array) is good."""
        odds = F.lit(math.log(self.share / (1 - self.share)))
        for r, (good, bad) in enumerate(zip(self.good, self.bad, strict=True)):
            weight = F.array(*[F.lit(math.log(good[v] / bad[v])) for v in (-1, 0, 1)])
            odds = odds + F.get(weight, F.get(votes, F.lit(r)) + 1)
        return 1 / (1 + F.exp(-odds))

    def update(self, rows, total: float, good: float) -> float:
        """Take the expected counts over; return the largest change."""
        seen = {(r["rule"], r["vote"]): (r["good"], r["n"] - r["good"]) for r in rows}
        change = abs(self.share - (good + 8) / (total + 10))
        self.share = (good + 8) / (total + 10)
        for r in range(len(self.good)):
            for side, table, mass, start in ((0, self.good, good, (1, 2, 7)), (1, self.bad, total - good, (4, 2, 4))):
                # The start counts as ten documents, so no chance becomes 0.
                new = {v: (seen.get((r, v), (0, 0))[side] + s) / (mass + 10) for v, s in zip((-1, 0, 1), start, strict=True)}
                change = max(change, *(abs(new[v] - table[r][v]) for v in new))
                table[r] = new
        return change


def learn_rules(voted: DataFrame, rules: int, tolerance: float = 0.01) -> RuleModel:
    """Expectation-maximisation over the distinct vote patterns: at most
    3**rules rows, however many documents there are."""
    patterns = stable(voted.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).coalesce(1))
    total = patterns.agg(F.sum("n")).first()[0] or 0
    model = RuleModel(rules)
    while True:
        rated = patterns.withColumn("good", model.posterior(F.col("votes")) * F.col("n"))
        rows = rated.select("n", "good", F.posexplode("votes").alias("rule", "vote")).groupBy("rule", "vote").agg(
            F.sum("n").alias("n"), F.sum("good").alias("good")).collect()
        if model.update(rows, total, sum(r["good"] for r in rows if r["rule"] == 0)) < tolerance:
            return model


def quality_verdicts(docs: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, measures, ``base_failed``, ``votes``, ``p_good``, ``kept``), one row per row of ``docs``.

    A document fails outright with fewer than 50 words, or if more than half
    of them lie in repeated 3-word windows; so null and empty texts fail. The
    others are kept if their posterior is at least ``least``.
    """
    measured = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row_hash"),
                           measure(F.col(text_col)).alias("m"))
    rules = votes(F.col("m"))
    voted = stable(measured.withColumn("votes", F.array(*rules.values())))
    model = learn_rules(voted, len(rules))
    failed = (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    p_good = model.posterior(F.col("votes"))
    return voted.select(
        F.col("id").alias(id_col), "row_hash", *[f"m.{name}" for name in MEASURES], failed.alias("base_failed"),
        "votes", p_good.alias("p_good"), (~failed & (p_good >= least)).alias("kept"))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows that ``quality_verdicts`` keeps, with their own columns."""
    name = free_name(docs, "kept_row")
    kept = quality_verdicts(docs, id_col=id_col, text_col=text_col, **options).where("kept").select(F.col("row_hash").alias(name))
    return docs.join(kept, F.xxhash64(F.col(id_col), F.col(text_col)) == F.col(name), "left_semi")
