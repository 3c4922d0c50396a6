"""Runners of the corpus operators: each takes ``(spark, root)``, where
``root`` is a folder holding the tables as ``<name>.parquet``, and returns
one row per document of the whole table ``documents``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.llm.contamination import benchmark_matches
from skytrack.llm.language import label_languages
from skytrack.llm.licenses import detect_licenses
from skytrack.llm.line_quality import score_quality
from skytrack.llm.mixing import mix_sources
from skytrack.llm.near_duplicates import duplicate_groups
from skytrack.llm.passages import remove_repeated_passages
from skytrack.llm.periodic_runs import collapse_runs
from skytrack.llm.personal_data import FORMS, personal_spans
from skytrack.llm.prefix_trie import end_digests, prefix_trie
from skytrack.llm.quality_rules import quality_verdicts
from skytrack.llm.secrets import scan_secrets
from skytrack.llm.site_lines import drop_site_lines
from skytrack.llm.tables import read_table


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether an id falls into one of ``folds`` equal parts of all ids."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def language_labels(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learnt from the languages known for three quarters of them."""
    held_out = in_fold("doc_id", 4, 2)
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return label_languages(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of each document, learnt from two thirds of the labels."""
    held_out = in_fold("doc_id", 3, 1)
    labels = read_table(spark, root, "labels").where(~held_out)
    return score_quality(read_table(spark, root, "documents").select("doc_id", "text"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of copies and near copies each document belongs to; a document like no other is its own group."""
    return duplicate_groups(read_table(spark, root, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words each document loses to passages of 20 words that stand earlier, and a digest of what is left."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words each document shares with benchmark items, in windows of 13 words, and the verdict on it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return benchmark_matches(docs, read_table(spark, root, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document: counts of the known formats and the places of all findings."""
    def places(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return scan_secrets(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(places(F.filter("secrets", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        places("secrets").alias("spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document enter a mix whose sources weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies", "rate")


def site_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that more than a tenth of their source's pages share."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return drop_site_lines(docs).select("doc_id", "n_lines_removed", "text")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts that quality rules look at, and whether the rules together keep the document."""
    return quality_verdicts(read_table(spark, root, "documents").select("doc_id", "text")).drop("row_hash", "votes")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases in each document, where they stand, and the labels of all license wording found."""
    found = detect_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    starts = F.transform("phrases", lambda s: s["start"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("phrases", lambda s: s["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def prefix_nodes(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Nodes of the conversations' prefix trie, each with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(conversations, ids)
    shown = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens")]
    # A node of one conversation is its end if nothing follows.
    alone = nodes.where("n_convs = 1").select(*shown, F.sha2(
        F.when(F.col("n_children") == 0, F.col("conv_id").cast("string")).otherwise(""), 256).alias("ends_sha256"))
    joined = nodes.where("n_convs > 1").join(end_digests(ends), ["a", "b"], "left")
    return alone.unionByName(joined.select(*shown, F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeating words in each document: the one with most periods, and digests of all and of the collapsed text."""
    # Runs are ordered by start and period, so the first of equal ones stays.
    top = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(
        b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return collapse_runs(docs.select("doc_id", "text")).withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts of the kinds with a proven form and the places of all findings."""
    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_spans(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", *map(count, FORMS), F.sha2(places(F.filter("personal", lambda s: s["proven"])), 256).alias("base_sha256"),
        places("personal").alias("spans"))
