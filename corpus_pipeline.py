"""Clean, de-duplicate, decontaminate and mix a corpus of documents.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame. ``run``
writes every stage's result as Parquet and reads it again for the next one.
All stages but the last return documents with their own columns; the last
returns how much of each remaining document enters the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrack.llm.contamination import remove_contaminated
from skytrack.llm.mixing import mix_sources
from skytrack.llm.near_duplicates import drop_near_duplicates
from skytrack.llm.quality_rules import keep_good
from skytrack.llm.site_lines import drop_site_lines
from skytrack.llm.tables import read_table
from skytrack.session import scratch_folder


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that many pages of a source share."""
    return drop_site_lines(docs).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return remove_contaminated(docs, read_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """How many words of each document enter the mix."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the whole table ``documents`` under ``root``."""
    docs, folder = read_table(spark, root, "documents"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
