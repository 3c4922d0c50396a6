"""Parquet tables that change by whole commits.

A table lies in partition folders, and each write adds a folder of its own to
every partition it touches::

    <root>/year=2026/month=5/day=10/piece=<id>/part-....parquet
    <root>/_commits/part-....parquet

Nothing written is ever replaced in place. A write counts once its commit is
there: one small file that lists its pieces, which Spark moves into place in
one step. So a run that is killed at any point leaves all partitions as they
were or all as they should be, and what it left behind is never read.

New versions of rows are written beside the old ones and merged when read; a
partition of more than ``MERGE_AFTER`` pieces is merged on disk. So a small
batch costs its own size, not that of the partitions it touches.

One writer at a time may change a table. Readers see the last commit. Pieces
that a merge replaced stay until the partition is merged again, so that readers
can finish; then the writer removes those of them that it wrote itself. Other
tools that read the folders directly see every piece, replaced ones too.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrack.operators.latest import latest_by

MERGE_AFTER = 16
PIECE = "piece"
COMMITS = "number long, folder string, piece string, kind string"
ADDED, UPDATED, MERGED = "added", "updated", "merged"


@dataclass
class Content:
    """Pieces of one partition, and whether rows in them have newer versions."""

    pieces: list[str] = field(default_factory=list)
    unmerged: bool = False


def _read_or_none(spark: SparkSession, paths: Sequence[str], schema: T.StructType | str, base: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).option("basePath", base).parquet(*paths)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


@dataclass
class VersionedTable:
    """A table in folders by ``partitions`` (whole numbers). ``keys`` identify
    a row, and of its versions the one with the highest ``order`` counts."""

    root: str
    schema: T.StructType
    partitions: Sequence[str]
    keys: Sequence[str]
    order: Sequence[str]
    _log: tuple[int, list] = field(default=(0, []), repr=False)
    _written: set[str] = field(default_factory=set, repr=False)
    _replaced: dict[str, list[str]] = field(default_factory=dict, repr=False)

    def _folder(self, values: Iterable[int]) -> str:
        return "/".join(f"{name}={value}" for name, value in zip(self.partitions, values, strict=True))

    def _commits(self, spark: SparkSession) -> list:
        """The commit log. Commits are only ever added, so it is read again only if it has other files than last time."""
        files = self._commit_files(spark)
        if files != self._log[0]:
            log = _read_or_none(spark, [f"{self.root}/_commits"], COMMITS, f"{self.root}/_commits")
            self._log = files, sorted(log.collect()) if log is not None else []
        return self._log[1]

    def _commit_files(self, spark: SparkSession) -> int:
        place = spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        system = place.getFileSystem(spark._jsc.hadoopConfiguration())
        return system.getContentSummary(place).getFileCount() if system.exists(place) else 0

    def content(self, spark: SparkSession) -> dict[str, Content]:
        """What each partition folder holds as of the last commit."""
        return self._content(self._commits(spark))

    @staticmethod
    def _content(commits: list) -> dict[str, Content]:
        found: dict[str, Content] = {}
        for _, folder, piece, kind in commits:
            if kind == MERGED:
                found[folder] = Content()
            here = found.setdefault(folder, Content())
            here.pieces.append(piece)
            here.unmerged |= kind == UPDATED
        return found

    def _scan(self, spark: SparkSession, content: dict[str, Content]) -> DataFrame:
        paths = [f"{self.root}/{folder}/{PIECE}={p}" for folder, c in content.items() for p in c.pieces]
        if not paths:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths)
        return rows.select(*self.schema.fieldNames())

    def read(self, spark: SparkSession, only: Iterable[Sequence[int]] | None = None) -> DataFrame:
        """The table, or the partitions with the values ``only``. Other folders
        are neither listed nor read. An absent table is empty."""
        content = self.content(spark)
        if only is not None:
            wanted = {self._folder(values) for values in only}
            content = {folder: c for folder, c in content.items() if folder in wanted}
        rows = self._scan(spark, {folder: c for folder, c in content.items() if not c.unmerged})
        unmerged = {folder: c for folder, c in content.items() if c.unmerged}
        return rows.unionByName(latest_by(self._scan(spark, unmerged), self.keys, self.order)) if unmerged else rows

    def _write(self, rows: DataFrame, kind: str) -> tuple[list[str], dict[str, Content]]:
        """Write one piece per partition, then the commit that makes them
        count. Returns the folders written and what the table holds now."""
        spark, piece = rows.sparkSession, uuid.uuid4().hex
        written = Observation()
        rows.select(*self.schema.fieldNames(), F.lit(piece).alias(PIECE)).observe(
            written, F.collect_set(F.struct(*self.partitions)).alias("partitions")
        ).write.mode("append").partitionBy(*self.partitions, PIECE).parquet(self.root)
        commits = self._commits(spark)
        folders = sorted(self._folder(r) for r in written.get["partitions"])
        if not folders:
            return [], self._content(commits)
        number = commits[-1][0] + 1 if commits else 1
        new = [(number, folder, piece, kind) for folder in folders]
        self._commit(spark, new)
        self._log = self._commit_files(spark), [*commits, *new]
        self._written |= {f"{self.root}/{folder}/{PIECE}={piece}" for folder in folders}
        return folders, self._content([*commits, *new])

    def _commit(self, spark: SparkSession, pieces: list[tuple[int, str, str, str]]) -> None:
        spark.createDataFrame(pieces, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def append(self, rows: DataFrame) -> None:
        """Add rows that are all kept, whatever their keys."""
        self._write(rows, ADDED)

    def upsert(self, rows: DataFrame) -> list[tuple[int, ...]]:
        """Add rows that replace those with the same keys and a lower order.
        Returns the partitions touched."""
        folders, content = self._write(latest_by(rows.select(*self.schema.fieldNames()), self.keys, self.order), UPDATED)
        full = [folder for folder in folders if len(content[folder].pieces) > MERGE_AFTER]
        if full:
            self._merge(rows.sparkSession, {folder: content[folder] for folder in full})
        return [tuple(int(part.partition("=")[2]) for part in folder.split("/")) for folder in folders]

    def compact(self, spark: SparkSession, only: Iterable[Sequence[int]] | None = None) -> None:
        """Write one piece with the last version of every row, in all
        partitions or in ``only`` those. Doing it again changes nothing."""
        content = self.content(spark)
        wanted = set(content) if only is None else {self._folder(values) for values in only}
        self._merge(spark, {folder: content[folder] for folder in wanted & set(content)})

    def _merge(self, spark: SparkSession, content: dict[str, Content]) -> None:
        self._write(latest_by(self._scan(spark, content), self.keys, self.order), MERGED)
        for folder, c in content.items():
            for path in self._replaced.pop(folder, []):
                place = spark._jvm.org.apache.hadoop.fs.Path(path)
                place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
            paths = {f"{self.root}/{folder}/{PIECE}={p}" for p in c.pieces}
            self._replaced[folder] = sorted(paths & self._written)
            self._written -= paths
