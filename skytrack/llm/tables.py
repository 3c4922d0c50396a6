"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytrack.session import checkpoint_root
from skytrack.sources.landed import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the whole table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def stable(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint
    folder, where the loss of an executor cannot reach it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, although
    ``body`` uses it several times."""
    return F.element_at(F.transform(F.array(value), body), 1)


def masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with each of its ``spans`` (start, end; sorted by start)
    replaced by ``mask``; overlapping ones are replaced once."""
    return F.aggregate(
        spans, F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda a, s: F.struct(
            F.when(s["start"] >= a["at"], F.concat(
                a["done"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mask)
            )).otherwise(a["done"]).alias("done"),
            F.greatest(a["at"], s["end"]).alias("at")),
        lambda a: F.concat(a["done"], F.substring(text, a["at"] + 1, F.length(text))))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns that an operator is about to add, so an input column of
    the same name (in any case) cannot make the result ambiguous."""
    gone = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in gone])


def append_arrow(df: DataFrame, compute, fields: str) -> DataFrame:
    """Add columns computed from whole Arrow batches.

    ``compute(batch)`` returns one array per field of ``fields`` (a DDL
    string), as long as the batch. Rows stay where they are: no shuffle.
    """
    added = StructType.fromDDL(fields)
    kept = without(df, *added.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(added)
        for batch in batches:
            if batch.num_rows:
                new = [pa.array(a, t) if not isinstance(a, pa.Array) else a.cast(t)
                       for a, t in zip(compute(batch), types.types, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *added.names])

    return kept.mapInArrow(run, StructType(kept.schema.fields + added.fields))


def bounded_sample(df: DataFrame, most: int, id_col: str, seed: int = 1) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of their id. The hash alone
    cuts the table to about that size, so only the sample leaves the scan."""
    share = 1.1 * most / max(df.select(id_col).count(), 1)
    chosen = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))
    return (df if share >= 1 else df.where(chosen)).limit(most)


SALTS = 64  # parts in which the rows of one value are looked up


def sample_per_value(df: DataFrame, column: str, most: int, id_col: str, seed: int = 1) -> DataFrame:
    """About ``most`` rows, chosen by a hash of their id, and as many of each
    value of ``column`` where it has them; so rare values are in the sample.

    Only hashes and values are shuffled to find the sample, and the rows of a
    frequent value are spread over tasks. The sample's hashes are broadcast,
    as ``most`` bounds them.
    """
    number = F.xxhash64(F.col(id_col), F.lit(seed))
    narrow = df.select(F.col(column).alias("value"), number.alias("number")).where("value is not null")
    counts = narrow.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    each = most / max(counts.count(), 1)
    salted = counts.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    place = F.pmod("number", F.lit(1 << 30)) / float(1 << 30)
    chosen = narrow.withColumn("salt", F.pmod(F.shiftright("number", 32), F.lit(SALTS))).join(salted, ["value", "salt"]).where(
        place * F.col("n") < each).select("number")
    key = free_name(df, "number")
    return df.where(F.col(column).isNotNull()).join(F.broadcast(chosen.toDF(key)), number == F.col(key), "left_semi")
