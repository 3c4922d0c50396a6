"""Running aggregates in order within a group, as a two-level parallel scan.

A window over the whole group sends the group to one task. Here the order
column is cut into fixed-size chunks: the running value is computed inside
each (group, chunk), each chunk is summarised by one small row, the
summaries are scanned per group, and every row combines its in-chunk value
with the value carried in from earlier chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 50_000


def max_before(df: DataFrame, group: str, order: str, value: str, out: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same ``group``
    with a smaller ``order`` (null for the first row)."""
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))
    earlier = Window.partitionBy(group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_local", F.max(value).over(earlier))
    tails = chunked.groupBy(group, "_chunk").agg(F.max(value).alias("_tail"))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select(group, "_chunk", F.max("_tail").over(before).alias("_carried"))
    joined = local.join(carried, [group, "_chunk"], "left")
    return joined.withColumn(out, _greatest_nullable(F.col("_local"), F.col("_carried"))).select(*df.columns, out)


def _greatest_nullable(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.greatest(a, b))
