"""Forward fill ("last non-null value so far") within ordered groups.

A plain window over the group sends a whole group to one task. Here the
order column is cut into fixed-size chunks and the fill runs as a two-level
parallel scan:

1. within each (group, chunk), the last non-null value so far (a window
   bounded by the chunk size);
2. per (group, chunk), the last non-null value of the chunk - one small row
   per chunk - and, over those rows, the value carried into each chunk from
   the chunks before it;
3. each row takes its in-chunk value, else the carried-in value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 50_000


def fill_forward(
    df: DataFrame, group: str, order: str, columns: Sequence[str], chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """Replace nulls in ``columns`` by the latest earlier non-null value of the
    same ``group`` in ``order``; leading nulls stay null."""
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))
    in_chunk = Window.partitionBy(group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = chunked.select(
        *[c for c in chunked.columns if c not in columns],
        *[F.last(c, ignorenulls=True).over(in_chunk).alias(c) for c in columns],
    )
    # Last non-null value of every chunk, then carried into the following chunks.
    tails = chunked.groupBy(group, "_chunk").agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(order).alias("o"), F.col(c).alias("v")))).alias(c) for c in columns]
    )
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select(
        group, "_chunk", *[F.last(F.col(f"{c}.v"), ignorenulls=True).over(before).alias(f"_in_{c}") for c in columns]
    )
    joined = local.join(carried, [group, "_chunk"], "left")
    return joined.select(
        *[c for c in df.columns if c not in columns],
        *[F.coalesce(F.col(c), F.col(f"_in_{c}")).alias(c) for c in columns],
    ).select(*df.columns)
