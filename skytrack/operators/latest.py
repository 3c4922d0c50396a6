"""Latest record per key.

Implemented as a grouped ``max`` over a struct that leads with the ordering
column, so Spark runs a partial aggregation on the map side before the
shuffle: a key with a very large number of records is reduced locally
instead of landing whole in one task, as a window over the key would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",), columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the row with the largest ``order`` values.

    Ties on ``order`` are broken by the remaining columns, so the result is
    deterministic; with the flight store, rows with equal ``seq`` are copies.
    ``columns`` limits the carried columns to those a caller needs (plus the
    keys and the order): the optimizer cannot prune fields of the packed
    struct, so this is what keeps the Parquet scan narrow. Column order is
    preserved.
    """
    if columns is not None:
        wanted = [*keys, *[o for o in order if o not in keys], *[c for c in columns if c not in keys and c not in order]]
        df = df.select(*[c for c in df.columns if c in wanted])
    cols = df.columns
    rest = [c for c in cols if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in (*order, *rest)])).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(*keys, "_latest.*").select(*cols)

