"""Ordering, top-k and per-group leaders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_desc(df: DataFrame, metric: str, ties: Sequence[str]) -> DataFrame:
    """Sort by ``metric`` descending (nulls last), then ``ties`` ascending (nulls last)."""
    return df.orderBy(F.col(metric).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in ties])


def top_k(df: DataFrame, metric: str, ties: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows of :func:`sort_desc`; planned as a bounded top-k
    (``TakeOrderedAndProject``), never a full sort."""
    return sort_desc(df, metric, ties).limit(k)


def leader_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per group: the first by ``order``.

    The window is partitioned by the group, which is small here (one row per
    group and candidate after aggregation); Spark plans the ``= 1`` filter as
    a group limit before the final window.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
