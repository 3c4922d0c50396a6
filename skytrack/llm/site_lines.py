"""Line de-duplication per site.

Menus, footers and notices stand on many pages of a site, the page's own
text does not. A line is boilerplate where the share of the site's pages
that contain it exceeds a ratio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.llm.tables import free_name, let, stable, without

BROADCAST_HASHES = 1_000_000  # 8 MB of line hashes


def line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(
    docs: DataFrame, ratio: float = 0.1, min_pages: int = 5, host_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """(host_key, lines): hashes of each site's boilerplate lines.

    A line must stand on at least ``min_pages`` pages and on more than
    ``ratio`` of them, so a site has at most lines-per-page / ratio such
    lines. Exact copies of a page count as one page.
    """
    pages = docs.where(F.col(text_col).isNotNull()).select(
        F.xxhash64(host_col).alias("host_key"), F.xxhash64(text_col).alias("page"), F.col(text_col).alias("text"))
    lines = pages.select("host_key", "page", F.explode(F.array_distinct(
        F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), line_key))).alias("line"))
    totals = pages.groupBy("host_key").agg(F.count_distinct("page").alias("pages"))
    found = lines.groupBy("host_key", "line").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= min_pages)
    return found.join(totals, "host_key").where(F.col("n") > F.col("pages") * ratio).groupBy("host_key").agg(
        F.collect_list("line").alias("lines"))


def drop_site_lines(
    docs: DataFrame, ratio: float = 0.1, min_pages: int = 5, host_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """Documents without their site's boilerplate lines, and
    ``n_lines_removed``. Documents without a host form one site. Null texts
    stay null; a text of boilerplate only becomes empty. An input column named
    ``n_lines_removed`` is replaced."""
    host, lines, kept_lines = (free_name(docs, name) for name in ("site_key", "site_lines", "site_kept"))
    found = stable(boilerplate_lines(docs, ratio, min_pages, host_col, text_col).select(
        F.col("host_key").alias(host), F.col("lines").alias(lines)))
    # Sites can be many; the list goes to every task only while it is short.
    if (found.agg(F.sum(F.size(lines))).first()[0] or 0) <= BROADCAST_HASHES:
        found = F.broadcast(found)
    joined = without(docs, "n_lines_removed").join(found, F.xxhash64(host_col) == F.col(host), "left")
    text = F.col(text_col)
    kept = let(F.split(text, "\n"), lambda x: let(
        F.filter(x, lambda line: ~F.array_contains(lines, line_key(line))),
        lambda left: F.struct(F.array_join(left, "\n").alias("text"), (F.size(x) - F.size(left)).alias("n"))))
    joined = joined.withColumn(kept_lines, F.when(F.col(lines).isNotNull() & text.isNotNull(), kept))
    return joined.withColumns({
        text_col: F.coalesce(f"{kept_lines}.text", text), "n_lines_removed": F.coalesce(f"{kept_lines}.n", F.lit(0)).cast("long"),
    }).drop(host, lines, kept_lines)
