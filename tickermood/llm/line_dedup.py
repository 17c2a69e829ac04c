"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickermood.llm.common import BROADCAST_ROWS, settled, small_side, without


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_keys(text: Column) -> Column:
    """Two independent 64-bit hashes of every line that isn't blank, each line once."""
    lines = F.filter(F.array_distinct(_lines(text)), lambda x: F.trim(x) != "")
    return F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("h1"), F.xxhash64(x, F.lit(1)).alias("h2")))


def boilerplate_lines(docs: DataFrame, ratio: float = 0.05, min_pages: int = 5, text_col: str = "text",
                      host_col: str = "source") -> DataFrame:
    """``host`` and ``lines``: the hashes of its boilerplate.

    A line is boilerplate when the pages that hold it are more than ``ratio`` of the host's
    pages, and at least ``min_pages``.  Copies of a page count once, so that a page that is
    merely repeated keeps its text.  A host's list is short: it has at most 1 / ratio times
    the lines of its average page.
    """
    pages = docs.where(F.col(text_col).isNotNull()).select(
        F.col(host_col).alias("host"), F.xxhash64(text_col).alias("page"), _line_keys(F.col(text_col)).alias("keys"))
    pages = settled(pages.groupBy("host", "page").agg(F.first("keys").alias("keys")))
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    lines = pages.select("host", F.explode("keys").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    lines = lines.where(F.col("n") >= min_pages)
    held = small_side(totals.withColumnRenamed("host", "page_host"))
    common = lines.join(held, F.col("host").eqNullSafe(F.col("page_host"))).where(F.col("n") > F.col("pages") * ratio)
    return common.groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(docs: DataFrame, ratio: float = 0.05, min_pages: int = 5, text_col: str = "text",
                     host_col: str = "source") -> DataFrame:
    """All documents with their own columns, their text without its host's boilerplate
    lines, and ``lines_dropped`` (long).

    The other lines keep their order and their line breaks.  Blank lines are never dropped.
    Null texts stay null, and null hosts are one host.  A document that loses every line
    stays, with an empty text.  An input column ``lines_dropped`` is replaced.
    """
    side = settled(boilerplate_lines(docs, ratio, min_pages, text_col, host_col))
    if (side.agg(F.sum(F.size("lines") + 1)).first()[0] or 0) <= BROADCAST_ROWS:
        side = F.broadcast(side)
    side = side.select(F.col("host").alias("line_host"), F.col("lines").alias("host_lines"))
    rows = docs.select(F.struct(*without(docs, "lines_dropped")).alias("row"))
    text = F.col(f"row.`{text_col}`")
    joined = rows.join(side, F.col(f"row.`{host_col}`").eqNullSafe(F.col("line_host")), "left")
    kept = F.filter(_lines(text), lambda x: ~F.array_contains(
        F.col("host_lines"), F.struct(F.xxhash64(x).alias("h1"), F.xxhash64(x, F.lit(1)).alias("h2"))))
    # Blank lines are never in the list, so they pass.
    joined = joined.withColumn("kept", F.when(F.col("host_lines").isNotNull(), kept))
    dropped = F.coalesce(F.size(_lines(text)) - F.size("kept"), F.lit(0)).cast("long")
    new_text = F.when(F.col("kept").isNull(), text).otherwise(F.array_join("kept", "\n"))
    columns = [new_text.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c)
               for c in docs.columns if c.lower() != "lines_dropped"]
    return joined.select(*columns, dropped.alias("lines_dropped"))
