"""Mixing of sources to target weights."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickermood.llm.common import settled, small_side, without

#: Seeds tried for the extra copies of each source.
SEEDS = 16


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(*weights: float) -> Callable[[Column], Column]:
    """Weight of the source at a position (from 0), repeating the given ones."""
    return lambda position: F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int"))


def source_rates(sizes: DataFrame, weight: Callable[[Column], Column], share: float, most: float) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``rate`` from rows of ``source`` and ``size``.

    All targets add up to ``share`` of all sizes and follow the weights, but none exceeds
    ``most`` times its source's size; what is cut off goes to the others by weight.
    Sources are few (one row each once summed up), so they are ranked in one window.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    total = total.withColumn("weight", weight(F.row_number().over(order) - 1).cast("double")).withColumn(
        "limit", F.col("source_size") * most)
    # In order of limit per weight, the sources that reach their limit come first.  The
    # level is what a unit of weight gets when a source and all after it stay below theirs.
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    whole = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(whole) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    levels = total.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(whole))
    target = F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit"))
    return levels.withColumn("target", target).select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))


def _copies(seed: Column, id_col: Column, rate: Column) -> Column:
    """floor(rate) copies, and one more with the chance of the rest, drawn from a hash."""
    draw = F.pmod(F.xxhash64(seed, id_col), F.lit(1 << 53)) / float(1 << 53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mix_plan(docs: DataFrame, weight: Callable[[Column], Column], share: float = 1.5, most: float = 2.0,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Sizes of the documents (``id``, ``source``, ``size``) and one row per source with
    ``source_size``, ``target``, ``rate`` and ``seed``.

    The extra copies are independent draws, whose sum strays from the target when a source
    has few or very uneven documents.  Each source therefore takes, of ``SEEDS`` seeds, the
    one whose draws come nearest to its target.
    """
    sizes = settled(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                word_count(F.col(text_col)).alias("size")))
    rates = settled(source_rates(sizes, weight, share, most))
    side = small_side(rates.withColumnRenamed("source", "rated_source"))
    taken = sizes.join(side, F.col("source").eqNullSafe(F.col("rated_source"))).groupBy("source").agg(
        *[F.sum(F.col("size") * _copies(F.lit(k), F.col("id"), F.col("rate"))).alias(f"taken_{k}") for k in range(SEEDS)])
    seeds = taken.select(F.col("source").alias("seeded_source"), F.array(*[f"taken_{k}" for k in range(SEEDS)]).alias("taken"))
    off = F.transform("taken", lambda x, k: F.struct(F.abs(x - F.col("target")).alias("off"), k.alias("seed")))
    rates = rates.join(seeds, F.col("source").eqNullSafe(F.col("seeded_source"))).select(
        "source", "source_size", "target", "rate", F.array_min(off)["seed"].alias("seed"))
    return sizes, settled(rates)


def copies_of(rows: DataFrame, rates: DataFrame, id_col: str, source_col: str) -> DataFrame:
    """The rows as a struct ``row``, the columns of their source's rates, and ``copies``."""
    side = small_side(rates.select(F.struct("source_size", "target", "rate", "seed").alias("mix"), F.col("source").alias("mix_source")))
    rows = rows.select(F.struct(*without(rows)).alias("row"))
    joined = rows.join(side, F.col(f"row.`{source_col}`").eqNullSafe(F.col("mix_source")))
    return joined.select("row", "mix", _copies(F.col("mix.seed"), F.col(f"row.`{id_col}`"), F.col("mix.rate")).alias("copies"))


def mix_sources(docs: DataFrame, weight: Callable[[Column], Column], share: float = 1.5, most: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns.

    A null source is one source, the last.  Texts that are null or blank have size 0 and
    are repeated like others of their source; in a source without any word, none is taken.
    Rows that repeat an id share their draw.  An empty table gives an empty mix.
    """
    _, rates = mix_plan(docs, weight, share, most, id_col, text_col, source_col)
    taken = copies_of(docs, rates, id_col, source_col)
    return taken.withColumn("copies", F.explode(F.expr("array_repeat(0, int(copies))"))).select("row.*")


def mix_sizes(docs: DataFrame, weight: Callable[[Column], Column], share: float = 1.5, most: float = 2.0,
              id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What ``mix_sources`` takes, without the texts: ``id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``taken`` (size times copies) of every document."""
    sizes, rates = mix_plan(docs, weight, share, most, id_col, text_col, source_col)
    return copies_of(sizes, rates, "id", "source").select(
        "row.*", "mix.source_size", "mix.target", (F.col("row.size") * F.col("copies")).alias("taken"))
