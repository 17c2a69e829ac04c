"""Shared steps of the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickermood.session import prepare_session, settled

#: Rows of a side that may be broadcast: at most some tens of megabytes of narrow rows.
BROADCAST_ROWS = 200_000
#: Documents in one Arrow batch, so that a batch of very long texts still fits a worker.
BATCH_DOCUMENTS = 512


def prepare(spark: SparkSession) -> None:
    """Let Python workers import this package and get few documents at a time."""
    prepare_session(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_DOCUMENTS:
        spark.conf.set(key, str(BATCH_DOCUMENTS))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder, in a prepared session."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a join side as broadcast when it has at most ``rows`` rows; a larger one is
    left to a shuffle join.  ``df`` should be cheap to count."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def without(df: DataFrame, *names: str) -> list[Column]:
    """The frame's columns but for those that an operator is about to add."""
    taken = {n.lower() for n in names}
    return [df[f"`{c}`"] for c in df.columns if c.lower() not in taken]


def numbered(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """The rows with their 1-based place under ``order`` in the column ``name``.

    The rows are sorted in ranges; each range then starts after the rows of those before
    it.  Only one count per range is gathered.
    """
    place = F.monotonically_increasing_id()
    ranges = settled(df.repartitionByRange(*order).sortWithinPartitions(*order).select("*", place.alias("_place")))
    part = F.shiftright("_place", 33)
    counts = ranges.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    ranked = ranges.withColumn("_part", part).join(F.broadcast(starts), "_part")
    at = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_start") + 1
    return ranked.select(*df.columns, at.alias(name))


def split_hot_buckets(rows: DataFrame, keys: Sequence[str], spread: Column, piece_rows: int) -> DataFrame:
    """Deal buckets out so that every two rows of a bucket still meet in some task.

    Adds ``piece``, ``low`` and ``high``.  A bucket of up to ``piece_rows`` rows keeps
    one copy of each row, at (0, 0).  A larger one is cut into pieces by the hash of
    ``spread``, and each row is sent to every pair (low, high) of pieces that holds its
    own: as many copies as there are pieces, and no task gets more than two pieces.
    """
    sizes = (rows.groupBy(*keys).count().where(F.col("count") > piece_rows)
             .select(*keys, F.ceil(F.col("count") / piece_rows).cast("int").alias("pieces")))
    dealt = (rows.join(small_side(sizes), list(keys), "left")
             .withColumn("pieces", F.coalesce("pieces", F.lit(1)))
             .withColumn("piece", F.pmod(F.xxhash64(spread), F.col("pieces")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))))
    return (dealt.withColumn("low", F.least("piece", "other")).withColumn("high", F.greatest("piece", "other"))
            .drop("other", "pieces"))
