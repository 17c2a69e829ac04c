"""Ordering, positions and per-group newest-N selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts in which a group is limited before its rows meet in one task.
BUCKETS = 64


def top_n_per_group(df: DataFrame, group: str, order: list[Column], limit: Column | int,
                    max_limit: int, spread: str, rank_col: str = "rank") -> DataFrame:
    """The first ``limit`` rows of each group under ``order`` with their 1-based rank.

    ``limit`` may be a per-row column (a per-group setting); ``max_limit`` is a
    literal upper bound for it.  Filtering on the literal bound first lets Spark
    plan a window group limit, which keeps only the top rows of each group in
    every partition *before* the shuffle, so a hot group never ships whole.
    Spark plans that limit only up to ``spark.sql.optimizer.windowGroupLimitThreshold``,
    so the session's threshold is raised to ``max_limit`` when it is lower.

    The rows left by many partitions could still be too many for a hot group's one task.
    Each group is therefore first limited in ``BUCKETS`` parts, by the hash of the column
    ``spread``, so that the last task gets at most ``BUCKETS * max_limit`` rows.
    """
    conf = df.sparkSession.conf
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if max_limit > int(conf.get(key, "1000")):
        conf.set(key, str(max_limit))
    part = F.pmod(F.xxhash64(spread), F.lit(BUCKETS))
    first = Window.partitionBy(group, "_part").orderBy(*order)
    few = (df.withColumn("_part", part).withColumn("_first", F.row_number().over(first))
           .where(F.col("_first") <= F.lit(max_limit)).drop("_part", "_first"))
    w = Window.partitionBy(group).orderBy(*order)
    ranked = few.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(max_limit))
    if isinstance(limit, int):
        return ranked.where(F.col(rank_col) <= F.lit(limit))
    return ranked.where(F.col(rank_col) <= limit)


def latest_rows(df: DataFrame, time_col: str, n: int) -> DataFrame:
    """The ``n`` rows with the latest times (a global top-N, planned as a
    partial top-N per partition and a final merge)."""
    return df.orderBy(F.col(time_col).desc()).limit(n)


def sort_by_time(df: DataFrame, time_col: str, pos_col: str = "pos") -> DataFrame:
    """All rows in ascending time order with their 1-based position.

    Positions come from a range-partitioned sort plus per-partition offsets: a
    count per partition (one row per partition, so its size is bounded by the
    partition count) is turned into running offsets and joined back.  No step
    moves the whole table into one partition.
    """
    # Every other column breaks ties, so the order (and a retried task's
    # positions) is the same on every run.
    order = [F.col(time_col).asc()] + [F.col(c).asc() for c, t in df.dtypes
                                       if c != time_col and not t.startswith("map")]
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_local", F.col("_local") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = tagged.groupBy("_pid").agg((F.max("_local") + 1).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        pos_col, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + 1)
    return out.select(pos_col, *df.columns)
