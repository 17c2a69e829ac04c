"""Winner-per-key selection.

All of these are hash aggregations with ``max_by``/``min_by`` over a struct, so
Spark combines copies map-side before the shuffle: a key holding a third of all
rows is reduced per input partition instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column], latest: bool,
          extra: Sequence[Column] = ()) -> DataFrame:
    payload_cols = [c for c in df.columns if c not in keys]
    value = F.struct(*[F.col(c) for c in payload_cols])
    rank = F.struct(*order)
    chooser = F.max_by if latest else F.min_by
    agg = df.groupBy(*keys).agg(chooser(value, rank).alias("_w"), *extra)
    extra_names = [c for c in agg.columns if c not in keys and c != "_w"]
    return agg.select(*keys, *[F.col("_w")[c].alias(c) for c in payload_cols], *extra_names)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple (all columns kept)."""
    return _pick(df, keys, [F.col(o) if isinstance(o, str) else o for o in order], True, extra)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (all columns kept)."""
    return _pick(df, keys, [F.col(o) if isinstance(o, str) else o for o in order], False, extra)


def dedupe_titles(posts: DataFrame, title_col: str = "title", date_col: str = "date",
                  id_col: str = "post_id") -> DataFrame:
    """One row per exact title: the earliest date, then the smallest id, then the
    latest fetch (when the rows carry ``fetched_at``)."""
    order = [F.col(date_col), F.col(id_col)]
    if "fetched_at" in posts.columns:
        order.append(-F.unix_micros(F.col("fetched_at")))
    return earliest_per_key(posts, [title_col], order).select(*posts.columns)


def latest_fetch_per_post(post_fetches: DataFrame) -> DataFrame:
    """The newest copy of every post (largest ``fetched_at``); equal copies collapse."""
    return latest_per_key(post_fetches, ["id"], ["fetched_at"]).select(*post_fetches.columns)


def merge_post_fetches(post_fetches: DataFrame) -> DataFrame:
    """Current state per post: every column of the newest copy, the number of
    distinct fetch times and the first fetch time."""
    return latest_per_key(
        post_fetches, ["id"], ["fetched_at"],
        extra=[F.count_distinct("fetched_at").alias("fetch_count"),
               F.min("fetched_at").alias("first_fetched_at")],
    ).select(*post_fetches.columns, "fetch_count", "first_fetched_at")
