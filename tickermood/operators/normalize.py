"""Typed projections of exploded payloads and post dumps.  Nothing raises on bad
values: unreadable fields become null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermood.functions.numbers import finite_double, strict_int
from tickermood.functions.time import epoch_millis_to_time, epoch_seconds_to_day, parse_day_first
from tickermood.schemas import CANDLE_MEASURES


def normalize_candles(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Exploded candle fields to typed columns: two UTC times truncated to the
    second, eight finite doubles and the trade count.  ``keep`` names extra
    input columns to carry along (such as ``requested_at``)."""
    return rows.select(
        "response_id", "item", "symbol",
        epoch_millis_to_time(F.col("open_time_ms")).alias("open_time"),
        epoch_millis_to_time(F.col("close_time_ms")).alias("close_time"),
        *[finite_double(F.col(m)).alias(m) for m in CANDLE_MEASURES[:5]],
        finite_double(F.col("quote_volume")).alias("quote_volume"),
        F.col("trade_count"),
        finite_double(F.col("taker_buy_base_volume")).alias("taker_buy_base_volume"),
        finite_double(F.col("taker_buy_quote_volume")).alias("taker_buy_quote_volume"),
        *keep,
    )


def normalize_index(rows: DataFrame) -> DataFrame:
    """Exploded readings to typed columns: strict day-first date, integer value,
    class as given; the update countdown is dropped."""
    return rows.select(
        "response_id", "item", "requested_at",
        parse_day_first(F.col("timestamp")).alias("date"),
        strict_int(F.col("value")).alias("value"),
        F.col("value_classification").alias("classification"),
    )


def normalize_posts(post_fetches: DataFrame) -> DataFrame:
    """Post dumps under the posts table's names, with the creation day as a timestamp."""
    return post_fetches.select(
        F.col("id").alias("post_id"), "fetched_at", "author", "title",
        F.col("selftext").alias("body"), "score",
        F.col("num_comments").alias("comment_count"), "upvote_ratio", "url",
        epoch_seconds_to_day(F.col("created_utc")).alias("date"),
    )
