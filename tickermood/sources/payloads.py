"""Explode saved API responses into rows.

Payloads are parsed with declared JSON schemas.  A payload that does not parse
(an error object, cut-off text) yields no rows here; ``candle_rejects`` and
``index_rejects`` report those responses instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermood.schemas import CANDLE_FIELDS, CANDLE_PAYLOAD, INDEX_PAYLOAD

_CANDLE_INT_FIELDS = {"open_time_ms", "close_time_ms", "trade_count"}


def parse_candle_payload(responses: DataFrame) -> DataFrame:
    """Responses with their payload parsed to ``candles`` (array of arrays, null if unparsable)."""
    return responses.withColumn("candles", F.from_json("payload", CANDLE_PAYLOAD))


def read_candle_payloads(responses: DataFrame) -> DataFrame:
    """One row per candle array, fields named by position and kept as text.

    Accepts raw responses, or responses already parsed by ``parse_candle_payload``.

    Integer positions (times, trade count) are read as bigint; decimal fields
    keep their exact text, including ``NaN`` and the empty string.  A missing
    position gives null and the twelfth position is dropped.
    """
    parsed = responses if "candles" in responses.columns else parse_candle_payload(
        responses.select("response_id", "symbol", "requested_at", "payload"))
    exploded = parsed.select("response_id", "symbol", "requested_at",
                             F.posexplode("candles").alias("item", "arr"))
    fields = []
    for pos, name in enumerate(CANDLE_FIELDS):
        value = F.get(F.col("arr"), pos)
        if name in _CANDLE_INT_FIELDS:
            value = value.try_cast("bigint")
        fields.append(value.alias(name))
    return exploded.select("response_id", "symbol", "requested_at",
                           F.col("item").cast("int").alias("item"), *fields)


def parse_index_payload(responses: DataFrame) -> DataFrame:
    """Responses with their payload parsed to ``doc`` (name, data array, metadata)."""
    return responses.withColumn("doc", F.from_json("payload", INDEX_PAYLOAD))


def read_index_payloads(responses: DataFrame) -> DataFrame:
    """One row per reading of the ``data`` array, fields kept as the feed's strings.

    Accepts raw responses, or responses already parsed by ``parse_index_payload``.
    """
    parsed = responses if "doc" in responses.columns else parse_index_payload(
        responses.select("response_id", "requested_at", "payload"))
    exploded = parsed.select("response_id", "requested_at",
                             F.posexplode("doc.data").alias("item", "r"))
    return exploded.select(
        "response_id", "requested_at", F.col("item").cast("int").alias("item"),
        F.col("r.value").alias("value"),
        F.col("r.value_classification").alias("value_classification"),
        F.col("r.timestamp").alias("timestamp"),
        F.col("r.time_until_update").alias("time_until_update"),
    )


POST_PAYLOAD_FIELDS = ["id", "author", "title", "selftext", "score", "num_comments",
                       "upvote_ratio", "url", "created_utc", "fetched_at"]


def read_post_payloads(post_fetches: DataFrame, forum: str) -> DataFrame:
    """One forum's post dumps (exact, case-sensitive name), with the fields the posts job uses."""
    return post_fetches.where(F.col("subreddit") == F.lit(forum)).select(*POST_PAYLOAD_FIELDS)
