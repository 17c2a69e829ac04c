"""Declared schemas of the raw inputs and of every stored table.

Raw inputs are read with these schemas, never inferred.  ``TableSpec`` adds the
required (non-null) columns that ``conform_schema`` and ``check_table`` enforce.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# ---------------------------------------------------------------- raw inputs

CANDLE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("candle_interval", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("payload", T.StringType()),
])

MARKETS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("base_asset", T.StringType()),
    T.StructField("quote_asset", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("status", T.StringType()),
])

INDEX_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("limit_param", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

POST_FETCHES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("upvote_ratio", T.DoubleType()),
    T.StructField("url", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("listing", T.StringType()),
])

FORUM_FEEDS = T.StructType([
    T.StructField("subreddit", T.StringType()),
    T.StructField("listing_sort", T.StringType()),
    T.StructField("months_back", T.IntegerType()),
    T.StructField("post_limit", T.IntegerType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
])

RAW_TABLES = {
    "candle_responses": CANDLE_RESPONSES,
    "markets": MARKETS,
    "index_responses": INDEX_RESPONSES,
    "post_fetches": POST_FETCHES,
    "forum_feeds": FORUM_FEEDS,
}

# ------------------------------------------------------------ payload shapes

# A candle payload is an array of positional arrays; every field is kept as text.
CANDLE_PAYLOAD = T.ArrayType(T.ArrayType(T.StringType()))

INDEX_READING = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("value_classification", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("time_until_update", T.StringType()),
])

INDEX_PAYLOAD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("data", T.ArrayType(INDEX_READING)),
    T.StructField("metadata", T.StructType([T.StructField("error", T.StringType())])),
])

# Positions of a candle array, in payload order; position 11 is ignored.
CANDLE_FIELDS = [
    "open_time_ms", "open", "high", "low", "close", "volume", "close_time_ms",
    "quote_volume", "trade_count", "taker_buy_base_volume", "taker_buy_quote_volume",
]
CANDLE_MEASURES = [
    "open", "high", "low", "close", "volume", "quote_volume",
    "taker_buy_base_volume", "taker_buy_quote_volume",
]

# ------------------------------------------------------------- typed tables

CANDLES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("open_time", T.TimestampType()),
    T.StructField("close_time", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("quote_volume", T.DoubleType()),
    T.StructField("trade_count", T.LongType()),
    T.StructField("taker_buy_base_volume", T.DoubleType()),
    T.StructField("taker_buy_quote_volume", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

SENTIMENT_INDEX = T.StructType([
    T.StructField("date", T.TimestampType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("classification", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

POSTS = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("title_body", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("upvote_ratio", T.DoubleType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

SENTIMENT_COLUMNS = T.StructType([
    T.StructField("sentiment", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("positive_score", T.DoubleType()),
    T.StructField("negative_score", T.DoubleType()),
])

SCORED_POSTS = T.StructType(POSTS.fields + SENTIMENT_COLUMNS.fields)

FORECAST = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ds", T.TimestampType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("yhat_lower", T.DoubleType()),
    T.StructField("yhat_upper", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its schema, key and required columns."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


CANDLES_SPEC = TableSpec("candles", CANDLES, ("symbol", "open_time"),
                         ("symbol", "open_time", "close_time", "open"))
# The columns of a candle as declared, without those that storage adds to partition by.
CANDLES_DECLARED_SPEC = TableSpec("candles", T.StructType([f for f in CANDLES.fields if f.name not in ("year", "month")]),
                                  ("symbol", "open_time"), ("symbol", "open_time", "close_time", "open"))
# Readings with a good date but an unreadable value are kept, so only the
# date is required of a stored index row.
INDEX_SPEC = TableSpec("sentiment_index", SENTIMENT_INDEX, ("date",), ("date",))
POSTS_SPEC = TableSpec("posts", POSTS, ("title",),
                       ("title", "body", "currency", "score", "date"))
SCORED_POSTS_SPEC = TableSpec("scored_posts", SCORED_POSTS, ("title",),
                              ("title", "body", "currency", "score", "date"))
FORECAST_SPEC = TableSpec("forecast", FORECAST, ("symbol", "ds"), ("symbol", "ds", "yhat"))

# The index table as declared for storage, with the optional JSON column that
# every stored table carries once conformed.
INDEX_DECLARED = T.StructType(SENTIMENT_INDEX.fields + [T.StructField("event_properties", T.StringType())])
INDEX_DECLARED_SPEC = TableSpec("sentiment_index", INDEX_DECLARED, ("date",),
                                ("date", "value", "classification"))
