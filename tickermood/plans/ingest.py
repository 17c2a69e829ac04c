"""Ingestion: saved responses and post dumps to typed, deduplicated tables.

* candles: payload -> candle arrays -> typed rows -> quarantine invalid rows ->
  start-date filter -> latest response per (symbol, open_time).
* index: payload -> readings -> typed rows -> quarantine bad dates -> latest
  response per date.
* posts: latest fetch per post -> each forum's newest ``post_limit`` posts ->
  recency and keyword filters from the forum's settings -> defaults, currency
  tag, creation day -> one row per exact title.

The winner of every key is chosen by ``max_by``/``min_by`` aggregations, which
combine map-side before the shuffle; lineage columns (``src_*``) record which
response a row came from so later merges can compare stored and new copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermood.functions.text import combine_title_body, fill_author, fill_body, tag_currency, title_has_keyword
from tickermood.functions.time import (SECONDS_PER_DAY, date_to_timestamp, epoch_seconds_to_day, loose_date,
                                       with_year_month)
from tickermood.operators.dedupe import dedupe_titles, latest_fetch_per_post, latest_per_key
from tickermood.operators.filters import DAYS_PER_MONTH, _epoch_seconds
from tickermood.operators.normalize import normalize_candles, normalize_index
from tickermood.operators.ranking import top_n_per_group
from tickermood.schemas import CANDLES, POSTS, SENTIMENT_INDEX
from tickermood.sources.payloads import parse_candle_payload, parse_index_payload, read_candle_payloads, read_index_payloads

CANDLE_LINEAGE = ("src_requested_at", "src_response_id", "src_item")
INDEX_LINEAGE = CANDLE_LINEAGE

CANDLE_COLUMNS = [f.name for f in CANDLES.fields]
INDEX_COLUMNS = [f.name for f in SENTIMENT_INDEX.fields]
POST_COLUMNS = [f.name for f in POSTS.fields]


# ------------------------------------------------------------------ candles

def typed_candles(responses: DataFrame) -> DataFrame:
    """Every candle array of every parseable response, typed, with its lineage.

    ``symbol`` is trimmed and upper-cased; ``stored_symbol`` keeps it as stored.
    """
    return typed_from_parsed(parse_candle_payload(
        responses.select("response_id", "symbol", "requested_at", "payload")))


def typed_from_parsed(parsed: DataFrame) -> DataFrame:
    """``typed_candles`` for responses whose payload is already parsed (``candles``)."""
    rows = read_candle_payloads(parsed)
    typed = normalize_candles(rows, keep=("requested_at",))
    return (typed.withColumnRenamed("symbol", "stored_symbol")
            .withColumn("symbol", F.upper(F.trim(F.col("stored_symbol")))))


def _valid_candle() -> F.Column:
    return F.col("open_time").isNotNull() & F.col("close_time").isNotNull() & F.col("open").isNotNull()


def parsed_candles(responses: DataFrame) -> DataFrame:
    """Responses with their payload parsed (``candles``), ready for both outputs."""
    return parse_candle_payload(responses.select("response_id", "symbol", "requested_at", "payload")).drop("payload")


def candle_rejects(responses: DataFrame) -> DataFrame:
    """Responses whose payload is not an array of arrays (reason ``payload``) and
    candles with a null or non-finite open time, close time or open (reason
    ``candle``), so bad payloads can be re-fetched.  Empty arrays are not rejects."""
    return rejects_from_parsed(parsed_candles(responses))


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    bad_payloads = (parsed.where(F.col("candles").isNull())
                    .select("response_id", F.lit(None).cast("int").alias("item"), F.lit("payload").alias("reason"),
                            "symbol", "requested_at"))
    bad_candles = (typed_from_parsed(parsed).where(~_valid_candle())
                   .select("response_id", "item", F.lit("candle").alias("reason"),
                           F.col("stored_symbol").alias("symbol"), "requested_at"))
    return bad_payloads.unionByName(bad_candles)


def market_starts(markets: DataFrame) -> DataFrame:
    """First day to keep per symbol (upper case); null keeps all history."""
    return (markets.select(F.upper(F.trim(F.col("symbol"))).alias("symbol"),
                           date_to_timestamp(loose_date(F.col("start_date"))).alias("start_ts"))
            .groupBy("symbol").agg(F.min("start_ts").alias("start_ts")))


def candle_candidates(responses: DataFrame, markets: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Valid typed candles inside their market's history window, with lineage columns.

    ``parsed`` may pass responses whose payloads were already parsed.
    """
    typed = typed_from_parsed(parsed) if parsed is not None else typed_candles(responses)
    valid = typed.where(_valid_candle())
    starts = market_starts(markets)
    kept = (valid.join(starts, "symbol", "left")
            .where(F.col("start_ts").isNull() | (F.col("open_time") >= F.col("start_ts"))))
    return kept.select(
        *[c for c in CANDLE_COLUMNS if c not in ("year", "month")],
        F.col("requested_at").alias("src_requested_at"), F.col("response_id").alias("src_response_id"),
        F.col("item").alias("src_item"))


def latest_candles(candidates: DataFrame) -> DataFrame:
    """One row per (symbol, open_time): the latest request, then the larger response id."""
    winners = latest_per_key(candidates, ["symbol", "open_time"], list(CANDLE_LINEAGE))
    return with_year_month(winners, "open_time").select(*CANDLE_COLUMNS, *CANDLE_LINEAGE)


def ingest_candles(responses: DataFrame, markets: DataFrame) -> DataFrame:
    """The typed daily candles table (with lineage columns), one row per symbol and day."""
    return latest_candles(candle_candidates(responses, markets))


def merge_candles(stored: DataFrame, responses: DataFrame, markets: DataFrame) -> DataFrame:
    """Upsert the candles of ``responses`` into a stored candles table.

    A stored row stays unless a copy from a later request (or the same request
    and a larger response id) arrives; merging the same responses again changes
    nothing.
    """
    return merge_candle_rows(stored, candle_candidates(responses, markets))


def merge_candle_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """``merge_candles`` for already typed and filtered candidate rows."""
    cols = [c for c in CANDLE_COLUMNS if c not in ("year", "month")] + list(CANDLE_LINEAGE)
    return latest_candles(stored.select(*cols).unionByName(incoming.select(*cols)))


# -------------------------------------------------------------------- index

def parsed_index(responses: DataFrame) -> DataFrame:
    """Responses with their payload parsed (``doc``), ready for both outputs."""
    return parse_index_payload(responses.select("response_id", "requested_at", "payload")).drop("payload")


def typed_readings(responses: DataFrame) -> DataFrame:
    """Typed readings of raw or already parsed (``doc``) responses."""
    return normalize_index(read_index_payloads(responses))


def index_rejects(responses: DataFrame) -> DataFrame:
    """Responses that did not parse or report an error (reason ``response``) and
    readings whose date is not a strict ``dd-MM-yyyy`` day (reason ``date``).
    Accepts raw or already parsed responses."""
    parsed = responses if "doc" in responses.columns else parsed_index(responses)
    bad_responses = (parsed.where(F.col("doc.data").isNull() | F.col("doc.metadata.error").isNotNull())
                     .select("response_id", F.lit(None).cast("int").alias("item"),
                             F.lit("response").alias("reason"), "requested_at"))
    bad_dates = (typed_readings(parsed).where(F.col("date").isNull())
                 .select("response_id", "item", F.lit("date").alias("reason"), "requested_at"))
    return bad_responses.unionByName(bad_dates)


def index_candidates(responses: DataFrame) -> DataFrame:
    """Typed readings with a valid date, with lineage columns (raw or parsed responses)."""
    return typed_readings(responses).where(F.col("date").isNotNull()).select(
        "date", "value", "classification", F.col("requested_at").alias("src_requested_at"),
        F.col("response_id").alias("src_response_id"), F.col("item").alias("src_item"))


def latest_readings(candidates: DataFrame) -> DataFrame:
    winners = latest_per_key(candidates, ["date"], list(INDEX_LINEAGE))
    return with_year_month(winners, "date").select(*INDEX_COLUMNS, *INDEX_LINEAGE)


def ingest_index(responses: DataFrame) -> DataFrame:
    """The typed daily index table (with lineage columns), one reading per day."""
    return latest_readings(index_candidates(responses))


def merge_index(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert the readings of ``responses`` into a stored index table; the
    latest request wins per date, so a provisional reading yields to the final one."""
    return merge_index_rows(stored, index_candidates(responses))


def merge_index_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """``merge_index`` for already typed candidate readings."""
    cols = ["date", "value", "classification", *INDEX_LINEAGE]
    return latest_readings(stored.select(*cols).unionByName(incoming.select(*cols)))


# -------------------------------------------------------------------- posts

def forum_settings(forum_feeds: DataFrame) -> DataFrame:
    """The per-forum fetch settings.  The feed table is a fixed configuration
    table (one row per tracked forum), so it is broadcast to every task."""
    return F.broadcast(forum_feeds.select("subreddit", "months_back", "post_limit", "keywords"))


def max_post_limit(forum_feeds: DataFrame) -> int:
    """The largest per-forum post limit (one number read from the configuration table)."""
    row = forum_feeds.agg(F.max("post_limit").alias("m")).first()
    return int(row["m"] or 0)


def newest_posts(post_state: DataFrame, forum_feeds: DataFrame, max_limit: int | None = None) -> DataFrame:
    """Each listed forum's ``post_limit`` newest posts (created desc, then id), with ``rank``.

    Posts of forums absent from the feeds are not returned.
    """
    if max_limit is None:
        max_limit = max_post_limit(forum_feeds)
    joined = post_state.join(forum_settings(forum_feeds), "subreddit")
    return top_n_per_group(joined, "subreddit", [F.col("created_utc").desc(), F.col("id").asc()],
                           F.col("post_limit"), max(max_limit, 1), "id")


def select_posts(post_state: DataFrame, forum_feeds: DataFrame, as_of: dt.datetime,
                 max_limit: int | None = None) -> DataFrame:
    """Apply each forum's fetch settings to the current post state and shape the
    rows as posts (before title deduplication).

    The recency filter runs before the newest-N selection: the recent posts of
    a forum are a prefix of its newest-first order, so keeping the recent
    ones among the newest N equals taking the newest N of the recent ones,
    and filtering first shrinks the window's input.
    """
    if max_limit is None:
        max_limit = max_post_limit(forum_feeds)
    as_of_s = _epoch_seconds(as_of)
    joined = post_state.join(forum_settings(forum_feeds), "subreddit")
    recent = joined.where(F.col("created_utc") >=
                          F.lit(as_of_s) - F.col("months_back") * F.lit(DAYS_PER_MONTH * SECONDS_PER_DAY))
    top = top_n_per_group(recent, "subreddit", [F.col("created_utc").desc(), F.col("id").asc()],
                          F.col("post_limit"), max(max_limit, 1), "id")
    tracked = top.where(title_has_keyword(F.col("title"), F.col("keywords")))
    body = fill_body(F.col("selftext"))
    shaped = tracked.select(
        F.col("id").alias("post_id"), "subreddit", fill_author(F.col("author")).alias("author"), "url", "title",
        body.alias("body"), tag_currency(F.col("title"), body).alias("currency"),
        combine_title_body(F.col("title"), body).alias("title_body"), "score",
        F.col("num_comments").alias("comment_count"), "upvote_ratio",
        epoch_seconds_to_day(F.col("created_utc")).alias("date"))
    return shaped


POST_FIELDS_USED = ("id", "subreddit", "author", "title", "selftext", "score", "num_comments", "upvote_ratio",
                    "url", "created_utc", "fetched_at")


def ingest_posts(post_fetches: DataFrame, forum_feeds: DataFrame, as_of: dt.datetime,
                 max_limit: int | None = None) -> DataFrame:
    """The filtered, currency-tagged, title-deduplicated posts table."""
    state = latest_fetch_per_post(post_fetches.select(*POST_FIELDS_USED))
    return posts_from_state(state, forum_feeds, as_of, max_limit)


def posts_from_state(post_state: DataFrame, forum_feeds: DataFrame, as_of: dt.datetime,
                     max_limit: int | None = None) -> DataFrame:
    shaped = select_posts(post_state, forum_feeds, as_of, max_limit)
    return with_year_month(dedupe_titles(shaped), "date").select(*POST_COLUMNS)
