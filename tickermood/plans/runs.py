"""Runnable queries: each takes a session and a folder of raw Parquet tables and
returns a DataFrame.  They fix the run parameters of the daily job (run time,
dashboard day range, forums, symbols) and select the published columns; the
work itself lives in the operators and plans they call.

Jobs that store tables write them under ``session.table_path`` for the raw
folder, as versioned snapshots, and return the stored result read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickermood import session as S
from tickermood.functions import text as X
from tickermood.functions import time as TM
from tickermood.operators import (dedupe, filters, indicators, joins, normalize, panels, quality, ranking, sentiment,
                                  stats, trading)
from tickermood.plans import ingest
from tickermood.schemas import (CANDLES, CANDLES_DECLARED_SPEC, INDEX_DECLARED_SPEC, POSTS, SCORED_POSTS,
                                SENTIMENT_INDEX)
from tickermood.sources import payloads, tables
from tickermood.sources.raw import read_raw

log = logging.getLogger(__name__)

# Run parameters of the daily job.
AS_OF = dt.datetime(2025, 1, 1)
SUMMARY_START_DAY = dt.date(2024, 12, 24)
SUMMARY_END_DAY = dt.date(2024, 12, 31)
CHART_START = dt.datetime(2024, 1, 1)
CHART_END = dt.datetime(2024, 12, 31)
MONTH_RANGE_START = dt.datetime(2024, 3, 1)
MONTH_RANGE_END = dt.datetime(2024, 3, 31)
TRACKED_SYMBOLS = ("BTCUSDT", "ETHUSDT")
TRACKED_SINCE = "2023-7-1"
LATEST_INDEX_DAYS = 464
SAMPLE_FORUM = "CoinChat"
RECENT_MONTHS = 6

CANDLE_COLS = [f.name for f in CANDLES.fields]
INDEX_COLS = [f.name for f in SENTIMENT_INDEX.fields]
POST_COLS = [f.name for f in POSTS.fields]
SCORED_COLS = [f.name for f in SCORED_POSTS.fields]


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    S.prepare_session(spark)
    return read_raw(spark, data_dir, name)


def _candles(spark, data_dir) -> DataFrame:
    return ingest.ingest_candles(_raw(spark, data_dir, "candle_responses"), _raw(spark, data_dir, "markets"))


def _index(spark, data_dir) -> DataFrame:
    return ingest.ingest_index(_raw(spark, data_dir, "index_responses"))


def _posts(spark, data_dir) -> DataFrame:
    return ingest.ingest_posts(_raw(spark, data_dir, "post_fetches"), _raw(spark, data_dir, "forum_feeds"), AS_OF)


def _scored(spark, data_dir) -> DataFrame:
    return sentiment.enrich_with_sentiment(_posts(spark, data_dir)).drop("_failed")


# ------------------------------------------------------------ sources

def read_candle_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candle array of every saved response, fields named by position and kept as text."""
    return payloads.read_candle_payloads(_raw(spark, data_dir, "candle_responses"))


def read_index_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading of every saved index response, fields kept as the feed's strings."""
    return payloads.read_index_payloads(_raw(spark, data_dir, "index_responses"))


def read_post_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post dumps of one forum, with the fields the posts job uses."""
    return payloads.read_post_payloads(_raw(spark, data_dir, "post_fetches"), SAMPLE_FORUM)


# ------------------------------------------------------- projections

def normalize_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploded candle fields typed: whole-second UTC times, finite doubles, trade count."""
    return normalize.normalize_candles(read_candle_payloads(spark, data_dir))


def normalize_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploded readings typed: strict day-first date, integer value, class as given."""
    return normalize.normalize_index(read_index_payloads(spark, data_dir))


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post dumps under the posts table's names, with the creation day as a timestamp."""
    return normalize.normalize_posts(_raw(spark, data_dir, "post_fetches"))


def fill_post_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author 'Deleted' when missing and an empty body when missing, per fetched row."""
    p = _raw(spark, data_dir, "post_fetches")
    return p.select("id", "fetched_at", X.fill_author(F.col("author")).alias("author"),
                    X.fill_body(F.col("selftext")).alias("body"))


def combine_title_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's text per fetched row: the title, a newline and the body."""
    p = _raw(spark, data_dir, "post_fetches")
    return p.select("id", "fetched_at", X.combine_title_body(F.col("title"), F.col("selftext")).alias("title_body"))


def tag_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The currency each fetched post mentions, first matching rule wins."""
    p = _raw(spark, data_dir, "post_fetches")
    return p.select("id", "fetched_at", X.tag_currency(F.col("title"), F.col("selftext")).alias("currency"))


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched rows whose title contains a tracked keyword, ignoring case."""
    p = _raw(spark, data_dir, "post_fetches")
    return filters.filter_keywords(p.select("id", "fetched_at", "title"), X.DEFAULT_KEYWORDS)


def filter_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched rows created within the last six thirty-day months before the run time."""
    p = _raw(spark, data_dir, "post_fetches")
    return filters.filter_recent(p.select("id", "fetched_at", "created_utc"), AS_OF, RECENT_MONTHS)


def filter_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched rows created on the dashboard's days, the whole last day included."""
    p = _raw(spark, data_dir, "post_fetches")
    return filters.filter_day_range(p.select("id", "fetched_at", "created_utc"),
                                    SUMMARY_START_DAY, SUMMARY_END_DAY, "created_utc")


def filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed candle rows of the tracked symbols from their start day on."""
    rows = normalize_candles(spark, data_dir)
    return filters.filter_since(rows, TRACKED_SYMBOLS, TRACKED_SINCE).select(
        "response_id", "item", "symbol", "open_time", "close")


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles between two inclusive time bounds."""
    c = _candles(spark, data_dir).select("symbol", "open_time", "close")
    return filters.filter_time_range(c, MONTH_RANGE_START, MONTH_RANGE_END, "open_time")


# -------------------------------------------------------------- scalars

def epoch_millis_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle open and close times from epoch milliseconds, milliseconds dropped."""
    rows = read_candle_payloads(spark, data_dir)
    return rows.select("response_id", "item",
                       TM.epoch_millis_to_time(F.col("open_time_ms")).alias("open_time"),
                       TM.epoch_millis_to_time(F.col("close_time_ms")).alias("close_time"))


def to_utc_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation and fetch times of every fetched row truncated to their UTC day."""
    p = _raw(spark, data_dir, "post_fetches")
    return p.select("id", "fetched_at", TM.epoch_seconds_to_day(F.col("created_utc")).alias("created_day"),
                    TM.timestamp_to_day(F.col("fetched_at")).alias("fetched_day"))


def parse_day_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date of every index reading, null when the text is not a real dd-MM-yyyy day."""
    rows = read_index_payloads(spark, data_dir)
    return rows.select("response_id", "item", "timestamp", TM.parse_day_first(F.col("timestamp")).alias("date"))


def add_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year and month partition columns of every candle."""
    c = _candles(spark, data_dir).select("symbol", "open_time")
    return TM.with_year_month(c, "open_time")


def days_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from each market's start date to the run date: the history to request."""
    m = _raw(spark, data_dir, "markets")
    return m.select("symbol", "start_date", TM.days_since(F.col("start_date"), AS_OF).alias("days"))


def gauge_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mean positive score as a gauge: percentage, remainder and sign."""
    return stats.gauge_table(_scored(spark, data_dir))


def signed_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candle metric's correlation with the index as magnitude, remainder and signed percent."""
    return stats.signed_percent_table(correlate_metrics(spark, data_dir))


# --------------------------------------------------------------- ingest

def ingest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest candles, quarantine rejects, check and replace the stored table."""
    from tickermood.plans import jobs
    return jobs.run_ingest_candles(spark, data_dir).select(*CANDLE_COLS)


def candle_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candle responses and candles that ingestion quarantines, with the reason."""
    return ingest.candle_rejects(_raw(spark, data_dir, "candle_responses"))


def ingest_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest index responses, quarantine bad readings, check and replace the stored index table."""
    from tickermood.plans import jobs
    return jobs.run_ingest_index(spark, data_dir).select(*INDEX_COLS)


def index_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index responses and readings that ingestion rejects, with the reason."""
    return ingest.index_rejects(_raw(spark, data_dir, "index_responses"))


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest post dumps under each forum's settings, check and replace the stored posts table."""
    from tickermood.plans import jobs
    return jobs.run_ingest_posts(spark, data_dir, AS_OF).select(*POST_COLS)


def merge_post_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every fetched copy into the stored post state: newest copy, fetch count, first fetch."""
    from tickermood.plans import jobs
    return jobs.run_merge_post_fetches(spark, data_dir)


def newest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed forum's newest posts up to its limit, with their rank."""
    state = dedupe.latest_fetch_per_post(_raw(spark, data_dir, "post_fetches"))
    top = ingest.newest_posts(state, _raw(spark, data_dir, "forum_feeds"))
    return top.select("id", "subreddit", "created_utc", F.col("rank").cast("int").alias("rank"))


def dedupe_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fetched row per exact title: earliest day, then smallest id, then latest fetch."""
    rows = normalize.normalize_posts(_raw(spark, data_dir, "post_fetches"))
    return dedupe.dedupe_titles(rows).select("title", "post_id", "date", "fetched_at", "score")


def latest_index_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 464 latest daily index readings."""
    idx = _index(spark, data_dir).select("date", "value", "classification")
    return ranking.latest_rows(idx, "date", LATEST_INDEX_DAYS)


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index in date order with each reading's position."""
    idx = _index(spark, data_dir).select("date", "value", "classification")
    return ranking.sort_by_time(idx, "date")


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index readings given the stored index schema: typed columns and a null JSON column."""
    rows = read_index_payloads(spark, data_dir)
    quality.require_columns(rows, ["timestamp", "value", "value_classification"], "index readings")
    shaped = rows.select(TM.parse_day_first(F.col("timestamp")).alias("date"), F.col("value"),
                         F.col("value_classification").alias("classification"))
    return quality.conform_schema(TM.with_year_month(shaped, "date"), INDEX_DECLARED_SPEC)


def check_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A column-by-column report on the typed candle rows: present, required, nulls, ok."""
    return quality.check_table(normalize_candles(spark, data_dir), CANDLES_DECLARED_SPEC)


# ----------------------------------------------------------- analytics

def join_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candle paired with the index reading of its close day."""
    return joins.join_on_day(_candles(spark, data_dir), _index(spark, data_dir))


def correlate_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the Pearson correlation of the close with the index."""
    return stats.correlate_pair(_candles(spark, data_dir), _index(spark, data_dir))


def correlate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the correlation of open, high, low, close and volume with the index."""
    return stats.correlate_metrics(_candles(spark, data_dir), _index(spark, data_dir))


def resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly mean index value, labelled by the month's last day."""
    return stats.resample_mean(_index(spark, data_dir), "value", "date", "month")


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume per whole-number price level and its share, per symbol, over 2024."""
    c = filters.filter_time_range(_candles(spark, data_dir), CHART_START, CHART_END, "open_time")
    return stats.volume_profile(c).select("symbol", "bin", "volume", "pct")


def index_range_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean index value over the dashboard's days."""
    return stats.index_range_mean(_index(spark, data_dir), SUMMARY_START_DAY, SUMMARY_END_DAY)


def sentiment_range_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean of the daily positive-score means over the dashboard's days."""
    return stats.sentiment_range_mean(_scored(spark, data_dir), SUMMARY_START_DAY, SUMMARY_END_DAY)


def scale_to_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's close, times 100 when every close is a fraction."""
    c = _candles(spark, data_dir).select("symbol", "open_time", "close")
    return stats.scale_to_percent(c, "close", ["symbol"], "value").select("symbol", "open_time", "value")


def sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily positive score per currency, in percent."""
    return stats.sentiment_timeline(_scored(spark, data_dir))


def daily_sentiment_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily positive score over all posts, in percent: the dashboard's sentiment panel."""
    return stats.daily_sentiment_percent(_scored(spark, data_dir))


def sentiment_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean positive score per currency and day, month and year."""
    return stats.sentiment_by_period(_scored(spark, data_dir))


def market_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the daily panel: each candle with its return, index reading and posts."""
    from tickermood.plans import jobs
    panel = panels.market_panel(_candles(spark, data_dir), _index(spark, data_dir), _scored(spark, data_dir))
    t = tables.VersionedTable(spark, S.table_path(spark, data_dir, "market_panel"), panel.schema, jobs.PARTS)
    return t.read(t.write(panel)).select(*panel.columns)


def mood_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the mood index and forum sentiment lead or follow each symbol's daily returns."""
    return panels.mood_lead_lag(_candles(spark, data_dir), _index(spark, data_dir), _scored(spark, data_dir))


def rollup_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly candles for charts over longer ranges."""
    return panels.rollup_candles(_candles(spark, data_dir))


def predict_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each close rises by the next day, predicted for the last fifth of all days.
    How often that is right is stored as ``direction_accuracy`` and logged."""
    from tickermood.operators.direction import predict_direction as predict
    panel = panels.market_panel(_candles(spark, data_dir), _index(spark, data_dir), _scored(spark, data_dir))
    found, accuracy = predict(panel)
    t = tables.VersionedTable(spark, S.table_path(spark, data_dir, "direction_accuracy"), accuracy.schema)
    log.info("next day's direction: %s", t.read(t.write(accuracy)).first())
    return found


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each post is about: one of twenty topics.  The topics' words are stored as
    ``topics``, and their posts and mean positive score by month as ``topic_months``."""
    from tickermood.operators import topics
    posts = dedupe.merge_post_fetches(_raw(spark, data_dir, "post_fetches")).select(
        "id", X.combine_title_body(F.col("title"), F.col("selftext")).alias("text"),
        F.date_trunc("month", F.timestamp_seconds("created_utc")).alias("month"))
    found = S.settled(topics.post_topics(posts))
    scored = sentiment.sentiment_scores(sentiment.score_text(posts, "text"), ("id", "month"))
    for name, report in (("topics", topics.topic_words(found)), ("topic_months", topics.topic_months(found, scored))):
        tables.VersionedTable(spark, S.table_path(spark, data_dir, name), report.schema).write(report)
    return found.select("id", "topic")


def returns_after_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices moved in the 1, 7 and 30 days after days of fear or greed."""
    return trading.returns_after_mood(_candles(spark, data_dir), _index(spark, data_dir))


def risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's volatility, worst fall from a peak, and beta against BTCUSDT."""
    return trading.risk_profile(_candles(spark, data_dir))


def crossover_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """What trading by two moving averages would have returned, for every pair of periods."""
    return trading.crossover_returns(_candles(spark, data_dir))


def price_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five markets whose daily returns follow each symbol's most closely."""
    return trading.price_peers(_candles(spark, data_dir))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days missing from every saved candle response, so that they can be fetched again."""
    return quality.candle_gaps(read_candle_payloads(spark, data_dir))


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candle's previous close in its series."""
    c = _candles(spark, data_dir).select("symbol", "open_time", "close")
    return indicators.previous_close(c)


def classify_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candle's up flag (against the previous close) and hollow flag (against its open)."""
    c = _candles(spark, data_dir).select("symbol", "open_time", "open", "close")
    return indicators.classify_candles(c).select(
        "symbol", "open_time", "is_up", "is_hollow")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10-, 20- and 30-row trailing means of the close per symbol."""
    c = _candles(spark, data_dir).select("symbol", "open_time", "close")
    return indicators.moving_averages(c).select(
        "symbol", "open_time", "ma_10", "ma_20", "ma_30")


def volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candle's share of its symbol's total volume, in percent."""
    c = _candles(spark, data_dir).select("symbol", "open_time", "volume")
    return indicators.volume_share(c).select("symbol", "open_time", "volume_pct")


def candle_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candle chart's table over 2024: previous close, flags, volume share, moving averages.
    The volume profile over the same days is stored as ``chart_volume_profile``."""
    table, profile = indicators.candle_indicators(_candles(spark, data_dir), CHART_START, CHART_END)
    tables.VersionedTable(spark, S.table_path(spark, data_dir, "chart_volume_profile"), profile.schema).write(profile)
    return table


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures: correlations, and the index and sentiment means over the dashboard's days."""
    return stats.market_summary(_candles(spark, data_dir), _index(spark, data_dir), _scored(spark, data_dir),
                                SUMMARY_START_DAY, SUMMARY_END_DAY)


# ------------------------------------------------------------ sentiment

def _post_texts(spark, data_dir) -> DataFrame:
    p = _raw(spark, data_dir, "post_fetches")
    return p.select("id", "fetched_at", X.combine_title_body(F.col("title"), F.col("selftext")).alias("text"))


def score_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """A label and confidence for every fetched post's text from the stand-in classifier."""
    scored = sentiment.score_text(_post_texts(spark, data_dir), "text")
    return scored.select("id", "fetched_at", "label", "confidence")


def score_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every fetched post's text, store the labels and report how many rows failed."""
    from pyspark.sql import types as T
    scored = sentiment.score_text(_post_texts(spark, data_dir), "text").select(
        "id", "fetched_at", "label", "confidence", "failed")
    observed, obs = sentiment.observe_failures(scored)
    t = tables.VersionedTable(spark, S.table_path(spark, data_dir, "scored_texts"), T.StructType(
        [scored.schema[c] for c in scored.columns]))
    version = t.write(observed)
    sentiment.report_failures(obs, "scored_texts")
    return t.read(version)


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment name and positive and negative scores of every fetched post's text."""
    scored = sentiment.score_text(_post_texts(spark, data_dir), "text")
    return sentiment.sentiment_scores(scored, ["id", "fetched_at"])


def enrich_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every post and replace the stored scored posts table, reporting failures."""
    from tickermood.plans import jobs
    return jobs.run_enrich_sentiment(spark, data_dir, AS_OF).select(*SCORED_COLS)


# ------------------------------------------------------------ forecasting

def _series(spark, data_dir) -> DataFrame:
    from tickermood.plans.forecasting import price_series
    return price_series(_candles(spark, data_dir))


def prepare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast input per symbol: close time as ds and close as y."""
    from tickermood.operators.forecast import spark_ops as FO
    return FO.prepare_series(_candles(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily series split in time order into its first 80% and the rest."""
    return indicators.chronological_split(_series(spark, data_dir)).select(
        "symbol", "ds", "y", "split")


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' times plus its forecast horizon of further daily steps."""
    from tickermood.operators.forecast import spark_ops as FO
    return FO.future_frame(_series(spark, data_dir))


def fit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of fitted model coefficients per symbol, default prior scales."""
    from tickermood.operators.forecast import spark_ops as FO
    return FO.fit_forecast(_series(spark, data_dir)).select("symbol", *FO.PUBLIC_MODEL_COLUMNS)


def predict_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions with an 80% band for every history and future time of each symbol."""
    from tickermood.operators.forecast import spark_ops as FO
    series = _series(spark, data_dir)
    return FO.predict_forecast(FO.fit_forecast(series), FO.future_frame(series), series)


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-origin backtest predictions of each symbol's training rows.  Series too short
    for a fold are stored as ``backtest_remarks`` and counted in the log."""
    from tickermood.operators.forecast import spark_ops as FO
    from tickermood.plans.forecasting import training_rows
    from tickermood.plans import jobs
    train = training_rows(_series(spark, data_dir))
    short = FO.series_without_folds(train).withColumn("remark", F.lit("too short for a backtest fold"))
    jobs.store_remarks(spark, data_dir, short, "backtest_remarks")
    return FO.backtest(train)


def tune_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tuning trial's loss per symbol and the chosen prior scales."""
    from tickermood.operators.forecast import spark_ops as FO
    from tickermood.plans.forecasting import training_rows
    return FO.tune_forecast(training_rows(_series(spark, data_dir)))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's forecast error on the days after its training rows, beside that of the last close."""
    from tickermood.plans import forecasting
    return forecasting.forecast_accuracy(_series(spark, data_dir))


def linear_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A least-squares straight-line forecast per symbol."""
    from tickermood.operators.forecast import spark_ops as FO
    series = _series(spark, data_dir)
    return FO.linear_trend_fit(series, FO.future_frame(series))


def forecast_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, fit and predict every symbol and replace the stored forecast table."""
    from tickermood.plans import jobs
    return jobs.run_forecast_prices(spark, data_dir).select(
        "symbol", "ds", "y", "yhat", "yhat_lower", "yhat_upper", "year", "month")


def forecast_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast with exactly thirty daily steps past each series' history."""
    from tickermood.plans import jobs
    return jobs.run_forecast_prices(spark, data_dir, periods=30, table_name="forecast_30_days").select(
        "symbol", "ds", "y", "yhat", "yhat_lower", "yhat_upper", "year", "month")


def split_history_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast split into history rows (actuals) and future rows (predictions)."""
    from tickermood.plans.forecasting import split_history_future as split
    return split(forecast_prices(spark, data_dir))


# ------------------------------------------------------------------ tables

def _fresh_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """A folder of this run's own under the storage root."""
    import uuid
    return S.table_path(spark, data_dir, f"{name}/{uuid.uuid4().hex}")


def scan_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index partitioned by year and month, then read back November and
    December 2024 only (partition folders outside them are never listed)."""
    idx = _index(spark, data_dir).select(*INDEX_COLS)
    path = _fresh_folder(spark, data_dir, "index_by_month")
    tables.write_partitioned(idx, path)
    return tables.scan_partitioned(spark, path, SENTIMENT_INDEX, years=[2024], months=[11, 12]).select(*INDEX_COLS)


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the posts table twice to the same partitioned folder; the second write
    replaces the first.  Both writes take the posts from disk, so these are ingested once."""
    posts = _posts(spark, data_dir).select(*POST_COLS).persist(StorageLevel.DISK_ONLY)
    path = _fresh_folder(spark, data_dir, "posts_by_month")
    try:
        tables.write_partitioned(posts, path)
        tables.write_partitioned(posts, path)
    finally:
        posts.unpersist()
    return tables.scan_partitioned(spark, path, POSTS).select(*POST_COLS)


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the candles as a named table, then replace it with the BTCUSDT rows only."""
    candles = _candles(spark, data_dir).select(*CANDLE_COLS)
    name = S.table_name(spark, data_dir, "candles_named")
    t = tables.VersionedTable(spark, S.table_path(spark, data_dir, "candles_named"), CANDLES, ("year", "month"))
    tables.replace_table(candles, name, t)
    tables.replace_table(spark.table(name).where(F.col("symbol") == "BTCUSDT"), name, t)
    return tables.scan_table(spark, name).select(*CANDLE_COLS)


def rewrite_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the posts as a named table, then enrich it with sentiment under the same name."""
    posts = _posts(spark, data_dir).select(*POST_COLS)
    name = S.table_name(spark, data_dir, "posts_named")
    t = tables.VersionedTable(spark, S.table_path(spark, data_dir, "posts_named"), None, ("year", "month"))
    tables.replace_table(posts, name, t)

    def enrich(df: DataFrame) -> DataFrame:
        return sentiment.enrich_with_sentiment(df.select(*POST_COLS)).select(*SCORED_COLS)

    tables.rewrite_in_place(spark, name, t, enrich)
    return tables.scan_table(spark, name).select(*SCORED_COLS)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole daily refresh and report each stored table's row count."""
    from tickermood.plans import jobs
    return jobs.daily_refresh(spark, data_dir, AS_OF)


# --------------------------------------------------------------- streaming

def stream_candle_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the candle responses into the candles table and return it."""
    from tickermood.streaming import upserts
    return upserts.stream_candle_upserts(spark, data_dir)


def stream_index_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the index responses into the index table and return it."""
    from tickermood.streaming import upserts
    return upserts.stream_index_upserts(spark, data_dir)


def stream_post_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the post dumps into the posts table and return it."""
    from tickermood.streaming import upserts
    return upserts.stream_post_ingest(spark, data_dir, AS_OF)


def stream_post_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the post dumps into the scored posts table and return it."""
    from tickermood.streaming import upserts
    return upserts.stream_post_scoring(spark, data_dir, AS_OF)
