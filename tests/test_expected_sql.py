"""Every query that SQL can state, compared with its expected-result SQL on the same
raw tables: the regular sample and the sample with nulls, repeated rows and
repeated keys."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tickermood.plans import expected_sql as R
from tickermood.plans import runs

CASES = [
    ("read_candle_payloads", R.READ_CANDLE_PAYLOADS),
    ("normalize_candles", R.NORMALIZED_CANDLES),
    ("epoch_millis_to_time", R.EPOCH_MILLIS_TO_TIME),
    ("filter_since", R.CANDLES_SINCE),
    ("candle_rejects", R.CANDLE_REJECTS),
    ("ingest_candles", R.INGESTED_CANDLES),
    ("add_year_month", R.CANDLE_YEAR_MONTH),
    ("filter_time_range", R.CANDLES_IN_MARCH),
    ("check_table", R.CANDLE_CHECK),
    ("candle_gaps", R.CANDLE_GAPS),
    ("sentiment_by_period", R.SENTIMENT_BY_PERIOD),
    ("market_panel", R.MARKET_PANEL),
    ("mood_lead_lag", R.MOOD_LEAD_LAG),
    ("rollup_candles", R.ROLLED_UP_CANDLES),
    ("returns_after_mood", R.RETURNS_AFTER_MOOD),
    ("risk_profile", R.RISK_PROFILES),
    ("crossover_returns", R.CROSSOVER_RETURNS),
    ("price_peers", R.PRICE_PEERS),
    ("read_index_payloads", R.READ_INDEX_PAYLOADS),
    ("normalize_index", R.NORMALIZED_INDEX),
    ("parse_day_first", R.DAY_FIRST_DATES),
    ("index_rejects", R.INDEX_REJECTS),
    ("conform_schema", R.CONFORMED_INDEX_ROWS),
    ("ingest_index", R.INGESTED_INDEX),
    ("latest_index_days", R.LATEST_464_READINGS),
    ("sort_by_time", R.INDEX_IN_ORDER),
    ("resample_mean", R.MONTHLY_INDEX_MEANS),
    ("index_range_mean", R.INDEX_WEEK_MEAN),
    ("scan_partitioned", R.INDEX_NOV_DEC_2024),
    ("days_since", R.DAYS_SINCE_START),
    ("join_on_day", R.DAY_PAIRS),
    ("correlate_pair", R.CLOSE_INDEX_CORRELATION),
    ("correlate_metrics", R.METRIC_CORRELATIONS),
    ("signed_percent", R.CORRELATION_PERCENTS),
    ("previous_close", R.PREVIOUS_CLOSES),
    ("classify_candles", R.CANDLE_FLAGS),
    ("moving_averages", R.CLOSE_MOVING_AVERAGES),
    ("volume_share", R.VOLUME_SHARES),
    ("candle_indicators", R.CHART_TABLE_2024),
    ("volume_profile", R.VOLUME_PROFILE_2024),
    ("scale_to_percent", R.CLOSES_AS_PERCENT),
    ("prepare_series", R.PRICE_SERIES),
    ("chronological_split", R.TRAIN_TEST_SPLIT),
    ("future_frame", R.FUTURE_TIMES),
    ("linear_trend_fit", R.STRAIGHT_LINE_FORECAST),
    ("filter_keywords", R.POSTS_RAW_KEYWORDS),
    ("filter_recent", R.POSTS_LAST_180_DAYS),
    ("filter_day_range", R.POSTS_LAST_WEEK_OF_2024),
    ("tag_currency", R.POST_CURRENCY_TAGS),
    ("fill_post_defaults", R.POST_DEFAULTS),
    ("combine_title_body", R.POST_TEXTS),
    ("to_utc_day", R.POST_DAYS),
    ("normalize_posts", R.POST_ROWS_NORMALIZED),
    ("read_post_payloads", R.COINCHAT_DUMPS),
    ("dedupe_titles", R.FIRST_POST_PER_TITLE),
    ("merge_post_fetches", R.POST_STATE),
    ("newest_posts", R.NEWEST_PER_FORUM),
    ("ingest_posts", R.INGESTED_POSTS),
    ("write_partitioned", R.INGESTED_POSTS),
    ("score_text", R.TEXT_LABELS),
    ("score_with_fallback", R.TEXT_LABELS_WITH_FAILURES),
    ("sentiment_scores", R.TEXT_SENTIMENTS),
    ("enrich_sentiment", R.SCORED_POSTS),
    ("rewrite_in_place", R.SCORED_POSTS),
    ("sentiment_range_mean", R.SENTIMENT_WEEK_MEAN),
    ("gauge_percent", R.SENTIMENT_GAUGES),
    ("sentiment_timeline", R.CURRENCY_SENTIMENT_DAYS),
    ("daily_sentiment_percent", R.DAILY_SENTIMENT_PERCENT),
    ("market_summary", R.HEADLINE_FIGURES),
    ("replace_table", R.INGESTED_CANDLES + "\nWHERE symbol = 'BTCUSDT'"),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, small_dir, name, sql):
    assert_same_rows(getattr(runs, name)(spark, small_dir), sql, small_dir)


ODD_CASES = [c for c in CASES if c[0] not in {"write_partitioned", "rewrite_in_place", "replace_table"}]


@pytest.mark.parametrize("name,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(runs, name)(spark, odd_dir), sql, odd_dir)
