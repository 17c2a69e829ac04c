"""Expected-result SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant computes one query's result from the raw tables, registered as
views under their own names (``candle_responses``, ``markets``,
``index_responses``, ``post_fetches``, ``forum_feeds``); tests compare the
Spark queries with them.  Shared steps are spelled once as CTE fragments.

Two DuckDB differences are bridged here: its ``lower`` maps U+0130 (capital I
with dot) to a plain ``i`` while full Unicode lower-casing gives ``i`` plus a
combining dot, and its ``strptime`` accepts unpadded days.
"""

from __future__ import annotations

AS_OF_EPOCH = 1735689600  # 2025-01-01 00:00:00 UTC

# Unicode lower-casing as Java and Python do it (full mapping of U+0130).
_LOWER = "lower(replace({x}, chr(304), 'i' || chr(775)))"


def _lower(x: str) -> str:
    return _LOWER.format(x=x)


# ------------------------------------------------------------------ candles

CANDLE_ARRAYS = """
candle_resp AS (
  SELECT response_id, symbol, requested_at, payload
  FROM candle_responses
  WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'
    AND len(list_filter(json_extract(payload, '$[*]'), lambda e: json_type(e) <> 'ARRAY')) = 0
),
candle_items AS (
  SELECT response_id, symbol, requested_at, payload,
         unnest(range(json_array_length(payload)::BIGINT)) AS item
  FROM candle_resp
),
candle_rows AS (
  SELECT response_id, symbol, requested_at, item::INTEGER AS item,
         json_extract(payload, '$[' || item || ']') AS a
  FROM candle_items
),
payload_rows AS (
  SELECT response_id, symbol, requested_at, item,
         TRY_CAST(json_extract_string(a, '$[0]') AS BIGINT) AS open_time_ms,
         json_extract_string(a, '$[1]') AS open,
         json_extract_string(a, '$[2]') AS high,
         json_extract_string(a, '$[3]') AS low,
         json_extract_string(a, '$[4]') AS close,
         json_extract_string(a, '$[5]') AS volume,
         TRY_CAST(json_extract_string(a, '$[6]') AS BIGINT) AS close_time_ms,
         json_extract_string(a, '$[7]') AS quote_volume,
         TRY_CAST(json_extract_string(a, '$[8]') AS BIGINT) AS trade_count,
         json_extract_string(a, '$[9]') AS taker_buy_base_volume,
         json_extract_string(a, '$[10]') AS taker_buy_quote_volume
  FROM candle_rows
)"""


def _finite(x: str) -> str:
    return f"CASE WHEN isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END"


TYPED_CANDLES = CANDLE_ARRAYS + f""",
typed_rows AS (
  SELECT response_id, item, symbol, requested_at,
         to_timestamp(open_time_ms // 1000) AS open_time,
         to_timestamp(close_time_ms // 1000) AS close_time,
         {_finite('open')} AS open, {_finite('high')} AS high, {_finite('low')} AS low,
         {_finite('close')} AS close, {_finite('volume')} AS volume,
         {_finite('quote_volume')} AS quote_volume, trade_count,
         {_finite('taker_buy_base_volume')} AS taker_buy_base_volume,
         {_finite('taker_buy_quote_volume')} AS taker_buy_quote_volume
  FROM payload_rows
)"""

CANDLES = "WITH " + TYPED_CANDLES + """,
starts AS (
  SELECT upper(trim(symbol)) AS symbol, min(TRY_CAST(trim(start_date) AS DATE)) AS start_d
  FROM markets GROUP BY 1
),
candle_kept AS (
  SELECT t.*, upper(trim(t.symbol)) AS usym
  FROM typed_rows t LEFT JOIN starts s ON upper(trim(t.symbol)) = s.symbol
  WHERE t.open_time IS NOT NULL AND t.close_time IS NOT NULL AND t.open IS NOT NULL
    AND (s.start_d IS NULL OR epoch(t.open_time) >= epoch(s.start_d::TIMESTAMP))
),
candles AS (
  SELECT usym AS symbol, open_time, close_time, open, high, low, close, volume, quote_volume,
         trade_count, taker_buy_base_volume, taker_buy_quote_volume,
         year(open_time AT TIME ZONE 'UTC')::INTEGER AS year,
         month(open_time AT TIME ZONE 'UTC')::INTEGER AS month
  FROM candle_kept
  QUALIFY row_number() OVER (PARTITION BY usym, open_time
                             ORDER BY requested_at DESC, response_id DESC, item DESC) = 1
)"""

READ_CANDLE_PAYLOADS = "WITH " + CANDLE_ARRAYS + """
SELECT response_id, symbol, requested_at, item, open_time_ms, open, high, low, close, volume,
       close_time_ms, quote_volume, trade_count, taker_buy_base_volume, taker_buy_quote_volume
FROM payload_rows"""

NORMALIZED_CANDLES = "WITH " + TYPED_CANDLES + """
SELECT response_id, item, symbol, open_time, close_time, open, high, low, close, volume,
       quote_volume, trade_count, taker_buy_base_volume, taker_buy_quote_volume
FROM typed_rows"""

EPOCH_MILLIS_TO_TIME = "WITH " + TYPED_CANDLES + """
SELECT response_id, item, open_time, close_time FROM typed_rows"""

CANDLES_SINCE = "WITH " + TYPED_CANDLES + """
SELECT response_id, item, symbol, open_time, close
FROM typed_rows
WHERE upper(trim(symbol)) IN ('BTCUSDT', 'ETHUSDT')
  AND epoch(open_time) >= epoch(TIMESTAMP '2023-07-01 00:00:00')"""

CANDLE_REJECTS = "WITH " + TYPED_CANDLES + """
SELECT response_id, NULL::INTEGER AS item, 'payload' AS reason, symbol, requested_at
FROM candle_responses
WHERE response_id NOT IN (SELECT response_id FROM candle_resp)
UNION ALL
SELECT response_id, item, 'candle' AS reason, symbol, requested_at
FROM typed_rows
WHERE open_time IS NULL OR close_time IS NULL OR open IS NULL"""

INGESTED_CANDLES = CANDLES + """
SELECT * FROM candles"""

CANDLE_YEAR_MONTH = CANDLES + """
SELECT symbol, open_time, year, month FROM candles"""

CANDLES_IN_MARCH = CANDLES + """
SELECT symbol, open_time, close FROM candles
WHERE epoch(open_time) BETWEEN epoch(TIMESTAMP '2024-03-01') AND epoch(TIMESTAMP '2024-03-31')"""

CANDLE_CHECK = "WITH " + TYPED_CANDLES + """,
stats AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE symbol IS NULL) AS symbol,
         count(*) FILTER (WHERE open_time IS NULL) AS open_time,
         count(*) FILTER (WHERE close_time IS NULL) AS close_time,
         count(*) FILTER (WHERE open IS NULL) AS open,
         count(*) FILTER (WHERE high IS NULL) AS high,
         count(*) FILTER (WHERE low IS NULL) AS low,
         count(*) FILTER (WHERE close IS NULL) AS close,
         count(*) FILTER (WHERE volume IS NULL) AS volume,
         count(*) FILTER (WHERE quote_volume IS NULL) AS quote_volume,
         count(*) FILTER (WHERE trade_count IS NULL) AS trade_count,
         count(*) FILTER (WHERE taker_buy_base_volume IS NULL) AS taker_buy_base_volume,
         count(*) FILTER (WHERE taker_buy_quote_volume IS NULL) AS taker_buy_quote_volume
  FROM typed_rows
),
cols AS (
  SELECT * FROM (VALUES ('symbol', true), ('open_time', true), ('close_time', true), ('open', true),
    ('high', false), ('low', false), ('close', false), ('volume', false), ('quote_volume', false),
    ('trade_count', false), ('taker_buy_base_volume', false), ('taker_buy_quote_volume', false)) AS v(column_name, required)
),
nulls AS (
  UNPIVOT (SELECT * EXCLUDE (n) FROM stats) ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT c.column_name, (nl.column_name IS NOT NULL) AS present, c.required, s.n AS row_count,
       coalesce(nl.null_count, 0)::BIGINT AS null_count,
       (nl.column_name IS NOT NULL AND s.n > 0 AND (NOT c.required OR coalesce(nl.null_count, 0) = 0)) AS ok
FROM cols c CROSS JOIN stats s LEFT JOIN nulls nl ON nl.column_name = c.column_name"""

# -------------------------------------------------------------------- index

INDEX_READINGS = """
index_elems AS (
  SELECT response_id, requested_at, payload,
         unnest(range(json_array_length(payload, '$.data')::BIGINT)) AS item
  FROM index_responses
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.data') = 'ARRAY'
),
index_rows AS (
  SELECT response_id, requested_at, item::INTEGER AS item,
         json_extract_string(payload, '$.data[' || item || '].value') AS value,
         json_extract_string(payload, '$.data[' || item || '].value_classification') AS value_classification,
         json_extract_string(payload, '$.data[' || item || '].timestamp') AS "timestamp",
         json_extract_string(payload, '$.data[' || item || '].time_until_update') AS time_until_update
  FROM index_elems
),
typed_readings AS (
  SELECT response_id, item, requested_at, "timestamp",
         CASE WHEN regexp_full_match("timestamp", '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN try_strptime("timestamp", '%d-%m-%Y') AT TIME ZONE 'UTC' END AS date,
         CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS INTEGER) END AS value,
         value_classification AS classification
  FROM index_rows
)"""

INDEX = "WITH " + INDEX_READINGS + """,
idx AS (
  SELECT date, value, classification,
         year(date AT TIME ZONE 'UTC')::INTEGER AS year, month(date AT TIME ZONE 'UTC')::INTEGER AS month
  FROM typed_readings WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY requested_at DESC, response_id DESC, item DESC) = 1
)"""

READ_INDEX_PAYLOADS = "WITH " + INDEX_READINGS + """
SELECT response_id, requested_at, item, value, value_classification, "timestamp", time_until_update
FROM index_rows"""

NORMALIZED_INDEX = "WITH " + INDEX_READINGS + """
SELECT response_id, item, requested_at, date, value, classification FROM typed_readings"""

DAY_FIRST_DATES = "WITH " + INDEX_READINGS + """
SELECT response_id, item, "timestamp", date FROM typed_readings"""

INDEX_REJECTS = "WITH " + INDEX_READINGS + """
SELECT response_id, NULL::INTEGER AS item, 'response' AS reason, requested_at
FROM index_responses
WHERE NOT (json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.data') = 'ARRAY')
   OR json_extract_string(payload, '$.metadata.error') IS NOT NULL
UNION ALL
SELECT response_id, item, 'date' AS reason, requested_at FROM typed_readings WHERE date IS NULL"""

CONFORMED_INDEX_ROWS = "WITH " + INDEX_READINGS + """
SELECT date, value, classification,
       year(date AT TIME ZONE 'UTC')::INTEGER AS year, month(date AT TIME ZONE 'UTC')::INTEGER AS month,
       NULL::VARCHAR AS event_properties
FROM typed_readings"""

INGESTED_INDEX = INDEX + """
SELECT * FROM idx"""

LATEST_464_READINGS = INDEX + """
SELECT date, value, classification FROM idx ORDER BY date DESC LIMIT 464"""

INDEX_IN_ORDER = INDEX + """
SELECT row_number() OVER (ORDER BY date) AS pos, date, value, classification FROM idx"""

MONTHLY_INDEX_MEANS = INDEX + """
SELECT (last_day(date AT TIME ZONE 'UTC')::TIMESTAMP AT TIME ZONE 'UTC') AS period, avg(value) AS mean_value
FROM idx GROUP BY 1 HAVING count(value) > 0"""

INDEX_WEEK_MEAN = INDEX + """
SELECT avg(value) AS mean_value, count(value) AS n_readings
FROM idx
WHERE epoch(date) >= epoch(TIMESTAMP '2024-12-24') AND epoch(date) < epoch(TIMESTAMP '2025-01-01')
HAVING count(value) > 0"""

INDEX_NOV_DEC_2024 = INDEX + """
SELECT date, value, classification, year, month FROM idx WHERE year = 2024 AND month IN (11, 12)"""

DAYS_SINCE_START = f"""
SELECT symbol, start_date,
       date_diff('day', TRY_CAST(trim(start_date) AS DATE), DATE '2025-01-01')::INTEGER AS days
FROM markets"""

# ------------------------------------------------------------ candle x index

CANDLES_AND_INDEX = CANDLES + ",\n" + INDEX[len("WITH "):] + """,
paired AS (
  SELECT c.symbol, c.open_time, to_timestamp(floor(epoch(c.close_time) / 86400) * 86400) AS day,
         c.open, c.high, c.low, c.close, c.volume, i.value
  FROM candles c JOIN idx i ON floor(epoch(c.close_time) / 86400) * 86400 = epoch(i.date)
)"""

DAY_PAIRS = CANDLES_AND_INDEX + """
SELECT symbol, open_time, day, close, value FROM paired"""


def _corr(x: str) -> str:
    return (f"CASE WHEN regr_count({x}, value) >= 2 AND NOT isnan(corr({x}, value)) "
            f"THEN corr({x}, value) END")


CLOSE_INDEX_CORRELATION = CANDLES_AND_INDEX + f"""
SELECT symbol, {_corr('close')} AS r, regr_count(close, value)::BIGINT AS n_pairs
FROM paired GROUP BY symbol"""

METRIC_INDEX_CORRELATIONS = CANDLES_AND_INDEX + f""",
wide AS (
  SELECT symbol, {_corr('open')} AS open, {_corr('high')} AS high, {_corr('low')} AS low,
         {_corr('close')} AS close, {_corr('volume')} AS volume
  FROM paired GROUP BY symbol
),
long AS (
  SELECT symbol, 'open' AS metric, open AS r FROM wide
  UNION ALL SELECT symbol, 'high', high FROM wide
  UNION ALL SELECT symbol, 'low', low FROM wide
  UNION ALL SELECT symbol, 'close', close FROM wide
  UNION ALL SELECT symbol, 'volume', volume FROM wide
)"""

METRIC_CORRELATIONS = METRIC_INDEX_CORRELATIONS + """
SELECT symbol, metric, r FROM long"""

CORRELATION_PERCENTS = METRIC_INDEX_CORRELATIONS + """
SELECT symbol, metric, abs(r) * 100 AS magnitude, 100 - abs(r) * 100 AS rest, r * 100 AS signed,
       r >= 0 AS positive
FROM long"""

# ------------------------------------------------------------ candle windows

PREVIOUS_CLOSES = CANDLES + """
SELECT symbol, open_time, close, lag(close) OVER (PARTITION BY symbol ORDER BY open_time) AS prev_close
FROM candles"""

CANDLE_FLAGS = CANDLES + """
SELECT symbol, open_time,
       coalesce(close > lag(close) OVER (PARTITION BY symbol ORDER BY open_time), false) AS is_up,
       coalesce(close > open, false) AS is_hollow
FROM candles"""


def _ma(n: int) -> str:
    w = f"OVER (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count(close) {w} = {n} THEN avg(close) {w} END AS ma_{n}"


CLOSE_MOVING_AVERAGES = CANDLES + f"""
SELECT symbol, open_time, {_ma(10)}, {_ma(20)}, {_ma(30)} FROM candles"""

VOLUME_SHARES = CANDLES + """
SELECT symbol, open_time,
       CASE WHEN sum(volume) OVER (PARTITION BY symbol) <> 0
            THEN volume * 100 / sum(volume) OVER (PARTITION BY symbol) END AS volume_pct
FROM candles"""

CANDLES_2024 = CANDLES + """,
chart AS (
  SELECT * FROM candles
  WHERE epoch(open_time) BETWEEN epoch(TIMESTAMP '2024-01-01') AND epoch(TIMESTAMP '2024-12-31')
)"""

CHART_TABLE_2024 = CANDLES_2024 + f"""
SELECT symbol, open_time, open, close, volume,
       lag(close) OVER (PARTITION BY symbol ORDER BY open_time) AS prev_close,
       coalesce(close > lag(close) OVER (PARTITION BY symbol ORDER BY open_time), false) AS is_up,
       coalesce(close > open, false) AS is_hollow,
       CASE WHEN sum(volume) OVER (PARTITION BY symbol) <> 0
            THEN volume * 100 / sum(volume) OVER (PARTITION BY symbol) END AS volume_pct,
       {_ma(10)}, {_ma(20)}, {_ma(30)}
FROM chart"""

VOLUME_PROFILE_2024 = CANDLES_2024 + """,
bins AS (
  SELECT symbol, round_even(close, 0) AS bin, sum(volume) AS volume
  FROM chart WHERE close IS NOT NULL GROUP BY 1, 2
)
SELECT symbol, bin, volume,
       CASE WHEN sum(volume) OVER (PARTITION BY symbol) <> 0
            THEN volume * 100 / sum(volume) OVER (PARTITION BY symbol) END AS pct
FROM bins"""

CLOSES_AS_PERCENT = CANDLES + """
SELECT symbol, open_time,
       CASE WHEN bool_and(coalesce(close BETWEEN 0 AND 1, false)) OVER (PARTITION BY symbol)
            THEN close * 100 ELSE close END AS value
FROM candles"""

# ---------------------------------------------------------- forecast inputs

SERIES = CANDLES + """,
series AS (SELECT symbol, close_time AS ds, close AS y FROM candles WHERE close IS NOT NULL)"""

PRICE_SERIES = CANDLES + """
SELECT symbol, close_time AS ds, close AS y FROM candles"""

TRAIN_TEST_SPLIT = SERIES + """
SELECT symbol, ds, y,
       CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY ds)
                 <= floor(count(*) OVER (PARTITION BY symbol) * 0.8) THEN 'train' ELSE 'test' END AS split
FROM series"""

FUTURE_TIMES = SERIES + """,
bounds AS (SELECT symbol, max(ds) AS last_ds, count(*) AS n FROM series GROUP BY symbol)
SELECT symbol, ds, false AS is_future FROM series
UNION ALL
SELECT symbol, last_ds + to_days(k::INTEGER) AS ds, true AS is_future
FROM bounds, range(1, (n - floor(n * 0.8) + 3)::BIGINT + 1) AS r(k)"""

STRAIGHT_LINE_FORECAST = SERIES + """,
bounds AS (SELECT symbol, max(ds) AS last_ds, min(ds) AS first_ds, count(*) AS n FROM series GROUP BY symbol),
times AS (
  SELECT symbol, ds FROM series
  UNION ALL
  SELECT symbol, last_ds + to_days(k::INTEGER) FROM bounds, range(1, (n - floor(n * 0.8) + 3)::BIGINT + 1) AS r(k)
),
pts AS (
  SELECT s.symbol, s.y, (epoch(s.ds) - epoch(b.first_ds)) / 86400.0 AS t
  FROM series s JOIN bounds b USING (symbol)
),
coef AS (
  SELECT symbol, coalesce(regr_slope(y, t), 0) AS b, avg(y) AS ybar, avg(t) AS tbar FROM pts GROUP BY symbol
)
SELECT t.symbol, t.ds, s.y,
       (c.ybar - c.b * c.tbar) + c.b * (epoch(t.ds) - epoch(b.first_ds)) / 86400.0 AS yhat
FROM times t JOIN coef c USING (symbol) JOIN bounds b USING (symbol)
LEFT JOIN series s ON s.symbol = t.symbol AND s.ds = t.ds"""

# -------------------------------------------------------------------- posts

LOWER_TITLE = _lower("title")

POSTS_RAW_KEYWORDS = f"""
SELECT id, fetched_at, title FROM post_fetches
WHERE contains({LOWER_TITLE}, 'bitcoin') OR contains({LOWER_TITLE}, 'btc')"""

POSTS_LAST_180_DAYS = f"""
SELECT id, fetched_at, created_utc FROM post_fetches
WHERE created_utc >= {AS_OF_EPOCH} - 180 * 86400"""

POSTS_LAST_WEEK_OF_2024 = """
SELECT id, fetched_at, created_utc FROM post_fetches
WHERE created_utc >= 1734998400 AND created_utc < 1735689600"""


def _currency(title: str, body: str) -> str:
    def m(x, p):
        return f"coalesce(regexp_matches({x}, '{p}', 'i'), false)"
    return (f"CASE WHEN {m(title, 'bitcoin|btc')} OR {m(body, 'bitcoin|btc')} THEN 'Bitcoin' "
            f"WHEN {m(title, 'ethereum|eth')} OR {m(body, 'ethereum|eth')} THEN 'Ethereum' ELSE 'Other' END")


POST_CURRENCY_TAGS = f"""
SELECT id, fetched_at, {_currency('title', 'selftext')} AS currency FROM post_fetches"""

POST_DEFAULTS = """
SELECT id, fetched_at, coalesce(author, 'Deleted') AS author, coalesce(selftext, '') AS body FROM post_fetches"""

POST_TEXTS = """
SELECT id, fetched_at, CASE WHEN selftext IS NULL THEN title ELSE title || chr(10) || selftext END AS title_body
FROM post_fetches"""

POST_DAYS = """
SELECT id, fetched_at, to_timestamp(floor(created_utc / 86400) * 86400) AS created_day,
       to_timestamp(floor(epoch(fetched_at) / 86400) * 86400) AS fetched_day
FROM post_fetches"""

POST_ROWS_NORMALIZED = """
SELECT id AS post_id, fetched_at, author, title, selftext AS body, score, num_comments AS comment_count,
       upvote_ratio, url, to_timestamp(floor(created_utc / 86400) * 86400) AS date
FROM post_fetches"""

COINCHAT_DUMPS = """
SELECT id, author, title, selftext, score, num_comments, upvote_ratio, url, created_utc, fetched_at
FROM post_fetches WHERE subreddit = 'CoinChat'"""

FIRST_POST_PER_TITLE = """
WITH rows AS (
  SELECT title, id AS post_id, to_timestamp(floor(created_utc / 86400) * 86400) AS date, fetched_at, score
  FROM post_fetches
)
SELECT title, post_id, date, fetched_at, score FROM rows
QUALIFY row_number() OVER (PARTITION BY title ORDER BY date, post_id, fetched_at DESC) = 1"""

LATEST_POSTS = """
latest AS (
  SELECT * FROM post_fetches
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)"""

POST_STATE = """
WITH counts AS (
  SELECT id, count(DISTINCT fetched_at) AS fetch_count, min(fetched_at) AS first_fetched_at
  FROM post_fetches GROUP BY id
), """ + LATEST_POSTS.strip() + """
SELECT l.id, l.subreddit, l.author, l.title, l.selftext, l.score, l.num_comments, l.upvote_ratio, l.url,
       l.created_utc, l.fetched_at, l.listing, c.fetch_count, c.first_fetched_at
FROM latest l JOIN counts c USING (id)"""

NEWEST_PER_FORUM = "WITH " + LATEST_POSTS.strip() + """
SELECT l.id, l.subreddit, l.created_utc,
       row_number() OVER (PARTITION BY l.subreddit ORDER BY l.created_utc DESC, l.id)::INTEGER AS rank
FROM latest l JOIN forum_feeds f USING (subreddit)
QUALIFY rank <= f.post_limit"""

POSTS = "WITH " + LATEST_POSTS.strip() + f""",
top AS (
  SELECT l.*, f.months_back, f.post_limit, f.keywords
  FROM latest l JOIN forum_feeds f USING (subreddit)
  QUALIFY row_number() OVER (PARTITION BY l.subreddit ORDER BY l.created_utc DESC, l.id) <= f.post_limit
),
tracked AS (
  SELECT * FROM top
  WHERE created_utc >= {AS_OF_EPOCH} - months_back * 30 * 86400
    AND len(list_filter(keywords, lambda k: contains({LOWER_TITLE}, {_lower('k')}))) > 0
),
shaped AS (
  SELECT id AS post_id, subreddit, coalesce(author, 'Deleted') AS author, url, title,
         coalesce(selftext, '') AS body, {_currency('title', "coalesce(selftext, '')")} AS currency,
         title || chr(10) || coalesce(selftext, '') AS title_body, score, num_comments AS comment_count,
         upvote_ratio, to_timestamp(floor(created_utc / 86400) * 86400) AS date
  FROM tracked
),
posts AS (
  SELECT *, year(date AT TIME ZONE 'UTC')::INTEGER AS year, month(date AT TIME ZONE 'UTC')::INTEGER AS month
  FROM shaped
  QUALIFY row_number() OVER (PARTITION BY title ORDER BY date, post_id) = 1
)"""

INGESTED_POSTS = POSTS + """
SELECT * FROM posts"""


def _scores(text: str) -> str:
    n = f"length({text})"
    p = f"(({n}) % 101) / 100.0"
    return (f"CASE WHEN {text} IS NULL OR {n} % 13 = 0 THEN 'Unknown' "
            f"WHEN {p} >= 0.5 THEN 'LABEL_1' ELSE 'LABEL_0' END AS label, "
            f"CASE WHEN {text} IS NULL OR {n} % 13 = 0 THEN 0.0 "
            f"WHEN {p} >= 0.5 THEN {p} ELSE 1 - {p} END AS confidence")


SENTIMENT_FROM_LABELS = """
CASE label WHEN 'LABEL_1' THEN 'Positive' WHEN 'LABEL_0' THEN 'Negative' WHEN 'Unknown' THEN 'Unknown' END
  AS sentiment,
confidence AS sentiment_score,
CASE label WHEN 'LABEL_1' THEN confidence WHEN 'LABEL_0' THEN 1 - confidence END AS positive_score,
CASE label WHEN 'LABEL_1' THEN 1 - confidence WHEN 'LABEL_0' THEN confidence END AS negative_score"""

RAW_TEXTS = """
texts AS (
  SELECT id, fetched_at, CASE WHEN selftext IS NULL THEN title ELSE title || chr(10) || selftext END AS t
  FROM post_fetches
)"""

TEXT_LABELS = "WITH " + RAW_TEXTS.strip() + f"""
SELECT id, fetched_at, {_scores('t')} FROM texts"""

TEXT_LABELS_WITH_FAILURES = "WITH " + RAW_TEXTS.strip() + f""",
s AS (SELECT id, fetched_at, t, {_scores('t')} FROM texts)
SELECT id, fetched_at, label, confidence, label = 'Unknown' AS failed FROM s"""

TEXT_SENTIMENTS = "WITH " + RAW_TEXTS.strip() + f""",
s AS (SELECT id, fetched_at, {_scores('t')} FROM texts)
SELECT id, fetched_at, {SENTIMENT_FROM_LABELS} FROM s"""

SCORED = POSTS + f""",
labelled AS (SELECT *, {_scores('title_body')} FROM posts),
scored AS (
  SELECT post_id, subreddit, author, url, title, body, currency, title_body, score, comment_count,
         upvote_ratio, date, year, month, {SENTIMENT_FROM_LABELS}
  FROM labelled
)"""

SCORED_POSTS = SCORED + """
SELECT * FROM scored"""

DAILY_POSITIVE = """,
daily AS (
  SELECT date, avg(positive_score) AS v, count(positive_score) AS n FROM scored GROUP BY date HAVING n > 0
)"""

SENTIMENT_WEEK_MEAN = SCORED + DAILY_POSITIVE + """
SELECT avg(v) AS mean_positive, count(v) AS n_days FROM daily
WHERE epoch(date) >= epoch(TIMESTAMP '2024-12-24') AND epoch(date) < epoch(TIMESTAMP '2025-01-01')
HAVING count(v) > 0"""

SENTIMENT_GAUGES = SCORED + DAILY_POSITIVE + """
SELECT date, v, CASE WHEN v < 1 THEN abs(v) * 100 ELSE v END AS pct,
       100 - CASE WHEN v < 1 THEN abs(v) * 100 ELSE v END AS rest, v > 0 AS positive
FROM daily"""

CURRENCY_SENTIMENT_DAYS = SCORED + """,
daily AS (
  SELECT currency, date, avg(positive_score) AS v, count(positive_score) AS n
  FROM scored GROUP BY currency, date HAVING n > 0
)
SELECT currency, date,
       CASE WHEN bool_and(coalesce(v BETWEEN 0 AND 1, false)) OVER (PARTITION BY currency)
            THEN v * 100 ELSE v END AS positive_pct,
       n AS n_posts
FROM daily"""

HEADLINE_FIGURES = CANDLES_AND_INDEX + ",\n" + SCORED[len("WITH "):] + DAILY_POSITIVE + f""",
corr AS (SELECT symbol, {_corr('close')} AS r FROM paired GROUP BY symbol),
idx_mean AS (
  SELECT avg(value) AS v FROM idx
  WHERE epoch(date) >= epoch(TIMESTAMP '2024-12-24') AND epoch(date) < epoch(TIMESTAMP '2025-01-01')
  HAVING count(value) > 0
),
sent_mean AS (
  SELECT avg(v) AS v FROM daily
  WHERE epoch(date) >= epoch(TIMESTAMP '2024-12-24') AND epoch(date) < epoch(TIMESTAMP '2025-01-01')
  HAVING count(v) > 0
)
SELECT 'correlation' AS measure, symbol, r AS value, r * 100 AS pct FROM corr
UNION ALL SELECT 'index_mean', NULL, v, v FROM idx_mean
UNION ALL SELECT 'sentiment_mean', NULL, v, v * 100 FROM sent_mean"""

DAILY_SENTIMENT_PERCENT = SCORED + DAILY_POSITIVE + """
SELECT date, CASE WHEN bool_and(coalesce(v BETWEEN 0 AND 1, false)) OVER () THEN v * 100 ELSE v END AS positive_pct,
       n AS n_posts
FROM daily"""


SENTIMENT_BY_PERIOD = SCORED + """,
labelled_periods AS (
  SELECT 'day' AS frequency, currency, date AS period, positive_score FROM scored
  UNION ALL SELECT 'month', currency, last_day(date)::TIMESTAMP, positive_score FROM scored
  UNION ALL SELECT 'year', currency, make_date(year(date), 12, 31)::TIMESTAMP, positive_score FROM scored
)
SELECT frequency, currency, period, avg(positive_score) AS mean_positive, count(positive_score) AS n_posts
FROM labelled_periods GROUP BY ALL HAVING count(positive_score) > 0"""

CANDLE_GAPS = """
WITH good AS (
  SELECT upper(trim(symbol)) AS symbol, payload FROM candle_responses
  WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'
),
days AS (
  SELECT DISTINCT symbol, (json_extract_string(c, '$[0]')::BIGINT // 86400000) AS d
  FROM (SELECT symbol, unnest(json_extract(payload, '$[*]')) AS c FROM good)
),
steps AS (SELECT symbol, d, lag(d) OVER (PARTITION BY symbol ORDER BY d) AS b FROM days)
SELECT symbol, make_timestamp((b + 1) * 86400000000) AS first_day, make_timestamp((d - 1) * 86400000000) AS last_day,
       d - b - 1 AS n_days
FROM steps WHERE d > b + 1"""


# ------------------------------------------------------- panel and roll-ups

PANEL = CANDLES_AND_INDEX + ",\n" + SCORED[len("WITH "):] + """,
post_days AS (
  SELECT date AS day, count(*) AS n_posts, avg(positive_score) AS mean_positive FROM scored GROUP BY date
),
returns AS (
  SELECT c.symbol, c.open_time, date_trunc('day', c.close_time) AS day, c.close, c.volume,
         CASE WHEN p.close <> 0 THEN c.close / p.close - 1 END AS daily_return
  FROM candles c LEFT JOIN candles p ON p.symbol = c.symbol AND p.open_time = c.open_time - INTERVAL 1 DAY
)"""

MARKET_PANEL = PANEL + """
SELECT symbol, open_time, r.day, close, volume, daily_return, i.value AS index_value, i.classification,
       coalesce(n_posts, 0) AS n_posts, mean_positive, year(r.day)::INTEGER AS year, month(r.day)::INTEGER AS month
FROM returns r LEFT JOIN idx i ON i.date = r.day LEFT JOIN post_days p ON p.day = r.day"""

MOOD_LEAD_LAG = PANEL + """,
signals AS (
  SELECT 'index' AS signal, date AS day, value::DOUBLE AS v FROM idx
  UNION ALL SELECT 'sentiment', day, mean_positive FROM post_days
),
grid AS (
  SELECT symbol, signal, lag::INTEGER AS lag
  FROM (SELECT DISTINCT symbol FROM candles), (VALUES ('index'), ('sentiment')) AS s(signal), range(-7, 8) AS l(lag)
),
pairs AS (
  SELECT g.symbol, g.signal, g.lag, r.daily_return AS x, s.v
  FROM grid g JOIN returns r ON r.symbol = g.symbol
  JOIN signals s ON s.signal = g.signal AND s.day = r.day - to_days(g.lag)
  WHERE r.daily_return IS NOT NULL AND s.v IS NOT NULL
),
found AS (
  SELECT symbol, signal, lag, count(*) AS n_pairs,
         CASE WHEN min(x) < max(x) AND min(v) < max(v) THEN corr(x, v) END AS r
  FROM pairs GROUP BY ALL
)
SELECT symbol, signal, lag, r, coalesce(n_pairs, 0) AS n_pairs FROM grid LEFT JOIN found USING (symbol, signal, lag)"""

ROLLED_UP_CANDLES = CANDLES + """,
labelled AS (
  SELECT 'week' AS frequency, (date_trunc('week', open_time) + INTERVAL 6 DAY)::TIMESTAMP AS period, * FROM candles
  UNION ALL SELECT 'month', last_day(open_time)::TIMESTAMP, * FROM candles
)
SELECT frequency, symbol, period, arg_min(open, open_time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, open_time) FILTER (close IS NOT NULL) AS close, sum(volume) AS volume,
       sum(quote_volume) AS quote_volume, sum(trade_count)::BIGINT AS trade_count, count(*) AS n_candles
FROM labelled GROUP BY frequency, symbol, period"""


# ------------------------------------------------------------------ trading

RETURNS = CANDLES + """,
returns AS (
  SELECT c.symbol, c.open_time, c.close, CASE WHEN p.close <> 0 THEN c.close / p.close - 1 END AS r
  FROM candles c LEFT JOIN candles p ON p.symbol = c.symbol AND p.open_time = c.open_time - INTERVAL 1 DAY
)"""

RETURNS_AFTER_MOOD = CANDLES_AND_INDEX + """,
later AS (
  SELECT c.symbol, lower(i.classification) AS mood, h.horizon::INTEGER AS horizon,
         CASE WHEN c.close <> 0 THEN l.close / c.close - 1 END AS r
  FROM candles c JOIN idx i ON i.date = date_trunc('day', c.close_time)
  CROSS JOIN (VALUES (1), (7), (30)) AS h(horizon)
  JOIN candles l ON l.symbol = c.symbol AND l.open_time = c.open_time + to_days(h.horizon)
  WHERE i.classification IS NOT NULL
)
SELECT symbol, mood, horizon, count(*) AS n_days, avg(r) AS mean_return, avg((r > 0)::DOUBLE) AS share_up
FROM later WHERE r IS NOT NULL GROUP BY symbol, mood, horizon"""

RISK_PROFILES = RETURNS + """,
beta AS (
  SELECT a.symbol, CASE WHEN count(*) > 1 AND min(b.r) < max(b.r) THEN covar_samp(a.r, b.r) / var_samp(b.r) END AS beta
  FROM returns a JOIN returns b ON b.symbol = 'BTCUSDT' AND b.open_time = a.open_time
  WHERE a.r IS NOT NULL AND b.r IS NOT NULL GROUP BY a.symbol
),
falls AS (
  SELECT a.symbol, a.open_time AS peak_time, b.open_time AS trough_time, (a.close - b.close) / a.close AS fall
  FROM returns a JOIN returns b ON b.symbol = a.symbol AND b.open_time >= a.open_time
  WHERE a.close > 0 AND b.close > 0
),
worst AS (
  SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, trough_time, peak_time) = 1
)
SELECT symbol, count(r) AS n_returns, stddev_samp(r) AS volatility, any_value(beta) AS beta,
       any_value(fall) AS max_drawdown, any_value(CASE WHEN fall > 0 THEN peak_time END) AS peak_time,
       any_value(CASE WHEN fall > 0 THEN trough_time END) AS trough_time
FROM returns LEFT JOIN beta USING (symbol) LEFT JOIN worst USING (symbol) GROUP BY symbol"""

CROSSOVER_RETURNS = CANDLES + """,
closes AS (
  SELECT symbol, close, row_number() OVER s AS n, lead(close) OVER s / close AS growth
  FROM candles WHERE close > 0 WINDOW s AS (PARTITION BY symbol ORDER BY open_time)
),
periods AS (
  SELECT unnest([3, 5, 7, 8, 10, 12, 13, 14, 20, 21, 26, 30, 34, 50, 55, 60, 89, 100, 120, 144, 200, 233, 365]) AS p
),
means AS (
  SELECT a.symbol, a.n, a.growth, p, avg(b.close) AS mean
  FROM closes a JOIN periods ON a.n >= p JOIN closes b ON b.symbol = a.symbol AND b.n BETWEEN a.n - p + 1 AND a.n
  WHERE a.growth IS NOT NULL GROUP BY ALL
),
steps AS (
  SELECT l.symbol, s.p AS short, l.p AS long, l.growth, s.mean > l.mean * (1 + 1e-9) AS held
  FROM means l JOIN means s ON s.symbol = l.symbol AND s.n = l.n AND s.p < l.p
)
SELECT symbol, short, long, count(*) AS n_steps, count(*) FILTER (held) AS n_held,
       product(CASE WHEN held THEN growth ELSE 1 END) - 1 AS rule_return, product(growth) - 1 AS hold_return
FROM steps GROUP BY symbol, short, long"""

PRICE_PEERS = RETURNS + """,
pairs AS (
  SELECT a.symbol, b.symbol AS peer, count(*) AS n_days, round(corr(a.r, b.r), 9) AS r
  FROM returns a JOIN returns b ON b.open_time = a.open_time AND b.symbol <> a.symbol
  WHERE a.r IS NOT NULL AND b.r IS NOT NULL GROUP BY a.symbol, b.symbol
  HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT symbol, peer, row_number() OVER (PARTITION BY symbol ORDER BY r DESC, peer)::INTEGER AS position, r, n_days
FROM pairs QUALIFY position <= 5"""
