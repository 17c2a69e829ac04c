"""Ingestion rules on small hand-made responses and post dumps, dirty rows included.

All payloads, posts and forums below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from tickermood.plans import ingest
from tickermood.schemas import CANDLE_RESPONSES, FORUM_FEEDS, INDEX_RESPONSES, MARKETS, POST_FETCHES

D = dt.datetime
DAY_MS = 86_400_000
T0 = 1704067200000  # 2024-01-01 00:00 UTC


def candle(day, o="1.0", c="2.0", v="10.0", drop_last=False):
    open_ms = T0 + day * DAY_MS
    arr = [open_ms, o, "3.0", "0.5", c, v, open_ms + DAY_MS - 1, "20.0", 7, "4.0", "8.0", "0"]
    return arr[:-1] if drop_last else arr


def responses(spark, rows):
    return spark.createDataFrame(
        [(rid, sym, "1d", req, 0, payload if isinstance(payload, str) else json.dumps(payload))
         for rid, sym, req, payload in rows], CANDLE_RESPONSES)


def test_candle_ingest_rules(spark):
    rows = [
        (1, "BTCUSDT", D(2024, 1, 3, 1), [candle(0), candle(1, c="5.0"), candle(2, c="9.0")]),  # backfill
        (2, "BTCUSDT", D(2024, 1, 4, 1), [candle(2, c="9.5"), candle(3, c="NaN")]),             # later copy wins
        (3, "btcusdt ", D(2024, 1, 5, 1), [candle(3, c="11.0", drop_last=True)]),               # case and blanks
        (4, "BTCUSDT", D(2024, 1, 5, 2), {"code": -1003, "msg": "retry later"}),               # error object
        (5, "BTCUSDT", D(2024, 1, 5, 3), '[[1704326400000,"1.0"'),                             # cut off
        (6, "OLDUSDT", D(2024, 1, 5, 4), []),                                                   # delisted
        (7, "BTCUSDT", D(2024, 1, 5, 5), [candle(4, o="")]),                                    # no open
        (8, "ETHUSDT", D(2024, 1, 5, 6), [candle(0), candle(1)]),                               # before start
    ]
    markets = spark.createDataFrame([("BTCUSDT", "BTC", "USDT", None, "TRADING"),
                                     ("ETHUSDT", "ETH", "USDT", "2024-1-2", "TRADING")], MARKETS)
    out = {(r.symbol, r.open_time): r for r in ingest.ingest_candles(responses(spark, rows), markets).collect()}
    assert sorted(out) == [("BTCUSDT", D(2024, 1, 1)), ("BTCUSDT", D(2024, 1, 2)), ("BTCUSDT", D(2024, 1, 3)),
                           ("BTCUSDT", D(2024, 1, 4)), ("ETHUSDT", D(2024, 1, 2))]
    assert out[("BTCUSDT", D(2024, 1, 3))].close == 9.5
    assert out[("BTCUSDT", D(2024, 1, 4))].close == 11.0 and out[("BTCUSDT", D(2024, 1, 4))].trade_count == 7
    assert out[("BTCUSDT", D(2024, 1, 1))].close_time == D(2024, 1, 1, 23, 59, 59)
    assert (out[("BTCUSDT", D(2024, 1, 1))].year, out[("BTCUSDT", D(2024, 1, 1))].month) == (2024, 1)
    rejects = sorted((r.response_id, r.item, r.reason) for r in ingest.candle_rejects(responses(spark, rows)).collect())
    assert rejects == [(4, None, "payload"), (5, None, "payload"), (7, 0, "candle")]


def test_nan_close_is_kept_as_null(spark):
    rows = [(1, "BTCUSDT", D(2024, 1, 3), [candle(0, c="NaN"), candle(1, c="")])]
    markets = spark.createDataFrame([("BTCUSDT", "BTC", "USDT", None, "TRADING")], MARKETS)
    out = ingest.ingest_candles(responses(spark, rows), markets).collect()
    assert len(out) == 2 and all(r.close is None for r in out)


def index_response(rid, req, readings, error=None):
    payload = {"name": "Mood", "data": readings, "metadata": {"error": error}}
    return (rid, req, len(readings), json.dumps(payload))


def test_index_ingest_rules(spark):
    rows = [
        index_response(1, D(2024, 3, 1, 7), [{"value": "55", "value_classification": "Greed",
                                              "timestamp": "01-03-2024", "time_until_update": "100"},
                                             {"value": "60", "value_classification": "greed", "timestamp": "29-02-2024"},
                                             {"value": "NaN", "value_classification": "Fear", "timestamp": "28-02-2024"},
                                             {"value": "61", "value_classification": "Greed", "timestamp": "2024-02-27"},
                                             {"value": "61", "value_classification": "Greed", "timestamp": "31-04-2024"}]),
        index_response(2, D(2024, 3, 2, 7), [{"value": "44", "value_classification": "Fear", "timestamp": "02-03-2024"},
                                             {"value": "50", "value_classification": "Neutral", "timestamp": "01-03-2024"}]),
        index_response(3, D(2024, 3, 3, 7), [], error="upstream timeout"),
        (4, D(2024, 3, 3, 8), 2, '{"name": "Mood", "data": [{"value": "1"'),
    ]
    df = spark.createDataFrame(rows, INDEX_RESPONSES)
    out = {r.date: (r.value, r.classification) for r in ingest.ingest_index(df).collect()}
    assert out == {D(2024, 3, 2): (44, "Fear"), D(2024, 3, 1): (50, "Neutral"), D(2024, 2, 29): (60, "greed"),
                   D(2024, 2, 28): (None, "Fear")}
    rejects = sorted((r.response_id, r.item, r.reason) for r in ingest.index_rejects(df).collect())
    assert rejects == [(1, 3, "date"), (1, 4, "date"), (3, None, "response"), (4, None, "response")]


def post(pid, forum, title, created, fetched, selftext="", author="a", score=1):
    return (pid, forum, author, title, selftext, score, 0, 0.9, f"https://example.org/{pid}", float(created),
            fetched, "new")


def test_post_ingest_rules(spark):
    day = 86400
    now = D(2025, 1, 1).replace(tzinfo=dt.timezone.utc).timestamp()
    f = D(2024, 12, 31)
    rows = [
        post("p1", "F1", "BTC up", now - 1 * day, f),
        post("p1", "F1", "BTC up again", now - 1 * day, D(2024, 12, 31, 12)),       # newer copy wins
        post("p2", "F1", "WBTC news", now - 2 * day, f, selftext=None, author=None),
        post("p3", "F1", "bitcoin dip", now - 3 * day, f),                          # beyond post_limit 2
        post("p4", "F2", "BTC up again", now - 5 * day, f, selftext="eth too"),     # same title, earlier day
        post("p5", "F2", "old btc", now - 40 * day, f),                             # older than 1 month
        post("p6", "F3", "btc anything", now - 1 * day, f),                         # forum tracks nothing
        post("p7", "F4", "a ₿ sign", now - 1 * day, f, selftext="Ethereum"),        # literal keyword
        post("p8", "F9", "btc", now - 1 * day, f),                                  # unlisted forum
    ]
    fetches = spark.createDataFrame(rows, POST_FETCHES)
    feeds = spark.createDataFrame([("F1", "new", 6, 2, ["btc"]), ("F2", "hot", 1, 10, [" BTC", "btc"]),
                                   ("F3", "new", 6, 10, []), ("F4", "top", 6, 10, ["₿"])], FORUM_FEEDS)
    out = {r.title: r for r in ingest.ingest_posts(fetches, feeds, D(2025, 1, 1)).collect()}
    assert sorted(out) == ["BTC up again", "WBTC news", "a ₿ sign"]
    kept = out["BTC up again"]
    assert kept.post_id == "p4" and kept.currency == "Bitcoin" and kept.body == "eth too"
    assert kept.title_body == "BTC up again\neth too" and kept.date == D(2024, 12, 27)
    wbtc = out["WBTC news"]
    assert wbtc.author == "Deleted" and wbtc.body == "" and wbtc.title_body == "WBTC news\n"
    assert out["a ₿ sign"].currency == "Ethereum"


def test_upsert_of_only_failed_responses_keeps_the_table(spark):
    import tempfile
    from tickermood.plans import jobs
    from tickermood.sources.tables import VersionedTable
    markets = spark.createDataFrame([("BTCUSDT", "BTC", "USDT", None, "TRADING")], MARKETS)
    store = jobs.candle_store(spark, tempfile.mkdtemp(prefix="candles-"))
    first = responses(spark, [(1, "BTCUSDT", D(2024, 1, 3), [candle(0), candle(1)])])
    rejects = VersionedTable(spark, tempfile.mkdtemp(prefix="rejects-"), jobs.CANDLE_REJECTS)
    jobs.upsert_candles(spark, store, first, markets, rejects)
    errors = responses(spark, [(2, "BTCUSDT", D(2024, 1, 4), {"code": -1, "msg": "made-up failure"}),
                               (3, "BTCUSDT", D(2024, 1, 4, 1), [])])
    out = jobs.upsert_candles(spark, store, errors, markets, rejects)
    assert out.count() == 2 and store.current_version() == 2
    assert [(r.response_id, r.item, r.reason) for r in rejects.read().collect()] == [(2, None, "payload")]
