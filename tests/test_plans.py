"""Plan checks: filters and projections reach the scan, hot groups are limited
before the shuffle, Python runs only where it must, results do not depend on
input partitioning, and the daily job stops cleanly on a failing stage."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tickermood import session as S
from tickermood.plans import ingest, jobs, runs
from tickermood.schemas import CANDLES, FORECAST, RAW_TABLES, SCORED_POSTS
from tickermood.sources.raw import read_raw
from tickermood.sources.tables import VersionedTable

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_projection_reach_the_scan(spark, small_dir):
    plan = plan_of(runs.filter_day_range(spark, small_dir))
    assert "PushedFilters: [IsNotNull(created_utc), GreaterThanOrEqual(created_utc" in plan
    plan = runs.filter_keywords(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,title:string,fetched_at:timestamp>" in plan


def test_newest_posts_limit_runs_before_the_shuffle(spark, small_dir):
    df = ingest.ingest_posts(read_raw(spark, small_dir, "post_fetches"),
                             read_raw(spark, small_dir, "forum_feeds"), runs.AS_OF)
    df.collect()
    plan = plan_of(df)
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name", ["ingest_candles", "correlate_metrics", "candle_indicators", "dedupe_titles",
                                  "newest_posts", "market_summary", "volume_profile", "sort_by_time",
                                  "linear_trend_fit", "future_frame"])
def test_no_python_outside_scoring_and_fitting(spark, small_dir, name):
    df = getattr(runs, name)(spark, small_dir)
    if name == "market_summary":
        plan = plan_of(runs.correlate_pair(spark, small_dir))
    else:
        plan = plan_of(df)
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_posts_written_twice_are_ingested_once(spark, tiny_dir, monkeypatch):
    plans, write = [], runs.tables.write_partitioned

    def noted(df, path):
        plans.append(df.select("*")._jdf.queryExecution().withCachedData().collectLeaves().toString())
        write(df, path)

    monkeypatch.setattr(runs.tables, "write_partitioned", noted)
    found = runs.write_partitioned(spark, tiny_dir)
    assert len(plans) == 2 and all("InMemoryRelation" in plan for plan in plans)
    assert sorted(found.collect()) == sorted(runs.ingest_posts(spark, tiny_dir).select(*found.columns).collect())


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    responses = read_raw(spark, small_dir, "candle_responses")
    markets = read_raw(spark, small_dir, "markets")
    a = ingest.ingest_candles(responses, markets)
    b = ingest.ingest_candles(responses.repartition(7, "response_id"), markets.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def broken_scorer():
    raise RuntimeError("classifier failed to load")


def test_daily_refresh_stops_on_failing_stage(spark, small_dir):
    def version(name, schema):
        if name == "candles":
            return jobs.candle_store(spark, S.table_path(spark, small_dir, name)).current_version()
        return VersionedTable(spark, S.table_path(spark, small_dir, name), schema).current_version()

    before = {n: version(n, s) for n, s in [("candles", CANDLES), ("scored_posts", SCORED_POSTS),
                                             ("forecast", FORECAST)]}
    with pytest.raises(Exception, match="classifier failed to load"):
        jobs.daily_refresh(spark, small_dir, runs.AS_OF, scorer_factory=broken_scorer)
    after = {n: version(n, s) for n, s in [("candles", CANDLES), ("scored_posts", SCORED_POSTS),
                                            ("forecast", FORECAST)]}
    assert after["candles"] == (before["candles"] or 0) + 1
    assert after["scored_posts"] == before["scored_posts"]
    assert after["forecast"] == before["forecast"]


def test_daily_refresh_reports_row_counts(spark, tiny_dir):
    out = {r.table_name: r.row_count for r in jobs.daily_refresh(spark, tiny_dir, runs.AS_OF).collect()}
    assert list(out) == ["candles", "sentiment_index", "posts", "scored_posts", "forecast"]
    assert out["candles"] == runs.ingest_candles(spark, tiny_dir).count()
    assert out["posts"] == out["scored_posts"]


def test_spans_follow_the_names(spark, tiny_dir):
    """Each table is read by its name, so a replaced one shows at once."""
    jobs.daily_refresh(spark, tiny_dir, runs.AS_OF)
    spans = {r.table_name: r for r in jobs.table_spans(spark, tiny_dir).collect()}
    candles = runs.ingest_candles(spark, tiny_dir)
    assert (spans["candles"].row_count, spans["candles"].last_time) == (candles.count(), max(r.close_time for r in candles.collect()))
    assert spark.table(S.table_name(spark, tiny_dir, "candles")).columns == [f.name for f in CANDLES.fields]
    jobs.store_candles(spark, tiny_dir, read_stored(spark, tiny_dir).where("month = 3"))
    after = {r.table_name: r for r in jobs.table_spans(spark, tiny_dir).collect()}
    assert 0 < after["candles"].row_count < spans["candles"].row_count and after["candles"].first_time.month == 3
    assert all(after[name] == spans[name] for name in ("sentiment_index", "scored_posts", "forecast"))


def read_stored(spark, data_dir):
    return jobs.candle_store(spark, S.table_path(spark, data_dir, "candles")).read()


def test_backtest_reports_series_too_short_for_a_fold(spark, tmp_path):
    """The daily candles are made up for the test."""
    def payload(days):
        day, start = 86_400_000, 1_700_006_400_000
        return json.dumps([[start + k * day, "1", "2", "1", str(10 + k % 7), "5", start + (k + 1) * day - 1, "5", 1, "1", "1", "0"]
                           for k in range(days)])

    asked = dt.datetime(2024, 12, 1)
    tables = {"candle_responses": [(1, "LONG", "1d", asked, 0, payload(150)), (2, "SHORT", "1d", asked, 0, payload(20))],
              "markets": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    folds = runs.backtest(spark, str(tmp_path)).collect()
    # Of 120 training days, the newest cutoff is day 89; the one before, day 59, comes too early.
    assert {r.symbol for r in folds} == {"LONG"} and len({r.cutoff for r in folds}) == 1 and len(folds) == 30
    remarks = VersionedTable(spark, S.table_path(spark, str(tmp_path), "backtest_remarks")).read().collect()
    assert [tuple(r) for r in remarks] == [("SHORT", "too short for a backtest fold")]


def test_stored_volume_profile_of_the_chart(spark, small_dir):
    from tests.compare import assert_same_rows
    from tickermood.plans import expected_sql as R
    chart = runs.candle_indicators(spark, small_dir)
    stored = VersionedTable(spark, S.table_path(spark, small_dir, "chart_volume_profile")).read()
    assert_same_rows(stored, R.VOLUME_PROFILE_2024, small_dir)
    assert "from_json" not in plan_of(chart)  # the payloads have been read already


def test_period_report_scores_each_text_once(spark, small_dir):
    assert plan_of(runs.sentiment_by_period(spark, small_dir)).count("ArrowEvalPython") == 1


def test_resumed_enrichment_adds_files_only(spark, small_dir, tmp_path):
    posts = ingest.ingest_posts(read_raw(spark, small_dir, "post_fetches"), read_raw(spark, small_dir, "forum_feeds"), runs.AS_OF)
    stored = VersionedTable(spark, str(tmp_path / "scored"), SCORED_POSTS, jobs.PARTS)
    stored.write(jobs.score_posts(posts.where("month < 10"))[0])
    files = lambda: {str(f): f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    before = files()
    rows = jobs.resume_enrichment(spark, posts, stored)
    added = files()
    assert rows.count() == posts.count() == rows.select("title").distinct().count()
    assert before.items() < added.items()
    jobs.resume_enrichment(spark, posts, stored)
    assert files() == added


def test_large_limits_keep_the_partial_top_n(spark):
    from pyspark.sql import functions as F
    from tickermood.operators.ranking import top_n_per_group
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    out = top_n_per_group(df, "g", [F.col("v").desc()], 1500, 1500, "v")
    assert out.count() == 4500
    assert plan_of(out).count("WindowGroupLimit") >= 2


CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", ["ingest_posts", "newest_posts", "correlate_metrics", "market_summary",
                                  "candle_indicators", "volume_profile", "scale_to_percent", "sentiment_timeline",
                                  "daily_sentiment_percent", "future_frame", "linear_trend_fit", "tune_forecast",
                                  "sort_by_time", "join_on_day", "candle_rejects", "index_rejects"])
def test_no_cross_joins(spark, tiny_dir, name):
    df = getattr(runs, name)(spark, tiny_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in CROSS_NODES), plan


def test_scoring_gets_only_the_texts_of_the_chosen_days(spark):
    from tickermood.operators import sentiment
    posts = spark.range(10).selectExpr("cast(id as string) as text", "id as day", "id * 2 as other")
    scored = sentiment.score_text(posts, "text").where("day = 3").select("day", "label")
    lines = plan_of(scored).splitlines()
    python = next(i for i, line in enumerate(lines) if "ArrowEvalPython" in line)
    below = "\n".join(lines[python + 1:])
    assert "= 3)" in below and "= 3)" not in "\n".join(lines[:python]) and "other" not in "\n".join(lines)
