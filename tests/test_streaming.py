"""Streaming ingestion converges to the batch tables whatever the file order and
micro-batch size, and restarts from its checkpoint without loss or duplicates."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from tickermood.plans import ingest, runs
from tickermood.schemas import CANDLES, SENTIMENT_INDEX, POSTS
from tickermood.sources.raw import read_raw
from tickermood.sources.tables import VersionedTable
from tickermood.streaming import upserts as U
from tickermood.plans import jobs
from tickermood.plans.runs import AS_OF


def split_into_files(spark, df, parts, seed):
    """Write ``df`` as ``parts`` files in a new folder, rows dealt in random order."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    chunk = max(1, len(rows) // parts + 1)
    paths = []
    for i in range(0, len(rows), chunk):
        sub = folder + f"/part-{i // chunk:03d}"
        spark.createDataFrame(rows[i:i + chunk], df.schema).coalesce(1).write.parquet(sub)
        paths.append(sub)
    return folder, paths


def publish(paths, into):
    os.makedirs(into, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(into, os.path.basename(p) + "-" + name))


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_candle_stream_matches_batch_in_any_order(spark, small_dir):
    responses = read_raw(spark, small_dir, "candle_responses")
    markets = read_raw(spark, small_dir, "markets")
    _, paths = split_into_files(spark, responses, 5, seed=1)
    src = tempfile.mkdtemp(prefix="stream-in-")
    publish(paths, src)
    root = tempfile.mkdtemp(prefix="stream-out-")
    table = jobs.candle_store(spark, root + "/t")
    rejects = VersionedTable(spark, root + "/r", jobs.CANDLE_REJECTS)
    stream = U.file_stream(spark, src, responses.schema, 1)
    out = U.candle_upserts(spark, stream, markets, table, rejects, root + "/ckpt")
    cols = [f.name for f in CANDLES.fields]
    assert same_rows(out.select(*cols), ingest.ingest_candles(responses, markets).select(*cols))


def test_index_stream_restarts_from_checkpoint(spark, small_dir):
    responses = read_raw(spark, small_dir, "index_responses")
    _, paths = split_into_files(spark, responses, 6, seed=2)
    src = tempfile.mkdtemp(prefix="stream-in-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    table = jobs.index_store(spark, root + "/t")
    rejects = VersionedTable(spark, root + "/r", jobs.INDEX_REJECTS)
    publish(paths[:3], src)
    U.index_upserts(spark, U.file_stream(spark, src, responses.schema, 2), table, rejects, root + "/ckpt")
    publish(paths[3:], src)
    out = U.index_upserts(spark, U.file_stream(spark, src, responses.schema, 2), table, rejects, root + "/ckpt")
    cols = [f.name for f in SENTIMENT_INDEX.fields]
    assert same_rows(out.select(*cols), ingest.ingest_index(responses).select(*cols))
    again = U.index_upserts(spark, U.file_stream(spark, src, responses.schema, 2), table, rejects, root + "/ckpt")
    assert same_rows(again.select(*cols), out.select(*cols))


def test_post_stream_matches_batch(spark, small_dir):
    fetches = read_raw(spark, small_dir, "post_fetches")
    feeds = read_raw(spark, small_dir, "forum_feeds")
    _, paths = split_into_files(spark, fetches, 4, seed=3)
    src = tempfile.mkdtemp(prefix="stream-in-")
    publish(paths, src)
    root = tempfile.mkdtemp(prefix="stream-out-")
    state = jobs.PostStateStore(spark, root + "/s")
    posts = VersionedTable(spark, root + "/p", POSTS, ("year", "month"))
    out = U.post_ingest_stream(spark, U.file_stream(spark, src, fetches.schema, 1), feeds, AS_OF, state,
                               posts, root + "/ckpt")
    cols = [f.name for f in POSTS.fields]
    assert same_rows(out.select(*cols), ingest.ingest_posts(fetches, feeds, AS_OF).select(*cols))


def test_post_state_merge_is_idempotent(spark, small_dir):
    fetches = read_raw(spark, small_dir, "post_fetches")
    store = jobs.PostStateStore(spark, tempfile.mkdtemp(prefix="state-"))
    half = fetches.where("fetched_at < timestamp'2024-10-01'")
    store.merge(half)
    once = store.merge(fetches)
    twice = store.merge(fetches)
    from tickermood.operators import dedupe
    want = dedupe.merge_post_fetches(fetches)
    assert same_rows(once, want.select(*once.columns)) and same_rows(twice, once)


def test_post_stream_resumes_from_checkpoint(spark, small_dir):
    fetches = read_raw(spark, small_dir, "post_fetches")
    feeds = read_raw(spark, small_dir, "forum_feeds")
    _, paths = split_into_files(spark, fetches, 6, seed=4)
    src = tempfile.mkdtemp(prefix="stream-in-")
    root = tempfile.mkdtemp(prefix="stream-out-")
    state = jobs.PostStateStore(spark, root + "/s")
    posts = VersionedTable(spark, root + "/p", POSTS, ("year", "month"))
    publish(paths[:3], src)
    U.post_ingest_stream(spark, U.file_stream(spark, src, fetches.schema, 2), feeds, AS_OF, state, posts,
                         root + "/ckpt")
    publish(paths[3:], src)
    out = U.post_ingest_stream(spark, U.file_stream(spark, src, fetches.schema, 2), feeds, AS_OF, state,
                               posts, root + "/ckpt")
    cols = [f.name for f in POSTS.fields]
    assert same_rows(out.select(*cols), ingest.ingest_posts(fetches, feeds, AS_OF).select(*cols))
    from tickermood.operators import dedupe
    want_state = dedupe.merge_post_fetches(fetches)
    got_state = state.read()
    assert same_rows(got_state, want_state.select(*got_state.columns))


def test_rescoring_keeps_unchanged_posts(spark, small_dir):
    from pyspark.sql import functions as F
    from tickermood.operators.sentiment import text_length_scorer
    from tickermood.schemas import SCORED_POSTS
    posts = ingest.ingest_posts(read_raw(spark, small_dir, "post_fetches"),
                                read_raw(spark, small_dir, "forum_feeds"), AS_OF).cache()
    scored, _ = jobs.score_posts(posts)
    scored = scored.cache()
    cols = [f.name for f in SCORED_POSTS.fields]
    same, _ = U.rescore_changed(scored, posts, text_length_scorer)
    assert same_rows(same.select(*cols), scored.select(*cols))
    some = posts.limit(5).select("title").cache()
    mixed = posts.join(some, "title", "left_anti").unionByName(
        posts.join(some, "title", "left_semi").withColumn("body", F.lit(None).cast("string")))
    out, _ = U.rescore_changed(scored, mixed, text_length_scorer)
    rows = out.join(some, "title", "left_semi").collect()
    assert len(rows) == 5 and all(r.body is None for r in rows)
    assert out.count() == posts.count()


def test_streamed_scores_match_the_batch_job(spark, tiny_dir):
    streamed, batch = (run(spark, tiny_dir) for run in (runs.stream_post_scoring, runs.enrich_sentiment))
    assert streamed.count() > 0 and same_rows(streamed, batch)


def test_quarantine_keeps_the_rejects_of_every_batch(spark, small_dir):
    responses = read_raw(spark, small_dir, "candle_responses")
    want = {(r.response_id, r.item) for r in ingest.rejects_from_parsed(ingest.parsed_candles(responses)).collect()}
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="rejects-") + "/r", jobs.CANDLE_REJECTS)
    for batch in (0, 1, 2, 2):  # the last one is replayed
        part = ingest.parsed_candles(responses.where(F.col("response_id") % 3 == batch))
        jobs.add_rejects(table, ingest.rejects_from_parsed(part), f"batch{batch}")
    got = [(r.response_id, r.item) for r in table.read().collect()]
    assert len(got) == len(want) and set(got) == want
