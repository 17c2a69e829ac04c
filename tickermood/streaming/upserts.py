"""Streaming ingestion with ``foreachBatch`` upserts.

Raw responses and post dumps are read as file streams (any number of files,
any order, any micro-batch size).  Each micro-batch is merged into a stored
``VersionedTable`` under the batch job's winner rules and written as the
snapshot numbered ``batch_id + 1``, starting from the newest snapshot committed
before it.  A batch replayed after a restart rewrites that same snapshot from
the same base, so the sink is exactly-once; a late, older response never
replaces a newer stored copy because the winner rules compare request times.

The stored tables keep lineage columns so stored and new copies can be
compared; the published columns are selected when reading.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickermood import session as S
from tickermood.operators.sentiment import report_failures
from tickermood.plans import ingest, jobs
from tickermood.schemas import (CANDLE_RESPONSES, CANDLES, INDEX_RESPONSES, POST_FETCHES, POSTS, SCORED_POSTS,
                                SENTIMENT_INDEX)
from tickermood.sources.raw import raw_path, read_raw
from tickermood.sources.tables import IncrementalTable, VersionedTable

#: Files taken per micro-batch, since every batch merges into stored tables.
FILES_PER_BATCH = 1_000

MergeFn = Callable[[DataFrame, DataFrame, int], None]


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder, a glob, or one file) with a declared schema.

    A single file is watched through a glob of its own name, since a file
    source lists folders.
    """
    if path.endswith(".parquet") and "*" not in path:
        path = path[:-1] + "[t]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, apply: MergeFn, checkpoint: str, name: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.queryName(name).foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _base(table: VersionedTable, batch_id: int) -> DataFrame:
    """The snapshot a batch builds on: the newest one committed before it."""
    v = table.current_version(at_most=batch_id)
    return table.read(v) if v is not None else table.spark.createDataFrame([], table.schema)


# ------------------------------------------------------------------ candles

def candle_upserts(spark: SparkSession, source: DataFrame, markets: DataFrame, table: IncrementalTable,
                   rejects: VersionedTable, checkpoint: str, name: str = "candle_upserts") -> DataFrame:
    """Upsert streamed candle responses into ``table``; keep the rejects of all batches.

    Each batch rewrites only the months its candles fall in.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parsed_candles(batch).persist()
        try:
            jobs.upsert_candles(spark, table, parsed, markets, rejects, version=batch_id + 1, base_at_most=batch_id)
        finally:
            parsed.unpersist()

    run_until_caught_up(source, apply, checkpoint, name)
    return table.read()


def stream_candle_upserts(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = FILES_PER_BATCH,
                          source_path: str | None = None) -> DataFrame:
    """Apply candle responses as they arrive; the table converges to the batch ingest."""
    S.prepare_session(spark)
    root = S.table_path(spark, data_dir, "_streams/candles")
    table = jobs.candle_store(spark, root + "/table")
    rejects = VersionedTable(spark, root + "/rejects", jobs.CANDLE_REJECTS)
    src = file_stream(spark, source_path or raw_path(data_dir, "candle_responses"), CANDLE_RESPONSES,
                      max_files_per_trigger)
    out = candle_upserts(spark, src, read_raw(spark, data_dir, "markets"), table, rejects, root + "/checkpoint")
    return out.select(*[f.name for f in CANDLES.fields])


# -------------------------------------------------------------------- index

def index_upserts(spark: SparkSession, source: DataFrame, table: IncrementalTable, rejects: VersionedTable,
                  checkpoint: str, name: str = "index_upserts") -> DataFrame:
    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parsed_index(batch).persist()
        try:
            jobs.upsert_index(spark, table, parsed, rejects, version=batch_id + 1, base_at_most=batch_id)
        finally:
            parsed.unpersist()

    run_until_caught_up(source, apply, checkpoint, name)
    return table.read()


def stream_index_upserts(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = FILES_PER_BATCH,
                         source_path: str | None = None) -> DataFrame:
    """Apply index responses as they arrive, one reading per day, latest request winning."""
    S.prepare_session(spark)
    root = S.table_path(spark, data_dir, "_streams/index")
    table = jobs.index_store(spark, root + "/table")
    rejects = VersionedTable(spark, root + "/rejects", jobs.INDEX_REJECTS)
    src = file_stream(spark, source_path or raw_path(data_dir, "index_responses"), INDEX_RESPONSES,
                      max_files_per_trigger)
    out = index_upserts(spark, src, table, rejects, root + "/checkpoint")
    return out.select(*[f.name for f in SENTIMENT_INDEX.fields])


# -------------------------------------------------------------------- posts

def _same_post(cols: list[str]):
    """Join condition for identical post rows: title and a row fingerprint as
    equi-keys, then every column compared null-safely (so the match is exact)."""
    cond = (F.col("l.title") == F.col("r.title")) & (F.col("l._fp") == F.col("r._fp"))
    for c in cols:
        cond = cond & F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}"))
    return cond


def rescore_changed(stored_scored: DataFrame, posts: DataFrame, scorer_factory) -> tuple[DataFrame, object]:
    """Scored rows for ``posts``: unchanged rows keep their stored scores, new or
    changed rows (any post column differs) are scored again."""
    cols = [f.name for f in POSTS.fields]
    fingerprint = F.xxhash64(*[F.col(c) for c in cols]).alias("_fp")
    stored = stored_scored.select("*", fingerprint).alias("l")
    current = posts.select(*cols, fingerprint).alias("r")
    kept = stored.join(current, _same_post(cols), "left_semi").select(*[f"l.{c}" for c in
                                                                          [f.name for f in SCORED_POSTS.fields]])
    todo = current.join(stored, _same_post(cols), "left_anti")
    fresh, obs = jobs.score_posts(todo.select(*[f"r.{c}" for c in cols]), scorer_factory)
    all_cols = [f.name for f in SCORED_POSTS.fields]
    return kept.select(*all_cols).unionByName(fresh.select(*all_cols)), obs


def post_ingest_stream(spark: SparkSession, source: DataFrame, forum_feeds: DataFrame, as_of: dt.datetime,
                       state: "jobs.PostStateStore", posts: VersionedTable, checkpoint: str,
                       scored: VersionedTable | None = None, scorer_factory=None,
                       name: str = "post_ingest") -> DataFrame:
    """Keep the post state, the posts table and (optionally) the scored table current.

    Each batch upserts its fetched copies into the post state (newest copy
    wins), then re-derives the posts table from the state under the batch
    job's rules, so late or re-fetched copies can change which posts are
    newest per forum and which row a title keeps.  With ``scored``, changed
    posts are rescored and unchanged ones keep their scores.
    """
    max_limit = ingest.max_post_limit(forum_feeds)
    # Posts older than the longest look-back can never be selected, so only the
    # state months from that point on are read when re-deriving the posts.
    longest = forum_feeds.agg(F.max("months_back")).first()[0] or 0
    oldest_kept = as_of - dt.timedelta(days=30 * int(longest))

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        state.merge(batch, version=version, base_at_most=batch_id)
        current = ingest.posts_from_state(state.read_recent(oldest_kept), forum_feeds, as_of, max_limit)
        posts.write(current, version=version)
        if scored is not None:
            result, obs = rescore_changed(_base(scored, batch_id), posts.read(version), scorer_factory)
            scored.write(result, version=version)
            report_failures(obs, f"batch {batch_id}")

    run_until_caught_up(source, apply, checkpoint, name)
    return (scored or posts).read()


def _post_tables(spark, data_dir, name):
    root = S.table_path(spark, data_dir, f"_streams/{name}")
    state = jobs.PostStateStore(spark, root + "/state")
    posts = VersionedTable(spark, root + "/posts", POSTS, ("year", "month"))
    scored = VersionedTable(spark, root + "/scored", SCORED_POSTS, ("year", "month"))
    return root, state, posts, scored


def stream_post_ingest(spark: SparkSession, data_dir: str, as_of: dt.datetime,
                       max_files_per_trigger: int | None = FILES_PER_BATCH, source_path: str | None = None) -> DataFrame:
    """Ingest post dumps as they arrive, keeping the posts table current."""
    S.prepare_session(spark)
    root, state, posts, _scored = _post_tables(spark, data_dir, "posts")
    src = file_stream(spark, source_path or raw_path(data_dir, "post_fetches"), POST_FETCHES, max_files_per_trigger)
    out = post_ingest_stream(spark, src, read_raw(spark, data_dir, "forum_feeds"), as_of, state, posts,
                             root + "/checkpoint")
    return out.select(*[f.name for f in POSTS.fields])


def stream_post_scoring(spark: SparkSession, data_dir: str, as_of: dt.datetime,
                        max_files_per_trigger: int | None = FILES_PER_BATCH, source_path: str | None = None,
                        scorer_factory=None) -> DataFrame:
    """Ingest and score posts as they arrive, keeping the scored table current."""
    from tickermood.operators.sentiment import text_length_scorer
    S.prepare_session(spark)
    root, state, posts, scored = _post_tables(spark, data_dir, "scored_posts")
    src = file_stream(spark, source_path or raw_path(data_dir, "post_fetches"), POST_FETCHES, max_files_per_trigger)
    out = post_ingest_stream(spark, src, read_raw(spark, data_dir, "forum_feeds"), as_of, state, posts,
                             root + "/checkpoint", scored, scorer_factory or text_length_scorer)
    return out.select(*[f.name for f in SCORED_POSTS.fields])
