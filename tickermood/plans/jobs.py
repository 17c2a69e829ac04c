"""Jobs that store their results: ingestion, post state, sentiment enrichment.

Each job computes its table, writes quarantine tables where it rejects input,
stores the result as the next snapshot of a ``VersionedTable`` (checked before
it becomes current) and returns the stored rows read back.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickermood import session as S
from tickermood.operators import dedupe, quality, sentiment
from tickermood.plans import ingest
from tickermood.schemas import (CANDLES, CANDLES_SPEC, INDEX_SPEC, POST_FETCHES, POSTS, POSTS_SPEC,
                                SCORED_POSTS, SCORED_POSTS_SPEC, SENTIMENT_INDEX, TableSpec)
from tickermood.sources.raw import read_raw
from tickermood.functions.time import epoch_seconds_to_day, with_year_month, year_month
from tickermood.sources.tables import IncrementalTable, VersionedTable, name_rows, scan_tables, touched_partitions

log = logging.getLogger(__name__)

_LINEAGE_FIELDS = [T.StructField("src_requested_at", T.TimestampType()),
                   T.StructField("src_response_id", T.LongType()),
                   T.StructField("src_item", T.IntegerType())]
STORED_CANDLES = T.StructType(CANDLES.fields + _LINEAGE_FIELDS)
STORED_INDEX = T.StructType(SENTIMENT_INDEX.fields + _LINEAGE_FIELDS)
POST_STATE = T.StructType(POST_FETCHES.fields + [
    T.StructField("fetch_count", T.LongType()),
    T.StructField("first_fetched_at", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])
FETCH_LOG = T.StructType([T.StructField("id", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
                          T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])
POST_STATE_COLUMNS = [f.name for f in POST_FETCHES.fields] + ["fetch_count", "first_fetched_at"]
CANDLE_REJECTS = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("item", T.IntegerType()),
    T.StructField("reason", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("requested_at", T.TimestampType())])
INDEX_REJECTS = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("item", T.IntegerType()),
    T.StructField("reason", T.StringType()), T.StructField("requested_at", T.TimestampType())])

PARTS = ("year", "month")


def table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, partitioned: bool = True):
    return VersionedTable(spark, S.table_path(spark, data_dir, name), schema, PARTS if partitioned else ())


def checker(spec: TableSpec, non_empty: bool = False) -> quality.WriteCheck:
    """A snapshot check computed during the write: declared columns present,
    required columns non-null and, with ``non_empty``, at least one row."""
    return quality.WriteCheck(spec, non_empty)


def publish(spark: SparkSession, data_dir: str, name: str, stored: VersionedTable | IncrementalTable, version: int,
            schema: T.StructType) -> DataFrame:
    """Let the table's name in the catalog read its new snapshot; returns the stored rows."""
    name_rows(spark, S.table_name(spark, data_dir, name), stored, version, schema)
    return stored.read(version)


# ------------------------------------------------------------ ingestion

def store_candles(spark: SparkSession, data_dir: str, candles: DataFrame) -> DataFrame:
    """Replace the stored candles table (later upserts rewrite only the months they touch)."""
    t = candle_store(spark, S.table_path(spark, data_dir, "candles"))
    return publish(spark, data_dir, "candles", t, t.write_all(candles, check=checker(CANDLES_SPEC, non_empty=True)), CANDLES)


def run_ingest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    S.prepare_session(spark)
    responses = read_raw(spark, data_dir, "candle_responses")
    markets = read_raw(spark, data_dir, "markets")
    # Both outputs come from one parse of the payloads, kept for the two writes.
    parsed = ingest.parsed_candles(responses).persist()
    try:
        table(spark, data_dir, "candle_rejects", CANDLE_REJECTS, False).write(ingest.rejects_from_parsed(parsed))
        candles = ingest.latest_candles(ingest.candle_candidates(responses, markets, parsed))
        return store_candles(spark, data_dir, candles)
    finally:
        parsed.unpersist()


def run_ingest_index(spark: SparkSession, data_dir: str) -> DataFrame:
    S.prepare_session(spark)
    responses = read_raw(spark, data_dir, "index_responses")
    parsed = ingest.parsed_index(responses).persist()
    try:
        table(spark, data_dir, "index_rejects", INDEX_REJECTS, False).write(ingest.index_rejects(parsed))
        t = index_store(spark, S.table_path(spark, data_dir, "sentiment_index"))
        version = t.write_all(ingest.ingest_index(parsed), check=checker(INDEX_SPEC))
        return publish(spark, data_dir, "sentiment_index", t, version, SENTIMENT_INDEX)
    finally:
        parsed.unpersist()


def run_ingest_posts(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    S.prepare_session(spark)
    posts = ingest.ingest_posts(read_raw(spark, data_dir, "post_fetches"),
                                read_raw(spark, data_dir, "forum_feeds"), as_of)
    t = table(spark, data_dir, "posts", POSTS)
    return publish(spark, data_dir, "posts", t, t.write(posts, check=checker(POSTS_SPEC)), POSTS)


# ----------------------------------------------------------- post state

def _created_month(df: DataFrame) -> DataFrame:
    y, m = year_month(epoch_seconds_to_day(F.col("created_utc")))
    return df.withColumn("year", y).withColumn("month", m)


def _fetched_month(df: DataFrame) -> DataFrame:
    y, m = year_month(F.col("fetched_at"))
    return df.withColumn("year", y).withColumn("month", m)


class PostStateStore:
    """The stored post state (one row per post) and its fetch log.

    * state: the newest copy of every post, its fetch count and first fetch
      time, partitioned by the month the post was created;
    * fetch log: the distinct (id, fetched_at) pairs seen so far, partitioned
      by fetch month, so counts stay exact when the same copies arrive again.

    A merge reads only the log months its fetches fall in, finds where the
    affected posts are stored by scanning the narrow (id, year, month) columns
    of the state, and rewrites just those state months plus the months its
    copies were created in; every other partition is reused.  Winner and
    count rules make merging the same copies again a no-op.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.state = IncrementalTable(spark, path + "/state", POST_STATE)
        self.log = IncrementalTable(spark, path + "/fetch_log", FETCH_LOG)

    def read(self) -> DataFrame:
        return self.state.read().select(*POST_STATE_COLUMNS)

    def read_recent(self, since: dt.datetime) -> DataFrame:
        """State rows of posts created in the month of ``since`` or later."""
        lo = (since.year, since.month)
        return self.state.read(partitions=lambda y, m: y is None or (y, m) >= lo).select(*POST_STATE_COLUMNS)

    def merge(self, post_fetches: DataFrame, version: int | None = None,
              base_at_most: int | None = None) -> DataFrame:
        cols = [f.name for f in POST_FETCHES.fields]
        base_v = self.state.current_version(at_most=base_at_most)
        log_base = self.log.current_version(at_most=base_v if base_at_most is None else base_at_most)
        if base_at_most is None and base_v is None:
            log_base = None
        if version is None:
            version = max(base_v or 0, self.log.current_version() or 0) + 1
        if base_v is None and log_base is None:
            return self._first_load(post_fetches.select(*cols), version)
        incoming = _created_month(post_fetches.select(*cols)).persist()
        try:
            pairs = _fetched_month(incoming.select("id", "fetched_at")).dropDuplicates(["id", "fetched_at"]).persist()
            log_touched = touched_partitions(pairs)
            old_pairs = self.log.read(log_base, log_touched)
            new_pairs = pairs.join(old_pairs.select("id", "fetched_at"), ["id", "fetched_at"], "left_anti")
            self.log.write_partitions(old_pairs.unionByName(new_pairs), log_touched, log_base, version)

            ids = incoming.select("id").distinct()
            stored_at = self.state.read(base_v).select("id", "year", "month").join(ids, "id", "left_semi")
            touched = touched_partitions(incoming) | touched_partitions(stored_at)
            old_state = self.state.read(base_v, touched)
            untouched_ids = old_state.join(ids, "id", "left_anti")
            affected = old_state.join(ids, "id", "left_semi")
            added = new_pairs.groupBy("id").agg(F.count(F.lit(1)).alias("_n"),
                                                F.min("fetched_at").alias("_first"))
            winners = dedupe.latest_per_key(affected.select(*cols).unionByName(incoming.select(*cols)),
                                            ["id"], ["fetched_at"])
            updated = (winners
                       .join(affected.select("id", F.col("fetch_count").alias("_old_n"),
                                             F.col("first_fetched_at").alias("_old_first")), "id", "left")
                       .join(added, "id", "left")
                       .withColumn("fetch_count", F.coalesce("_old_n", F.lit(0)) + F.coalesce("_n", F.lit(0)))
                       .withColumn("first_fetched_at", F.least("_old_first", "_first")))
            merged = untouched_ids.select(*POST_STATE_COLUMNS).unionByName(updated.select(*POST_STATE_COLUMNS))
            self.state.write_partitions(_created_month(merged), touched, base_v, version)
            pairs.unpersist()
        finally:
            incoming.unpersist()
        return self.state.read(version).select(*POST_STATE_COLUMNS)

    def _first_load(self, post_fetches: DataFrame, version: int) -> DataFrame:
        """With nothing stored yet, build the log and the state in one pass each."""
        cols = [f.name for f in POST_FETCHES.fields]
        log = _fetched_month(post_fetches.select("id", "fetched_at").dropDuplicates(["id", "fetched_at"]))
        self.log.write_all(log, version)
        state = dedupe.merge_post_fetches(post_fetches).select(*cols, "fetch_count", "first_fetched_at")
        self.state.write_all(_created_month(state), version)
        return self.state.read(version).select(*POST_STATE_COLUMNS)


def run_merge_post_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetched copies into the stored post state (a rerun changes nothing)."""
    S.prepare_session(spark)
    store = PostStateStore(spark, S.table_path(spark, data_dir, "post_state"))
    return store.merge(read_raw(spark, data_dir, "post_fetches"))


# ------------------------------------------------------------ sentiment

def score_posts(posts: DataFrame, scorer_factory=sentiment.text_length_scorer):
    """Scored posts plus an observation of failed rows (read after an action)."""
    enriched = sentiment.enrich_with_sentiment(posts, scorer_factory)
    observed, obs = sentiment.observe_failures(enriched, "_failed")
    return observed.drop("_failed"), obs


def store_scored(spark: SparkSession, data_dir: str, scored: DataFrame, obs) -> DataFrame:
    t = table(spark, data_dir, "scored_posts", SCORED_POSTS)
    version = t.write(scored, check=checker(SCORED_POSTS_SPEC))
    sentiment.report_failures(obs, "scored_posts")
    return publish(spark, data_dir, "scored_posts", t, version, SCORED_POSTS)


def run_enrich_sentiment(spark: SparkSession, data_dir: str, as_of: dt.datetime,
                         scorer_factory=sentiment.text_length_scorer) -> DataFrame:
    """Score every post and replace the scored posts table; a failed run keeps the old one."""
    S.prepare_session(spark)
    posts = ingest.ingest_posts(read_raw(spark, data_dir, "post_fetches"),
                                read_raw(spark, data_dir, "forum_feeds"), as_of)
    scored, obs = score_posts(posts, scorer_factory)
    return store_scored(spark, data_dir, scored, obs)


def resume_enrichment(spark: SparkSession, posts: DataFrame, scored_table: VersionedTable,
                      scorer_factory=sentiment.text_length_scorer) -> DataFrame:
    """Finish a stopped enrichment: score only posts whose title is not stored yet
    and add them to the stored table, whose files stay as they are.  A resumed run that
    stops adds nothing; once the table is complete, a rerun scores and writes nothing."""
    stored = scored_table.read_or_empty()
    todo = posts.join(stored.select("title"), "title", "left_anti")
    if scored_table.exists() and todo.isEmpty():
        return stored
    fresh, obs = score_posts(todo, scorer_factory)
    version = scored_table.append(fresh, uuid.uuid4().hex, checker(SCORED_POSTS_SPEC))
    sentiment.report_failures(obs, "resumed enrichment")
    return scored_table.read(version)


# ------------------------------------------------------------- forecast

def run_forecast_prices(spark: SparkSession, data_dir: str, periods: int | None = None,
                        table_name: str = "forecast") -> DataFrame:
    """Tune, fit and predict every symbol from the raw candles and replace the forecast table."""
    from tickermood.plans.forecasting import forecast_prices
    from tickermood.schemas import FORECAST, FORECAST_SPEC
    S.prepare_session(spark)
    candles = ingest.ingest_candles(read_raw(spark, data_dir, "candle_responses"),
                                    read_raw(spark, data_dir, "markets"))
    forecast, remarks = forecast_prices(candles, periods)
    t = table(spark, data_dir, table_name, FORECAST)
    version = t.write(forecast, check=checker(FORECAST_SPEC))
    store_remarks(spark, data_dir, remarks, f"{table_name}_remarks")
    return publish(spark, data_dir, table_name, t, version, FORECAST)


def store_remarks(spark: SparkSession, data_dir: str, remarks: DataFrame, name: str) -> None:
    """Store the remarks on forecast series and log how many there are of each kind."""
    t = table(spark, data_dir, name, T.StructType([T.StructField(c, T.StringType()) for c in ("symbol", "remark")]), False)
    for remark, n in t.read(t.write(remarks)).groupBy("remark").count().collect():
        log.warning("%s: %d series %s (see table %s)", data_dir, n, remark, name)


# ---------------------------------------------------------------- merges

def candle_store(spark: SparkSession, path: str) -> IncrementalTable:
    """A stored candles table that upserts touch only the months they change."""
    return IncrementalTable(spark, path, STORED_CANDLES)


def index_store(spark: SparkSession, path: str) -> IncrementalTable:
    return IncrementalTable(spark, path, STORED_INDEX)


def add_rejects(table: VersionedTable, rejects: DataFrame, run: str | None = None) -> None:
    """Add newly rejected items to those stored before, whose files stay as they are.  An
    item has one row however often it comes.  ``run`` names a batch that may be replayed."""
    known = table.read_or_empty().select("response_id", "item").alias("known")
    same = F.expr("known.response_id = found.response_id and known.item <=> found.item")
    new = rejects.dropDuplicates(["response_id", "item"]).alias("found").join(known, same, "left_anti")
    if not (table.exists() and new.isEmpty()):
        table.append(new, run or uuid.uuid4().hex)


def upsert_candles(spark: SparkSession, stored: IncrementalTable, responses: DataFrame, markets: DataFrame,
                   rejects: VersionedTable, version: int | None = None, base_at_most: int | None = None) -> DataFrame:
    """Merge newly saved candle responses into a stored candles table and return it;
    what can't be read or used is added to ``rejects``.

    Only the months holding incoming candles are read, merged and rewritten;
    the other months of the base snapshot are reused as they are.  Rerunning
    with the same responses, or after a stop before the new snapshot was
    committed, gives the same table.
    """
    S.prepare_session(spark)
    parsed = responses if "candles" in responses.columns else ingest.parsed_candles(responses)
    add_rejects(rejects, ingest.rejects_from_parsed(parsed), version and f"batch{version}")
    incoming = with_year_month(ingest.candle_candidates(responses, markets, parsed), "open_time").persist()
    try:
        touched = touched_partitions(incoming)
        base_v = stored.current_version(at_most=base_at_most)
        merged = ingest.merge_candle_rows(stored.read(base_v, touched), incoming)
        v = stored.write_partitions(merged, touched, base_v, version, check=checker(CANDLES_SPEC))
    finally:
        incoming.unpersist()
    return stored.read(v)


def upsert_index(spark: SparkSession, stored: IncrementalTable, responses: DataFrame, rejects: VersionedTable,
                 version: int | None = None, base_at_most: int | None = None) -> DataFrame:
    """Merge newly saved index responses into a stored index table and return it;
    only the months holding incoming readings are rewritten, and rejected ones are added to ``rejects``."""
    S.prepare_session(spark)
    add_rejects(rejects, ingest.index_rejects(responses), version and f"batch{version}")
    incoming = with_year_month(ingest.index_candidates(responses), "date").persist()
    try:
        touched = touched_partitions(incoming)
        base_v = stored.current_version(at_most=base_at_most)
        merged = ingest.merge_index_rows(stored.read(base_v, touched), incoming)
        v = stored.write_partitions(merged, touched, base_v, version, check=checker(INDEX_SPEC))
    finally:
        incoming.unpersist()
    return stored.read(v)


# --------------------------------------------------------- daily refresh

DAILY_TABLES = ("candles", "sentiment_index", "posts", "scored_posts", "forecast")


def daily_refresh(spark: SparkSession, data_dir: str, as_of: dt.datetime,
                  scorer_factory=sentiment.text_length_scorer) -> DataFrame:
    """The scheduled job: ingest the three feeds, enrich posts, forecast prices.

    Stages run in order and each replaces its stored table after its checks;
    enrichment reads the stored posts and the forecast the stored candles.  A
    failing stage raises, leaving earlier tables written and later ones as
    they were.  Returns (table_name, row_count) for the five tables.
    """
    from tickermood.plans.forecasting import forecast_prices
    from tickermood.schemas import FORECAST, FORECAST_SPEC
    S.prepare_session(spark)
    counts = []
    candles = run_ingest_candles(spark, data_dir)
    counts.append(("candles", candles.count()))
    index = run_ingest_index(spark, data_dir)
    counts.append(("sentiment_index", index.count()))
    posts = run_ingest_posts(spark, data_dir, as_of)
    counts.append(("posts", posts.count()))
    scored, obs = score_posts(posts, scorer_factory)
    scored_rows = store_scored(spark, data_dir, scored, obs)
    counts.append(("scored_posts", scored_rows.count()))
    forecast, remarks = forecast_prices(candles.select(*[f.name for f in CANDLES.fields]))
    ft = table(spark, data_dir, "forecast", FORECAST)
    fc = publish(spark, data_dir, "forecast", ft, ft.write(forecast, check=checker(FORECAST_SPEC)), FORECAST)
    store_remarks(spark, data_dir, remarks, "forecast_remarks")
    counts.append(("forecast", fc.count()))
    log.info("daily refresh done: %s", counts)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def table_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and time span of the dashboard's four stored tables, read by name, so that
    an empty or stale one shows."""
    times = {"candles": "close_time", "sentiment_index": "date", "scored_posts": "date", "forecast": "ds"}
    named = scan_tables(spark, [S.table_name(spark, data_dir, name) for name in times])
    spans = [rows.agg(F.count("*").alias("row_count"), F.min(time).alias("first_time"), F.max(time).alias("last_time"))
             .select(F.lit(name).alias("table_name"), "*") for rows, (name, time) in zip(named.values(), times.items())]
    return spans[0].unionByName(spans[1]).unionByName(spans[2]).unionByName(spans[3])
