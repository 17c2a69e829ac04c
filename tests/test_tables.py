"""Stored tables: whole replacement, refusal to overwrite an input, staged swaps
that leave the old table on failure, partition pruning and named tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tickermood.operators import quality
from tickermood.schemas import CANDLES_SPEC, POSTS
from tickermood.sources import tables

D = dt.datetime


def sample(spark, n=6):
    rows = [(f"p{i}", D(2024, 1 + i % 3, 1 + i), i) for i in range(n)]
    df = spark.createDataFrame(rows, "post_id string, date timestamp, score int")
    return df.withColumn("year", F.year("date")).withColumn("month", F.month("date"))


def test_write_twice_replaces(spark):
    path = tempfile.mkdtemp(prefix="parts-")
    df = sample(spark)
    tables.write_partitioned(df, path)
    tables.write_partitioned(df, path)
    back = tables.scan_partitioned(spark, path)
    assert back.count() == 6
    assert sorted(os.listdir(path)) == ["_SUCCESS", "year=2024"] or "year=2024" in os.listdir(path)


def test_refuses_to_overwrite_its_own_input(spark):
    path = tempfile.mkdtemp(prefix="parts-")
    tables.write_partitioned(sample(spark), path)
    src = tables.scan_partitioned(spark, path)
    with pytest.raises(tables.SelfOverwriteError):
        tables.write_partitioned(src.withColumn("score", F.col("score") + 1), path)
    kept = src.persist()
    with pytest.raises(tables.SelfOverwriteError):
        tables.write_partitioned(kept, path)
    kept.unpersist()
    assert tables.scan_partitioned(spark, path).count() == 6


def test_scan_prunes_partitions(spark):
    path = tempfile.mkdtemp(prefix="parts-")
    tables.write_partitioned(sample(spark, 9), path)
    df = tables.scan_partitioned(spark, path, years=[2024], months=[2])
    assert {r.month for r in df.collect()} == {2}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "month" in plan


def test_failed_transform_keeps_named_table(spark):
    root = tempfile.mkdtemp(prefix="named-")
    t = tables.VersionedTable(spark, root + "/posts", None, ("year", "month"))
    spark.sql("CREATE DATABASE IF NOT EXISTS tests_db")
    name = "tests_db.posts_swap"
    tables.replace_table(sample(spark), name, t)

    def failing(df):
        # made-up failure partway through the transform
        return df.withColumn("score", F.when(F.col("score") > 3, F.raise_error(F.lit("boom"))).otherwise(1))

    with pytest.raises(Exception, match="boom"):
        tables.rewrite_in_place(spark, name, t, failing)
    back = spark.table(name)
    assert back.count() == 6 and set(back.columns) == {"post_id", "date", "score", "year", "month"}
    assert sorted(r.score for r in back.collect()) == list(range(6))

    tables.rewrite_in_place(spark, name, t, lambda df: df.withColumn("extra", F.lit(1)))
    assert spark.table(name).count() == 6 and "extra" in spark.table(name).columns


@pytest.mark.parametrize("step", ["write", "check", "name"])
@pytest.mark.parametrize("named_before", [True, False])
def test_a_job_that_stops_leaves_old_or_new_rows_under_the_name(spark, monkeypatch, step, named_before):
    """Made-up stops before each step; the next run then succeeds."""
    t = tables.VersionedTable(spark, tempfile.mkdtemp(prefix="named-"), None, ("year", "month"))
    spark.sql("CREATE DATABASE IF NOT EXISTS tests_db")
    name = f"tests_db.posts_stopped_{step}_{named_before}".lower()
    if named_before:
        tables.replace_table(sample(spark), name, t)

    class Stopped(BaseException):
        pass

    def stop(*args, **kw):
        raise Stopped

    with monkeypatch.context() as at:
        if step == "write":
            at.setattr(tables.VersionedTable, "_write", stop)
        elif step == "check":
            at.setattr(tables, "path_exists", stop)
        else:
            at.setattr(type(spark), "sql", stop)
        with pytest.raises(Stopped):
            tables.replace_table(sample(spark, 3).withColumn("more", F.lit(1)), name, t)
    assert spark.catalog.tableExists(name) == named_before
    if named_before:
        assert spark.table(name).count() == 6 and "more" not in spark.table(name).columns
        tables.rewrite_in_place(spark, name, t, lambda df: df.where("score < 2"))
        assert spark.table(name).count() == 2
    tables.replace_table(sample(spark, 3).withColumn("more", F.lit(1)), name, t)
    assert spark.table(name).count() == 3 and "more" in spark.table(name).columns


def test_named_rows_are_pruned_by_partition_and_keep_their_types(spark):
    t = tables.VersionedTable(spark, tempfile.mkdtemp(prefix="named-"), None, ("year", "month"))
    spark.sql("CREATE DATABASE IF NOT EXISTS tests_db")
    tables.replace_table(sample(spark, 9), "tests_db.pruned", t)
    kept = spark.table("tests_db.pruned").where("month = 2")
    assert kept.schema.simpleString() == sample(spark).schema.simpleString()
    assert {r.month for r in kept.collect()} == {2}
    assert "PartitionFilters: [isnotnull(month" in kept._jdf.queryExecution().executedPlan().toString()


def files_of(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_added_rows_leave_stored_files_alone_and_come_once(spark):
    t = tables.VersionedTable(spark, tempfile.mkdtemp(prefix="added-"), sample(spark).schema, ("year", "month"))
    t.append(sample(spark, 2), "first")
    t.write(sample(spark))
    before = files_of(t.path)
    more = sample(spark, 9).where("score >= 6")
    for _ in range(2):
        t.append(more, "more")
        assert sorted(r.score for r in t.read().collect()) == list(range(9))
    after = files_of(t.path)
    assert before.items() <= after.items() and len(after) > len(before)
    spark.sql("CREATE DATABASE IF NOT EXISTS tests_db")
    tables.name_rows(spark, "tests_db.added", t, t.current_version(), t.schema)
    assert spark.table("tests_db.added").count() == 9
    assert t.read(t.write(t.read())).count() == 9 and len(t.paths(t.current_version())) == 1


def test_a_stopped_addition_can_be_repeated(spark, monkeypatch):
    from tickermood.schemas import TableSpec
    schema = sample(spark).schema
    t = tables.VersionedTable(spark, tempfile.mkdtemp(prefix="added-"), schema)
    t.write(sample(spark))
    spec = TableSpec("sample", schema, ("post_id",), ("post_id", "date"))
    with pytest.raises(ValueError, match="date"):  # written, but not completed
        t.append(sample(spark, 3).withColumn("date", F.lit(None).cast("timestamp")), "run", quality.WriteCheck(spec))
    assert t.read().count() == 6
    t.append(sample(spark, 3), "run", quality.WriteCheck(spec))
    assert t.read().count() == 9


def test_failed_check_does_not_commit(spark):
    from tickermood.schemas import TableSpec
    root = tempfile.mkdtemp(prefix="snap-")
    t = tables.VersionedTable(spark, root + "/c")
    good = sample(spark)
    spec = TableSpec("sample", good.schema, ("post_id",), ("post_id", "date"))
    v1 = t.write(good, check=quality.WriteCheck(spec, non_empty=True))
    with pytest.raises(ValueError, match="date"):
        t.write(good.withColumn("date", F.lit(None).cast("timestamp")), check=quality.WriteCheck(spec))
    with pytest.raises(ValueError, match="no rows"):
        t.write(good.limit(0), check=quality.WriteCheck(spec, non_empty=True))
    assert t.current_version() == v1 and t.read().count() == 6


def test_check_table_reports_nulls_and_absent_columns(spark):
    df = spark.createDataFrame([("A", None, 1.0), ("B", D(2024, 1, 1), None)],
                               "symbol string, open_time timestamp, open double")
    report = {r.column_name: r for r in quality.check_table(df, CANDLES_SPEC).collect()}
    assert report["open_time"].null_count == 1 and not report["open_time"].ok
    assert not report["close_time"].present and not report["close_time"].ok
    assert report["symbol"].ok and report["symbol"].row_count == 2
    assert report["open"].null_count == 1 and not report["open"].ok


def test_conform_schema_casts_and_fails_fast(spark):
    df = spark.createDataFrame([("x", "5", "bad")], "title string, score string, upvote_ratio string")
    from tickermood.schemas import POSTS_SPEC
    with pytest.raises(quality.MissingColumnsError):
        quality.conform_schema(df, POSTS_SPEC)
    full = df.select("title", F.lit("").alias("body"), F.lit("Other").alias("currency"), "score", "upvote_ratio",
                     F.lit(D(2024, 1, 1)).alias("date"))
    out = quality.conform_schema(full, POSTS_SPEC)
    assert [f.dataType for f in out.schema.fields] == [f.dataType for f in POSTS.fields]
    r = out.first()
    assert r.score == 5 and r.upvote_ratio is None and r.post_id is None


def test_incremental_upsert_rewrites_only_touched_months(spark):
    schema = "k string, year int, month int, v int"
    root = tempfile.mkdtemp(prefix="incr-")
    from pyspark.sql import types as T
    st = T.StructType([T.StructField("k", T.StringType()), T.StructField("year", T.IntegerType()),
                       T.StructField("month", T.IntegerType()), T.StructField("v", T.IntegerType())])
    t = tables.IncrementalTable(spark, root, st)
    first = spark.createDataFrame([("a", 2024, 1, 1), ("b", 2024, 2, 1), ("c", 2024, 3, 1)], schema)
    v1 = t.write_all(first)
    before = {(y, m): leaf for y, m, leaf in t.entries(v1)}
    change = spark.createDataFrame([("b", 2024, 2, 2), ("d", 2024, 2, 5)], schema)
    v2 = t.write_partitions(change, {(2024, 2)}, v1)
    after = {(y, m): leaf for y, m, leaf in t.entries(v2)}
    assert after[(2024, 1)] == before[(2024, 1)] and after[(2024, 3)] == before[(2024, 3)]
    assert after[(2024, 2)] != before[(2024, 2)]
    assert sorted(tuple(r) for r in t.read().collect()) == [("a", 2024, 1, 1), ("b", 2024, 2, 2),
                                                          ("c", 2024, 3, 1), ("d", 2024, 2, 5)]
    assert sorted(tuple(r) for r in t.read(v1).collect()) == sorted(tuple(r) for r in first.collect())
    assert [r.k for r in t.read(partitions={(2024, 3)}).collect()] == ["c"]
    spark.sql("CREATE DATABASE IF NOT EXISTS tests_db")
    for version in (v1, v2):
        tables.name_rows(spark, "tests_db.incremental", t, version, st)
        assert sorted(map(tuple, spark.table("tests_db.incremental").collect())) == sorted(map(tuple, t.read(version).collect()))
    tables.name_rows(spark, "tests_db.incremental", t, t.write_all(first.limit(0)), st)
    assert spark.table("tests_db.incremental").schema == st and spark.table("tests_db.incremental").count() == 0


def test_scan_many_gives_none_for_omitted_paths(spark):
    path = tempfile.mkdtemp(prefix="parts-")
    tables.write_partitioned(sample(spark), path)
    a, b, c = tables.scan_partitioned_many(spark, path, None, path)
    assert a.count() == 6 and b is None and c.count() == 6


def test_time_range_filter_prunes_month_partitions(spark):
    from tickermood.operators import filters
    path = tempfile.mkdtemp(prefix="parts-")
    tables.write_partitioned(sample(spark, 9), path)
    df = tables.scan_partitioned(spark, path)
    kept = filters.filter_time_range(df, D(2024, 2, 1), D(2024, 2, 28), "date", prune_partitions=True)
    assert {r.month for r in kept.collect()} == {2}
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "month" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_named_tables_read_together(spark):
    root = tempfile.mkdtemp(prefix="named-")
    spark.sql("CREATE DATABASE IF NOT EXISTS tests_db")
    t = tables.VersionedTable(spark, root + "/a", None, ("year", "month"))
    tables.replace_table(sample(spark), "tests_db.many_a", t)
    got = tables.scan_tables(spark, ["tests_db.many_a"])
    assert list(got) == ["tests_db.many_a"] and got["tests_db.many_a"].count() == 6


def test_check_can_allow_an_empty_table(spark):
    from tickermood.schemas import POSTS_SPEC
    empty = spark.createDataFrame([], POSTS)
    quality.assert_table_ok(quality.check_table(empty, POSTS_SPEC), allow_empty=True)
    with pytest.raises(ValueError):
        quality.assert_table_ok(quality.check_table(empty, POSTS_SPEC))


def test_checks_of_empty_writes(spark):
    from tickermood.plans import jobs
    from tickermood.schemas import CANDLES_SPEC
    t = tables.IncrementalTable(spark, tempfile.mkdtemp(prefix="incr-"), jobs.STORED_CANDLES)
    empty = spark.createDataFrame([], jobs.STORED_CANDLES)
    assert t.write_all(empty, check=quality.WriteCheck(CANDLES_SPEC)) == 1 and t.read().count() == 0
    with pytest.raises(ValueError, match="no rows"):
        t.write_all(empty, check=quality.WriteCheck(CANDLES_SPEC, non_empty=True))
    assert t.current_version() == 1
