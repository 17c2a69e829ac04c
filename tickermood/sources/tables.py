"""Stored tables: partitioned Parquet datasets, named tables and safe replacement.

Two kinds of storage are offered:

* ``write_partitioned`` / ``scan_partitioned`` - a plain Parquet folder partitioned
  by year and month, replaced whole on every write.
* ``VersionedTable`` - a folder of immutable snapshots ``v00000001-<attempt>``,
  ``v00000002-<attempt>``, ...; every write goes to a fresh attempt folder, so
  nothing is ever overwritten, and a snapshot counts once it holds a
  ``_COMMITTED`` marker,
  written after Spark's job commit and after the caller's checks of the
  written rows passed.  Replacing a table writes the next snapshot, so a job
  that fails midway (or whose checks fail) leaves the previous snapshot as the
  current one, and a reader never sees a half-written table.  Upserts (batch merges and streaming
  micro-batches) read the current snapshot, merge, and write the next one;
  writing the snapshot numbered by a micro-batch id makes a replayed batch
  rewrite the same snapshot, so restarts neither lose nor duplicate rows.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMNS = ("year", "month")
_VERSION = re.compile(r"^v(\d{8})-([0-9a-f]{12})$")
COMMIT_MARKER = "_COMMITTED"
#: Rows added to a snapshot lie beside it, in a folder of its name with this ending.
ADDED = ".added"


class SelfOverwriteError(ValueError):
    """The write target holds files the written DataFrame reads."""


# --------------------------------------------------------------- filesystem

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def write_small_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Create a small file (never replacing an existing one)."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def read_small_file(spark: SparkSession, path: str) -> bytes:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()


def _qualified(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    return str(fs.makeQualified(jpath)).rstrip("/")


# ------------------------------------------------------ partitioned folders

def guard_self_overwrite(df: DataFrame, target: str) -> None:
    """Refuse to replace a folder that ``df`` reads from (it would delete its own input)."""
    spark = df.sparkSession
    root = _qualified(spark, target) + "/"
    for read in _read_roots(df):
        own = _qualified(spark, read) + "/"
        if own.startswith(root) or root.startswith(own):
            raise SelfOverwriteError(f"refusing to overwrite {target}: the job reads {read}")


def _read_roots(df: DataFrame) -> list[str]:
    """Folders and files that the frame's scans name; their content isn't listed."""
    leaves, roots = df._jdf.queryExecution().analyzed().collectLeaves(), []
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            paths = leaf.relation().location().rootPaths()
            roots += [paths.apply(i).toString() for i in range(paths.size())]
    return roots


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str] = PARTITION_COLUMNS,
                      sort_by: Sequence[str] = ()) -> None:
    """Replace the whole Parquet dataset at ``path``, one folder per year and month.

    Rows are rebalanced by the partition columns so each month is written by
    few tasks (adaptive execution splits an oversized month), and sorted within
    partitions when ``sort_by`` is given.
    """
    guard_self_overwrite(df, path)
    out = df.hint("rebalance", *partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by).parquet(path))


def scan_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None,
                     years: Sequence[int] | None = None, months: Sequence[int] | None = None) -> DataFrame:
    """Read a year/month-partitioned dataset, touching only the selected partitions.

    The filters are on the partition columns, so Spark prunes folders at
    planning time (``PartitionFilters`` in the scan).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if years is not None:
        df = df.where(F.col("year").isin(list(years)))
    if months is not None:
        df = df.where(F.col("month").isin(list(months)))
    return df


# -------------------------------------------------------- versioned tables

class VersionedTable:
    """A stored table kept as immutable, numbered snapshots under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None,
                 partition_by: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)

    def _candidates(self) -> list[tuple[int, str]]:
        """(version, folder name) of every attempt, newest first (one listing)."""
        found = []
        for name in list_children(self.spark, self.path):
            m = _VERSION.match(name)
            if m:
                found.append((int(m.group(1)), name))
        return sorted(found, reverse=True)

    def _committed(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path}/{name}/{COMMIT_MARKER}")

    def version_path(self, version: int) -> str:
        for v, name in self._candidates():
            if v == version and self._committed(name):
                return f"{self.path}/{name}"
        raise FileNotFoundError(f"snapshot {version} of {self.path} is not committed")

    def paths(self, version: int) -> list[str]:
        """Paths to read a snapshot from: its own folder and those of completed additions.
        Partitioned folders must be read one by one."""
        own = self.version_path(version)
        added = [f"{own}{ADDED}/{name}" for name in sorted(list_children(self.spark, f"{own}{ADDED}"))]
        folders = [own, *[folder for folder in added if path_exists(self.spark, f"{folder}/{COMMIT_MARKER}")]]
        return folders if self.partition_by else [_pattern(folders)]

    def committed_versions(self) -> list[int]:
        return sorted({v for v, name in self._candidates() if self._committed(name)})

    def current_version(self, at_most: int | None = None) -> int | None:
        """The newest committed snapshot (at most ``at_most``); checks markers
        from the newest attempt down and stops at the first committed one."""
        for v, name in self._candidates():
            if (at_most is None or v <= at_most) and self._committed(name):
                return v
        return None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed snapshot under {self.path}")
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        return reduce(DataFrame.unionByName, [reader.parquet(path) for path in self.paths(v)])

    def read_or_empty(self, version: int | None = None) -> DataFrame:
        if version is None and not self.exists():
            if self.schema is None:
                raise FileNotFoundError(f"no committed snapshot under {self.path}")
            return self.spark.createDataFrame([], self.schema)
        return self.read(version)

    def write(self, df: DataFrame, version: int | None = None, check=None) -> int:
        """Write ``df`` as snapshot ``version`` (default: the next one) and return it.

        ``check`` (a ``quality.WriteCheck``) is computed during the write and
        verified before the commit; the snapshot becomes current only after
        the write and the check succeeded.
        """
        if version is None:
            current = self.current_version()
            version = 1 if current is None else current + 1
        self._write(df, f"{self.path}/v{version:08d}-{uuid.uuid4().hex[:12]}", check)
        return version

    def append(self, df: DataFrame, run: str, check=None) -> int:
        """Add rows to the current snapshot (a new one if there is none) and return it.

        They go to a folder of their own, so stored files stay as they are.  ``run`` names
        what is added: once that is complete, adding it again does nothing, so a job that
        stopped anywhere can be repeated.  Writing the table anew merges its additions.
        """
        version = self.current_version()
        if version is None:
            version = self.write(df.limit(0))
        added = f"{self.version_path(version)}{ADDED}"
        done = [name for name in list_children(self.spark, added) if name.rsplit("-", 1)[0] == run]
        if not any(path_exists(self.spark, f"{added}/{name}/{COMMIT_MARKER}") for name in done):
            self._write(df, f"{added}/{run}-{uuid.uuid4().hex[:12]}", check)
        return version

    def _write(self, df: DataFrame, target: str, check) -> None:
        out = df
        if self.schema is not None:
            out = out.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if check is not None:
            out = check.wrap(out)
        writer_df = out.hint("rebalance", *self.partition_by) if self.partition_by else out
        writer = writer_df.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(target)
        if check is not None:
            check.verify()
        fs, jpath = _fs(self.spark, f"{target}/{COMMIT_MARKER}")
        fs.create(jpath, False).close()


def _pattern(folders: Sequence[str]) -> str:
    """One path that stands for all of the folders."""
    if len(folders) == 1:
        return folders[0]
    parent = os.path.commonprefix(folders).rpartition("/")[0] + "/"
    return parent + "{" + ",".join(f.removeprefix(parent) for f in folders) + "}"


def name_rows(spark: SparkSession, name: str, table: VersionedTable | IncrementalTable, version: int, schema: T.StructType) -> None:
    """Make ``name`` in the session catalog read a snapshot of ``table``.

    The name is a view, and changing what it reads is a single catalog step: before it the
    old rows are read, after it the new ones.  A table of that name that isn't a view is an error.
    """
    rows = [f"SELECT {', '.join(f'CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`' for f in schema.fields)} "
            f"FROM parquet.`{path}`" for path in table.paths(version)]
    none = f"SELECT {', '.join(f'CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`' for f in schema.fields)} WHERE false"
    change = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{change} VIEW {name} AS {' UNION ALL '.join(rows) or none}")


def replace_table(df: DataFrame, name: str, table: VersionedTable) -> int:
    """Create or replace the named table ``name`` with ``df``.

    The rows go to a new snapshot, which the name reads once it is complete.  A job that
    stops at any point leaves the old rows or the new ones under the name.
    """
    version = table.write(df)
    name_rows(df.sparkSession, name, table, version, table.schema or df.schema)
    return version


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a named table from the session catalog."""
    return spark.table(name)


def scan_tables(spark: SparkSession, names: Sequence[str]) -> dict[str, DataFrame]:
    """Read several named tables at once, keyed by name."""
    return {n: spark.table(n) for n in names}


def scan_partitioned_many(spark: SparkSession, *paths: str | None) -> tuple[DataFrame | None, ...]:
    """Read several partitioned datasets; an omitted (None) path gives None."""
    return tuple(None if p is None else scan_partitioned(spark, p) for p in paths)


def rewrite_in_place(spark: SparkSession, name: str, table: VersionedTable, transform) -> int:
    """Read the named table, apply ``transform`` and store the result under the same name.

    The result is staged as a new snapshot; the name moves to it only after the
    write succeeded.  Wherever the job stops before that, the name still reads the
    original rows and schema.
    """
    source = spark.table(name)
    result = transform(source)
    return replace_table(result, name, table)


# -------------------------------------------------- incrementally upserted

_SNAPSHOT = re.compile(r"^v(\d{8})-([0-9a-f]{12})$")
_DEFAULT_PART = "__HIVE_DEFAULT_PARTITION__"


class IncrementalTable:
    """A year/month-partitioned table whose snapshots share unchanged partitions.

    Layout::

        <path>/data/w<version>-<attempt>/part_year=Y/part_month=M/*.parquet
        <path>/snapshots/v<version>-<attempt>/   (manifest rows: year, month, leaf) + _COMMITTED

    Data files keep every column (``year`` and ``month`` included); the
    ``part_*`` folders only group them.  A snapshot's manifest (one small JSON
    file) lists the leaf folder of each live partition; committed manifests
    never change, so they are cached once read.  An upsert writes new folders for the
    partitions it touches and a manifest that reuses every other partition of
    the base snapshot, so its cost follows the touched partitions, not the
    table.  Nothing is overwritten or deleted; a snapshot is visible once its
    manifest is committed, so a failed write leaves the previous one current.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_cols: tuple[str, str] = ("year", "month")):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_cols = partition_cols
        self._manifests: dict[int, list] = {}

    # snapshots
    def _candidates(self) -> list[tuple[int, str]]:
        """(version, manifest folder) of every attempt, newest first (one listing)."""
        root = f"{self.path}/snapshots"
        found = []
        for name in list_children(self.spark, root):
            m = _SNAPSHOT.match(name)
            if m:
                found.append((int(m.group(1)), f"{root}/{name}"))
        return sorted(found, reverse=True)

    def _committed(self, folder: str) -> bool:
        return path_exists(self.spark, f"{folder}/{COMMIT_MARKER}")

    def _manifest_folder(self, version: int) -> str:
        for v, folder in self._candidates():
            if v == version and self._committed(folder):
                return folder
        raise FileNotFoundError(f"snapshot {version} of {self.path} is not committed")

    def committed_versions(self) -> list[int]:
        return sorted({v for v, folder in self._candidates() if self._committed(folder)})

    def current_version(self, at_most: int | None = None) -> int | None:
        for v, folder in self._candidates():
            if (at_most is None or v <= at_most) and self._committed(folder):
                return v
        return None

    def entries(self, version: int | None) -> list[tuple[int | None, int | None, str]]:
        """The live partitions of a snapshot (one small row each)."""
        if version is None:
            return []
        if version not in self._manifests:
            folder = self._manifest_folder(version)
            rows = json.loads(read_small_file(self.spark, f"{folder}/manifest.json").decode("utf-8"))
            self._manifests[version] = [(r[0], r[1], r[2]) for r in rows]
        return list(self._manifests[version])

    def paths(self, version: int) -> list[str]:
        leaves = [leaf for _, _, leaf in self.entries(version)]
        return [_pattern(leaves)] if leaves else []

    # reads
    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def read(self, version: int | None = None, partitions=None) -> DataFrame:
        """Rows of a snapshot (default: the current one), optionally only the
        given (year, month) partitions or those a predicate on (year, month) keeps."""
        v = self.current_version() if version is None else version
        leaves = []
        for y, m, leaf in self.entries(v):
            if partitions is None or (callable(partitions) and partitions(y, m)) or \
                    (not callable(partitions) and (y, m) in partitions):
                leaves.append(leaf)
        if not leaves:
            return self.empty()
        return self.spark.read.schema(self.schema).parquet(*leaves)

    # writes
    def _written_leaves(self, target: str) -> list[tuple[int | None, int | None, str]]:
        def value(name: str):
            raw = name.split("=", 1)[1]
            return None if raw == _DEFAULT_PART else int(raw)

        out = []
        for ydir in list_children(self.spark, target):
            if not ydir.startswith("part_year="):
                continue
            for mdir in list_children(self.spark, f"{target}/{ydir}"):
                if mdir.startswith("part_month="):
                    out.append((value(ydir), value(mdir), f"{target}/{ydir}/{mdir}"))
        return out

    def write_partitions(self, df: DataFrame, touched, base_version: int | None,
                         version: int | None = None, check=None) -> int:
        """Write ``df`` as the new content of the ``touched`` partitions (plus any
        partition it holds rows for) on top of snapshot ``base_version``.

        ``check`` (a ``quality.WriteCheck``) is computed over the written rows
        during the write and verified before the snapshot is committed.
        """
        if version is None:
            current = self.current_version()
            version = 1 if current is None else current + 1
        attempt = uuid.uuid4().hex[:12]
        target = f"{self.path}/data/w{version:08d}-{attempt}"
        y, m = self.partition_cols
        out = (df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
               .withColumn("part_year", F.col(y)).withColumn("part_month", F.col(m)))
        if check is not None:
            out = check.wrap(out)
        (out.hint("rebalance", "part_year", "part_month").write.mode("errorifexists")
         .partitionBy("part_year", "part_month").parquet(target))
        written = self._written_leaves(target)
        if check is not None and (written or base_version is None):
            # An upsert that changed no partition leaves the checked base as it was.
            check.verify()
        replaced = set(touched) | {(wy, wm) for wy, wm, _ in written}
        kept = [e for e in self.entries(base_version) if (e[0], e[1]) not in replaced]
        manifest = f"{self.path}/snapshots/v{version:08d}-{attempt}"
        write_small_file(self.spark, f"{manifest}/manifest.json", json.dumps(kept + written).encode("utf-8"))
        write_small_file(self.spark, f"{manifest}/{COMMIT_MARKER}", b"")
        self._manifests.pop(version, None)
        return version

    def write_all(self, df: DataFrame, version: int | None = None, check=None) -> int:
        """Replace the whole table."""
        return self.write_partitions(df, set(), None, version, check)


def touched_partitions(df: DataFrame, year_col: str = "year", month_col: str = "month") -> set:
    """The distinct (year, month) pairs of ``df`` (at most one row per month)."""
    return {(r[0], r[1]) for r in df.select(year_col, month_col).distinct().collect()}
