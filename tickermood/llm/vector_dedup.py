"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermood.llm.common import settled, split_hot_buckets
from tickermood.llm.components import connected_components, merge_links

#: Vectors that a bucket should hold on average.
BUCKET_ROWS = 200
#: Vectors of one bucket that a task compares with each other; larger buckets are split.
PIECE_ROWS = 4_000
#: Share of the pairs right at the threshold that may meet in no table.
MISSED = 1e-4


def table_plan(vectors: int, threshold: float) -> tuple[int, int]:
    """Hyperplanes per table and number of tables.

    Buckets keep their size as the input grows, and the number of tables follows from the
    chance that two vectors right at the threshold fall on one side of a hyperplane.
    """
    bits = min(30, max(1, round(math.log2(max(vectors, 1) / BUCKET_ROWS + 1))))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(MISSED) / math.log1p(-together)))


def sign_keys(vectors: np.ndarray, bits: int, tables: int, seed: int = 0) -> np.ndarray:
    """For each vector (row) its bucket in every table."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], tables * bits))
    above = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return above @ (1 << np.arange(bits, dtype=np.int64))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _lists(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _bucket_links(rows: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links inside one bucket of one table, or between two pieces of a large one."""
    ids, copies, piece = (rows[name].to_numpy() for name in ("id", "copies", "piece"))
    units, keys = _unit(_lists(rows["vector"]).astype(np.float64)), _lists(rows["keys"])
    at, low, high = (rows[name][0].as_py() for name in ("bucket_table", "low", "high"))
    left, right = np.flatnonzero(piece == low), np.flatnonzero(piece == high)
    found, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for start in range(0, len(left), 1024):
        block = left[start:start + 1024]
        i, j = np.nonzero(units[block] @ units[right].T >= threshold)
        i, j = block[i], right[j]
        if low == high:
            i, j = i[i < j], j[i < j]
        if not len(i):
            continue
        # A pair that shares an earlier table's bucket was counted there.
        for earlier in range(at):
            new = keys[i, earlier] != keys[j, earlier]
            i, j = i[new], j[new]
        np.add.at(found, i, copies[j])
        np.add.at(found, j, copies[i])
        merge_links(root, i, j)
    some = found > 0
    return pa.record_batch({"id": ids[some].astype(np.int64), "found": found[some], "root": ids[root[some]].astype(np.int64)})


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 threshold: float = 0.9) -> DataFrame:
    """``id``, ``n_links`` (other vectors at a cosine of ``threshold`` or more) and
    ``component_id`` (smallest id reachable over links) of every vector.

    Cosines are computed in double precision.  Vectors that are null, empty, zero or hold
    a null or non-finite component, and rows without an id, link with nothing.  Vectors are
    compared with those of the same length.  Equal vectors are compared once and counted
    in full; rows that repeat an id count as vectors of their own.

    Every table's bucket is compared block by block in its task, which returns counts and
    one link per vector instead of all pairs.
    """
    item = F.col("vector")
    usable = (F.col("id").isNotNull() & item.isNotNull() & (F.size(item) > 0) & F.exists(item, lambda x: x != 0)
              & F.forall(item, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("vector", F.when(F.coalesce(usable, F.lit(False)), item))
    groups = settled(rows.where("vector is not null").groupBy("vector")
                     .agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    bits, tables = table_plan(groups.count(), threshold)

    @F.pandas_udf("array<int>")
    def buckets(column: pd.Series) -> pd.Series:
        out: list = [None] * len(column)
        lengths = column.map(len).to_numpy()
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            for k, keys in zip(at, sign_keys(_matrix(column.iloc[at]), bits, tables)):
                out[k] = keys
        return pd.Series(out)

    tabled = (groups.withColumn("keys", buckets("vector"))
              .select("*", F.size("vector").alias("length"), F.posexplode("keys").alias("bucket_table", "bucket")))
    keys = ["length", "bucket_table", "bucket"]
    dealt = split_hot_buckets(tabled, keys, F.col("id"), PIECE_ROWS)
    where = [*keys, "low", "high"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = list(batches)
        if part:
            part = pa.Table.from_batches(part).combine_chunks()
            places = [part[name].to_numpy() for name in where]
            order = np.lexsort(places)
            new = np.any([place[order][1:] != place[order][:-1] for place in places], axis=0)
            for bucket in np.split(order, np.flatnonzero(new) + 1):
                if len(bucket) > 1:
                    yield _bucket_links(part.take(bucket), threshold)

    found = settled(dealt.repartition(*where).mapInArrow(join, "id long, found long, root long"))
    counts = found.groupBy("id").agg(F.sum("found").alias("found"))
    labels = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = (groups.withColumnRenamed("id", "first_id")
              .join(counts.withColumnRenamed("id", "first_id"), "first_id", "left")
              .join(labels.withColumnRenamed("node", "first_id"), "first_id", "left")
              .select(F.col("vector").alias("group_vector"), (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "first_id").alias("component_id")))
    # A sort compares the codes first and seldom has to look at the vectors.
    same = (F.xxhash64(rows["vector"]) == F.xxhash64(groups["group_vector"])) & (rows["vector"] == groups["group_vector"])
    return (rows.join(groups, same, "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))
