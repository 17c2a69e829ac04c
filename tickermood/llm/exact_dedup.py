"""Exact duplicates found by sorting the documents by content."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickermood.llm.common import settled

#: Leading characters that deal the texts out; whole texts are sorted and compared.
LEAD = 32

_SCHEMA = "id long, text_sha256 string, first boolean, keep_id long, group_size long, part int, side string"


def _closed_runs(ids: pa.Array, shas: pa.Array, starts: np.ndarray, part: int, side: str | None) -> pa.RecordBatch:
    """Rows of whole runs that begin at ``starts``; ``side`` marks the first of them."""
    n = np.diff(np.append(starts, len(ids)))
    first = np.repeat(starts, n)
    marks = pa.array(np.where(first == 0, side, None), pa.string()) if side else pa.nulls(len(ids), pa.string())
    columns = [ids, shas, pa.array(first == np.arange(len(ids))), ids.take(pa.array(first)), pa.array(np.repeat(n, n)),
               pa.array(np.full(len(ids), part, np.int32)), marks]
    return pa.RecordBatch.from_arrays(columns, ["id", "text_sha256", "first", "keep_id", "group_size", "part", "side"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the runs of equal texts in a sorted partition.

    Each text is compared with the one before it.  Only the ids of the run at hand are held
    back until it ends.  The partition's first and last runs are marked, since they may go
    on in the partitions beside it.
    """
    part, side = TaskContext.get().partitionId(), "head"
    held: list[pa.Array] = []
    text, sha = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, texts, shas = (batch.column(c) for c in ("id", "text", "sha"))
        same = pc.equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(~np.concatenate(([bool(held) and texts[0].as_py() == text], same.astype(bool))))
        if not len(starts):
            held.append(ids)
            continue
        last, before = int(starts[-1]), sum(map(len, held))
        if before + last:
            done = np.concatenate(([0] if before else [], starts[:-1] + before)).astype(np.int64)
            yield _closed_runs(pa.concat_arrays([*held, ids.slice(0, last)]),
                               pa.concat_arrays([pa.array([sha] * before, shas.type), shas.slice(0, last)]), done, part, side)
            side = None
        held, text, sha = [ids.slice(last)], texts[last].as_py(), shas[last].as_py()
    if held:
        ids = pa.concat_arrays(held)
        yield _closed_runs(ids, pa.array([sha] * len(ids)), np.zeros(1, np.int64), part, "both" if side else "tail")


def _joined_edges(edges: list, largest: bool) -> list[tuple]:
    """Runs that go on over partition borders: (part, side, keep_id, group_size, holds the first row)."""
    runs: list[list] = []
    for e in sorted(edges, key=lambda e: (e["part"], e["side"] == "tail")):
        if runs and runs[-1][-1]["text_sha256"] == e["text_sha256"] and runs[-1][-1]["part"] != e["part"]:
            runs[-1].append(e)
        else:
            runs.append([e])
    out = []
    for group in (g for g in runs if len(g) > 1):
        ids = [e["keep_id"] for e in group if e["keep_id"] is not None]
        keep = (max if largest else min)(ids) if ids else None
        size = sum(e["group_size"] for e in group)
        out += [(e["part"], e["side"], keep, size, k == 0) for k, e in enumerate(group)]
    return out


def exact_groups(docs: DataFrame, normalised: Column | None = None, keep: str = "smallest", id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every document.

    Texts are equal when their normalised forms are (by default the text itself, null as
    the empty text).  The row with the ``smallest`` or ``largest`` id of a group stays; of
    rows that repeat that id, one does.  Null ids stay only in a group without other ids.

    Sampled splitters deal the documents out by content.  The id takes part in the order,
    so a text with very many copies is spread over several partitions.  Runs that cross a
    partition's border are joined through one small row per border.
    """
    largest = keep == "largest"
    text = F.coalesce(normalised if normalised is not None else F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    by_id = F.col("id").desc_nulls_last() if largest else F.col("id").asc_nulls_last()
    order = [F.substring("text", 1, LEAD), F.xxhash64("text"), by_id]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order[:2], "text", by_id)
    runs = settled(ordered.select("id", "text", F.sha2("text", 256).alias("sha")).mapInArrow(_runs, _SCHEMA))
    edges = (runs.where("side is not null").groupBy("part", "side", "text_sha256")
             .agg((F.max if largest else F.min)("keep_id").alias("keep_id"), F.first("group_size").alias("group_size")))
    schema = "edge_part int, edge_side string, edge_keep long, edge_size long, edge_first boolean"
    joined = docs.sparkSession.createDataFrame(_joined_edges(edges.collect(), largest), schema)
    out = runs.join(F.broadcast(joined), (F.col("part") == F.col("edge_part")) & (F.col("side") == F.col("edge_side")), "left")
    whole = F.col("edge_part").isNull()
    return out.select(
        "id", F.when(whole, F.col("keep_id")).otherwise(F.col("edge_keep")).alias("keep_id"),
        F.when(whole, F.col("group_size")).otherwise(F.col("edge_size")).alias("group_size"),
        (F.col("first") & F.coalesce("edge_first", F.lit(True))).alias("kept"), "text_sha256")
