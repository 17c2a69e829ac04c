"""Shards of nearly equal bytes by histogram sort."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermood.llm.common import settled, without

#: Keys are non-negative numbers of this many bits; each round of probes refines by STEP bits.
KEY_BITS, STEP = 60, 10


def find_splitters(groups: DataFrame, shards: int, total: int, tolerance: float) -> list[int]:
    """Keys that cut the rows of ``groups`` (``key``, distinct, and ``size``) into ``shards``
    ranges of nearly equal size.

    Each round counts the exact size below candidate boundaries, for all splitters at once,
    and goes on between the two boundaries next to each target.  A splitter is settled when
    it is within ``tolerance`` (a share of a shard) of its target, or when no key is left
    between its boundaries.  A round returns at most ``shards`` x 1,024 counts.
    """
    found: dict[int, int] = {}
    # Splitter: the prefix of keys in which it lies, and the size below that prefix.
    open_at = {j: (0, 0) for j in range(1, shards)}
    for bits in range(STEP, KEY_BITS + 1, STEP):
        if not open_at:
            break
        prefix = F.shiftright("key", KEY_BITS - bits)
        within = sorted({p for p, _ in open_at.values()})
        counted = (groups.where(F.shiftright(prefix, STEP).isin(within)).groupBy(prefix.alias("prefix"))
                   .agg(F.sum("size").alias("size"), F.count("*").alias("keys")).toPandas().sort_values("prefix"))
        prefixes, sizes, keys = (counted[c].to_numpy(np.int64) for c in ("prefix", "size", "keys"))
        for j, (outer, below) in list(open_at.items()):
            here = np.flatnonzero(prefixes >> STEP == outer)
            target = total * j / shards
            ends = below + np.cumsum(sizes[here])
            k = min(int(np.searchsorted(ends, target)), len(here) - 1)
            start, end = ends[k] - sizes[here[k]], ends[k]
            near = min(abs(start - target), abs(end - target))
            if near <= tolerance * total / shards or keys[here[k]] == 1 or bits == KEY_BITS:
                side = prefixes[here[k]] + (end - target < target - start)
                found[j] = int(side) << (KEY_BITS - bits)
                del open_at[j]
            else:
                open_at[j] = (int(prefixes[here[k]]), int(start))
    return [found[j] for j in sorted(found)]


def shard_documents(docs: DataFrame, shards: int = 16, tolerance: float = 0.001, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """All documents with their own columns, ``shard`` (int, from 0) and ``slot`` (long,
    gapless from 0 in each shard).

    Shards have nearly the same size: the texts' UTF-8 bytes plus one per document.  Equal
    texts lie in one shard; null counts as the empty text.  Documents are ordered by a hash
    of their text, and splitters cut that order.  Texts whose copies alone exceed an equal
    share get a shard each, and the others share the rest.  Inside a shard the documents
    lie over several partitions, whatever their texts.  Input columns of the same names are
    replaced; an empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS)
    parts = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    part = F.pmod(F.xxhash64(F.col(id_col), key), F.lit(parts)).cast("int")
    narrow = settled(docs.select(key.alias("key"), part.alias("part"), (F.octet_length(text) + 1).cast("long").alias("size"))
                     .groupBy("key", "part").agg(F.sum("size").alias("size"), F.count("*").alias("rows")))
    groups = narrow.groupBy("key").agg(F.sum("size").alias("size"))
    total = groups.agg(F.sum("size")).first()[0] or 0
    own: list[int] = []
    for row in groups.orderBy(F.col("size").desc(), "key").limit(shards - 1).collect():
        if row["size"] * (shards - len(own)) <= total:
            break
        own.append(row["key"])
        total -= row["size"]
    rest = shards - len(own)
    splitters = np.array(find_splitters(groups.where(~F.col("key").isin(own)), rest, total, tolerance) if total else [], np.int64)

    @F.pandas_udf("int")
    def below(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right").astype(np.int32))

    def shard_of(key):
        found = below(key)
        for k, heavy in enumerate(own):
            found = F.when(key == heavy, rest + k).otherwise(found)
        return found

    counts = narrow.groupBy((shard_of(F.col("key")) * parts + F.col("part")).alias("at")).agg(F.sum("rows").alias("rows"))
    rows_at = np.zeros((shards, parts), np.int64)
    for row in counts.collect():
        rows_at.flat[row["at"]] = row["rows"]
    before = np.cumsum(rows_at, axis=1) - rows_at
    placed = docs.select(F.struct(*without(docs, "shard", "slot")).alias("row"), key.alias("key"), part.alias("part"))
    placed = placed.withColumn("at", shard_of(F.col("key")) * parts + F.col("part"))
    placed = placed.repartitionById(shards * parts, "at").sortWithinPartitions("key", f"row.`{id_col}`")
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    offset = F.element_at(F.array(*[F.lit(int(n)) for n in before.flat]).cast("array<long>"), F.col("at") + 1)
    return placed.select("row", "at", place.alias("place")).select(
        "row.*", F.floor(F.col("at") / parts).cast("int").alias("shard"), (F.col("place") + offset).alias("slot"))
