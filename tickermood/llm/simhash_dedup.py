"""Near-duplicate documents by SimHash fingerprints, compared in a binary trie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermood.llm.common import settled, split_hot_buckets
from tickermood.llm.components import connected_components, merge_links

SEED = 42
#: Fingerprints of one trie bucket that a task compares; larger buckets are split.
PIECE_ROWS = 20_000
#: Node pairs whose fingerprints are few enough to compare one by one.
LEAF_PAIRS = 64
#: Node pairs expanded at a time, which bounds a task's memory.
FRONTIER = 1_000_000


def simhash(text: str | None, words: int) -> int:
    """Signed 64-bit fingerprint of a text's shingles; 0 for a text without words.

    ASCII letters are lower-cased, words end at ASCII white space, and a text of fewer
    words is one shingle.  A bit is set when over half of the shingle hashes have it.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(parts) - words, 0)
    spans = zip(starts[: last + 1].tolist(), ends[min(words, len(parts)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, last + 1)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """``id`` and ``fingerprint`` (long) of every document; only texts go through Python."""

    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, words) for t in batch], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("fingerprint"))


def trie_links(values: np.ndarray, group: np.ndarray, max_bits: int) -> np.ndarray:
    """Join equal groups' fingerprints at up to ``max_bits`` differing bits.

    ``values`` (unsigned) are sorted within their ``group``, and groups lie together.
    Returns for each position the first position that it is linked with, over any number
    of links.  A trie node is a range of positions with a common prefix.  Pairs of nodes
    are walked down together, bit by bit; a pair is dropped once its prefixes differ in
    too many bits, and compared value by value once it is small.
    """
    root = np.arange(len(values))
    edges = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if len(values) else root
    ends = np.append(edges[1:], len(values))
    ones_before: dict[int, np.ndarray] = {}

    def cut(depth: int, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """Where the ranges' second half, with the bit set, begins."""
        if depth not in ones_before:
            bit = (values >> np.uint64(63 - depth)) & np.uint64(1)
            ones_before[depth] = np.concatenate(([0], np.cumsum(bit, dtype=np.int64)))
        ones = ones_before[depth]
        return hi - (ones[hi] - ones[lo])

    # Each entry: depth and the pairs' columns (left range, right range, bits that differ).
    todo = [(0, np.stack([edges, ends, edges, ends, np.zeros_like(edges)]))]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            todo += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a0, a1, b0, b1, _ = pairs
        few = ((a1 - a0) * (b1 - b0) <= LEAF_PAIRS) | (depth == 64)
        if few.any():
            _compare(values, root, pairs[:4, few], max_bits)
        a0, a1, b0, b1, bits = pairs[:, ~few]
        if not len(a0):
            continue
        am, bm, own = cut(depth, a0, a1), cut(depth, b0, b1), a0 == b0
        zero, one = np.stack([a0, am, b0, bm, bits]), np.stack([am, a1, bm, b1, bits])
        across, back = np.stack([a0, am, bm, b1, bits + 1]), np.stack([am, a1, b0, bm, bits + 1])[:, ~own]
        below = np.concatenate([zero, one, across, back], axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)]
        if below.shape[1]:
            todo.append((depth + 1, below))
    return root


def _compare(values: np.ndarray, root: np.ndarray, ranges: np.ndarray, max_bits: int) -> None:
    a0, a1, b0, b1 = ranges
    width = b1 - b0
    sizes = (a1 - a0) * width
    for part in np.array_split(np.arange(len(sizes)), max(1, int(sizes.sum()) // (4 * FRONTIER))):
        n = sizes[part]
        k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        w = np.repeat(width[part], n)
        left, right = np.repeat(a0[part], n) + k // w, np.repeat(b0[part], n) + k % w
        near = (left < right) & (np.bitwise_count(values[left] ^ values[right]) <= max_bits)
        merge_links(root, left[near], right[near])


def near_fingerprints(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints (column ``fingerprint``, distinct)
    within ``max_bits`` bits of each other, over one or more links.

    Two values that differ in at most d bits agree on one of d + 1 blocks.  For every
    block, the values are rotated until it leads, and those that share it form the upper
    trie node of a bucket, inside which the trie join runs.
    """
    bounds = [64 * k // (max_bits + 1) for k in range(max_bits + 2)]
    turned = [F.struct(F.lit(k).alias("block"), F.lit(lo).alias("turn"), F.lit(64 - (hi - lo)).alias("rest"),
                       (F.shiftleft("fingerprint", lo).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - lo)) if lo
                        else F.col("fingerprint")).alias("value"))
              for k, (lo, hi) in enumerate(zip(bounds, bounds[1:]))]
    rows = distinct.select(F.explode(F.array(*turned)).alias("r")).select("r.*")
    rows = rows.withColumn("bucket", F.expr("shiftrightunsigned(value, rest)")).drop("rest")
    dealt = split_hot_buckets(rows, ["block", "bucket"], F.col("value"), PIECE_ROWS)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = list(batches)
        if not part:
            return
        rows = pd.concat(part)
        keys = [rows[c].to_numpy() for c in ("high", "low", "bucket", "block")]
        values = rows["value"].to_numpy().view(np.uint64)
        order = np.lexsort([values, *keys])
        values, turn = values[order], rows["turn"].to_numpy()[order].astype(np.uint64)
        new = np.zeros(len(order), bool)
        for key in keys:
            new[1:] |= key[order][1:] != key[order][:-1]
        root = trie_links(values, np.cumsum(new), max_bits)
        back = np.where(turn == 0, values, (values >> turn) | (values << ((np.uint64(64) - turn) % np.uint64(64))))
        linked = np.flatnonzero(root != np.arange(len(root)))
        yield pd.DataFrame({"a": back[linked].view(np.int64), "b": back[root[linked]].view(np.int64)})

    return (dealt.select("block", "bucket", "low", "high", "turn", "value")
            .repartition("block", "bucket", "low", "high").mapInPandas(join, "a long, b long"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                   max_bits: int = 4) -> DataFrame:
    """``id``, ``fingerprint`` (long) and ``component_id`` of every document: the smallest
    id reachable over fingerprints that differ in at most ``max_bits`` bits.

    Null and blank texts have fingerprint 0 and link like any other.  Repeated rows keep
    one row each.  Equal fingerprints are compared once, whatever their number.  A null id
    is never the smallest, unless its component has no other.
    """
    rows = settled(fingerprints(docs, id_col, text_col, words))
    firsts = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(near_fingerprints(firsts.select("fingerprint"), max_bits))
    member = (firsts.join(groups, firsts["fingerprint"] == groups["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = member.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(labels, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                     max_bits: int = 4) -> DataFrame:
    """The documents without all but the one of smallest id in each SimHash group.

    Rows whose id is null are kept.  Of rows that repeat a kept id, one stays.
    """
    groups = settled(simhash_groups(docs, id_col, text_col, words, max_bits))
    dropped = groups.where("id != component_id").select(F.col("id").alias("_dropped_id")).distinct()
    kept = docs.join(dropped, docs[id_col] == dropped["_dropped_id"], "left_anti")
    repeated = groups.where("id is not null").groupBy("id").count().where("count > 1").limit(1).count()
    if repeated:
        kept = kept.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]).unionByName(kept.where(F.col(id_col).isNull()))
    return kept
