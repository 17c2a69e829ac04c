"""Connected components of a graph given by its links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermood.llm.common import settled


def merge_links(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the nodes of each link in place; ``root[i]`` is the smallest node joined with i."""
    while True:
        a, b = root[left], root[right]
        open_links = a != b
        if not open_links.any():
            return
        left, right, a, b = left[open_links], right[open_links], a[open_links], b[open_links]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            higher = root[root]
            if np.array_equal(higher, root):
                break
            root[:] = higher


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of a link
    (``a``, ``b``; longs in any order, repeats and self-links allowed).  Nodes without a
    link to another node have no row.

    Alternates the large-star and small-star steps of Kiveris et al. (2014): links move to
    ever smaller neighbours until each component is a star round its smallest node, in a
    number of rounds logarithmic in the graph's size.  Minima are combined before the
    shuffle, and a node with very many links is only ever joined, never gathered.
    """
    links = settled(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        smallest = _smallest_neighbour(large)
        small = large.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = settled(small.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
