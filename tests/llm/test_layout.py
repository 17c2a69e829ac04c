"""Mixing, sharding and packing."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.odd_rows import documents, frame
from tickermood.llm import packing, sharding, source_mix

WEIGHTS = source_mix.cyclic_weights(3, 1, 2)


def filled(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Targets by raising a common level until all is spent."""
    total, low, high = share * sum(sizes.values()), 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        spent = sum(min(most * sizes[s], weights[s] * level) for s in sizes)
        low, high = (level, high) if spent < total else (low, level)
    return {s: min(most * sizes[s], weights[s] * high) for s in sizes}


@pytest.mark.parametrize("share", [0.3, 1.5, 5.0])
def test_mix_targets_and_copies(spark, share):
    rows = documents() + [(9000 + k, "w " * (k % 90), "en", f"s{k % 7}", 1, None, None, None, None) for k in range(700)]
    got = source_mix.mix_sizes(frame(spark, rows), WEIGHTS, share=share, most=2.0).collect()
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[3]] += count(r[1])
    order = sorted(s for s in sizes if s is not None) + [None]
    want = filled(sizes, {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}, share, 2.0)
    assert sorted((r["id"] or -1, r["size"]) for r in got) == sorted((r[0] or -1, count(r[1])) for r in rows)
    taken = defaultdict(int)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]], rel=1e-6)
        assert r["taken"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    for s in sizes:
        largest = max(r["size"] for r in got if r["source"] == s)
        assert abs(taken[s] - want[s]) <= max(largest, 0.05 * want[s])
    again = source_mix.mix_sizes(frame(spark, rows).repartition(5), WEIGHTS, share=share, most=2.0).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_mix_repeats_whole_rows(spark):
    rows = documents()
    sizes = source_mix.mix_sizes(frame(spark, rows), WEIGHTS).where("size > 0").collect()
    mixed = source_mix.mix_sources(frame(spark, rows), WEIGHTS)
    assert mixed.columns == frame(spark, rows).columns
    words = mixed.select(source_mix.word_count(mixed["text"]).alias("n")).agg({"n": "sum"}).first()[0]
    assert words == sum(r["taken"] for r in sizes)
    assert source_mix.mix_sources(frame(spark, []), WEIGHTS).count() == 0


def check_shards(rows, got, shards):
    assert len(got) == len(rows)
    slots, where, size = defaultdict(list), defaultdict(set), np.zeros(shards)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        where[r["text"] or ""].add(r["shard"])
        size[r["shard"]] += len((r["text"] or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in where.values())
    return size


def test_shards_hold_equal_bytes(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = docs.collect()
    size = check_shards(rows, sharding.shard_documents(docs, 16).collect(), 16)
    group = defaultdict(int)
    for r in rows:
        group[r["text"]] += len(r["text"].encode()) + 1
    assert np.abs(size - size.mean()).max() <= max(group.values())


def test_shards_of_odd_rows_and_a_heavy_text(spark):
    rows = [r for r in documents() if len(r[1] or "") < 10_000]
    rows += [(5000 + k, "heavy " * 20, None, None, None, None, None, None, None) for k in range(900)]
    rows += [(7000 + k, f"light {k} " * 9, None, None, None, None, None, None, None) for k in range(900)]
    size = np.sort(check_shards(rows, sharding.shard_documents(frame(spark, rows), 8).collect(), 8))
    assert size[-1] > 3 * size[-2] and size[0] > 0.9 * size[-2]
    assert sharding.shard_documents(frame(spark, []), 8).count() == 0


def test_best_fit_meets_bounds():
    rng = np.random.default_rng(1)
    for lengths in (rng.integers(1, 100, 400), np.array([51] * 7 + [49] * 7), np.array([34] * 9), np.array([100, 1])):
        bins, offsets = packing.best_fit_decreasing(lengths, 100)
        bound = packing.lower_bound(lengths, 100)
        assert bound >= -(-lengths.sum() // 100) and bound <= bins.max() + 1 <= bound + max(1, bound // 20)
        for b in range(bins.max() + 1):
            inside = sorted(zip(offsets[bins == b], lengths[bins == b]))
            assert all(a + n == c for (a, n), (c, _) in zip(inside, [*inside[1:], (sum(inside[-1]), 0)])) and sum(inside[-1]) <= 100
    assert packing.lower_bound(np.array([34] * 9), 100) == 5 and packing.lower_bound(np.array([60] * 4), 100) == 4


def test_packed_documents(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = documents()
    # Made-up texts with white space, accents and signs of every kind.
    rows += [(8000 + k, t, None, None, None, None, None, None, None) for k, t in enumerate(
        ["a\u00a0b\u2003c\x1cd\x85e", "e\u0301 \u0301x İ ΣΑΣ ß", "it's<|endoftext|> we'll 12,5% --", "日本語 テキスト", "\x0b\x0cx\r\ny\u3000z"])]
    got = packing.pack_documents(frame(spark, rows), path, end_id=1, capacity=512).collect()
    want = []
    for r in rows:
        ids = [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 512)):
            part = np.array(ids[at:at + 512], "<u4")
            want.append((r[0] if r[0] is not None else -1, piece, at, len(part), zlib.crc32(part.tobytes())))
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == sorted(want)
    places = defaultdict(list)
    for r in got:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for inside in places.values():
        inside.sort()
        assert inside[0][0] == 0 and sum(inside[-1]) <= 512
        assert all(a + n == b for (a, n), (b, _) in zip(inside, inside[1:]))
    assert len(places) <= 1.02 * sum(w[3] for w in want) / 512 + 1
    assert packing.pack_documents(frame(spark, []), path).count() == 0


def test_groups_above_their_bound_are_packed_again(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 10)
    rows = [(k, 0, 0, n, k) for k, n in enumerate([60] * 50 + [40] * 50)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    got = packing.pack_pieces(pieces, 100).collect()
    assert len(got) == 100 and len({r["sequence_id"] for r in got}) <= 60
