"""Exact, SimHash and embedding copies, and repeated lines, against brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.odd_rows import documents, frame
from tickermood.llm import components, exact_dedup, line_dedup, simhash_dedup, vector_dedup


def groups_of(nodes, linked):
    """Smallest member of each node's component, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_rings(spark):
    rng = np.random.default_rng(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, k) for k in range(501, 560)] + [(700, 701), (701, 702), (702, 700)]
    links += [(int(a), int(b)) for a, b in rng.integers(1000, 1080, (50, 2))] + [(5, 5), (100, 101)]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups_of({n for link in links for n in link}, links)
    assert got == {n: c for n, c in want.items() if n in got}
    assert set(want) - set(got) <= {a for a, b in links if a == b}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups(spark, keep):
    # Many copies of one text over many partitions, so that runs cross their borders.
    rows = documents() + [(5000 + k, "copy", None, None, None, None, None, None, None) for k in range(400)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        got = exact_dedup.exact_groups(frame(spark, rows), keep=keep).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    members = defaultdict(list)
    for r in rows:
        members[r[1] or ""].append(r[0])
    by_sha = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in members.items()}
    assert len(got) == len(rows)
    kept = defaultdict(int)
    for r in got:
        ids = [i for i in by_sha[r["text_sha256"]] if i is not None]
        assert r["keep_id"] == ((max if keep == "largest" else min)(ids) if ids else None)
        assert r["group_size"] == len(by_sha[r["text_sha256"]])
        if r["kept"]:
            assert r["id"] == r["keep_id"]
            kept[r["text_sha256"]] += 1
    assert set(kept) == set(by_sha) and set(kept.values()) == {1}


def test_exact_groups_of_normalised_texts_and_of_nothing(spark):
    from pyspark.sql import functions as F
    docs = spark.createDataFrame([(1, "A b"), (2, "a B"), (3, "c")], "doc_id long, text string")
    got = {r["id"]: r["keep_id"] for r in exact_dedup.exact_groups(docs, F.lower("text")).collect()}
    assert got == {1: 1, 2: 1, 3: 3}
    assert exact_dedup.exact_groups(frame(spark, [])).count() == 0


def test_simhash_groups(spark):
    rows = documents()
    got = simhash_dedup.simhash_groups(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    prints = {r["fingerprint"] for r in got}
    mask = 2**64 - 1
    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & mask).bit_count() <= 4]
    label = groups_of(prints, near)
    first = defaultdict(list)
    for r in got:
        if r["id"] is not None:
            first[label[r["fingerprint"]]].append(r["id"])
    assert all(r["component_id"] == min(first[label[r["fingerprint"]]], default=None) for r in got)
    assert {r["fingerprint"] for r in got if r["id"] in {x[0] for x in rows if not (x[1] or "").strip()}} >= {0}
    assert simhash_dedup.simhash_groups(frame(spark, [])).count() == 0


def test_simhash_of_known_words():
    import xxhash
    assert simhash_dedup.simhash("One\ttwo  THREE", 4) % 2**64 == xxhash.xxh64_intdigest(b"one two three", 42)
    assert simhash_dedup.simhash(" \n", 4) == simhash_dedup.simhash(None, 4) == 0
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c d", b"b c d e", b"c d e f")]
    want = sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) > 1.5)
    assert simhash_dedup.simhash("a b c d e f", 4) % 2**64 == want


@pytest.mark.parametrize("piece_rows", [20_000, 40])
def test_trie_join_finds_every_link(spark, monkeypatch, piece_rows):
    monkeypatch.setattr(simhash_dedup, "PIECE_ROWS", piece_rows)
    rng = np.random.default_rng(5)
    centres = rng.integers(-2**63, 2**63 - 1, 40)
    values = set(centres.tolist())
    for c in centres.tolist():
        for _ in range(8):
            for bit in rng.choice(64, rng.integers(1, 7), replace=False).tolist():
                c ^= -(1 << 63) if bit == 63 else 1 << bit
            values.add(c)
    # One crowded bucket: values that differ in their last bits only.
    values |= set(range(300))
    links = simhash_dedup.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4).collect()
    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    assert all(((r["a"] ^ r["b"]) & (2**64 - 1)) for r in links)
    assert groups_of(values, [(r["a"], r["b"]) for r in links]) == groups_of(values, near)


def test_one_document_of_each_near_group_stays(spark):
    rows = documents()
    groups = simhash_dedup.simhash_groups(frame(spark, rows)).where("id is not null").collect()
    kept = simhash_dedup.drop_near_copies(frame(spark, rows)).collect()
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] is not None) == sorted({r["component_id"] for r in groups})
    assert kept[0].asDict().keys() == {f.split()[0] for f in "doc_id text lang source n_chars id row size key".split()}


@pytest.mark.parametrize("piece_rows", [4_000, 15])
def test_vector_links(spark, monkeypatch, piece_rows):
    monkeypatch.setattr(vector_dedup, "PIECE_ROWS", piece_rows)
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 16))
    vectors = np.concatenate([base, base[:30] + 0.2 * rng.standard_normal((30, 16)), base[:5] * 3, np.repeat(base[:1], 40, 0)
                              + 0.05 * rng.standard_normal((40, 16))]).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(200 + k, vectors[3].tolist()) for k in range(3)]
    odd = [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [float("inf")] + [1.0] * 15), (304, [None] * 16), (305, [])]
    got = {r["id"]: r for r in vector_dedup.link_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    x = np.array([v for _, v in rows], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = np.argwhere(np.triu(x @ x.T >= 0.9, 1))
    ids = [k for k, _ in rows]
    links = [(ids[a], ids[b]) for a, b in near]
    label = groups_of(ids, links)
    assert {k: got[k]["component_id"] for k in ids} == label
    assert {k: got[k]["n_links"] for k in ids} == {k: sum(k in link for link in links) for k in ids}
    assert all((got[k]["n_links"], got[k]["component_id"]) == (0, k) for k, _ in odd)


def test_planted_links_are_found_over_several_tables(spark):
    rng = np.random.default_rng(11)
    base = rng.standard_normal((6_000, 48))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    side = rng.standard_normal((600, 48))
    side -= (side * base[:600]).sum(axis=1, keepdims=True) * base[:600]
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = rng.uniform(0.901, 0.93, (600, 1))
    near = cosine * base[:600] + np.sqrt(1 - cosine ** 2) * side
    bits, tables = vector_dedup.table_plan(6_600, 0.9)
    assert bits >= 4 and tables > 1
    rows = [(k, v.tolist()) for k, v in enumerate(np.concatenate([base, near]))] + [(9_000, [1.0, 0.0]), (9_001, [1.0, 0.1])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as N_links", "2 as id", "3 as vector")
    got = {r["id"]: r for r in vector_dedup.link_vectors(docs).collect()}
    assert sum(got[6_000 + k]["component_id"] == k for k in range(600)) >= 594
    assert got[9_001]["component_id"] == 9_000 and len(got) == 6_602


def test_a_pair_counts_in_the_first_table_it_shares():
    rows = {"id": [7, 3, 9], "copies": [1, 2, 1], "piece": [0, 0, 0], "low": [0] * 3, "high": [0] * 3, "bucket_table": [1] * 3}
    rows = pa.table(rows | {"vector": [[1.0, 0.0], [2.0, 0.1], [3.0, 0.1]], "keys": [[0, 5], [1, 5], [0, 5]]})
    found = vector_dedup._bucket_links(rows, 0.9).to_pydict()  # 7 and 9 met in table 0
    assert found == {"id": [7, 3, 9], "found": [2, 2, 2], "root": [7, 7, 7]}


@pytest.mark.parametrize("kind", ["float", "double"])
def test_vectors_are_matched_by_their_codes_first(spark, kind):
    rows = [(1, [1.0, 0.0]), (2, [1.0, -0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (None, [-0.0, 1.0]), (4, None), (None, None)]
    found = vector_dedup.link_vectors(spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>"))
    assert "Sort [xxhash64(" in found._jdf.queryExecution().executedPlan().toString()
    got = sorted((r["id"] or 0, r["n_links"], r["component_id"]) for r in found.collect() if r["component_id"])
    assert got == [(1, 2, 1), (2, 2, 1), (2, 2, 1), (3, 0, 3), (4, 0, 4)]


def test_vectors_of_an_empty_table(spark):
    assert vector_dedup.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_boilerplate_lines(spark):
    rows = [(k, f"menu\nstory {k}\n\nfooter {k % 2}\nend {k}", "site") for k in range(20)]
    rows += [(100 + k, "one page\nmany copies", "site") for k in range(30)]
    rows += [(200, "menu\nsmall site", "other"), (201, None, "site"), (202, "", None), (203, "menu", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as lines_dropped", "2 as row")
    got = {r["doc_id"]: r for r in line_dedup.drop_boilerplate(docs, ratio=0.5, min_pages=5).collect()}
    assert got[3]["text"] == "story 3\n\nfooter 1\nend 3" and got[3]["lines_dropped"] == 1
    assert got[100]["text"] == "one page\nmany copies"
    assert got[200]["text"] == "menu\nsmall site" and got[201]["text"] is None and got[202]["text"] == "" and got[203]["text"] == "menu"
    assert got[3]["row"] == 2 and len(got) == len(rows)
    assert line_dedup.drop_boilerplate(docs.limit(0)).count() == 0


def test_repeated_lines_match_counts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = docs.collect()
    pages, holders = defaultdict(set), defaultdict(set)
    for r in rows:
        pages[r["source"]].add(r["text"])
        for line in r["text"].split("\n"):
            holders[r["source"], line].add(r["text"])
    bad = {k for k, v in holders.items() if k[1].strip(" ") and len(v) >= 5 and len(v) > 0.05 * len(pages[k[0]])}
    assert bad
    want = {r["doc_id"]: "\n".join(x for x in r["text"].split("\n") if (r["source"], x) not in bad) for r in rows}
    assert {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(docs).collect()} == want
