"""Importance resampling against a plain count of every text's runs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tests.llm.odd_rows import documents, frame
from tickermood.llm import importance


def runs(text: str | None, longest: int = 2) -> list[int]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [crc32(" ".join(words[k:k + n]).encode()) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


TEXTS = ["One two three", "", "four", "a.b\nC d", "ein schönes Haus – 日本語", "...", "x " * 50, "last"]


@pytest.mark.parametrize("at_once", [1, 2, 3, 7, 200_000])
@pytest.mark.parametrize("longest", [1, 2, 4])
def test_runs_stay_inside_their_text(monkeypatch, at_once, longest):
    monkeypatch.setattr(importance, "WORDS_AT_ONCE", at_once)
    got = [Counter() for _ in TEXTS]
    for _, owner, codes in importance.word_runs(TEXTS, longest):
        for text, code in zip(owner.tolist(), codes.tolist()):
            got[text][code] += 1
    assert got == [Counter(runs(t, longest)) for t in TEXTS]


def expected(rows: list[tuple], target: list[str | None], buckets: int, share: float, least: int, seed: int) -> list[tuple]:
    have, want = (np.bincount([c % buckets for t in texts for c in runs(t)], minlength=buckets).tolist() for texts in ([t for _, t in rows], target))
    gain = [math.floor(1000 * math.log((t + 1) * (sum(have) + buckets) / ((s + 1) * (sum(want) + buckets)))) for s, t in zip(have, want)]
    scored = []
    for key, text in rows:
        own = [gain[c % buckets] for c in runs(text)]
        weight = sum(own) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        scored.append((key, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(runs(text, 1)) >= least))
    able = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = math.floor(share * len(able))
    return [(*r[:4], k + 1 if k < drawn else None) for k, r in enumerate(able)] + [(*r[:4], None) for r in scored if not r[4]]


def test_ranks_of_odd_rows(spark):
    rows, target = documents(), ["river stone river stone", None, "", "the été"]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.rank_by_importance(frame(spark, rows), wanted, share=0.4, least_words=5, seed=3, buckets=50).collect()
    plain = lambda found: sorted(found, key=str)
    assert plain((r["id"], r["n_features"], r["weight"], r["score"], r["rank"]) for r in got) == plain(
        expected([r[:2] for r in rows], target, 50, 0.4, 5, 3))


def test_drawn_documents_resemble_the_target(spark):
    rows = [(k, ("red apple pie " if k % 5 == 0 else "blue steel ship ") * 10) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as rank", "2 as Weight")
    target = spark.createDataFrame([("apple pie and red apples",)], "text string")
    got = importance.resample_documents(docs, target, share=0.2).collect()
    assert len(got) == 80 and got[0].asDict().keys() == {"doc_id", "text", "rank", "Weight"}
    assert sum("apple" in r["text"] for r in got) > 40  # 16 without weights


def test_nothing_to_draw_from_or_to_resemble(spark):
    docs, none = frame(spark), frame(spark, [])
    assert importance.rank_by_importance(none, docs).count() == 0
    assert importance.rank_by_importance(docs, none).where("rank is not null").count() > 0
    assert importance.resample_documents(none, none).count() == 0
