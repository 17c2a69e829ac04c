"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.odd_rows import documents, frame
from tickermood.llm import common, spelling


def shortened(word: str) -> set[str]:
    return {word[:k] + word[k + 1:] for k in range(len(word))}


def near(a: str, b: str) -> bool:
    """One letter inserted, deleted or replaced."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) != len(b):
        return min(a, b, key=len) in shortened(max(a, b, key=len))
    return sum(x != y for x, y in zip(a, b)) == 1


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    alike = defaultdict(set)  # near words share a form with one letter less
    for word in counts:
        for part in shortened(word) | {word}:
            alike[part].add(word)
    form, out = {}, {}
    for word, n in counts.items():
        others = {o for part in shortened(word) | {word} for o in alike[part] if near(word, o)}
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
        out[word] = len(others)
    def root(word):
        return root(form[word]) if form[word] else word
    return {w: (n, form[w], counts.get(form[w]), root(w), out[w]) for w, n in counts.items()}


def found(words) -> dict[str, tuple]:
    rows = spelling.spelling_variants(words).collect()
    assert len(rows) == len({r["word"] for r in rows})
    return {r["word"]: (r["n"], r["form"], r["form_n"], r["root"], r["n_near"]) for r in rows}


@pytest.mark.parametrize("letters", ["ab", "abcé", "abcdefghijklmnopqrstuvwxyzßÿ𝒳"])
def test_all_near_words_are_found(spark, letters):
    rng = random.Random(len(letters))
    words = {"".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(250)} | {letters[0] * k for k in range(4, 20)}
    for word in sorted(words)[::2]:
        k = rng.randrange(len(word))
        words |= {word[:k] + rng.choice(letters) + word[k:], word[:k] + rng.choice(letters) + word[k + 1:]}
        if len(word) > 4:
            words.add(word[:k] + word[k + 1:])
    counts = {w: rng.choice([1, 2, 3, 5, 9, 40, 400]) for w in words}
    assert found(spark.createDataFrame(list(counts.items()), "word string, n long")) == expected(counts)


def test_chains_lead_to_their_last_form(spark):
    counts = {"aaaaaaaa"[:8 - k] + "b" * k: 3 ** k for k in range(8)}
    got = found(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert got == expected(counts) and {r[3] for r in got.values()} == {"abbbbbbb"}


def test_short_repeated_and_null_words(spark):
    rows = [("cat", 5), ("cut", 50), ("house", 2), ("house", 1), ("hause", 1), (None, 7), ("x" * 5_000, 1), ("x" * 5_001, 2)]
    got = found(spark.createDataFrame(rows, "word string, n long"))
    assert got["cat"] == (5, None, None, "cat", 0)
    assert got["house"] == (3, None, None, "house", 1) and got["hause"] == (1, "house", 3, "house", 1)
    assert got["x" * 5_000][1] == "x" * 5_001 and len(got) == 6
    assert found(spark.createDataFrame([], "word string, n long")) == {}


def test_roots_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(common.small_side, "__defaults__", (0,))
    counts = {"river": 100, "rivr": 5, "rver": 1, "riverr": 7}
    assert found(spark.createDataFrame(list(counts.items()), "word string, n long")) == expected(counts)


def test_words_of_documents(spark):
    rows = documents()
    rows += [(7000 + k, "Straße STRAßE naÏve İstanbul under_score x×y÷z's", *[None] * 7) for k in range(3)]
    got = {r["word"]: r["n"] for r in spelling.count_words(frame(spark, rows)).collect()}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    want = Counter(w.translate(lower) for r in rows for w in re.findall("[A-Za-zÀ-ÿ]+", r[1] or ""))
    assert got == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}
