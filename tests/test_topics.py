"""Topics of made-up posts that come from five groups with words of their own."""

from __future__ import annotations

import random
from collections import Counter

from tickermood.operators import topics


def posts(rng):
    rows = []
    for group in range(5):
        words = [f"{'abcde'[group]}{k}word" for k in range(20)]
        rows += [(f"{group}-{k}", " ".join(rng.choices(words, k=rng.randint(10, 40)))) for k in range(120)]
    return rows


def test_groups_with_own_words_get_own_topics(spark):
    rows = posts(random.Random(3))
    odd = [("case", rows[0][1].upper().replace(" ", "\n  ")), ("none", " -- !"), ("null", None), ("digit", "7"), ("sigma", "ΛΟΓΟΣ"), ("sigma2", "λογοσ")]
    found = topics.post_topics(spark.createDataFrame(rows + odd, "id string, text string"))
    got = {r["id"]: r["topic"] for r in found.collect()}
    assert len(got) == len(rows) + len(odd) and got["case"] == got["0-0"] and got["sigma"] == got["sigma2"]
    assert {k for k, t in got.items() if t is None} == {"none", "null"} and set(got.values()) - {None} <= set(range(20))
    members = Counter((got[k], k[0]) for k, _ in rows)
    assert sum(max(members[t, g] for g in "01234") for t in set(got.values())) >= 0.95 * len(rows)

    named = {r["topic"]: r for r in topics.topic_words(found).collect()}
    assert named[got["0-0"]]["n_posts"] == sum(t == got["0-0"] for t in got.values())
    assert len(named[got["0-0"]]["words"]) == 10 and all(w.startswith("a") for w in named[got["0-0"]]["words"])
    scored = spark.createDataFrame([(k, 1, 0.5) for k in got], "id string, month int, positive_score double")
    assert sum(r["n_posts"] for r in topics.topic_months(found, scored).collect()) == len(got) - 2


def test_posts_without_words(spark):
    none = topics.post_topics(spark.createDataFrame([("a", None), ("b", "?")], "id string, text string"))
    assert [r["topic"] for r in none.collect()] == [None, None] and topics.topic_words(none).count() == 0
    assert topics.post_topics(spark.createDataFrame([], "id string, text string")).count() == 0
