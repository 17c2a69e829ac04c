"""Small made-up documents with the rows that break careless jobs."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, row string, size long, key int"


def documents(seed: int = 1, n: int = 120) -> list[tuple]:
    """Texts with copies, near copies, nulls, blanks, one very long text, repeated rows and
    columns whose names operators use themselves."""
    rng = random.Random(seed)
    words = ["river", "stone", "light", "paper", "Garden", "winter", "été", "naïve", "ocean", "table", "silver", "cloud"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(n // 2)]
    texts += [rng.choice(texts[:5]) for _ in range(n // 4)]
    texts += [t + " more" for t in texts[: n // 8]]
    texts += ["", " \n\t ", None, None, "...", "a\nb\n\nc\n", " ".join(rng.choices(words, k=30_000))]
    rows = [(k * 7 % 1000, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", None]), None if t is None else len(t),
             "x", "y", 5, 6) for k, t in enumerate(texts)]
    return rows + [rows[0], rows[3], (None, "no id", "en", "a", 5, None, None, None, None)]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
