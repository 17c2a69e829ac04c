"""Toxicity by a support vector machine with a subsequence string kernel.

The kernel (Lodhi et al., 2002) compares two words by the letter sequences of length
``LETTERS`` that both hold in order, gaps allowed: each occurrence weighs ``DECAY`` to the
power of the letters it spans.  An insult with letters put in between or an ending of its
own therefore still resembles the plain one.

Training works on labelled sentences.  A sentence is as toxic as its strongest word.  A
toxic text says only that some of its sentences are toxic, so the words that stand out most
against clean texts are taken for its insults, also with a letter put in between, and the
clean words that look most like them are learned as counterexamples.  Kernel values with a
few landmark words (Nystroem's method) stand for the words.  As the result is linear in the
kernel, all landmarks fold into one weight per letter sequence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickermood.llm.common import small_side, without

LETTERS, DECAY = 3, 0.6
#: Longer words are read in overlapping windows; sequences span at most ``SPAN`` letters.
WINDOW, SPAN = 16, 7
#: Labelled texts learned from, for each label, and their greatest length in characters.
TEXTS_PER_LABEL, TEXT_CHARS = 1_500, 20_000
LANDMARKS = 128
#: Cost of a word on the wrong side of its margin.
COST = 30.0
#: The words of a toxic text that stand out most are taken for insults: their log ratio is at
#: least the first number, and at most the second below that of the text's strongest word.
STANDS_OUT, NEAR_TOP = 1.5, 0.7
#: Of those, the most frequent ones are learned from.
INSULTS = 1_000
#: Words whose score a worker remembers.
KNOWN_WORDS = 400_000

#: Letters spelled out one by one: at least four single characters in a row.
_SPELLED = re.compile(r"(?<!\S)\S(?:\s\S){3,}(?!\S)")
_FEATURES = 64**LETTERS


def _positions() -> tuple[np.ndarray, np.ndarray]:
    """Letter positions of every sequence inside a window, by their last, and the sequences' weights."""
    found = [(i, j, k) for k in range(WINDOW) for j in range(k) for i in range(max(0, k - SPAN + 1), j)]
    at = np.array(found)
    return at, (DECAY ** (at[:, 2] - at[:, 0] + 1.0)).astype(np.float32)


_AT, _WEIGHT = _positions()


def words_of(text: str) -> set[str]:
    """The distinct lower-case words of a text, and those spelled out letter by letter."""
    text = text.lower()
    words = set(text.split())
    words.update("".join(m.group().split()) for m in _SPELLED.finditer(text))
    return words


def _windows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes (1 to 63, 0 for none) of each window, and the window's word."""
    parts, owner = [], []
    for k, word in enumerate(words):
        word = "".join(filter(str.isalnum, word))
        for at in range(0, max(1, len(word) - WINDOW // 2), WINDOW // 2):
            parts.append(word[at:at + WINDOW].ljust(WINDOW, "\0"))
            owner.append(k)
    points = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32).reshape(-1, WINDOW).astype(np.int32)
    latin = (points >= ord("a")) & (points <= ord("z"))
    codes = np.where(latin, points - ord("a") + 1, 27 + points % 37)
    return np.where(points == 0, 0, codes), np.array(owner, np.int64)


def _sequences(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each window's letter sequences as numbers, and their weights scaled to length one."""
    longest = int((codes > 0).sum(axis=1).max(initial=0))
    positions = _AT[:np.searchsorted(_AT[:, 2], longest)]
    a, b, c = (codes[:, positions[:, k]] for k in range(LETTERS))
    # A window is filled from its start, so a sequence is there if its last letter is.
    weights = (c > 0) * _WEIGHT[:len(positions)]
    norm = np.sqrt((weights**2).sum(axis=1, keepdims=True))
    return (a * 64 + b) * 64 + c, weights / np.maximum(norm, 1e-9)


def kernel(words: list[str], others: list[str]) -> np.ndarray:
    """Normalised kernel of the first window of each word with that of each other word."""
    def rows(some: list[str]) -> tuple[np.ndarray, np.ndarray]:
        codes, owner = _windows(some)
        return _sequences(codes[np.unique(owner, return_index=True)[1]])

    if len(words) > 2_000:  # words of like length together, for short ones have few sequences
        order = np.argsort([len(w) for w in words], kind="stable")
        out = np.empty((len(words), len(others)))
        for at in range(0, len(words), 2_000):
            out[order[at:at + 2_000]] = kernel([words[k] for k in order[at:at + 2_000]], others)
        return out
    features, weights = rows(others)
    known, column = np.unique(features, return_inverse=True)
    table = np.zeros((len(known) + 1, len(others)))
    np.add.at(table, (column.reshape(features.shape), np.arange(len(others))[:, None]), weights)
    features, weights = rows(words)
    column = np.minimum(np.searchsorted(known, features), len(known) - 1)
    row, k = np.nonzero((known[column] == features) & (weights > 0))
    out = np.zeros((len(words), len(others)))
    if len(row):
        shared = weights[row, k, None] * table[column[row, k]]
        first = np.flatnonzero(np.diff(row, prepend=-1))
        out[row[first]] = np.add.reduceat(shared, first, axis=0)
    return out


def _summary(margins: list[float]) -> tuple[float, ...]:
    """What tells a text's label: its three strongest words and how many words it has.

    One clear insult is enough, while words that clean texts hold now and then count when
    several come together, the more so in a short text (all under 20 words are alike).
    """
    top = [min(max(m, -1.0), 2.0) for m in sorted(margins)[:-4:-1]] + [-1.0] * 3
    return top[0], top[1], top[2], np.log(max(len(margins), 20)) / 4, 1.0


class ToxicityModel:
    """A weight for each letter sequence, and the way from words' margins to a chance.

    Without ``weights``, every text has the same chance."""

    def __init__(self, weights: np.ndarray | None, bias: float = 0.0, chance: float = 0.0):
        self.weights, self.bias, self.chance = weights, bias, chance
        self.line = np.zeros(5)
        self._known: dict[str, float] = {}

    def margins(self, words: list[str]) -> np.ndarray:
        """Each word's margin: that of its strongest window."""
        out = np.full(len(words), -np.inf)
        order = np.argsort([len(w) for w in words], kind="stable")  # short words have few sequences
        for at in range(0, len(words), 4_000):
            part = order[at:at + 4_000]
            codes, owner = _windows([words[k] for k in part])
            for first in range(0, len(codes), 8_000):  # one very long word can have any number of windows
                features, weights = _sequences(codes[first:first + 8_000])
                np.maximum.at(out, part[owner[first:first + 8_000]], (self.weights[features] * weights).sum(axis=1) + self.bias)
        return out

    def scores(self, texts: Iterable[str]) -> np.ndarray:
        """Chance of being toxic, 0 to 1."""
        texts = [words_of(t) for t in texts]
        if self.weights is None:
            return np.full(len(texts), self.chance)
        new = set().union(*texts).difference(self._known)
        if len(self._known) + len(new) > KNOWN_WORDS:
            self._known, new = {}, set().union(*texts)
        new = list(new)
        self._known.update(zip(new, self.margins(new).tolist()))
        known = self._known
        return self.chances(np.array([_summary([known[w] for w in words]) for words in texts]).reshape(-1, 5))

    def chances(self, summaries: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(summaries @ self.line, -30, 30)))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}}


def _first_evidence(words: list[str], toxic: np.ndarray, clean: np.ndarray, texts: tuple[int, int]) -> np.ndarray:
    """How much more often than clean texts toxic ones hold a part of each word (log ratio)."""
    parts = [{w[i:i + n] for n in (4, 5) for i in range(len(w) - n + 1)} or {w} for w in words]
    held, free = Counter(), Counter()
    for own, t, c in zip(parts, toxic.tolist(), clean.tolist()):
        for part in own:
            held[part] += t
            free[part] += c
    return np.array([max(np.log((held[p] + 0.5) / (free[p] + 2.0)) for p in own) for own in parts]) - np.log(texts[0] / texts[1])


def _with_letters_between(words: list[str], rng: np.random.Generator) -> list[str]:
    """Each word with one more letter somewhere inside."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    places = [int(rng.integers(1, len(w))) for w in words]
    return [w[:k] + letters[rng.integers(26)] + w[k:] for w, k in zip(words, places)]


def _fit_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps (Chapelle, 2007)."""
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    keep = np.eye(x.shape[1])
    keep[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        return float(w @ keep @ w + (cost * np.maximum(0, 1 - y * (x @ w)) ** 2).sum())

    now = loss(w)
    for _ in range(50):
        near = y * (x @ w) < 1
        own = x[near] * cost[near, None]
        step = np.linalg.solve(keep + own.T @ x[near], own.T @ y[near]) - w
        length = next((t for t in 0.5 ** np.arange(12) if loss(w + t * step) < now), 0.0)
        w = w + length * step
        before, now = now, loss(w)
        if before - now <= 1e-6 * before:
            break
    return w


def fit_toxicity(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Learn from texts and their labels (1 toxic, 0 clean)."""
    toxic = np.asarray(toxic, int)
    n = int(toxic.sum()), int((1 - toxic).sum())
    if not all(n):
        return ToxicityModel(None, chance=float(bool(n[0])))
    bags = [sorted("".join(filter(str.isalnum, w)) for w in words_of(t)) for t in texts]
    counts = [Counter(), Counter()]
    for bag, label in zip(bags, toxic):
        counts[label].update({w for w in bag if len(w) >= LETTERS})
    words = sorted(set(counts[0]) | set(counts[1]))
    place = {w: k for k, w in enumerate(words)}
    bags = [np.array(sorted({place[w] for w in bag if w in place}), int) for bag in bags]
    in_clean = np.array([counts[0][w] for w in words])
    strength = _first_evidence(words, np.array([counts[1][w] for w in words]), in_clean, n)
    strongest = Counter(k for bag, label in zip(bags, toxic) if label and len(bag)
                        for k in bag[strength[bag] > max(STANDS_OUT, strength[bag].max() - NEAR_TOP)].tolist())
    if not strongest:
        return ToxicityModel(None)
    chosen = [k for k, _ in sorted(strongest.items(), key=lambda x: (-x[1], x[0]))][:INSULTS]
    rng = np.random.default_rng(0)
    plain = [words[k] for k in chosen]
    insults = plain + _with_letters_between(plain * 8, rng)
    # Frequent insults weigh more, up to a point, and those with a letter more as much.
    often = np.array([min(strongest[k], 50) for k in chosen], float)
    cost = np.concatenate([often, np.tile(often, 8) / 4]) * COST / often.mean()
    clean = np.setdiff1d(np.flatnonzero(in_clean), chosen)
    hard = rng.choice(clean, min(len(clean), 5_000), replace=False)
    for _ in range(3):
        others = [words[k] for k in hard]
        marks = list(dict.fromkeys(plain[:LANDMARKS * 2 // 3] + others[-(LANDMARKS // 3):]))
        values, vectors = np.linalg.eigh(kernel(marks, marks))
        root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
        y = np.repeat([1.0, -1.0], [len(insults), len(others)])
        w = _fit_machine(kernel(insults + others, marks) @ root, y, np.concatenate([cost, np.full(len(others), COST)]))
        features, weights = _sequences(_windows([m[:WINDOW] for m in marks])[0])
        folded = np.zeros(_FEATURES)
        np.add.at(folded, features, weights * (root @ w[:-1])[:, None])
        model = ToxicityModel(folded.astype(np.float32), float(w[-1]))
        strength = model.margins(words)
        # Clean words that still look like insults count in the next fit.
        hard = np.union1d(hard, clean[np.argsort(-strength[clean])[:1_000]])
        hard = hard[np.argsort(strength[hard], kind="stable")]
    x = np.array([_summary(strength[bag].tolist()) for bag in bags])
    for _ in range(30):  # a slightly damped logistic fit from summaries to labels
        p = model.chances(x)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(5)
        model.line = model.line + np.linalg.solve(curve, x.T @ (toxic - p) - 0.1 * model.line)
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", texts: int = TEXTS_PER_LABEL, chars: int = TEXT_CHARS) -> ToxicityModel:
    """Learn from up to ``texts`` labelled documents of each label, the first by the hash of
    their id, leaving out those of more than ``chars`` characters and null texts.  Of rows
    that repeat an id and label a single one teaches, so no more texts are gathered."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null")
    chosen = None
    for value in (0, 1):
        first = known.where(F.col("toxic") == value).orderBy(F.xxhash64("id"), "id").limit(texts)
        chosen = first if chosen is None else chosen.unionByName(first)
    rows = docs.where(F.length(text_col) <= chars).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    taught = rows.join(small_side(chosen), "id").groupBy("id", "toxic").agg(F.min("text").alias("text"))
    sample = taught.toPandas().sort_values(["id", "toxic"])
    return fit_toxicity(sample["text"].tolist(), sample["toxic"].to_numpy())


def toxicity_of(text: Column, model: ToxicityModel, spark) -> Column:
    """Chance (0 to 1) that a text is toxic; null and empty texts count as without words."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        for texts in batches:
            yield pd.Series(own.scores(texts.fillna("").tolist()))

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """All documents with their own columns, ``score`` and ``predicted`` (1 from a score of
    0.5 on).  Input columns of the same names are replaced; repeated rows are scored alike,
    and an empty table gives no rows."""
    row = F.struct(*without(docs, "score", "predicted")).alias("row")
    scored = docs.select(row, toxicity_of(F.col(text_col), model, docs.sparkSession).alias("score"))
    return scored.select("row.*", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
