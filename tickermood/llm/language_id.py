"""Language identification by prediction by partial matching (PPM).

Every language has context trees: how often each byte followed each context of up to
``ORDER`` bytes in its training texts.  A text's code length under a language is the sum
over its bytes of -log2 p(byte | context).  A byte not seen after the longest context is
coded by an escape and then by the next shorter context, with the bytes excluded that the
longer one would have coded.  The probabilities of all 256 bytes add up to one, so code
lengths of different languages compare exactly.  The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickermood.llm.common import small_side, without
from tickermood.operators.ranking import top_n_per_group

ORDER = 4
#: What stands before a text's first byte.
BEFORE = b"\n" * ORDER
#: Training texts per language, and their greatest length in characters.
TEXTS_PER_LANGUAGE, TEXT_CHARS = 400, 20_000
#: Bytes coded at a time, which bounds a worker's memory.
SLICE = 1_000_000
NO_LANGUAGE = "und"


class _Lookup:
    """Positions of numbers in a list of distinct ones, by hashing with linear probing."""

    def __init__(self, keys: np.ndarray):
        self.shift = np.uint64(64 - max(4, int(4 * len(keys) + 1).bit_length()))
        self.mask = np.int64((1 << (64 - int(self.shift))) - 1)
        self.keys = np.full(int(self.mask) + 1, np.uint64(2**64 - 1))
        self.rows = np.full(int(self.mask) + 1, -1, np.int32)
        todo, at = np.arange(len(keys)), self._slot(keys)
        while len(todo):
            free = self.rows[at] < 0
            self.rows[at[free]] = todo[free]
            placed = self.rows[at] == todo
            self.keys[at[placed]] = keys[todo[placed]]
            todo, at = todo[~placed], (at[~placed] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, or -1."""
        at = self._slot(keys)
        rows = self.rows[at]
        on = np.flatnonzero((rows >= 0) & (self.keys[at] != keys))
        while len(on):
            at[on] = (at[on] + 1) & self.mask
            rows[on] = self.rows[at[on]]
            on = on[(rows[on] >= 0) & (self.keys[at[on]] != keys[on])]
        return rows


def _grams(data: np.ndarray, length: int) -> np.ndarray:
    """For each byte from the ``ORDER``-th on, the last ``length`` bytes as one number."""
    out = np.zeros(len(data) - ORDER, np.uint64)
    for k in range(length - 1, -1, -1):
        out = (out << np.uint64(8)) | data[ORDER - k:len(data) - k]
    return out


def _context_tree(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each order: its grams (context and byte), their code lengths in bits, its
    contexts, and the bits that an escape from each adds to the shorter context's code."""
    levels: list[tuple] = []
    coded = [np.frombuffer(BEFORE + t.encode(), np.uint8) for t in texts if t]
    for order in range(ORDER + 1):
        grams, count = np.unique(np.concatenate([_grams(d, order + 1) for d in coded]), return_counts=True)
        contexts, first = np.unique(grams >> np.uint64(8), return_index=True)
        kinds = np.diff(np.append(first, len(grams)))
        seen = np.add.reduceat(count, first) + kinds
        p = count / np.repeat(seen, kinds)
        if order:
            lower, lower_bits = levels[-1][:2]
            shorter = np.exp2(-lower_bits[np.searchsorted(lower, grams & np.uint64((1 << 8 * order) - 1))])
        else:
            shorter = np.full(len(grams), 1 / 256)
        left = np.maximum(1 - np.add.reduceat(shorter, first), 1e-9)
        levels.append((grams, -np.log2(p), contexts, -np.log2(kinds / seen / left)))
    return levels


class LanguageModel:
    """Frozen statistics of all languages, joined into one table per order."""

    def __init__(self, texts: dict[str, list[str]]):
        trees = {lang: _context_tree(own) for lang, own in sorted(texts.items()) if any(own)}
        self.languages = list(trees)
        self.levels: list[tuple] = []
        for order in range(ORDER + 1 if trees else 0):
            grams = np.unique(np.concatenate([t[order][0] for t in trees.values()]))
            contexts = np.unique(np.concatenate([t[order][2] for t in trees.values()]))
            escape = np.zeros((len(contexts), len(trees)), np.float32)
            for k, tree in enumerate(trees.values()):
                escape[np.searchsorted(contexts, tree[order][2]), k] = tree[order][3]
            # A gram that a language lacks costs it the escape and the shorter gram's code.
            bits = escape[np.searchsorted(contexts, grams >> np.uint64(8))] + self._bits(grams, order - 1)
            for k, tree in enumerate(trees.values()):
                bits[np.searchsorted(grams, tree[order][0]), k] = tree[order][1]
            self.levels.append((_Lookup(grams), bits, _Lookup(contexts), escape))

    def _bits(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Code length in every language of each gram's last byte after up to ``order`` others."""
        if order < 0:
            return np.full((len(grams), len(self.languages)), 8, np.float32)
        known, bits, contexts, escape = self.levels[order]
        grams = grams & np.uint64((1 << 8 * (order + 1)) - 1)
        at = known.find(grams)
        out = bits[at]
        new = np.flatnonzero(at < 0)
        if len(new):
            context = contexts.find(grams[new] >> np.uint64(8))
            out[new] = self._bits(grams[new], order - 1) + np.where(context[:, None] < 0, 0, escape[context])
        return out

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits of each text (row) in each language (column)."""
        coded = [BEFORE + t.encode() for t in texts]
        ends = np.cumsum([len(c) for c in coded])
        starts = np.append(0, ends[:-1]) + ORDER
        data, total = np.frombuffer(b"".join(coded), np.uint8), np.zeros((len(texts), len(self.languages)))
        for at in range(ORDER, len(data), SLICE):
            to = min(at + SLICE, len(data))
            bits = self._bits(_grams(data[at - ORDER:to], ORDER + 1), ORDER)
            inside = np.flatnonzero((ends > at) & (starts < to) & (ends > starts))
            if len(inside):
                a, b = np.maximum(starts[inside], at) - at, np.minimum(ends[inside], to) - at
                sums = np.add.reduceat(np.concatenate([bits, bits[:1]]), np.stack([a, b], axis=1).ravel(), axis=0, dtype=np.float64)
                total[inside] += sums[::2]
        return total


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang", texts: int = TEXTS_PER_LANGUAGE, chars: int = TEXT_CHARS) -> LanguageModel:
    """Learn from the first ``chars`` characters of up to ``texts`` documents of each language
    that occurs, chosen by the hash of their id.  Null languages teach nothing, and of rows
    that repeat an id in one language a single one teaches."""
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("order"), F.col(text_col).alias("text"))
    # Ids are chosen first, so that no more than the sample's texts move; equal ids are merged after.
    chosen = top_n_per_group(rows.select("id", "lang", "order"), "lang", [F.col("order"), F.col("id")], texts, texts, "id")
    chosen = chosen.select("id", "lang").distinct()
    taught = rows.join(small_side(chosen), [rows["id"].eqNullSafe(chosen["id"]), rows["lang"] == chosen["lang"]], "left_semi")
    sample = taught.groupBy("lang", "order", "id").agg(F.min(F.substring("text", 1, chars)).alias("text")).toPandas()
    sample = sample.sort_values(["lang", "order", "id"])
    return LanguageModel({lang: own["text"].tolist() for lang, own in sample.groupby("lang")})


def language_of(text: Column, model: LanguageModel, spark) -> Column:
    """Struct of ``lang``, ``score`` (the chance of that language if all are equally likely)
    and ``bits`` per byte of the best code.  A text that is null or has no letter is ``und``
    with score 0, and so is every text under a model that has learned no language."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, bits double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for texts in batches:
            texts = texts.fillna("").tolist()
            lengths = own.code_lengths(texts)
            best = lengths.argmin(axis=1)
            extra = lengths - lengths.min(axis=1, keepdims=True)
            n_bytes = np.array([max(1, len(t.encode())) for t in texts])
            yield pd.DataFrame({"lang": np.array(own.languages, object)[best], "score": 1 / np.exp2(-extra).sum(axis=1),
                                "bits": lengths.min(axis=1) / n_bytes})

    none = F.struct(F.lit(NO_LANGUAGE).alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits"))
    if not model.languages:
        return none
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    # Otherwise a filter on the language would make Spark score every text a second time.
    return F.when(has_letter, predict.asNondeterministic()(text)).otherwise(none)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All documents with their own columns and ``lang_pred``, ``score`` and ``bits``, as in
    ``language_of``.  Input columns of the same names are replaced."""
    row = F.struct(*without(docs, "lang_pred", "score", "bits")).alias("row")
    found = docs.select(row, language_of(F.col(text_col), model, docs.sparkSession).alias("found"))
    return found.select("row.*", F.col("found.lang").alias("lang_pred"), F.col("found.score"), F.col("found.bits"))
