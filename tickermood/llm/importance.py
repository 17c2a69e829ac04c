"""Resampling of documents towards a target collection by importance weights.

Runs of consecutive words are hashed to a fixed number of buckets.  A bucket gains as much
as the target collection uses it more than the documents do, in log-ratio; a document
weighs the mean gain of its own runs.  Adding Gumbel noise to the weights and taking the
highest scores draws documents without replacement, in proportion to the exponent of their
weight (Xie et al., 2023).

Texts are read a batch at a time: the batch is joined into one string with a separator
between texts, one pass of a regular expression finds all words, and the words' positions
against the texts' ends tell which runs stay inside one text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermood.llm.common import numbered, settled, without

#: ASCII digits, lower-case letters and everything beyond ASCII, in UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Stands between two texts of a batch; no word holds it.
SEPARATOR = b"\n"
#: Words handled at a time, which bounds a worker's memory whatever a text's length.
WORDS_AT_ONCE = 200_000
BUCKETS, LONGEST_RUN = 10_000, 2


def word_runs(texts: list[str], longest: int = LONGEST_RUN) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """All runs of 1 to ``longest`` consecutive words: (length, number of its text, crc32 of
    the words joined by a blank), in blocks."""
    coded = [t.encode().lower() for t in texts]  # bytes lower-case ASCII letters only
    ends = np.cumsum([len(c) + len(SEPARATOR) for c in coded])
    found = WORD.finditer(SEPARATOR.join(coded))
    # What the next block needs of the words before it: their texts, and the last run of each length.
    texts_before, last = np.full(longest, -1), [0] * longest
    while block := [(m.start(), m.group()) for m in islice(found, WORDS_AT_ONCE)]:
        starts, words = zip(*block)
        owner = np.searchsorted(ends, starts, side="right")
        owners = np.concatenate([texts_before, owner])
        codes = list(map(crc32, words))
        yield 1, owner, np.array(codes)
        following = [b" " + w for w in words]
        for length in range(2, longest + 1):
            before, last[length - 2] = [last[length - 2], *codes[:-1]], codes[-1]
            codes = list(map(crc32, following, before))
            inside = owners[longest - length + 1:len(owners) - length + 1] == owner
            yield length, owner[inside], np.array(codes)[inside]
        texts_before = owners[len(owners) - longest:]


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many runs of all documents fall into each bucket.  Tasks add up their own."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, codes in word_runs(batch["text"].tolist(), longest):
                total += np.bincount(codes % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    rows = texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[rows["bucket"]] = rows["n"]
    return total


def bucket_gains(have: np.ndarray, want: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio between the target's and the documents' use of each
    bucket, rounded down.  Every bucket counts as used once more than it is."""
    have_all, want_all = float(have.sum() + len(have)), float(want.sum() + len(want))
    return np.array([math.floor(1000 * math.log((t + 1) * have_all / ((s + 1) * want_all)))
                     for s, t in zip(have.tolist(), want.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, text_col: str = "text", longest: int = LONGEST_RUN) -> DataFrame:
    """All documents with their own columns, ``n_words``, ``n_features`` (runs, repeats
    counted) and ``weight``: the mean gain of the runs, rounded down.

    A null text has no words; without a run the weight is 0.  Input columns of the same
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        gain = shared.value
        for texts in batches:
            n = len(texts)
            words, runs, total = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
            for length, owner, codes in word_runs(texts.fillna("").tolist(), longest):
                many = np.bincount(owner, minlength=n)
                runs += many
                words += many * (length == 1)
                # Sums of whole numbers this small are exact in doubles.
                total += np.bincount(owner, gain[codes % len(gain)], n).astype(np.int64)
            yield pd.DataFrame({"n_words": words, "n_features": runs, "weight": total // runs.clip(1)})

    row = F.struct(*without(docs, "n_words", "n_features", "weight")).alias("row")
    found = docs.select(row, weigh(F.col(text_col)).alias("found"))
    return found.select("row.*", "found.n_words", "found.n_features", "found.weight")


def rank_by_importance(docs: DataFrame, target: DataFrame, share: float = 0.25, least_words: int = 20, seed: int = 7,
                       id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS,
                       longest: int = LONGEST_RUN) -> DataFrame:
    """``id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``score`` is the weight plus Gumbel noise that follows from ``seed`` and the id, so that
    reruns agree.  Of the documents with ``least_words`` words or more, the share ``share``
    (rounded down) with the highest scores is drawn and ranked from 1; equal scores go to the
    smaller id.  All others have a null rank.  Rows that repeat an id are documents of their
    own with the same noise; a null id counts as one.  Texts are read whole.  An empty table
    gives no rows, and an empty target favours rare words.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets, longest), bucket_counts(target, text_col, buckets, longest))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    weighed = weigh_documents(rows, gains, "text", longest).drop("text")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0**32)))
    scored = settled(weighed.withColumn("score", F.col("weight") + noise))
    able = F.col("n_words") >= least_words
    most = math.floor(share * scored.where(able).count())
    ranked = numbered(scored.where(able), "rank", F.col("score").desc(), F.col("id").asc())
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    return ranked.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))


def resample_documents(docs: DataFrame, target: DataFrame, share: float = 0.25, least_words: int = 20, seed: int = 7,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that ``rank_by_importance`` draws, with all their columns.  Documents
    of one id stay or go together, so ids should be unique."""
    ranked = rank_by_importance(docs, target, share, least_words, seed, id_col, text_col)
    drawn = ranked.where("rank is not null").select(F.col("id").alias("_drawn"))
    return docs.join(drawn, F.col(id_col).eqNullSafe(F.col("_drawn")), "left_semi")
