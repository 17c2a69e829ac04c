"""Grouping of words that differ by one letter, by pivotal grams (Deng et al., 2014).

Bigrams have one order for all words: rarest first.  Of each word only the three rarest
count (its gram prefix), and two disjoint ones among them, chosen by dynamic programming for
the least total frequency, are its pivots.  One edit can spoil only one of the two pivots, so
of two near words one has a pivot that stands in the other's gram prefix.

An edit behind the first pivot leaves all before it in place, and one in front of the last
pivot leaves all behind it.  So the first pivot is looked up by its distance from the word's
start, the last one by its distance from the end, together with the letters that must be
equal: those on the pivot's side, and half of those on the other side, as a single edit
leaves one half alone.  Candidates are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickermood.llm.common import settled, small_side

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: A word needs three bigrams to have two disjoint ones left after an edit.
SHORTEST = 4
#: Slots that bigrams are hashed to for their frequencies, whatever the alphabet.
SLOTS = 1 << 16


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3,
                letters: str = LETTERS) -> DataFrame:
    """``word`` and ``n`` (occurrences) of every run of letters in the texts that has
    ``least_length`` letters or more and occurs ``least_count`` times or more.  Only A to Z
    are lower-cased; null texts have no words."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(letters), F.lit(0))).alias("run"))
    counts = runs.where(F.length("run") >= least_length).groupBy("run").agg(F.count("*").alias("n"))
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return counts.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def gram_frequencies(words: DataFrame) -> np.ndarray:
    """In how many places of the words the bigrams of each slot stand."""
    grams = words.where(F.length("word") > 1).select(F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substr("word", i, F.lit(2)))).alias("gram"))
    rows = grams.groupBy(F.pmod(F.crc32("gram"), F.lit(SLOTS)).alias("slot")).agg(F.count("*").alias("n")).toPandas()
    total = np.zeros(SLOTS, np.int64)
    total[rows["slot"]] = rows["n"]
    return total


def gram_prefix(word: str, frequency: np.ndarray) -> tuple[int, tuple[int, int], list[int], list[int]]:
    """The last rank in a word's gram prefix, the places of its two pivots, and the places
    where other words' first and last pivots are sought.

    Grams that repeat count by their place: from the start for the first pivot, from the end
    for the last.  Near words agree on such places, and no word has many.
    """
    codes = [crc32(g.encode()) for g in map("".join, zip(word, word[1:]))]
    rank = [(int(frequency[code % SLOTS]) << 32) + code for code in codes]
    from_start = sorted(range(len(rank)), key=lambda i: (rank[i], i))
    from_end = sorted(range(len(rank)), key=lambda i: (rank[i], -i))
    bound = rank[from_start[2]]
    most = 3 + sum(rank[i] < bound for i in from_start[:2])
    # Cheapest pair: for each last pivot the cheapest first one that ends before it.
    firsts, best, cheapest = sorted(from_start[:3]), None, None
    for last in sorted(from_end[:3]):
        while firsts and firsts[0] <= last - 2:
            one = (rank[firsts[0]] >> 32, firsts.pop(0))
            cheapest = min(cheapest or one, one)
        if cheapest:
            pair = (cheapest[0] + (rank[last] >> 32), cheapest[1], last)
            best = min(best or pair, pair)
    held = [[i for i in order[:most] if rank[i] <= bound] for order in (from_start, from_end)]
    return bound, best[1:], held[0], held[1]


def _keys(side: str, word: str, at: int, length: int) -> list[int]:
    """Hashes of what a word of ``length`` letters with the gram at ``at`` shares with this
    one if the edit lies in the last part of the letters behind the gram, or in the first."""
    behind = length - at - 2
    half = behind // 2
    near, far = word[:at + 2 + half], word[:at + 2] + " " + word[len(word) - behind + half:]
    return [xxh64_intdigest(f"{side}{at} {length} {part}") for part in ("<" + near, ">" + far)]


def index_keys(word: str, frequency: np.ndarray) -> tuple[int, list[int]]:
    """The last rank in the word's prefix, and the keys by which others find it."""
    bound, _, firsts, lasts = gram_prefix(word, frequency)
    back, end = word[::-1], len(word) - 2
    return bound, [k for i in firsts for k in _keys("s", word, i, len(word))] + [
        k for i in lasts for k in _keys("e", back, end - i, len(word))]


def pivot_keys(word: str, frequency: np.ndarray) -> tuple[int, list[int]]:
    """The last rank in the word's prefix, and the keys by which it looks for others."""
    bound, (first, last), _, _ = gram_prefix(word, frequency)
    back, end = word[::-1], len(word) - 2
    lengths = (len(word) - 1, len(word), len(word) + 1)
    return bound, [k for n in lengths for side, text, at in (("s", word, first), ("e", back, end - last)) if n >= at + 2
                   for k in _keys(side, text, at, n)]


def _keyed(words: DataFrame, keys: Callable[[str, np.ndarray], tuple[int, list[int]]], frequency: Broadcast) -> DataFrame:
    """``key``, ``bound``, ``word`` and ``n``, one row per key of a word."""

    @F.pandas_udf("bound long, keys array<long>")
    def find(column: pd.Series) -> pd.DataFrame:
        found = [keys(word, frequency.value) for word in column]
        return pd.DataFrame({"bound": [bound for bound, _ in found],
                             "keys": [np.array(own, np.uint64).view(np.int64) for _, own in found]})

    # Otherwise Spark runs the function a second time for a filter that it infers from the join.
    found = words.select("word", "n", find.asNondeterministic()("word").alias("found"))
    return found.select(F.explode("found.keys").alias("key"), "found.bound", "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, each pair
    both ways: ``word``, ``n``, ``near`` and ``near_n``.  ``words`` holds distinct ``word`` of
    ``SHORTEST`` letters or more, with their ``n``."""
    frequency = words.sparkSession.sparkContext.broadcast(gram_frequencies(words))
    held = _keyed(words, index_keys, frequency).select(
        "key", F.col("bound").alias("near_bound"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = _keyed(words, pivot_keys, frequency).join(held, "key").where(
        (F.col("bound") <= F.col("near_bound")) & (F.levenshtein("word", "near", 1) == 1))
    names = ("word", "n", "near", "near_n")
    ways = [F.struct(*[F.col(c).alias(name) for c, name in zip(way, names)]) for way in (names, (*names[2:], *names[:2]))]
    return found.select(F.inline(F.array(*ways))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms.  Every round doubles the steps taken; a form is
    at least twice as frequent as its variant, so chains are short and have no circles."""
    roots = settled(forms.select("word", F.col("form").alias("root")))
    while True:
        further = small_side(roots.select(F.col("word").alias("root"), F.col("root").alias("further")))
        roots = settled(roots.join(further, "root", "left"))
        if roots.where("further is not null").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(words: DataFrame, dominance: float = 2.0) -> DataFrame:
    """Every word with its usual spelling: ``word``, ``n``, ``form``, ``form_n``, ``root`` and ``n_near``.

    ``form`` is the most frequent near word (see ``near_words``; equal ones: the first in
    code-point order) if it occurs ``dominance`` times as often as the word or more, else
    null.  ``root`` follows the forms to the last one, and is the word itself without a form.
    ``n_near`` counts all near words.  ``words`` holds ``word`` and ``n``; a word in several
    rows counts as one, with all its occurrences.  Null words are left out, and words of
    fewer than ``SHORTEST`` letters have no near words here.
    """
    words = settled(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")))
    near = near_words(words.where(F.length("word") >= SHORTEST)).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = F.when(-F.col("best.less") >= dominance * F.col("n"), F.col("best"))
    found = settled(words.join(near, "word", "left").select(
        "word", "n", usual["near"].alias("form"), (-usual["less"]).alias("form_n"), F.coalesce("n_near", F.lit(0)).alias("n_near")))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "n", "form", "form_n", F.coalesce("root", "word").alias("root"), "n_near")
