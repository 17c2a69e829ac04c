"""Packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import functools
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickermood.llm.common import settled

#: Pieces that one task packs at first.
GROUP_PIECES = 8_000
#: Rounds in which groups above their bound exchange documents.
ROUNDS = 4
#: White-space separated words whose ids a worker remembers.
KNOWN_WORDS = 800_000


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers, encoded when first asked for.

    For a tokenizer that drops white space and case and keeps letters and signs apart: its
    tokens never span white space, so the ids of a text are those of its words.  A full
    memory keeps the words met first, which are the frequent ones.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters alone need no splitting, so the model takes them as they are
            ids = [t.id for t in self.tokenizer.model.tokenize(word.lower().decode())]
        elif word[-1:] in b".," and word[:-1].isalpha():
            return self[word[:-1]] + self[word[-1:]]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < KNOWN_WORDS:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))


@functools.lru_cache(maxsize=1)
def _word_ids(spec: str) -> WordIds:
    """The worker's own, kept from task to task."""
    return WordIds(spec)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Pieces of every document of at most ``capacity`` token ids: ``doc_id``, ``piece``,
    ``start``, ``length`` and ``ids_crc32``.

    A document is the ids of its text, then ``end_id``.  Only longer ones are cut.  The
    tokenizer file is read once by the driver; executors get its content.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _word_ids(spec.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"], batch["text"]):
                ids = known.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that no packing can do without, by two families of dual-feasible functions.

    Such a function maps lengths so that the images of any lengths that fit one sequence
    still fit one; the images' sum is then a bound (Fekete and Schepers, 2001).
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    best = 0
    for k in range(1, 33):
        parts = (k + 1) * size
        image = np.where(parts % capacity == 0, size * k, parts // capacity * capacity)
        best = max(best, -(-int((image * count).sum()) // (k * capacity)))
    mass, number = np.cumsum(size * count), np.cumsum(count)
    small = np.arange(1, capacity // 2 + 1)
    # Lengths over capacity - e count as whole sequences, those under e as nothing.
    sums = capacity * (number[-1] - number[capacity - small]) + mass[capacity - small] - mass[small - 1]
    return max(best, -(-int(sums.max(initial=0)) // capacity), -(-int(mass[-1]) // capacity))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length: longest first, into the fullest sequence with room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r is set while a sequence has room for r more
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            at = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room, at, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = at, capacity - room
        free[room - n].append(at)
        rooms |= 1 << (room - n)
    return bins, offsets


def _packer(capacity: int, turn: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=False)
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        certified = bins.max() + 1 == lower_bound(lengths, capacity)
        number = (turn << 56) + (int(group["bundle"].iloc[0]) << 24)
        return group.drop(columns="bundle").assign(sequence_id=number + bins, offset=offsets, certified=certified)

    return pack


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, in as few sequences as found.

    Groups of pieces are packed apart.  A group that meets its lower bound is certified: no
    packing of it is better.  The others put their pieces together, deal them into fewer
    groups and pack again, until all are certified or one group is left, or for ``ROUNDS``
    rounds.
    """
    schema = pieces.select("doc_id", "piece", "start", "length", "ids_crc32").schema.simpleString()[7:-1].replace(":", " ")
    done, todo, group_pieces = [], pieces, GROUP_PIECES
    for turn in range(ROUNDS):
        groups = -(-todo.count() // group_pieces)
        if not groups:
            break

        bundle = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(turn)), F.lit(groups))
        packed = settled(todo.withColumn("bundle", bundle).groupBy("bundle").applyInPandas(
            _packer(capacity, turn), f"{schema}, sequence_id long, offset long, certified boolean"))
        last = groups == 1 or turn == ROUNDS - 1
        done.append((packed if last else packed.where("certified")).drop("certified"))
        if last:
            break
        todo, group_pieces = packed.where("not certified").drop("sequence_id", "offset", "certified"), 2 * group_pieces
    whole = done[0] if done else pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    for more in done[1:]:
        whole = whole.unionByName(more)
    return whole


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Where each piece of each document lies: ``token_pieces`` with ``sequence_id`` and
    ``offset`` (gapless from 0 in each sequence).

    Null texts count as empty and hold the end id alone.  Rows that repeat an id are packed
    one by one.  An empty table gives no rows.
    """
    return pack_pieces(settled(token_pieces(docs, tokenizer_file, end_id, capacity, id_col, text_col)), capacity)
