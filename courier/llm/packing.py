"""Packing documents into training sequences of a fixed token capacity.

Documents are cut into pieces of at most the capacity, and pieces are placed
whole.  Pieces above one third of the capacity can share a sequence at most
in pairs, so they are matched first: each takes the largest partner that
still fits.  The smaller pieces then fill the remaining gaps, each going to
the tightest gap that holds it.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courier.llm.common import staged

PIECE = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"


class WordIds:
    """Token ids of whole texts, remembering those of each space-separated part.

    For vocabularies that drop white space and case, the ids of a text are
    those of its parts in order.  About ``most_bytes`` of memory hold the
    parts met before: when half of it is full, those not met since the last
    such time are forgotten.
    """

    def __init__(self, path: str, most_bytes: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks keep the cores busy already
        self.tokenizer, self.most_bytes = Tokenizer.from_file(path), most_bytes
        self.known, self.older, self.held = {}, {}, 0
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def learn(self, new: set[str]) -> None:
        # A full stop or comma after a letter is a token of its own. Some letters are taken apart and end in a mark.
        ended = {part for part in new if part[-1:] in (".", ",") and normalize("NFC", part[-2:-1].lower())[-1:].isalpha()}
        whole = {".", ",", *(new - ended), *(part[:-1] for part in ended)}.difference(self.known)
        # Plain words, of Western European letters, are encoded some at a time: each ends with a token that says so.
        plain = [part for part in whole if part.isalpha() and max(part) < "\u0130"]
        groups = [" ".join(plain[i:i + 32]) for i in range(0, len(plain), 32)]
        ids = np.array([i for e in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False) for i in e.ids], "<u4")
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        joined = ids.tobytes()
        self.known.update(zip(plain, (joined[start:end] for start, end in zip([0, *ends], ends)), strict=True))
        others = list(whole.difference(plain))
        for part, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[part] = array("I", found.ids).tobytes()
        for part in ended:
            self.known[part] = self.known[part[:-1]] + self.known[part[-1]]
        self.held += sum(2 * len(part) + 200 for words in (whole, ended) for part in words)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        # Special tokens are told by their case, so texts that may hold one keep it.
        split = [(t if "<|" in t else t.encode().lower().decode()).replace("\n", " ").split(" ") for t in texts]
        if self.held > self.most_bytes / 2:
            self.known, self.older, self.held = {}, self.known, 0
        found = [list(map(self.known.get, parts)) for parts in split]
        gaps = [[i for i, ids in enumerate(own) if ids is None] for own in found]
        new = {parts[i] for parts, own in zip(split, gaps) for i in own}
        again = {part: self.older[part] for part in new if part in self.older}
        self.known.update(again)
        self.held += sum(2 * len(part) + 200 for part in again)
        self.learn(new.difference(again))
        for parts, own, places in zip(split, found, gaps):
            for i in places:
                own[i] = self.known[parts[i]]
        return [b"".join(own) for own in found]


@lru_cache(maxsize=1)
def words_for(path: str, most_bytes: int) -> WordIds:
    """One encoder per Python worker: what it remembers serves all its tasks."""
    return WordIds(path, most_bytes)


def cut_texts(text: Column, tokenizer_path: str, end_id: int, capacity: int, word_bytes: int = 80_000_000) -> Column:
    """The pieces of each text: its number, the ids before it, its length and the CRC-32 of its ids.

    A text's ids are followed by ``end_id``.  Only texts beyond ``capacity``
    are cut, into full pieces and a last one that may be shorter.  A null text
    counts as empty: one piece that holds ``end_id`` alone.  Each Python worker
    remembers the ids of words in about ``word_bytes`` of memory; more is faster.
    """
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf(PIECE)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = words_for(tokenizer_path, word_bytes)
        for batch in batches:
            rows = []
            for at in range(0, len(batch), 256):
                for ids in words.encode([t or "" for t in batch.slice(at, 256).to_pylist()]):
                    ids += end
                    rows.append([
                        {"piece": n, "start": start // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                        for n, start in enumerate(range(0, len(ids), 4 * capacity))
                        for part in [ids[start:start + 4 * capacity]]])
            yield pa.array(rows, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()),
                                                     ("length", pa.int64()), ("ids_crc32", pa.int64())])))

    return cut(text)


class Gaps:
    """Open sequences by free room; finds the tightest that holds a piece."""

    def __init__(self, capacity: int):
        self.rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.filled = 0  # bit r is set while a sequence with room r is open

    def add(self, room: int, sequence: int) -> None:
        self.rooms[room].append(sequence)
        self.filled |= 1 << room

    def take(self, length: int) -> tuple[int, int] | None:
        """Room and number of the tightest sequence with room for ``length``, or None."""
        fitting = self.filled >> length
        return self._pop(length + (fitting & -fitting).bit_length() - 1) if fitting else None

    def take_fullest(self, length: int) -> tuple[int, int] | None:
        """Like ``take`` for pieces instead of gaps: the largest stored value up to ``length``."""
        fitting = self.filled & ((1 << (length + 1)) - 1)
        return self._pop(fitting.bit_length() - 1) if fitting else None

    def _pop(self, room: int) -> tuple[int, int]:
        sequence = self.rooms[room].pop()
        if not self.rooms[room]:
            self.filled &= ~(1 << room)
        return room, sequence


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; every length is from 1 to ``capacity``."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable").tolist()
    large = [i for i in order if 3 * lengths[i] > capacity]
    partners, gaps, used, count = Gaps(capacity), Gaps(capacity), set(), 0
    for i in reversed(large):
        partners.add(int(lengths[i]), i)
    for i in large:
        if i in used:
            continue
        own = int(lengths[i])
        partners._pop(own)  # of equal pieces the first stored last: this one
        room, sequences[i] = capacity - own, count
        if match := partners.take_fullest(room):
            size, other = match
            used.add(other)
            sequences[other], offsets[other] = count, own
            room -= size
        gaps.add(room, count)
        count += 1
    for i in order[len(large):]:
        own = int(lengths[i])
        room, sequence = gaps.take(own) or (capacity, count)
        count += sequence == count
        sequences[i], offsets[i] = sequence, capacity - room
        gaps.add(room - own, sequence)
    return sequences, offsets


def pack(spark: SparkSession, pieces: DataFrame, capacity: int, length: str = "length",
         pieces_per_task: int = 50_000) -> DataFrame:
    """``pieces`` with the columns sequence_id and offset.

    Pieces are dealt evenly to tasks of about ``pieces_per_task``, each of
    which fills sequences of its own; at most one badly filled sequence is
    left per task.  The rows should be small, without texts or ids.  An empty
    table gives no rows.
    """
    pieces = staged(spark, pieces, "pieces")
    tasks = max(1, -(-pieces.count() // pieces_per_task))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        own = list(batches)
        if not own:
            return
        table = pa.Table.from_batches(own)
        sequences, offsets = place(table[length].to_numpy(), capacity)
        first = TaskContext.get().partitionId() << 40
        table = table.append_column("sequence_id", pa.array(sequences + first)).append_column(
            "offset", pa.array(offsets))
        yield from table.to_batches(max_chunksize=10_000)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(tasks).mapInArrow(fill, f"{columns}, sequence_id bigint, offset bigint")
