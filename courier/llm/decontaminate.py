"""Benchmark passages in documents, found with an FM-index of each shard of documents.

A shard is a run of documents whose words are indexed together: its suffixes
are sorted, and the words before them are kept in a wavelet matrix.  Phrases
are looked up in it from their last word to their first, and places are read
from suffix positions sampled at every few words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.llm.common import staged, utf8

# Lower-cases A-Z and makes a space of all other ASCII that is no letter or digit.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
FOUND = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"
END, OTHER, FIRST_WORD = 0, 1, 2  # symbols: end of the shard, other words and ends of texts, words of phrases


def words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the compared length. The last symbol must be the only 0."""
    n, bits = len(symbols), int(symbols.max()).bit_length() or 1
    width = max(1, 62 // bits)
    padded = np.concatenate([symbols, np.zeros(width, np.int64)])
    key = padded[:n].copy()
    for i in range(1, width):
        key = key << bits | padded[i:n + i]
    order, rank, slots, own = np.arange(n), np.empty(n, np.int64), np.arange(n), np.arange(n)
    while True:
        by_key = np.argsort(key)
        own, key = own[by_key], key[by_key]
        order[slots] = own
        new = np.r_[True, key[1:] != key[:-1]]
        rank[own] = slots[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        slots = slots[~(new & np.r_[new[1:], True])]
        if not len(slots):
            return order
        own = order[slots]
        key = rank[own] * n + rank[own + width]
        width *= 2


class FmIndex:
    """Counts and places of phrases in a row of symbols that ends with its only 0."""

    def __init__(self, symbols: np.ndarray, sample: int = 4):
        order = suffix_order(symbols)
        before = symbols[order - 1]
        self.sampled = order % sample == 0
        self.sample_at, self.samples = np.cumsum(self.sampled, dtype=np.int32) - 1, order[self.sampled]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels = []  # per bit, the highest first: the bit, its packed values, ones before each word, zeros in all
        for bit in reversed(range(len(self.first).bit_length())):
            ones = (before >> bit & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, 64 + -len(ones) % 64)), bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, counts, len(ones) - int(counts[-1])))
            before = np.concatenate([before[~ones], before[ones]])
        every = np.arange(len(self.first))
        self.start = self.down(every, np.zeros(len(every), np.int64))

    @staticmethod
    def ones_before(packed: np.ndarray, counts: np.ndarray, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return counts[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, counts, zeros in self.levels:
            ones = self.ones_before(packed, counts, at)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For phrases of one length, a row each: which occur, and their first and last + 1 suffix."""
        which = np.arange(len(phrases))
        low, high = self.first[phrases[:, -1]], self.first[phrases[:, -1] + 1]
        for column in range(phrases.shape[1] - 2, -1, -1):
            some = low < high
            which, low, high = which[some], low[some], high[some]
            symbol = phrases[which, column]
            shift = self.first[symbol] - self.start[symbol]
            low, high = self.down(symbol, low) + shift, self.down(symbol, high) + shift
        some = low < high
        return which[some], low[some], high[some]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes with these numbers start: walks back to a sampled one."""
        places, left, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(left):
            known = self.sampled[rows]
            places[left[known]] = self.samples[self.sample_at[rows[known]]] + steps
            left, at = left[~known], rows[~known]
            symbol = np.zeros(len(at), np.int64)
            for bit, packed, counts, zeros in self.levels:
                one = (packed[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
                ones = self.ones_before(packed, counts, at)
                at = np.where(one, zeros + ones, at - ones)
                symbol |= one.astype(np.int64) << bit
            rows, steps = at - self.start[symbol] + self.first[symbol], steps + 1
        return places


class Phrases:
    """The windows of benchmark items, as symbols."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        owners: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            own = words(text)
            for i in range(max(1, len(own) - window + 1) if own else 0):
                owners.setdefault(tuple(own[i:i + window]), set()).add(item)
        self.symbols = {word: n for n, word in enumerate(sorted({w for phrase in owners for w in phrase}), FIRST_WORD)}
        self.by_length: list[tuple[np.ndarray, list[set[str]]]] = []
        for length in sorted({len(phrase) for phrase in owners}):
            own = [phrase for phrase in owners if len(phrase) == length]
            self.by_length.append((np.array([[self.symbols[w] for w in phrase] for phrase in own]),
                                   [owners[phrase] for phrase in own]))

    def encode(self, text: bytes) -> tuple[int, np.ndarray, np.ndarray]:
        """Number of words, symbols, and the word each stands for. Other words in a row share one symbol."""
        own = words(text)
        symbols = np.fromiter(map(self.symbols.get, own, repeat(OTHER)), np.int64, len(own))
        kept = np.flatnonzero((symbols != OTHER) | (np.r_[OTHER, symbols[:-1]] != OTHER))
        return len(own), np.r_[symbols[kept], OTHER], np.r_[kept, len(own)]

    def find(self, texts: list[tuple[int, np.ndarray, np.ndarray]]) -> list[tuple[list[dict], set[str]]]:
        """Merged spans of words and the items met, for each encoded text of a shard."""
        symbols = np.concatenate([*(t[1] for t in texts), [END]])
        starts = np.cumsum([0, *(len(t[1]) for t in texts)])
        index, cover, items = FmIndex(symbols), np.zeros(len(symbols) + 1, np.int64), [set() for _ in texts]
        for phrases, owners in self.by_length:
            if phrases.max() >= len(index.first) - 1:  # words beyond the last one that the shard has
                some = np.flatnonzero((phrases < len(index.first) - 1).all(axis=1))
                phrases, owners = phrases[some], [owners[i] for i in some]
            which, low, high = index.search(phrases)
            sizes = high - low
            rows = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
            places = index.locate(rows)
            cover += np.bincount(places, minlength=len(cover)) - np.bincount(places + phrases.shape[1], minlength=len(cover))
            texts_met = np.searchsorted(starts, places, side="right") - 1
            for pair in np.unique(texts_met * len(owners) + np.repeat(which, sizes)).tolist():
                items[pair // len(owners)] |= owners[pair % len(owners)]
        hit = np.cumsum(cover)[:-1] > 0
        return [(merged(t[2][hit[a:b]]), met) for t, a, b, met in zip(texts, starts, starts[1:], items)]


def merged(places: np.ndarray) -> list[dict]:
    """Runs of successive numbers."""
    breaks = np.flatnonzero(np.diff(places) != 1) + 1
    return [{"start": int(run[0]), "end": int(run[-1]) + 1} for run in np.split(places, breaks) if len(run)]


def search_block(text: Column, earlier: Column, items: list[tuple[str, bytes]], window: int, shard_symbols: int) -> Column:
    @F.arrow_udf(FOUND)
    def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        phrases = Phrases(items, window)
        for texts, before in batches:
            rows, shard, held = [], [], 0  # of searched texts only the number of words and what was found stay
            for at, text in enumerate(text for i in range(0, len(texts), 500) for text in utf8(texts.slice(i, 500))):
                shard.append(phrases.encode(text))
                held += len(shard[-1][1])
                if held >= shard_symbols or at == len(texts) - 1:
                    rows += [(n_words, *own) for (n_words, _, _), own in zip(shard, phrases.find(shard))]
                    shard, held = [], 0
            out = []
            for (n_words, spans, met), old in zip(rows, before.to_pylist()):
                if old:
                    places = [np.arange(s["start"], s["end"]) for s in [*spans, *old["spans"]]]
                    spans, met = merged(np.unique(np.concatenate([np.zeros(0, np.int64), *places]))), met.union(old["items"])
                out.append({"n_words": n_words, "spans": spans, "items": sorted(met)})
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.array(out, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return found(text, earlier)


def find_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, found: str = "found", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = 10,
                  block_bytes: int = 32_000_000, shard_symbols: int = 250_000) -> DataFrame:
    """``docs`` with the column ``found``: n_words, the merged spans of words to remove, and the items they come from.

    A passage is any run of ``window`` words that a benchmark item has, or a
    whole item of fewer words.  Benchmarks beyond ``block_bytes`` are searched
    in blocks, one pass over ``docs`` each.  Texts without words, null ones
    too, have no spans, and items without words are never found.  Items with a
    null id are reported with an empty one.  An empty benchmark finds nothing.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("i"), F.col(item_text).alias("t"))
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for n in range(blocks):
        block = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == n).distinct().collect()
        if n:
            docs = staged(spark, docs, "benchmark-blocks")
        earlier = F.col(found) if n else F.lit(None).cast(FOUND)
        docs = docs.withColumn(found, search_block(
            F.col(text), earlier, [(r["i"], (r["t"] or "").encode()) for r in block], window, shard_symbols))
    return docs


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, unchanged."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return find_passages(spark, rows, benchmark).where(F.size("found.items") == 0).select("row.*")
