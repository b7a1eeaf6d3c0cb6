"""Near-duplicate groups by SimHash fingerprints and the generalised pigeonhole principle.

Fingerprints at most k bits apart are linked.  The 64 bits are cut into
partitions, correlated bits together, and partition i gets a threshold t_i
with the sum of all (t_i + 1) equal to k + 1: linked fingerprints then differ
by at most t_i bits in at least one partition.  The thresholds are allocated
by dynamic programming on the number of keys and candidates they lead to,
estimated from bit statistics of all fingerprints.  Candidates that share a
key are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from courier.llm.common import staged, utf8

BITS = 64
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """SimHash of one text in UTF-8, with A-Z lower-cased; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
    by_byte = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    set_bits = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int(np.packbits((2 * set_bits > len(hashes)).ravel(), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """SimHash of each text as a signed 64-bit number. A null text counts as empty."""
    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in utf8(texts)], pa.int64())

    return hashed(text)


def bit_statistics(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j both set, as a 64 x 64 matrix."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy().astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        i, j = np.indices(both.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel().astype(np.int64)) for x in (i, j, both)], ["i", "j", "n"])

    rows = prints.select("print").mapInArrow(count, "i bigint, j bigint, n bigint").groupBy("i", "j").agg(
        F.sum("n").alias("n")).collect()
    both = np.zeros((BITS, BITS))
    for r in rows:
        both[r["i"], r["j"]] = r["n"]
    return both


def group_bits(both: np.ndarray, total: int, partitions: int) -> list[list[int]]:
    """Cut the bits into partitions of nearly equal size, each grown by the bit most correlated with it."""
    share = np.diag(both) / total
    spread = np.sqrt(share * (1 - share)) + 1e-9
    related = np.abs((both / total - np.outer(share, share)) / np.outer(spread, spread))
    left, groups = set(range(BITS)), []
    for size in (len(part) for part in np.array_split(np.arange(BITS), partitions)):
        group = [max(sorted(left), key=lambda b: related[b, sorted(left)].sum())]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: related[b, group].sum()))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def as_signed(bits: Iterable[int]) -> int:
    """The signed 64-bit number with just these bits set."""
    value = sum(1 << b for b in bits)
    return value - (value >> 63 << 64)


def flips(bits: list[int], radius: int) -> list[int]:
    """All signed 64-bit numbers with at most ``radius`` of the given bits set."""
    return [as_signed(own) for r in range(radius + 1) for own in combinations(bits, r)]


def allocate(groups: list[list[int]], share: np.ndarray, total: int, most_bits: int) -> list[int]:
    """A threshold for each partition, -1 where it isn't probed, at the lowest estimated cost.

    The cost of a threshold is the keys it makes of every fingerprint, each
    as dear as about a hundred comparisons, and the pairs it brings together.
    """
    differ = 2 * share * (1 - share)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for bits in groups:
        distance = np.ones(1)
        for b in bits:
            distance = np.convolve(distance, [1 - differ[b], differ[b]])
        reached: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, most_bits + 1 - spent):
                keys = len(flips(bits, (t + 1) // 2)) if t >= 0 else 0
                now = cost + 100.0 * total * keys + 0.5 * total * total * distance[:t + 1].sum()
                if spent + t + 1 not in reached or now < reached[spent + t + 1][0]:
                    reached[spent + t + 1] = now, [*chosen, t]
        best = reached
    return best[most_bits + 1][1]


def spanning_links(members: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever members are connected: at most one less than there are members."""
    while len(members) > 1:
        reached, members = [members[0]], members[1:]
        while reached and len(members):
            one = reached.pop()
            near = np.bitwise_count(members ^ one) <= most_bits
            if near.any():
                found, members = members[near], members[~near]
                yield np.full(len(found), one), found
                reached.extend(found)


def link_groups(most_bits: int, most_members: int):
    """For rows (part, key, print) sorted by key: links within each key's group, verified on all bits.

    Members of groups beyond ``most_members`` are returned with a null
    partner, for ``link_by_centres``; no group is held beyond that size.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, large = np.zeros((0, 3), np.int64), None

        def out(pairs: list[tuple[np.ndarray, np.ndarray | None]]) -> Iterator[pa.RecordBatch]:
            for a, b in pairs:
                a = pa.array(a.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [a, pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))], ["a", "b"])

        def linked(rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray | None]]:
            prints = np.ascontiguousarray(rows[:, 2]).view(np.uint64)
            starts = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
            sizes = np.diff(np.r_[starts, len(rows)])
            two = starts[sizes == 2]
            two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= most_bits]
            found = [(prints[two], prints[two + 1])]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                found += spanning_links(prints[start:start + size], most_bits)
            return [(np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]))]

        for batch in batches:
            rows = np.column_stack([c.to_numpy().astype(np.int64) for c in batch.columns])
            if large is not None:
                same = (rows[:, :2] == large).all(axis=1)
                yield from out([(np.ascontiguousarray(rows[same, 2]), None)])
                rows = rows[~same]
                if not len(rows):
                    continue
                large = None
            rows = np.concatenate([kept, rows])
            last = len(rows) - int((rows[:, :2] == rows[-1, :2]).all(axis=1).sum())
            if last:
                yield from out(linked(rows[:last]))
            kept = rows[last:]
            if len(kept) > most_members:
                large = kept[0, :2].copy()
                yield from out([(np.ascontiguousarray(kept[:, 2]), None)])
                kept = kept[:0]
        if len(kept):
            yield from out(linked(kept))

    return link


def link_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows (key, print) sorted by key: a link between each two rows that follow each other with one key."""
    before = np.zeros((0, 2), np.int64)
    for batch in batches:
        rows = np.concatenate([before, np.column_stack([c.to_numpy() for c in batch.columns])])
        same = rows[1:, 0] == rows[:-1, 0]
        yield pa.RecordBatch.from_arrays([pa.array(rows[:-1, 1][same]), pa.array(rows[1:, 1][same])], ["a", "b"])
        before = rows[-1:]


def link_by_centres(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links among fingerprints of which very many are close together.

    Two fingerprints are at most k bits apart exactly if some number is at
    most k/2 bits from both.  Each is sent to all such numbers, and those that
    meet are linked in a chain: no pairs are compared, and no group is held.
    """
    near = F.explode(F.array(*[F.lit(x) for x in flips(list(range(BITS)), most_bits // 2)]))
    met = prints.select("print", near.alias("flip")).select(F.col("print").bitwiseXOR(F.col("flip")).alias("key"), "print")
    return met.repartition("key").sortWithinPartitions("key", "print").mapInArrow(link_neighbours, "a bigint, b bigint")


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(print, root): the smallest number reachable over the links (a, b), for every number in one.

    Each round takes the smallest root among a number and its neighbours and
    then that root's own root, so the rounds grow with the logarithm of the
    longest path.  Every round is written to shared storage.
    """
    both = staged(spark, links.union(links.select("b", "a")).distinct(), "links")
    roots = staged(spark, both.groupBy(F.col("a").alias("print")).agg(F.least("print", F.min("b")).alias("root")), "roots")
    while True:
        offered = both.join(roots.select(F.col("print").alias("b"), "root"), "b").groupBy(F.col("a").alias("print")).agg(
            F.min("root").alias("offered"))
        stepped = roots.join(offered, "print").select("print", F.col("root").alias("old"), F.least("root", "offered").alias("root"))
        onward = stepped.select(F.col("print").alias("root"), F.col("root").alias("next"))
        jumped = staged(spark, stepped.join(onward, "root").select(
            "print", "old", F.least("root", "next").alias("root")), "roots")
        roots = jumped.select("print", "root")
        if jumped.where("root != old").isEmpty():
            return roots


def near_duplicates(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 4, most_bits: int = 4, partitions: int = 3,
                    most_members: int = 20_000) -> DataFrame:
    """Fingerprint and component of every row: (doc_id, text_hash, print, root, component_id).

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``most_bits`` differing bits, which must be an even number.  Texts without
    words, null ones too, have fingerprint 0 and are linked like others.
    Repeated rows each give a row; null ids are never a component's smallest
    unless it has no other.  ``root`` is the component's smallest fingerprint.
    An empty table gives no rows.
    """
    if most_bits % 2:
        raise ValueError("most_bits must be even")
    rows = staged(spark, docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                                     fingerprints(F.col(text), shingle_words).alias("print")), "fingerprints")
    distinct = staged(spark, rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    total = distinct.count()
    if total < 2:
        return rows.join(distinct.withColumnRenamed("first_id", "component_id"), "print").select(
            "doc_id", "text_hash", "print", F.col("print").alias("root"), "component_id")
    both = bit_statistics(distinct)
    groups = group_bits(both, total, partitions)
    thresholds = allocate(groups, np.diag(both) / total, total, most_bits)
    probes = [F.struct(F.lit(part).alias("part"), F.lit(as_signed(bits)).alias("mask"),
                       F.lit(flip).alias("flip"))
              for part, (bits, t) in enumerate(zip(groups, thresholds)) if t >= 0 for flip in flips(bits, (t + 1) // 2)]
    keys = distinct.select("print", F.explode(F.array(*probes)).alias("p")).select(
        F.col("p.part").cast("bigint").alias("part"),
        F.col("print").bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip")).alias("key"), "print")
    found = staged(spark, keys.repartition("part", "key").sortWithinPartitions("part", "key", "print")
                   .mapInArrow(link_groups(most_bits, most_members), "a bigint, b bigint").distinct(), "links")
    crowded = found.where("b is null").select(F.col("a").alias("print"))
    links = found.where("b is not null")
    if not crowded.isEmpty():
        links = links.union(link_by_centres(crowded, most_bits))
    roots = connected(spark, links)
    placed = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    firsts = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = placed.join(firsts, "root").select("print", "root", "component_id")
    return rows.join(components, "print").select("doc_id", "text_hash", "print", "root", "component_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     shingle_words: int = 4, most_bits: int = 4) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest doc_id, with all its columns."""
    found = near_duplicates(spark, docs, doc_id, text, shingle_words, most_bits)
    kept = (found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root")
            .agg(F.min(F.struct(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "text_hash")).alias("row"))
            .select(F.col("row.id").alias("_kept_id"), F.col("row.text_hash").alias("_kept_hash")))
    marked = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("_id"),
                         F.xxhash64(text).alias("_hash"))
    same = (F.col("_id") == F.col("_kept_id")) & (F.col("_hash") == F.col("_kept_hash"))
    return marked.join(kept, same, "left_semi").dropDuplicates(["_id", "_hash"]).select("row.*")
