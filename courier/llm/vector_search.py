"""Exact search for the vectors with the highest inner product, by Fagin's threshold algorithm.

Every task keeps, for a block of vectors at a time, one list per dimension
sorted by component.  A query reads all lists from their better end in step,
scores each vector that it meets in full, and stops as soon as the best score
that an unseen vector could reach lies below its kth result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courier.llm.top_k import FOUND, Best, found_rows, ranked


def scaled(vector: Column, factor: int) -> Column:
    """Each component times ``factor``, rounded down; null for a vector that is null or has a null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Integer lists as rows. Missing components are 0, and none exceeds what lets every score fit in 64 bits."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    most = int((2**62 / width) ** 0.5)
    return np.clip(out, -most, most)


class SortedLists:
    """A block of vectors with one list per dimension, sorted by component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.order = ids, vectors, np.argsort(vectors, axis=0).astype(np.int32)

    def search(self, own_id: int, query: np.ndarray, best: Best, depth: int = 16) -> None:
        """Add to ``best`` what this block has for ``query``, its own id left out."""
        n, read, dimensions = len(self.ids), 0, np.arange(len(query))
        seen = self.ids == own_id
        while read < n:
            upto = min(n, read + depth)
            met = np.where(query > 0, self.order[n - upto:n - read][::-1], self.order[read:upto])
            new = np.zeros(n, bool)
            new[met] = True
            new = np.flatnonzero(new & ~seen)
            seen[new] = True
            best.add(self.ids[new], (self.vectors[new] @ query).astype(np.int64))
            if best.beats(int(self.vectors[met[-1], dimensions] @ query)):
                return
            read, depth = upto, depth * 2


def search_block(vectors: DataFrame, queries: list[tuple[int, int, list[int]]], width: int, k: int, block_rows: int) -> DataFrame:
    """The best results that each task finds for ``queries`` (number, id, vector) among its rows."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = matrix(pa.array([q[2] for q in queries], pa.list_(pa.int64())), width)
        best = {number: Best(k) for number, _, _ in queries}
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                block = batch.slice(at, block_rows)
                rows = matrix(block.column(1), width)
                # Doubles multiply faster, and hold sums below 2^53 exactly.
                small = int(np.abs(rows).max(initial=0)) * int(np.abs(points).max(initial=0)) * width < 2**53
                kind = np.float64 if small else np.int64
                lists = SortedLists(block.column(0).to_numpy(), rows.astype(kind))
                for (number, own_id, _), point in zip(queries, points.astype(kind)):
                    lists.search(own_id, point, best[number])
        yield from found_rows(best)

    return vectors.mapInArrow(search, FOUND)


def find_nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, query_block: int = 20_000,
                 block_rows: int = 16_384) -> DataFrame:
    """For every row of ``queries`` the ``k`` rows of ``vectors`` with the highest inner product.

    Both hold id and vector, an array of whole numbers (see ``scaled``).
    Returns query_id, rank (from 1), id and score; ties go to the smaller id.
    A row with the query's own id is no result of it.  Rows with a null id or
    vector take no part, missing components count as 0, and a query with
    fewer than ``k`` candidates returns them all.  Repeated rows of
    ``vectors`` are candidates each; repeated queries are searched once, and
    queries that share an id but not a vector are ranked apart.

    Queries are sent to the tasks in blocks of about ``query_block``, each a
    pass over ``vectors``; a task returns ``k`` rows per query at most.
    """
    vectors = vectors.select(F.col("id").cast("bigint"), "vector").where("id IS NOT NULL AND vector IS NOT NULL")
    queries = queries.select(F.col("id").cast("bigint"), "vector").where("id IS NOT NULL AND vector IS NOT NULL")
    n_queries, longest = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(1, longest or 0, vectors.agg(F.max(F.size("vector"))).first()[0] or 0)
    blocks = n_queries // query_block + 1
    found = []
    for n in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == n).distinct().collect()
        numbered = [(n << 32 | i, row["id"], row["vector"]) for i, row in enumerate(part)]
        ids = vectors.sparkSession.createDataFrame([q[:2] for q in numbered], "query bigint, query_id bigint")
        found.append(ranked(search_block(vectors, numbered, width, k, block_rows), k).join(ids, "query")
                     .select("query_id", "rank", "id", "score"))
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out
