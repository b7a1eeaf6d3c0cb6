"""Keeping the best few results of each query, inside tasks and across them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query bigint, id bigint, score bigint"
NO_ID = 2**63 - 1  # stands for a null id, which comes last among ties


class Best:
    """The ``k`` highest scores above ``floor`` of one query so far; of equal scores the smaller ids."""

    def __init__(self, k: int, floor: int | None = None):
        self.k, self.floor = k, floor
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if self.floor is not None:
            ids, scores = ids[scores > self.floor], scores[scores > self.floor]
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        if len(scores) > self.k:
            some = scores >= np.partition(scores, -self.k)[-self.k]
            ids, scores = ids[some], scores[some]
        first = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[first], scores[first]

    def beats(self, bound: int) -> bool:
        """Whether nothing that scores at most ``bound`` can still enter. A tie could, by its id."""
        if self.floor is not None and bound <= self.floor:
            return True
        return len(self.scores) == self.k and bound < self.scores[-1]


def found_rows(best: dict[int, Best]) -> Iterator[pa.RecordBatch]:
    """What a task found, a row per query and result."""
    for query, b in best.items():
        if len(b.ids):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(b.ids), query)), pa.array(b.ids), pa.array(b.scores)], ["query", "id", "score"])


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query over all tasks, with their rank from 1."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every run, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
