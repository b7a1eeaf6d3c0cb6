"""Exact order statistics per group without gathering a group's values.

``kth_smallest`` finds, per group, the value of a given 1-based rank by
radix selection over the bits of a non-negative 64-bit value: at each
level it counts values per (group, bucket of the remaining bits),
finds the bucket holding the wanted rank with a running sum over the
buckets, and keeps only that bucket's values for the next level.  Every
level is a partial aggregation plus a window over at most 2^21 buckets per
group, so a group holding a large share of the rows is never sorted or
buffered in one task.  Three levels cover any long; a caller that knows
its values are small (waits bounded by a timeout) passes ``max_value`` and
needs fewer levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 21


def _shifts(max_value: int | None) -> list[int]:
    """Right shifts of the selection levels, top digit first."""
    bits = 63 if max_value is None else max(1, int(max_value).bit_length())
    levels = -(-bits // DIGIT_BITS)
    return [DIGIT_BITS * i for i in range(levels - 1, -1, -1)]


def _join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c)
                             for c in right.columns])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols]
    return left.join(renamed, cond).drop(*[f"_r_{c}" for c in cols])


def kth_smallest(values: DataFrame, groups: Sequence[str], value: str,
                 ranks: DataFrame, out: str, max_value: int | None = None) -> DataFrame:
    """Per group of ``ranks`` (one row per group: groups..., k), the k-th
    smallest ``value``.

    ``value`` must be a non-negative long; nulls are not counted.  Groups
    whose k is out of range are left out.  Null group keys form groups.
    ``max_value`` only sets the number of levels: larger values are still
    selected exactly, in more top-level buckets.
    """
    groups = list(groups)
    data = values.where(F.col(value).isNotNull()).select(*groups, value)
    wanted = ranks.select(*groups, F.col("k").cast("long").alias("k"))
    picked = None
    shifts = _shifts(max_value)
    for level, shift in enumerate(shifts):
        bucket = F.shiftright(F.col(value), shift)
        if level > 0:
            # Keep only the bucket chosen one level up (its high bits).
            data = _join_null_safe(data, picked.select(*groups, "_hi"), groups).where(
                F.shiftright(F.col(value), shifts[level - 1]) == F.col("_hi")).drop("_hi")
        counts = data.groupBy(*groups, bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
        running = (Window.partitionBy(*groups).orderBy("_b")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        counts = counts.withColumn("_cum", F.sum("_n").over(running))
        picked = (_join_null_safe(counts, wanted, groups)
                  .where((F.col("_cum") >= F.col("k")) & (F.col("_cum") - F.col("_n") < F.col("k")))
                  .select(*groups, F.col("_b").alias("_hi"),
                          (F.col("k") - (F.col("_cum") - F.col("_n"))).alias("k")))
        wanted = picked.select(*groups, "k")
    return picked.select(*groups, F.col("_hi").alias(out))


def lower_median(values: DataFrame, groups: Sequence[str], value: str, out: str,
                 max_value: int | None = None) -> DataFrame:
    """Per group, the value at rank ceil(n/2) of its n non-null values
    (``percentile_disc(0.5)``); groups without values are left out."""
    groups = list(groups)
    ranks = (values.where(F.col(value).isNotNull()).groupBy(*groups)
             .agg(((F.count(F.lit(1)) + 1) / 2).cast("long").alias("k")))
    return kth_smallest(values, groups, value, ranks, out, max_value)
