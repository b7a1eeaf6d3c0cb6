"""Ordered-log helpers that stay parallel when one key is very hot.

Both helpers cut the ordering into time buckets (hours by default).  Work
inside a bucket runs per (key, bucket); only one small row per
(key, bucket) is carried across buckets, so a key holding a large share
of the log is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_before(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                value: Column, time_col: str, out: str,
                bucket: str = "hour", after: bool = False) -> DataFrame:
    """Add ``out``: the last non-null ``value`` strictly before each row,
    within its key, in ``order`` (which must start with ``time_col``).

    With ``after=True`` it is the first non-null value strictly after.
    """
    keys = list(keys)
    b = "_bucket"
    d = df.withColumn(b, F.date_trunc(bucket, time_col)).withColumn("_v", value)
    ordering = [F.col(c).desc() if after else F.col(c) for c in order]
    in_bucket = (Window.partitionBy(*keys, b).orderBy(*ordering)
                 .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_prev", F.last("_v", ignorenulls=True).over(in_bucket))
    # Rows without a value get a null ordering, which min_by / max_by skip;
    # a bucket holding no value still gets its row (with a null _last), as
    # it needs the carry from earlier buckets.
    order_struct = F.when(F.col("_v").isNotNull(), F.struct(*[F.col(c) for c in order]))
    pick = F.min_by if after else F.max_by
    all_buckets = d.groupBy(*keys, b).agg(pick("_v", order_struct).alias("_last"))
    across = (Window.partitionBy(*keys).orderBy(F.col(b).desc() if after else F.col(b))
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = all_buckets.select(
        *keys, b, F.last("_last", ignorenulls=True).over(across).alias("_carry"))
    return (d.join(carry, [*keys, b], "left")
            .withColumn(out, F.coalesce("_prev", "_carry"))
            .drop("_v", "_prev", "_carry", b))


def running_sum_before(df: DataFrame, order: Sequence[str], value: str,
                       time_col: str, out: str, bucket: str = "hour") -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows strictly before each
    row in the global ``order`` (starting with ``time_col``)."""
    b = "_bucket"
    d = df.withColumn(b, F.date_trunc(bucket, time_col))
    in_bucket = (Window.partitionBy(b).orderBy(*order)
                 .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_inner", F.coalesce(F.sum(value).over(in_bucket), F.lit(0)))
    totals = d.groupBy(b).agg(F.sum(value).alias("_t"))
    # One row per bucket: the bucket count is bounded by the time span.
    offsets = totals.select(b, F.coalesce(F.sum("_t").over(
        Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    return (d.join(offsets, b).withColumn(out, F.col("_offset") + F.col("_inner"))
            .drop("_inner", "_offset", b))


def extreme_beyond(df: DataFrame, keys: Sequence[str], order_col: str, value: str,
                   out: str, pick: str = "min", higher: bool = True,
                   block: int = 4096) -> DataFrame:
    """Add ``out``: the min (``pick="min"``) or max of ``value`` over the rows
    of the same key whose integer ``order_col`` is strictly higher (or, with
    ``higher=False``, strictly lower).  ``order_col`` must be unique per key.

    Rows are cut into blocks of ``block`` consecutive order values.  Inside a
    block a window runs per (key, block); across blocks only one row per
    (key, block) is carried, so a key with very many rows is spread over
    many tasks.  Null keys form one group, as in a window.
    """
    keys = list(keys)
    b = "_block"
    fn = F.min if pick == "min" else F.max
    both = F.least if pick == "min" else F.greatest
    d = df.withColumn(b, F.floor(F.col(order_col) / F.lit(block)))
    direction = F.col(order_col).desc() if higher else F.col(order_col)
    in_block = (Window.partitionBy(*keys, b).orderBy(direction)
                .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_inner", fn(value).over(in_block))
    across = (Window.partitionBy(*keys).orderBy(F.col(b).desc() if higher else F.col(b))
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = (d.groupBy(*keys, b).agg(fn(value).alias("_blk"))
             .select(*[F.col(k).alias(f"_c{i}") for i, k in enumerate([*keys, b])],
                     fn("_blk").over(across).alias("_carry")))
    on = [d[k].eqNullSafe(carry[f"_c{i}"]) for i, k in enumerate([*keys, b])]
    joined = d.join(carry, on, "left")
    return (joined.withColumn(out, both("_inner", "_carry"))
            .drop("_inner", "_carry", b, *[f"_c{i}" for i in range(len(keys) + 1)]))
