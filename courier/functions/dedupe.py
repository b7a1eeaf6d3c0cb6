"""Keep-one-copy helpers built on partial aggregation.

``earliest_by_key`` keeps, per key, the copy with the smallest ordering
value.  It is an aggregation (``min`` over a struct) rather than a window,
so Spark combines copies map-side before the shuffle, a heavily repeated key
never gathers all its copies in one task, and every value is shuffled once.
Null ordering values never win over present ones.  Copies tied on the
ordering are told apart by their content (column by column, binary order), so
the same input always keeps the same copy, whatever the partitioning;
content that cannot be ordered (maps) is compared by a hash instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def _one_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], earliest: bool) -> DataFrame:
    """The copy whose (order, content) is smallest or largest; nulls lose."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    maps = [f.name for f in df.schema.fields if f.name in rest and not _orderable(f.dataType)]
    content = []
    for c in [*order, *[c for c in rest if c not in order and c not in maps]]:
        # Nulls are smallest in Spark's order, so a minimum needs a flag before them.
        content += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c)] if earliest else [F.col(c)]
    value = F.struct(*content)
    if maps:
        by = F.struct(value, F.xxhash64(*maps))
        value = F.struct(*content, *maps)
        picked = F.min_by(value, by) if earliest else F.max_by(value, by)
    else:
        picked = F.min(value) if earliest else F.max(value)
    return (df.groupBy(*keys).agg(picked.alias("_pick"))
            .select(*[F.col(c) if c in keys else F.col(f"_pick.{c}") for c in df.columns]))


def earliest_by_key(df: DataFrame, keys: Sequence[str],
                    order: Sequence[str]) -> DataFrame:
    """One row per key: the copy smallest by ``order``, nulls last; ties go
    to the smallest content.

    Columns keep their order and types.
    """
    return _one_by_key(df, keys, order, earliest=True)


def latest_by_key(df: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """One row per key: the copy largest by ``order`` (nulls are smallest);
    ties go to the largest content."""
    return _one_by_key(df, keys, order, earliest=False)
