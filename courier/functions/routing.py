"""Column expressions for routing envelope rows to channels.

A row's channel is the first element of its descriptor path, exactly as
written: case, blanks and leading zeros all matter.  Rows without a usable
first element cannot be routed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def channel_of(path: str | Column = "path") -> Column:
    """First path element, or null when the path has none."""
    p = F.col(path) if isinstance(path, str) else path
    return F.try_element_at(p, F.lit(1))


def unroutable_reason(path: str | Column = "path") -> Column:
    """Why a row cannot be routed, or null when it can."""
    p = F.col(path) if isinstance(path, str) else path
    first = F.try_element_at(p, F.lit(1))
    return (F.when(p.isNull(), F.lit("null_path"))
            .when(F.size(p) == 0, F.lit("empty_path"))
            .when(first.isNull(), F.lit("null_channel"))
            .when(first == F.lit(""), F.lit("empty_channel")))


def is_routable(path: str | Column = "path") -> Column:
    first = channel_of(path)
    return first.isNotNull() & (first != F.lit(""))


def with_channel(df, path: str = "path"):
    """Keep routable rows and add their ``channel`` column."""
    return df.where(is_routable(path)).withColumn("channel", channel_of(path))
