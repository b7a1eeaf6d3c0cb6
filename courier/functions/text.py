"""Text helpers shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's String.trim() removes every character up to U+0020 at both ends;
# several fields of the relay are compared after that trim.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def java_trim(col: Column) -> Column:
    """Remove characters U+0000..U+0020 at both ends."""
    return F.regexp_replace(col, _EDGE_CONTROL, "")
