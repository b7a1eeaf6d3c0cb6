"""Pieces that several text operators share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.session import work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, UPPER, LOWER)


def staged(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back.

    Later steps then read the written rows: lost executors cost no
    recomputation of what came before, and a result used twice is made once.
    """
    folder = work_dir(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; null is empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def span_digest(spans: Column, kinds: list[str]) -> Column:
    """SHA-256 of the spans of the given kinds, as ``span_text`` writes them."""
    return F.sha2(span_text(F.filter(spans, lambda s: s["kind"].isin(kinds)), kinds), 256)


def span_text(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of each span, by start and then by place in ``kinds``, joined by commas."""
    order = F.array(*[F.lit(k) for k in kinds])
    rows = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
