"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by
digest.  New data is reduced to one row per text, anti-joined with the index
by sort-merge, and what is new is appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.llm.common import lower_ascii, staged


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z in lower case; null counts as empty."""
    return F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256)


def add_to_index(spark: SparkSession, digests: DataFrame, index: str, buckets: int = 64) -> None:
    """Append the texts of ``digests`` (digest, doc_id) that the table ``index`` lacks.

    Of equal texts in one batch the largest doc_id is recorded; a text that an
    earlier batch recorded stays as it is.  The table is made if it does not
    exist.  Each digest reaches the join once, however many copies it has.
    """
    new = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
    if spark.catalog.tableExists(index):
        new = new.hint("merge").join(spark.table(index), "digest", "left_anti")
    (new.repartition(buckets, "digest").write.mode("append").bucketBy(buckets, "digest").sortBy("digest")
     .format("parquet").saveAsTable(index))


def label_copies(spark: SparkSession, docs: DataFrame, index: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Add ``docs`` to the index and say for each of its rows which copy stays.

    Returns doc_id, digest, keep_id (the row that the index holds for the
    text), group_size (rows of ``docs`` with that text) and kept.  Repeated
    rows each give a row.  A text whose rows all have a null doc_id has a
    null keep_id and is kept.  An empty table gives no rows.
    """
    digests = staged(spark, docs.select(F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("digest")),
                     "text-digests")
    add_to_index(spark, digests, index)
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    groups = spark.table(index).join(sizes, "digest")
    return (digests.join(groups, "digest")
            .select("doc_id", "digest", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")))


def drop_copies(spark: SparkSession, docs: DataFrame, index: str, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one per distinct text, with all their columns."""
    key = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    kept = (label_copies(spark, docs, index, doc_id, text).where("kept")
            .select(F.col("digest").alias("_kept_digest"),
                    F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_kept_key")).distinct())
    marked = docs.select(F.struct("*").alias("row"), text_digest(F.col(text)).alias("_digest"), key.alias("_key"))
    same = F.col("_digest").eqNullSafe(F.col("_kept_digest")) & (F.col("_key") == F.col("_kept_key"))
    return (marked.join(kept, same, "left_semi").dropDuplicates(["_digest", "_key"])
            .select("row.*"))
