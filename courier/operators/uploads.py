"""Upload jobs: decode raw Arrow uploads, bind envelopes, ingest, reject,
and export channels as Arrow IPC files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courier.functions.routing import channel_of, with_channel
from courier.functions.times import utc_day
from courier.session import ensure_checkpoint_dir
from courier.sources import arrow_ipc
from courier.sources import channel_log as clog
from courier.streaming import keyed_table

UTF8_TYPES = ("string", "large_string")


def arrow_ipc_read(blobs: DataFrame) -> DataFrame:
    """Every data row of every completely decodable payload, values as text."""
    return arrow_ipc.blob_rows(blobs).drop("is_envelope")


def envelope_conform(blobs: DataFrame) -> DataFrame:
    """Rows of three-string-column streams bound by position to the envelope."""
    rows = arrow_ipc.blob_rows(blobs).where(F.col("is_envelope"))
    v = F.col("row_values")
    return rows.select("blob_id", "batch_seq", "row_seq", v[0].alias("type"),
                       v[1].alias("query"), v[2].alias("config"))


def blob_verdicts(blobs: DataFrame) -> DataFrame:
    """Per blob: channel, rejection reason (first that applies) and counts."""
    s = arrow_ipc.blob_summaries(blobs)
    envelope = ((F.size("field_types") == 3)
                & F.forall("field_types", lambda t: t.isin(*UTF8_TYPES)))
    channel = channel_of("path")
    usable = channel.isNotNull() & (channel != "")
    reason = (F.when(~F.col("decoded"), F.lit("undecodable"))
              .when(~envelope, F.lit("schema"))
              .when(~usable, F.lit("no_channel")))
    meta = blobs.select("blob_id", "upload_id", "path", "received_ts")
    return (meta.join(s, "blob_id")
            .select("blob_id", "upload_id", "received_ts",
                    F.when(usable, channel).alias("channel"), reason.alias("reason"),
                    "decode_error", "field_types", "batch_count", "row_count",
                    "payload_bytes"))


def upload_rejection_summary(blobs: DataFrame) -> DataFrame:
    v = blob_verdicts(blobs).where(F.col("reason").isNotNull())
    return (v.groupBy(utc_day("received_ts").alias("day"), "reason")
            .agg(F.count(F.lit(1)).alias("blobs"),
                 F.countDistinct("upload_id").alias("uploads"),
                 F.sum("payload_bytes").cast("bigint").alias("payload_bytes")))


def upload_statuses(blobs: DataFrame) -> DataFrame:
    """One acknowledgement row per blob: ok, duplicate or quarantined."""
    v = blob_verdicts(blobs)
    first_valid = (v.where(F.col("reason").isNull()).groupBy("upload_id")
                   .agg(F.min("blob_id").alias("first_blob")))
    v = v.join(first_valid, "upload_id", "left")
    status = (F.when(F.col("reason").isNotNull(), F.lit("quarantined"))
              .when(F.col("blob_id") == F.col("first_blob"), F.lit("ok"))
              .otherwise(F.lit("duplicate")))
    quarantined = F.col("reason").isNotNull()
    error = F.when(quarantined, F.concat(
        F.col("reason"), F.lit(": "),
        F.coalesce(F.col("decode_error"),
                   F.when(F.col("reason") == "schema", F.concat(
                       F.lit("expected three UTF-8 columns, found "),
                       F.coalesce(F.array_join("field_types", ", "), F.lit("none")))),
                   F.lit("descriptor has no channel"))))
    return v.select(
        "blob_id", "upload_id", "channel", status.alias("status"),
        F.when(quarantined, 0).otherwise(F.col("batch_count")).cast("int").alias("batch_count"),
        F.when(quarantined, 0).otherwise(F.col("row_count")).cast("bigint").alias("row_count"),
        error.alias("error"))


ACK_SCHEMA = T.StructType([
    T.StructField("blob_id", T.LongType()),
    T.StructField("upload_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("batch_count", T.IntegerType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("error", T.StringType()),
])


def upload_ingest(spark: SparkSession, blobs: DataFrame, root: str) -> DataFrame:
    """Decode blobs, append the rows of 'ok' ones to the channel log under
    ``root`` and return the acknowledgement of every blob.

    Log rows, quarantined blobs and acknowledgements of a run become visible
    together.  Blobs acknowledged by an earlier run are left as they are, and
    an upload that one took is a duplicate, so running again, also after a
    stop, adds no row twice.
    """
    def ingest(_, batch: DataFrame, history) -> dict[str, DataFrame]:
        earlier = history(ACK_SCHEMA, "table")
        if earlier is not None:
            batch = batch.join(earlier.select("blob_id"), "blob_id", "left_anti")
        acks = upload_statuses(batch)
        if earlier is not None:
            taken = earlier.where(F.col("status") == "ok").select("upload_id", F.lit(True).alias("taken")).distinct()
            again = (F.col("status") == "ok") & F.col("taken").isNotNull()
            acks = (acks.join(taken, "upload_id", "left")
                    .withColumn("status", F.when(again, "duplicate").otherwise(F.col("status"))))
        ensure_checkpoint_dir(spark)
        acks = acks.select(*ACK_SCHEMA.names).checkpoint()
        ok = acks.where(F.col("status") == "ok").select("blob_id", "upload_id", "channel")
        taken_blobs = batch.join(ok.select("blob_id"), "blob_id", "left_semi")
        rows = envelope_conform(taken_blobs).join(ok, "blob_id").join(batch.select("blob_id", "received_ts"), "blob_id")
        return {"log": rows.select(*clog.LOG_COLUMNS).hint("rebalance", "channel"),
                "quarantine": acks.where(F.col("status") == "quarantined"), "table": acks}

    keyed_table.apply_batch(spark, root, ACK_SCHEMA, blobs, keyed_table.next_version(spark, root), ingest, {"log": "channel"})
    acks = keyed_table.read_all(spark, root, ACK_SCHEMA, "table")
    return acks.join(blobs.select("blob_id").distinct(), "blob_id", "left_semi").select(*ACK_SCHEMA.names)


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """The channel log rows that all runs of ``upload_ingest`` at ``root`` appended."""
    return keyed_table.read_all(spark, root, clog.LOG_SCHEMA, "log").select(*clog.LOG_COLUMNS)


def arrow_ipc_write(spark: SparkSession, envelopes: DataFrame, root: str,
                    max_rows: int = 10000) -> DataFrame:
    """Export every channel's rows as IPC stream files of <= max_rows rows."""
    routed = with_channel(envelopes).select(*clog.LOG_COLUMNS)
    files = arrow_ipc.write_ipc(routed, root, key="channel", max_rows=max_rows)
    rows = [(f["key"], f["file"], int(f["batches"]), int(f["rows"])) for f in files]
    return spark.createDataFrame(
        rows, "channel string, file string, batch_count int, row_count bigint")


