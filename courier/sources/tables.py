"""Fixed schemas of the relay's tables, and readers that apply them.

Reading with a declared schema (never inference) keeps column types stable
across files and lets Parquet push filters and prune columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()
_STRS = T.ArrayType(T.StringType())

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("batch_seq", T.IntegerType()),
    T.StructField("row_seq", T.IntegerType()),
    T.StructField("path", _STRS),
    T.StructField("received_ts", _TS),
    T.StructField("type", _S),
    T.StructField("query", _S),
    T.StructField("config", _S),
])

UPLOAD_BLOB_SCHEMA = T.StructType([
    T.StructField("blob_id", T.LongType()),
    T.StructField("upload_id", T.LongType()),
    T.StructField("path", _STRS),
    T.StructField("received_ts", _TS),
    T.StructField("payload", T.BinaryType()),
])

DATASET_ACTION_SCHEMA = T.StructType([
    T.StructField("action_id", T.LongType()),
    T.StructField("ts", _TS),
    T.StructField("action", _S),
    T.StructField("descriptor", _STRS),
    T.StructField("upload_id", T.LongType()),
])

PROJECT_TEMPLATE_SCHEMA = T.StructType([
    T.StructField("project_dir", _S),
    T.StructField("template_text", _S),
    T.StructField("modified_ts", _TS),
])

KNOWN_CHANNEL_SCHEMA = T.StructType([
    T.StructField("channel", _S),
    T.StructField("registered_ts", _TS),
])

JOB_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", _S),
    T.StructField("app_name", _S),
    T.StructField("uri", _S),
    T.StructField("project_dir", _S),
    T.StructField("submitted_ts", _TS),
    T.StructField("commands", _STRS),
    T.StructField("fingerprints", _STRS),
    T.StructField("job_ids", _STRS),
    T.StructField("cache_files", _STRS),
    T.StructField("resources", _STRS),
])

STATUS_EVENT_SCHEMA = T.StructType([
    T.StructField("namespace", _S),
    T.StructField("name", _S),
    T.StructField("ts", _TS),
    T.StructField("seq", T.LongType()),
    T.StructField("text", _S),
])

POD_EVENT_SCHEMA = T.StructType([
    T.StructField("namespace", _S),
    T.StructField("pod", _S),
    T.StructField("ts", _TS),
    T.StructField("seq", T.LongType()),
    T.StructField("type", _S),
    T.StructField("object", T.StructType([
        T.StructField("name", _S),
        T.StructField("app_name", _S),
        T.StructField("status", T.StructType([
            T.StructField("phase", _S),
            T.StructField("reason", _S),
        ])),
    ])),
])

WATCH_SCHEMA = T.StructType([
    T.StructField("watch_id", T.LongType()),
    T.StructField("namespace", _S),
    T.StructField("name", _S),
    T.StructField("target", _S),
    T.StructField("start_ts", _TS),
])

CONSUMER_ACK_SCHEMA = T.StructType([
    T.StructField("channel", _S),
    T.StructField("consumer", T.IntegerType()),
    T.StructField("upload_id", T.LongType()),
    T.StructField("batch_seq", T.IntegerType()),
    T.StructField("ack_ts", _TS),
])

JOB_RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("request_id", _S),
    T.StructField("submitted_ts", _TS),
    T.StructField("namespace", _S),
    T.StructField("name", _S),
    T.StructField("created_ts", _TS),
    T.StructField("removed_ts", _TS),
])

SCHEMAS = {
    "envelopes": ENVELOPE_SCHEMA,
    "upload_blobs": UPLOAD_BLOB_SCHEMA,
    "dataset_actions": DATASET_ACTION_SCHEMA,
    "project_templates": PROJECT_TEMPLATE_SCHEMA,
    "known_channels": KNOWN_CHANNEL_SCHEMA,
    "job_requests": JOB_REQUEST_SCHEMA,
    "status_events": STATUS_EVENT_SCHEMA,
    "pod_events": POD_EVENT_SCHEMA,
    "watches": WATCH_SCHEMA,
    "consumer_acks": CONSUMER_ACK_SCHEMA,
    "job_runs": JOB_RUN_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the relay's tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
