"""Arrow IPC streams: decode uploaded payloads, and write channel exports.

Decoding runs inside Spark tasks (``mapInArrow``): each payload is read
completely before any of its rows is emitted, so a truncated stream gives
no rows at all.  Writing uses a Python data source whose tasks write files
under temporary names; the driver publishes them on job commit, so a
retried task never leaves a duplicate file.
"""

from __future__ import annotations

import json
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from courier.functions.documents import text_of

_S = T.StringType()

SUMMARY_SCHEMA = T.StructType([
    T.StructField("blob_id", T.LongType()),
    T.StructField("decoded", T.BooleanType()),
    T.StructField("decode_error", _S),
    T.StructField("field_names", T.ArrayType(_S)),
    T.StructField("field_types", T.ArrayType(_S)),
    T.StructField("batch_count", T.IntegerType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("payload_bytes", T.LongType()),
])

ROW_SCHEMA = T.StructType([
    T.StructField("blob_id", T.LongType()),
    T.StructField("batch_seq", T.IntegerType()),
    T.StructField("row_seq", T.IntegerType()),
    T.StructField("column_names", T.ArrayType(_S)),
    T.StructField("row_values", T.ArrayType(_S)),
    T.StructField("is_envelope", T.BooleanType()),
])


# What closes every IPC stream: a continuation marker and a length of zero.
END_OF_STREAM = b"\xff\xff\xff\xff\x00\x00\x00\x00"


def read_stream(payload: bytes):
    """(schema, batches) of a complete IPC stream; raises on any damage."""
    if not payload:
        raise ValueError("empty payload")
    source = pa.BufferReader(payload)
    reader = pa.ipc.open_stream(source)
    batches = list(reader)
    if source.tell() != len(payload) or not payload.endswith(END_OF_STREAM):
        raise ValueError("the stream does not end with its end marker")
    return reader.schema, batches


def is_envelope_schema(schema: pa.Schema) -> bool:
    """Exactly three UTF-8 string columns (names do not matter)."""
    return len(schema) == 3 and all(
        pa.types.is_string(f.type) or pa.types.is_large_string(f.type) for f in schema)


def _summaries(batches):
    out_schema = pa.schema([
        ("blob_id", pa.int64()), ("decoded", pa.bool_()), ("decode_error", pa.string()),
        ("field_names", pa.list_(pa.string())), ("field_types", pa.list_(pa.string())),
        ("batch_count", pa.int32()), ("row_count", pa.int64()), ("payload_bytes", pa.int64())])
    for batch in batches:
        ids = batch.column("blob_id").to_pylist()
        payloads = batch.column("payload").to_pylist()
        rows = []
        for blob_id, payload in zip(ids, payloads):
            size = len(payload) if payload is not None else 0
            try:
                schema, stream = read_stream(payload)
            except Exception as exc:
                rows.append({"blob_id": blob_id, "decoded": False,
                             "decode_error": f"{type(exc).__name__}: {exc}",
                             "field_names": None, "field_types": None, "batch_count": 0,
                             "row_count": 0, "payload_bytes": size})
                continue
            rows.append({"blob_id": blob_id, "decoded": True, "decode_error": None,
                         "field_names": schema.names,
                         "field_types": [str(f.type) for f in schema],
                         "batch_count": len(stream),
                         "row_count": sum(b.num_rows for b in stream),
                         "payload_bytes": size})
        yield pa.RecordBatch.from_pylist(rows, schema=out_schema)


def blob_summaries(blobs: DataFrame) -> DataFrame:
    """One row per blob: whether it decodes, its schema, batches and rows."""
    return blobs.select("blob_id", "payload").mapInArrow(_summaries, SUMMARY_SCHEMA)


def _rows(batches):
    out_schema = pa.schema([
        ("blob_id", pa.int64()), ("batch_seq", pa.int32()), ("row_seq", pa.int32()),
        ("column_names", pa.list_(pa.string())), ("row_values", pa.list_(pa.string())),
        ("is_envelope", pa.bool_())])
    for batch in batches:
        ids = batch.column("blob_id").to_pylist()
        payloads = batch.column("payload").to_pylist()
        for blob_id, payload in zip(ids, payloads):
            try:
                schema, stream = read_stream(payload)
            except Exception:
                continue
            names = schema.names
            envelope = is_envelope_schema(schema)
            for seq, rb in enumerate(stream):
                if rb.num_rows == 0:
                    continue
                columns = [[text_of(v) for v in col.to_pylist()] for col in rb.columns]
                rows = [{"blob_id": blob_id, "batch_seq": seq, "row_seq": i,
                         "column_names": names,
                         "row_values": [c[i] for c in columns],
                         "is_envelope": envelope} for i in range(rb.num_rows)]
                yield pa.RecordBatch.from_pylist(rows, schema=out_schema)


def blob_rows(blobs: DataFrame) -> DataFrame:
    """One row per data row of every completely decodable payload."""
    return blobs.select("blob_id", "payload").mapInArrow(_rows, ROW_SCHEMA)


def read_ipc_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Decode Arrow IPC stream files (one stream per file) into rows.

    The file path stands in for the blob id as ``file``.
    """
    from pyspark.sql import functions as F
    files = (spark.read.format("binaryFile").load(pattern)
             .select(F.col("path").alias("file"), F.col("content").alias("payload"))
             .withColumn("blob_id", F.xxhash64("file")))
    rows = blob_rows(files)
    return rows.join(files.select("blob_id", "file"), "blob_id").drop("blob_id", "is_envelope")


# -- writing ---------------------------------------------------------------

EXPORT_SCHEMA = pa.schema([
    ("upload_id", pa.int64()), ("batch_seq", pa.int32()), ("row_seq", pa.int32()),
    ("received_ts", pa.timestamp("us", tz="UTC")),
    ("type", pa.string()), ("query", pa.string()), ("config", pa.string())])

MANIFEST_NAME = "_files.json"


class _FilesWritten(WriterCommitMessage):
    """The files of one task, all in one folder."""

    def __init__(self, folder, files):
        self.folder, self.files = folder, files


def _fs(location: str):
    """The file system of a full location, and the path in it."""
    from pyarrow import fs
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location)


def full_location(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme; without one it is in Spark's default file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()


class ArrowIpcWriter(DataSourceArrowWriter):
    def __init__(self, options, schema):
        self.path = options["path"].rstrip("/")
        self.key = options.get("key", "channel")
        self.max_rows = int(options.get("max_rows", "10000"))

    def write(self, iterator) -> WriterCommitMessage:
        filesystem, root = _fs(self.path)
        attempt = uuid.uuid4().hex
        staging = f"{root}/_temporary/{attempt}"
        filesystem.create_dir(staging, recursive=True)
        files = []
        state = {"key": None, "writer": None, "sink": None, "name": None,
                 "rows": 0, "batches": 0}

        def close():
            if state["writer"] is not None:
                state["writer"].close()
                state["sink"].close()
                files.append({"key": state["key"], "name": state["name"],
                              "rows": state["rows"], "batches": state["batches"]})
            state.update(writer=None, sink=None, rows=0, batches=0)

        def open_for(key):
            state["key"] = key
            state["name"] = f"{len(files):06d}.arrows"
            state["sink"] = filesystem.open_output_stream(f"{staging}/{state['name']}")
            state["writer"] = pa.ipc.new_stream(state["sink"], EXPORT_SCHEMA)

        for batch in iterator:
            keys = batch.column(self.key).to_pylist()
            body = pa.Table.from_batches([batch]).drop_columns([self.key]).select(
                EXPORT_SCHEMA.names).cast(EXPORT_SCHEMA)
            start = 0
            while start < len(keys):
                end = start
                while end < len(keys) and keys[end] == keys[start]:
                    end += 1
                pos = start
                while pos < end:
                    if state["writer"] is None or state["key"] != keys[start] \
                            or state["rows"] >= self.max_rows:
                        close()
                        open_for(keys[start])
                    take = min(end - pos, self.max_rows - state["rows"])
                    for rb in body.slice(pos, take).to_batches():
                        state["writer"].write_batch(rb)
                        state["batches"] += 1
                    state["rows"] += take
                    pos += take
                start = end
        close()
        return _FilesWritten(attempt, files)

    def commit(self, messages) -> None:
        filesystem, root = _fs(self.path)
        listing = []
        for message in messages:
            if message is None or not message.files:
                continue
            # One move publishes all files of a task.
            filesystem.move(f"{root}/_temporary/{message.folder}", f"{root}/{message.folder}")
            listing += [{"key": f["key"], "file": f"{self.path}/{message.folder}/{f['name']}",
                         "rows": f["rows"], "batches": f["batches"]} for f in message.files]
        with filesystem.open_output_stream(f"{root}/{MANIFEST_NAME}") as out:
            out.write(json.dumps(listing, ensure_ascii=False).encode("utf-8"))

    def abort(self, messages) -> None:
        return None


class ArrowIpcDataSource(DataSource):
    """``format("courier_arrow_ipc")``: Arrow IPC stream files per key."""

    @classmethod
    def name(cls):
        return "courier_arrow_ipc"

    def writer(self, schema, overwrite):
        return ArrowIpcWriter(self.options, schema)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(ArrowIpcDataSource)


def write_ipc(df: DataFrame, path: str, key: str = "channel", max_rows: int = 10000) -> list:
    """Write ``df`` as IPC stream files, never mixing keys, <= max_rows each.

    Returns the published file list (key, file, rows, batches).
    """
    register(df.sparkSession)
    path = full_location(df.sparkSession, path)
    (df.hint("rebalance", key).sortWithinPartitions(key)
     .write.format("courier_arrow_ipc").mode("append")
     .option("key", key).option("max_rows", str(max_rows)).save(path))
    filesystem, root = _fs(path)
    with filesystem.open_input_stream(f"{root.rstrip('/')}/{MANIFEST_NAME}") as f:
        return json.loads(f.read().decode("utf-8"))

