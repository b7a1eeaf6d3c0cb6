"""Upload jobs checked against a plain pyarrow decode of the same table."""

import datetime as dt
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courier.operators import uploads as up
from courier.sources.arrow_ipc import read_ipc_files
from courier.sources.tables import UPLOAD_BLOB_SCHEMA, read_table


def decode(payload):
    try:
        reader = pa.ipc.open_stream(payload)
        return reader.schema, list(reader)
    except Exception:
        return None, None


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


@pytest.fixture(scope="module")
def raw(sf_dir):
    return pq.read_table(f"{sf_dir}/upload_blobs.parquet").to_pylist()


def test_arrow_ipc_read_matches_pyarrow(spark, sf_dir, raw):
    expected = Counter()
    for blob in raw:
        schema, batches = decode(blob["payload"])
        if schema is None:
            continue
        for seq, b in enumerate(batches):
            cols = [c.to_pylist() for c in b.columns]
            for i in range(b.num_rows):
                expected[(blob["blob_id"], seq, i, tuple(schema.names),
                          tuple(text(c[i]) for c in cols))] += 1
    got = Counter((r.blob_id, r.batch_seq, r.row_seq, tuple(r.column_names), tuple(r.row_values))
                  for r in up.arrow_ipc_read(read_table(spark, sf_dir, "upload_blobs")).collect())
    assert got == expected


def test_ingest_statuses(spark, sf_dir, raw, tmp_path):
    expected = {}
    first_valid = {}
    for blob in sorted(raw, key=lambda b: b["blob_id"]):
        schema, batches = decode(blob["payload"])
        channel = blob["path"][0] if blob["path"] else None
        if schema is None:
            status = "quarantined"
        elif not (len(schema) == 3 and all(pa.types.is_string(f.type) for f in schema)):
            status = "quarantined"
        elif not channel:
            status = "quarantined"
        elif blob["upload_id"] in first_valid:
            status = "duplicate"
        else:
            first_valid[blob["upload_id"]] = blob["blob_id"]
            status = "ok"
        rows = sum(b.num_rows for b in batches) if status != "quarantined" else 0
        expected[blob["blob_id"]] = (status, rows, channel or None)
    root = str(tmp_path / "ingest")
    blobs = read_table(spark, sf_dir, "upload_blobs")
    acks = {r.blob_id: (r.status, r.row_count, r.channel)
            for r in up.upload_ingest(spark, blobs, root).collect()}
    assert acks == expected
    logged = up.read_ingested(spark, root).count()
    assert logged == sum(r for s, r, _ in expected.values() if s == "ok")
    again = up.upload_ingest(spark, blobs, root)
    assert {r.blob_id: (r.status, r.row_count, r.channel) for r in again.collect()} == expected
    assert up.read_ingested(spark, root).count() == logged


def test_odd_payloads(spark, tmp_path):
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([("a", pa.string()), ("b", pa.string()),
                                            ("c", pa.string())])) as w:
        w.write_batch(pa.record_batch([pa.array(["x", None]), pa.array([None, "y"]),
                                       pa.array(["z", "w"])], names=["a", "b", "c"]))
        w.write_batch(pa.record_batch([pa.array([], pa.string())] * 3, names=["a", "b", "c"]))
    good = sink.getvalue().to_pybytes()
    ts = dt.datetime(2026, 3, 2)
    rows = [(1, 10, ["ch"], ts, good), (2, 10, ["ch"], ts, good), (3, 11, ["ch"], ts, good[:-20]),
            (4, 12, [], ts, good), (5, 13, [None], ts, good), (6, 14, ["ch"], ts, b"")]
    blobs = spark.createDataFrame(rows, UPLOAD_BLOB_SCHEMA)
    conformed = sorted(tuple(r) for r in up.envelope_conform(blobs).collect())
    assert conformed == [(1, 0, 0, "x", None, "z"), (1, 0, 1, None, "y", "w"),
                         (2, 0, 0, "x", None, "z"), (2, 0, 1, None, "y", "w"),
                         (4, 0, 0, "x", None, "z"), (4, 0, 1, None, "y", "w"),
                         (5, 0, 0, "x", None, "z"), (5, 0, 1, None, "y", "w")]
    acks = {r.blob_id: (r.status, r.batch_count, r.row_count)
            for r in up.upload_statuses(blobs).collect()}
    assert acks == {1: ("ok", 2, 2), 2: ("duplicate", 2, 2), 3: ("quarantined", 0, 0),
                    4: ("quarantined", 0, 0), 5: ("quarantined", 0, 0), 6: ("quarantined", 0, 0)}
    reasons = sorted((r.reason, r.blobs) for r in up.upload_rejection_summary(blobs).collect())
    assert reasons == [("no_channel", 2), ("undecodable", 2)]


def test_export_round_trip(spark, sf_dir, tmp_path):
    env = read_table(spark, sf_dir, "envelopes")
    root = f"file:{tmp_path}/export"
    files = up.arrow_ipc_write(spark, env, root, max_rows=300).collect()
    assert files and all(0 < f.row_count <= 300 for f in files)
    got = Counter()
    for f in files:
        with pa.OSFile(f.file.removeprefix("file:"), "rb") as src:
            table = pa.ipc.open_stream(src).read_all()
        assert table.num_rows == f.row_count
        assert table.schema.field("received_ts").type == pa.timestamp("us", tz="UTC")
        for r in table.to_pylist():
            got[(f.channel, r["upload_id"], r["batch_seq"], r["row_seq"],
                 r["received_ts"].replace(tzinfo=None), r["type"], r["query"], r["config"])] += 1
    src = pq.read_table(f"{sf_dir}/envelopes.parquet").to_pylist()
    expected = Counter((r["path"][0], r["upload_id"], r["batch_seq"], r["row_seq"],
                        r["received_ts"].replace(tzinfo=None), r["type"], r["query"], r["config"])
                       for r in src if r["path"] and r["path"][0])
    assert got == expected
    decoded = read_ipc_files(spark, root + "/*/*.arrows").count()
    assert decoded == sum(expected.values())
