"""Durable jobs that run again, after a stop or on more data, and streams cut into several micro-batches."""

import datetime as dt
import os
import uuid
import weakref

import pandas as pd
import pyarrow as pa
import pytest
from courier.operators import documents
from courier.operators import pods
from courier.sources import arrow_ipc
from courier.sources.datasets import DatasetCatalog
from courier.sources.tables import SCHEMAS
from courier.streaming import channels as scs
from courier import jobs

START = dt.datetime(2026, 3, 2, 10)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def envelope(upload, batch, row, seconds, path=("new",), config="c"):
    return (upload, batch, row, list(path) if path is not None else None, at(seconds), "t", "q", config)


def write_files(spark, folder, name, files):
    """One Parquet file per list of rows; later files are read in later micro-batches."""
    target = str(folder / f"{name}-{uuid.uuid4().hex[:6]}")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{target}/n={i}")
        part = next(f for f in os.listdir(f"{target}/n={i}") if f.endswith(".parquet"))
        os.rename(f"{target}/n={i}/{part}", f"{target}/{i}.parquet")
        os.utime(f"{target}/{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return f"{target}/*.parquet"


def test_grown_table_is_merged_as_a_whole(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "log")
    for upload in (1, 2):
        (spark.createDataFrame([envelope(upload, 0, 0, 5), envelope(upload, 0, 1, 5, None)], SCHEMAS["envelopes"])
         .write.mode("append").parquet(folder + "/envelopes.parquet"))
        for _ in range(2):
            assert jobs.channel_log_merge(spark, folder, log_root=root).count() == upload


# The streams here are made up for the tests; some are damaged on purpose.
def stream_of(batches):
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([(c, pa.string()) for c in "abc"])) as writer:
        for value in batches:
            writer.write_batch(pa.record_batch([pa.array([value])] * 3, names=list("abc")))
    return sink.getvalue().to_pybytes()


def test_incomplete_and_overlong_arrow_streams(spark):
    whole = stream_of(["x", "y"])
    assert len(arrow_ipc.read_stream(whole)[1]) == 2
    cut = whole[:whole.rindex(b"\xff\xff\xff\xff", 0, len(whole) - 8)]
    for damaged in (whole[:-8], cut, whole + whole, whole + b"\x00"):
        with pytest.raises(Exception):
            arrow_ipc.read_stream(damaged)


def test_dataset_replaced_by_one_with_other_columns(spark, tmp_path):
    catalog = DatasetCatalog(spark, str(tmp_path), f"t_{uuid.uuid4().hex[:8]}")
    catalog.put("d", spark.range(3))
    catalog.put("d", spark.createDataFrame([("a", 1.5)], "x string, y double"))
    assert [tuple(r) for r in catalog.get("d").collect()] == [("a", 1.5)]
    assert catalog.info("d").first()["field_names"] == ["x", "y"]


def test_only_the_first_batch_of_a_channel_is_held():
    class State:
        exists = False

        def update(self, value):
            self.value = value

    held, most = weakref.WeakSet(), []

    class Frame(pd.DataFrame):
        __hash__ = object.__hash__

    def frames():
        for n in range(30):
            frame = Frame({"channel": "new", "upload_id": [40 - n, 7], "batch_seq": 0, "row_seq": n, "received_us": [n + 5, 99 - n],
                           "config": ["x", str(n)]})
            held.add(frame)
            most.append(len(held))
            yield frame
            del frame

    state = State()
    found = pd.concat(scs._first_batch(("new",), frames(), state))
    assert found[["upload_id", "row_seq", "config"]].values.tolist() == [[40, 0, "x"]]
    assert state.value == (40, 0, "[0]") and max(most) <= 3


def pod_event(seconds, kind="MODIFIED", phase="Running"):
    return ("n", "p", at(seconds), seconds, kind, ("p", "a", (phase, None)))


def test_days_are_utc_in_any_session(spark):
    rows = spark.createDataFrame([(1, 0, 0, None, START, "t", "q", "c")], SCHEMAS["envelopes"]).persist()
    rows.count()
    from courier.operators.envelope_reports import envelope_quarantine_report
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        found = set()
        for name in ("UTC", "Pacific/Kiritimati"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found |= {str(r.day) for r in envelope_quarantine_report(rows).collect()}
        assert found == {"2026-03-02"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
