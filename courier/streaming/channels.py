"""Continuous channel jobs: subscribe, share, window counts, new channels."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from courier.functions.routing import channel_of, is_routable, with_channel

SUBSCRIBED = ["upload_id", "batch_seq", "row_seq", "received_ts", "type", "query", "config"]


def subscribe(envelopes: DataFrame, channel: str) -> DataFrame:
    """Rows of one channel, unchanged (works on batch or stream input)."""
    return envelopes.where(channel_of("path") == F.lit(channel)).select(*SUBSCRIBED)


def share(envelopes: DataFrame, channel: str, consumers: int) -> DataFrame:
    """Rows of one channel with a consumer number; a batch never splits.

    The consumer is a hash of (upload_id, batch_seq), so the assignment is
    the same on every run and needs no state.
    """
    rows = subscribe(envelopes, channel)
    consumer = F.pmod(F.xxhash64("upload_id", "batch_seq"), F.lit(consumers)).cast("int")
    return rows.select("upload_id", "batch_seq", "row_seq", "received_ts",
                       consumer.alias("consumer"))


def volume_windows(envelopes: DataFrame, window: str = "10 minutes",
                   lateness: str = "15 minutes") -> DataFrame:
    """Rows per channel in tumbling event-time windows, closed by watermark."""
    # Rows without a channel are counted as none instead of left out, so that
    # they move the watermark like all others.
    counts = (envelopes.withWatermark("received_ts", lateness)
              .groupBy(channel_of("path").alias("channel"), F.window("received_ts", window).alias("w"))
              .agg(F.count(F.when(is_routable("path"), 1)).alias("rows"))
              .where(F.col("rows") > 0))
    return counts.select("channel", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "rows")


NEW_CHANNEL_OUTPUT = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("upload_id", T.LongType()),
    T.StructField("batch_seq", T.IntegerType()),
    T.StructField("row_seq", T.IntegerType()),
    T.StructField("config", T.StringType()),
])
_FIRST_BATCH = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("batch_seq", T.IntegerType()),
    T.StructField("row_seqs", T.StringType()),
])


_ROWS = pa.schema([("upload_id", pa.int64()), ("batch_seq", pa.int32()), ("row_seq", pa.int32()),
                   ("received_us", pa.int64()), ("config", pa.string())])
_SPOOL_BYTES = 4 << 20  # a channel's rows beyond this size wait on disk


def _spooled(frames: Iterator[pd.DataFrame], file) -> tuple[tuple[int, int] | None, Iterator[pd.DataFrame]]:
    """The batch that arrived first, and the frames once more, read back from ``file``."""
    first = None
    with pa.ipc.new_stream(file, _ROWS, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        for pdf in frames:
            earliest = pdf[pdf["received_us"] == pdf["received_us"].min()]
            for found in zip(*(earliest[c].tolist() for c in ("received_us", "upload_id", "batch_seq"))):
                first = min(found, first or found)
            out.write_batch(pa.RecordBatch.from_pandas(pdf, _ROWS, preserve_index=False))
    file.seek(0)
    return first and first[1:], (batch.to_pandas() for batch in pa.ipc.open_stream(file))


def _first_batch(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Rows of a channel's first batch, each once, as they arrive.

    Only that batch is held in memory, however many rows of the channel come at once.
    """
    with tempfile.SpooledTemporaryFile(_SPOOL_BYTES) as file:
        if state.exists:
            *batch, seen = state.get
            seen = set(json.loads(seen))
        else:
            batch, frames = _spooled(frames, file)
            seen = set()
        if batch is None:
            return
        upload_id, batch_seq = batch
        rows = pd.concat([pdf[(pdf["upload_id"] == upload_id) & (pdf["batch_seq"] == batch_seq) & ~pdf["row_seq"].isin(seen)]
                          for pdf in frames], ignore_index=True)
    rows = rows.sort_values(["row_seq", "received_us"], kind="stable").drop_duplicates("row_seq", keep="first")
    seen.update(rows["row_seq"].tolist())
    rows = rows[rows["config"].notna()]
    if not rows.empty:
        yield rows.assign(channel=key[0])[NEW_CHANNEL_OUTPUT.names]
    state.update((upload_id, batch_seq, json.dumps(sorted(seen))))


def new_channels(envelopes: DataFrame, known_channels: DataFrame) -> DataFrame:
    """Continuous first-batch configs: each row of a new channel's first batch comes once.

    The first batch and the rows seen of it live in the query's state store,
    so a restart from the checkpoint repeats none, and a batch that arrives in
    several parts loses none.
    """
    rows = (with_channel(envelopes).join(known_channels.select("channel"), "channel",
                                         "left_anti")
            .select("channel", "upload_id", "batch_seq", "row_seq",
                    F.unix_micros("received_ts").alias("received_us"), "config"))
    return rows.groupBy("channel").applyInPandasWithState(
        _first_batch, NEW_CHANNEL_OUTPUT, _FIRST_BATCH, "append", GroupStateTimeout.NoTimeout)


SUBSCRIBE_SQL = """
SELECT upload_id, batch_seq, row_seq, received_ts, type, query, config
FROM envelopes WHERE path[1] = 'jobs-main'
"""

VOLUME_WINDOWS_SQL = """
WITH w AS (
  SELECT path[1] AS channel,
         time_bucket(INTERVAL 10 MINUTE, received_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start
  FROM envelopes WHERE path[1] <> '')
SELECT channel, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS rows
FROM w GROUP BY ALL
HAVING window_start + INTERVAL 10 MINUTE
       <= (SELECT max(received_ts) FROM envelopes) - INTERVAL 15 MINUTE
"""
