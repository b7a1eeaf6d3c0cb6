"""Reports over the raw envelope log: volume, routing, replays, lateness,
content mix and top lists.

Counts that need several distinct values are computed as stacked
aggregations (finest key first), so every shuffle carries partially
aggregated rows and a hot channel or upload is split by its finer keys.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courier.functions.dedupe import earliest_by_key
from courier.functions.routing import unroutable_reason, with_channel
from courier.functions.sequence import extreme_beyond
from courier.functions.text import java_trim
from courier.functions.times import utc_day, utc_hour

ROW_KEY = ["upload_id", "batch_seq", "row_seq"]

ROUTABLE = "path IS NOT NULL AND len(path) > 0 AND path[1] IS NOT NULL AND path[1] <> ''"


def channel_hourly_volume(envelopes: DataFrame) -> DataFrame:
    """Rows, uploads, batches and config bytes per channel and UTC hour."""
    routed = (with_channel(envelopes)
              .withColumn("hour", utc_hour("received_ts")))
    per_batch = (routed.groupBy("channel", "hour", "upload_id", "batch_seq")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.sum(F.octet_length("config")).alias("bytes")))
    per_upload = (per_batch.groupBy("channel", "hour", "upload_id")
                  .agg(F.sum("rows").alias("rows"),
                       F.count(F.lit(1)).alias("batches"),
                       F.sum("bytes").alias("bytes")))
    return (per_upload.groupBy("channel", "hour")
            .agg(F.sum("rows").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("uploads"),
                 F.sum("batches").cast("bigint").alias("batches"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("config_bytes")))


CHANNEL_HOURLY_VOLUME_SQL = f"""
SELECT path[1] AS channel, date_trunc('hour', received_ts) AS hour,
       count(*) AS rows, count(DISTINCT upload_id) AS uploads,
       count(DISTINCT (upload_id, batch_seq)) AS batches,
       coalesce(sum(octet_length(encode(config))), 0) AS config_bytes
FROM envelopes WHERE {ROUTABLE}
GROUP BY 1, 2
"""


def envelope_quarantine_report(envelopes: DataFrame) -> DataFrame:
    """Unroutable rows per UTC day and reason, with distinct uploads."""
    tagged = (envelopes.select("upload_id", "received_ts",
                               unroutable_reason("path").alias("reason"))
              .where(F.col("reason").isNotNull())
              .withColumn("day", utc_day("received_ts")))
    return (tagged.groupBy("day", "reason")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("upload_id").alias("uploads")))


ENVELOPE_QUARANTINE_REPORT_SQL = """
WITH t AS (
  SELECT upload_id, CAST(received_ts AS DATE) AS day,
         CASE WHEN path IS NULL THEN 'null_path'
              WHEN len(path) = 0 THEN 'empty_path'
              WHEN path[1] IS NULL THEN 'null_channel'
              WHEN path[1] = '' THEN 'empty_channel' END AS reason
  FROM envelopes)
SELECT day, reason, count(*) AS rows, count(DISTINCT upload_id) AS uploads
FROM t WHERE reason IS NOT NULL GROUP BY 1, 2
"""


def duplicate_batches(envelopes: DataFrame) -> DataFrame:
    """Batches delivered more than once: deliveries, receive times, rows."""
    base = envelopes.select("upload_id", "batch_seq", "row_seq", "received_ts")
    per_row = (base.groupBy("upload_id", "batch_seq", "row_seq")
               .agg(F.count(F.lit(1)).alias("copies")))
    per_batch = (per_row.groupBy("upload_id", "batch_seq")
                 .agg(F.max("copies").alias("deliveries"),
                      F.count(F.lit(1)).alias("rows"))
                 .where(F.col("deliveries") > 1))
    times = (base.select("upload_id", "batch_seq", "received_ts").distinct()
             .groupBy("upload_id", "batch_seq")
             .agg(F.count(F.lit(1)).alias("receive_times")))
    return (per_batch.join(times, ["upload_id", "batch_seq"])
            .select("upload_id", "batch_seq", "deliveries", "receive_times", "rows"))


DUPLICATE_BATCHES_SQL = """
WITH per_row AS (
  SELECT upload_id, batch_seq, row_seq, count(*) AS copies FROM envelopes GROUP BY ALL
), b AS (
  SELECT upload_id, batch_seq, max(copies) AS deliveries, count(*) AS rows
  FROM per_row GROUP BY ALL
), t AS (
  SELECT upload_id, batch_seq, count(DISTINCT received_ts) AS receive_times
  FROM envelopes GROUP BY ALL
)
SELECT b.upload_id, b.batch_seq, deliveries, receive_times, rows
FROM b JOIN t USING (upload_id, batch_seq) WHERE deliveries > 1
"""

_LATE_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("batch_seq", T.IntegerType()),
    T.StructField("arrival_us", T.LongType()),
    T.StructField("overtaken_by", T.LongType()),
    T.StructField("lag_us", T.LongType()),
])


def _overtakers(pdf: pd.DataFrame) -> pd.DataFrame:
    """For one upload's batches, count higher batches that arrived earlier.

    Scans batches from the highest batch_seq down, keeping the arrivals
    seen so far sorted, so each count is a binary search.
    """
    import bisect

    import numpy as np
    pdf = pdf.sort_values("batch_seq", ascending=False, kind="stable")
    arrivals = pdf["arrival_us"].to_numpy(dtype="int64")
    seqs = pdf["batch_seq"].to_numpy()
    seen: list[int] = []
    out_seq, out_arr, out_n, out_lag = [], [], [], []
    i = 0
    while i < len(seqs):
        j = i
        while j < len(seqs) and seqs[j] == seqs[i]:
            j += 1
        for k in range(i, j):
            n = bisect.bisect_left(seen, arrivals[k])
            if n > 0:
                out_seq.append(seqs[k])
                out_arr.append(arrivals[k])
                out_n.append(n)
                out_lag.append(arrivals[k] - seen[0])
        for k in range(i, j):
            bisect.insort(seen, int(arrivals[k]))
        i = j
    upload = int(pdf["upload_id"].iloc[0]) if len(pdf) else 0
    return pd.DataFrame({
        "upload_id": np.full(len(out_seq), upload, dtype="int64"),
        "batch_seq": np.asarray(out_seq, dtype="int32"),
        "arrival_us": np.asarray(out_arr, dtype="int64"),
        "overtaken_by": np.asarray(out_n, dtype="int64"),
        "lag_us": np.asarray(out_lag, dtype="int64"),
    })


def late_batches(envelopes: DataFrame) -> DataFrame:
    """Batches overtaken by a higher batch of the same upload.

    Arrivals are reduced to one row per batch first.  Blocked scans over
    each upload's batch numbers find, per batch, the earliest arrival among
    higher batches and the latest among lower ones; a batch is late when
    the first is earlier, and an overtaker when the second is later.  Every
    batch that overtakes a late batch is an overtaker, so only those two
    kinds go to the per-upload counting step: its input grows with the
    disorder of an upload, not with its size.  Batches with a null upload,
    number or arrival compare with nothing.
    """
    arrivals = (envelopes.where(F.col("upload_id").isNotNull() & F.col("batch_seq").isNotNull())
                .groupBy("upload_id", "batch_seq")
                .agg(F.min("received_ts").alias("arrival"))
                .where(F.col("arrival").isNotNull()))
    flagged = extreme_beyond(arrivals, ["upload_id"], "batch_seq", "arrival",
                             "_first_higher", pick="min", higher=True)
    flagged = extreme_beyond(flagged, ["upload_id"], "batch_seq", "arrival",
                             "_last_lower", pick="max", higher=False)
    candidates = (flagged.where((F.col("_first_higher") < F.col("arrival"))
                                | (F.col("_last_lower") > F.col("arrival")))
                  .select("upload_id", "batch_seq",
                          F.unix_micros("arrival").alias("arrival_us")))
    counted = candidates.groupBy("upload_id").applyInPandas(
        _overtakers, schema=_LATE_SCHEMA)
    return counted.select(
        "upload_id", "batch_seq",
        F.timestamp_micros("arrival_us").alias("arrival"), "overtaken_by",
        (F.col("lag_us") / F.lit(1e6)).alias("lag_s"))


LATE_BATCHES_SQL = """
WITH a AS (
  SELECT upload_id, batch_seq, min(received_ts) AS arrival FROM envelopes GROUP BY ALL
)
SELECT x.upload_id, x.batch_seq, x.arrival, count(*) AS overtaken_by,
       epoch(x.arrival - min(y.arrival)) AS lag_s
FROM a x JOIN a y ON x.upload_id = y.upload_id AND y.batch_seq > x.batch_seq
                 AND y.arrival < x.arrival
GROUP BY x.upload_id, x.batch_seq, x.arrival
"""


def envelope_type_mix(envelopes: DataFrame) -> DataFrame:
    """Rows per channel and normalised type (trimmed, lower-cased)."""
    routed = with_channel(envelopes).select(*ROW_KEY, "channel", "type", "received_ts")
    one = earliest_by_key(routed, ROW_KEY, ["received_ts"])
    return (one.withColumn("type_norm", F.lower(java_trim(F.col("type"))))
            .groupBy("channel", "type_norm").agg(F.count(F.lit(1)).alias("rows")))


ENVELOPE_TYPE_MIX_SQL = f"""
WITH one AS (
  SELECT upload_id, batch_seq, row_seq,
         arg_min({{'channel': path[1], 'type': type}},
                 (received_ts IS NULL, received_ts, path[1], type IS NULL, type)) AS c
  FROM envelopes WHERE {ROUTABLE} GROUP BY ALL
)
SELECT c.channel AS channel,
       lower(regexp_replace(c.type, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS type_norm,
       count(*) AS rows
FROM one GROUP BY 1, 2
"""


def heavy_channels(envelopes: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` channels by routable rows, with their share of all rows.

    Channel counts are aggregated map-side; only ``top`` rows reach the
    ranking window.
    """
    counts = (with_channel(envelopes).groupBy("channel")
              .agg(F.count(F.lit(1)).alias("rows")))
    total = counts.agg(F.sum("rows").alias("t"))
    best = counts.orderBy(F.col("rows").desc(), F.col("channel").asc()).limit(top)
    rank = Window.orderBy(F.col("rows").desc(), F.col("channel").asc())
    return best.select(
        F.row_number().over(rank).cast("int").alias("rank"), "channel", "rows",
        (F.col("rows") / total.scalar()).alias("share"))


HEAVY_CHANNELS_SQL = f"""
WITH c AS (SELECT path[1] AS channel, count(*) AS rows FROM envelopes WHERE {ROUTABLE} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, channel) AS INTEGER) AS rank, channel, rows,
       rows / (SELECT sum(rows) FROM c) AS share
FROM c ORDER BY rows DESC, channel LIMIT 10
"""


def query_text_top(envelopes: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent query texts, with the channels carrying them."""
    one = earliest_by_key(
        envelopes.select(*ROW_KEY, "path", "query", "received_ts"),
        ROW_KEY, ["received_ts"]).where(F.col("query").isNotNull())
    per_channel = (one.withColumn("channel", F.try_element_at("path", F.lit(1)))
                   .withColumn("channel", F.when(F.col("channel") != "", F.col("channel")))
                   .groupBy("query", "channel").agg(F.count(F.lit(1)).alias("n")))
    per_text = (per_channel.groupBy("query")
                .agg(F.sum("n").cast("bigint").alias("rows"),
                     F.count("channel").alias("channels")))
    best = per_text.orderBy(F.col("rows").desc(), F.col("query").asc()).limit(top)
    rank = Window.orderBy(F.col("rows").desc(), F.col("query").asc())
    return best.select(F.row_number().over(rank).cast("int").alias("rank"),
                       "query", "rows", "channels")


QUERY_TEXT_TOP_SQL = """
WITH one AS (
  SELECT upload_id, batch_seq, row_seq,
         arg_min({'path': path, 'query': query},
                 (received_ts IS NULL, received_ts, path IS NULL, path, query IS NULL, query)) AS c
  FROM envelopes GROUP BY ALL
), q AS (
  SELECT c.query AS query, count(*) AS rows,
         count(DISTINCT CASE WHEN c.path[1] <> '' THEN c.path[1] END) AS channels
  FROM one WHERE c.query IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, query) AS INTEGER) AS rank, query, rows, channels
FROM q ORDER BY rows DESC, query LIMIT 20
"""


def approx_distinct_queries(envelopes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct query texts per channel (HyperLogLog++)."""
    routed = with_channel(envelopes).where(F.col("query").isNotNull())
    return (routed.groupBy("channel")
            .agg(F.greatest(F.approx_count_distinct("query", rsd), F.lit(1))
                 .cast("bigint").alias("distinct_queries"),
                 F.count(F.lit(1)).alias("rows")))


def approx_batch_size_quantiles(envelopes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of batch sizes (distinct rows) per channel."""
    sizes = (with_channel(envelopes)
             .select("channel", "upload_id", "batch_seq", "row_seq").distinct()
             .groupBy("channel", "upload_id", "batch_seq")
             .agg(F.count(F.lit(1)).alias("size")))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (sizes.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("batches"), q.alias("q"))
            .select("channel", "batches",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99")))
