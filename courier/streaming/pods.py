"""Continuous phase watches.

Watches and pod events are keyed by (namespace, time bucket); buckets are
``bucket_s`` wide (at least one timeout).  A watch goes to the bucket of
its start.  An event goes to its own bucket and, when it lies within one
timeout of its bucket's start, to the previous bucket too, so the key of
a watch sees every event of its window [start, start + timeout).  Keying
by bucket splits a busy namespace over many keys.  Each key buffers its
watches and events and decides a watch once the watermark passes the end
of its window, so events and watches may arrive in any order within the
lateness.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from courier.functions.status import pod_phase

WATCH_OUTPUT = T.StructType([
    T.StructField("watch_id", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("pod", T.StringType()),
    T.StructField("ts_us", T.LongType()),
])
_BUFFER = T.StructType([
    T.StructField("watches", T.StringType()),
    T.StructField("events", T.StringType()),
])
FAILING = ("Failed", "Error")


def decide_all(watches: list[dict], events: list[dict], timeout_us: int) -> list[tuple]:
    """(watch_id, outcome, pod, ts_us) for each watch over one key's events.

    Events are sorted by (ts, seq); a watch's window is found by binary
    search and its first deciding event through a next-deciding index
    built once per distinct target.
    """
    events = sorted(events, key=lambda e: (e["ts_us"], e["seq"]))
    ts = np.array([e["ts_us"] for e in events], dtype=np.int64)
    phases = np.array([e["phase"] for e in events], dtype=object)
    failing = np.isin(phases, FAILING) if len(events) else np.zeros(0, dtype=bool)
    n = len(events)
    next_index: dict[str, np.ndarray] = {}
    out = []
    for w in watches:
        target = w["target"]
        if target not in next_index:
            hit = failing | (phases == target)
            nxt = np.full(n + 1, n, dtype=np.int64)
            for i in range(n - 1, -1, -1):
                nxt[i] = i if hit[i] else nxt[i + 1]
            next_index[target] = nxt
        lo = int(np.searchsorted(ts, w["start_us"], side="left"))
        hi = int(np.searchsorted(ts, w["start_us"] + timeout_us, side="left"))
        first = int(next_index[target][lo]) if n else 0
        if first < hi:
            e = events[first]
            outcome = "REACHED" if e["phase"] == target else "FAILED"
            out.append((w["watch_id"], outcome, e["pod"], e["ts_us"]))
        else:
            out.append((w["watch_id"], "TIMEOUT", None, None))
    return out


def _watcher(timeout_us: int, width_us: int):
    def run(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        bucket = int(key[1])
        if state.exists:
            stored = state.get
            watches, events = json.loads(stored[0]), json.loads(stored[1])
        else:
            watches, events = [], []
        for pdf in frames:
            w = pdf[pdf["kind"] == "w"]
            e = pdf[pdf["kind"] == "e"]
            watches.extend({"watch_id": int(a), "target": b, "start_us": int(c)}
                           for a, b, c in zip(w["watch_id"], w["target"], w["start_us"]))
            events.extend({"pod": a, "ts_us": int(b), "seq": int(c), "phase": d}
                          for a, b, c, d in zip(e["pod"], e["ts_us"], e["seq"], e["phase"]))
        watermark_us = state.getCurrentWatermarkMs() * 1000
        ready = [w for w in watches if w["start_us"] + timeout_us <= watermark_us]
        pending = [w for w in watches if w["start_us"] + timeout_us > watermark_us]
        if ready:
            rows = decide_all(ready, events, timeout_us)
            yield pd.DataFrame(rows, columns=["watch_id", "outcome", "pod", "ts_us"]).astype(
                {"watch_id": "int64", "ts_us": "Int64"})
        key_closes_us = (bucket + 1) * width_us + timeout_us
        if not pending and watermark_us >= key_closes_us:
            state.remove()
            return
        state.update((json.dumps(pending), json.dumps(events)))
        next_us = min([w["start_us"] + timeout_us for w in pending] + [key_closes_us])
        state.setTimeoutTimestamp(max(next_us // 1000, state.getCurrentWatermarkMs() + 1))
    return run


def watch_outcomes(watches: DataFrame, pod_events: DataFrame, timeout_s: int = 120,
                   lateness: str = "5 minutes", bucket_s: int = 3600) -> DataFrame:
    """REACHED, FAILED or TIMEOUT per watch, emitted once, in event time."""
    timeout_us = timeout_s * 1_000_000
    width = max(bucket_s, timeout_s) * 1_000_000
    # Each input has a watermark of its own, and the slower one holds.  A watch
    # counts from the time at which it is due, so that reading watches ahead of
    # events decides none too early.
    due = F.timestamp_micros(F.unix_micros("start_ts") + F.lit(timeout_us + 1000)) + F.expr(f"INTERVAL {lateness}")
    w = watches.withColumn("et", due).withWatermark("et", lateness).select(
        "namespace", F.floor(F.unix_micros("start_ts") / F.lit(width)).alias("bucket"),
        "et", F.lit("w").alias("kind"), "watch_id", "target",
        F.unix_micros("start_ts").alias("start_us"),
        F.lit(None).cast("string").alias("pod"), F.lit(None).cast("long").alias("ts_us"),
        F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("phase"))
    us = F.unix_micros("et")
    own = F.floor(us / F.lit(width))
    decides = ((F.col("type") == "MODIFIED") & F.col("object").isNotNull()
               & F.col("object.status").isNotNull() & pod_phase().isNotNull())
    # Events that decide nothing have no bucket.  A filter would be moved below
    # the watermark, and such events would no longer move the time on.
    buckets = F.when(decides, F.when(us - own * F.lit(width) < F.lit(timeout_us), F.array(own, own - 1))
                     .otherwise(F.array(own)))
    e = (pod_events.withColumn("et", F.col("ts")).withWatermark("et", lateness)
         .select("namespace", F.explode(buckets).alias("bucket"), "et", F.lit("e").alias("kind"),
                 F.lit(None).cast("long").alias("watch_id"),
                 F.lit(None).cast("string").alias("target"),
                 F.lit(None).cast("long").alias("start_us"), "pod",
                 us.alias("ts_us"), "seq", pod_phase().alias("phase")))
    both = w.unionByName(e)
    out = both.groupBy("namespace", "bucket").applyInPandasWithState(
        _watcher(timeout_us, width), WATCH_OUTPUT, _BUFFER, "append",
        GroupStateTimeout.EventTimeTimeout)
    return out.select("watch_id", "outcome", "pod", F.timestamp_micros("ts_us").alias("ts"))
