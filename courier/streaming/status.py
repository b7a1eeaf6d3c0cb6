"""Continuous status jobs: outcomes, current state table, hourly windows."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from courier.functions.status import application_state, is_terminal, pod_phase
from courier.operators.status import JOB_OUTCOME_SQL
from courier.streaming import keyed_table

OUTCOME_OUTPUT = T.StructType([
    T.StructField("namespace", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("decided_us", T.LongType()),
    T.StructField("decided_seq", T.LongType()),
])
_EMITTED = T.StructType([T.StructField("namespaces", T.ArrayType(T.StringType())),
                         T.StructField("names", T.ArrayType(T.StringType())),
                         T.StructField("last_us", T.ArrayType(T.LongType()))])


def _emit_once(retention_ms: int):
    """First deciding observation of each job in a bucket; the state holds the last time at which each decided one was seen."""
    def run(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        last, first = {}, {}
        for pdf in () if state.hasTimedOut else frames:
            for namespace, name, ts_us, seq, outcome in zip(
                    *(pdf[c].tolist() for c in ("namespace", "name", "ts_us", "seq", "outcome"))):
                job = namespace, name
                last[job] = max(ts_us, last.get(job, ts_us))
                if outcome is not None:
                    found = ts_us, seq, outcome
                    first[job] = min(found, first.get(job, found))
        decided = {}
        if state.exists:
            namespaces, names, seen_us = state.get
            decided = dict(zip(zip(namespaces, names), seen_us))
        new = [(*job, outcome, ts_us, seq) for job, (ts_us, seq, outcome) in first.items() if job not in decided]
        if new:
            yield pd.DataFrame(new, columns=OUTCOME_OUTPUT.names)
        # A job that was just seen stays, however late its observations are.
        watermark_ms = state.getCurrentWatermarkMs()
        kept = {job: us for job, us in decided.items() if job not in last and us // 1000 + retention_ms >= watermark_ms}
        kept |= {job: max(us, decided.get(job, us)) for job, us in last.items() if job in decided or job in first}
        if kept:
            state.update(([job[0] for job in kept], [job[1] for job in kept], list(kept.values())))
            state.setTimeoutTimestamp(max(min(kept.values()) // 1000 + retention_ms, watermark_ms + 1))
        elif state.exists:
            state.remove()
    return run


def job_outcomes(status_events: DataFrame, lateness: str = "10 minutes",
                 retention_days: int = 7, buckets: int = 1024) -> DataFrame:
    """Emit each job's first COMPLETED or FAILED observation exactly once.

    A decided job keeps a small marker in the state store, refreshed by
    every later observation of the job and dropped after ``retention_days``
    of event-time silence, so replays and later terminal states of a live
    job never emit again.  Observations reach the state operator as a
    narrow projection (times, sequence and outcome only).  Jobs are dealt by
    hash over ``buckets``, each handled in one call; a stream keeps the number
    with which it started.
    """
    state = application_state("text")
    obs = (status_events.withWatermark("ts", lateness)
           .select(F.pmod(F.xxhash64("namespace", "name"), F.lit(buckets)).alias("bucket"), "namespace", "name", "ts",
                   F.unix_micros("ts").alias("ts_us"), "seq", F.when(is_terminal(state), state).alias("outcome")))
    out = obs.groupBy("bucket").applyInPandasWithState(
        _emit_once(retention_days * 86_400_000), OUTCOME_OUTPUT, _EMITTED, "append",
        GroupStateTimeout.EventTimeTimeout)
    return out.select("namespace", "name", "outcome",
                      F.timestamp_micros("decided_us").alias("decided_ts"), "decided_seq")


OUTCOME_SCHEMA = T.StructType([
    T.StructField("namespace", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("decided_ts", T.TimestampType()),
    T.StructField("decided_seq", T.LongType()),
])


def first_outcomes(outcomes: DataFrame) -> DataFrame:
    """The first outcome of each job."""
    return (outcomes.groupBy("namespace", "name")
            .agg(F.min(F.struct("decided_ts", "decided_seq", "outcome")).alias("first"))
            .select("namespace", "name", "first.outcome", "first.decided_ts", "first.decided_seq"))


def outcome_batches(spark: SparkSession, root: str):
    """Sink for ``job_outcomes``: a job already in the table never returns,
    even after its state-store marker has expired."""
    def run(batch: DataFrame, batch_id: int) -> None:
        keyed_table.append_changes(spark, root, OUTCOME_SCHEMA, batch, batch_id, first_outcomes)
    return run


def read_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return keyed_table.read_reduced(spark, root, OUTCOME_SCHEMA, first_outcomes)


def status_windows(status_events: DataFrame, window: str = "1 hour",
                   lateness: str = "30 minutes") -> DataFrame:
    """Observations and terminal observations per namespace and window."""
    obs = (status_events.select("namespace", "ts", application_state("text").alias("state"))
           .withWatermark("ts", lateness))
    counts = (obs.groupBy("namespace", F.window("ts", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("observations"),
                   F.count(F.when(is_terminal(F.col("state")), 1)).alias("terminal")))
    return counts.select("namespace", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "observations", "terminal")


OBSERVATION_SCHEMA = T.StructType([
    T.StructField("namespace", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("state", T.StringType()),
])


def distinct_observations(observations: DataFrame) -> DataFrame:
    """One row per job and observation number, the latest."""
    return (observations.groupBy("namespace", "name", "seq").agg(F.max(F.struct("ts", "state")).alias("last"))
            .select("namespace", "name", "seq", "last.ts", "last.state"))


def job_state_batches(spark: SparkSession, root: str):
    """Sink for status events, which keeps what ``read_job_states`` needs of them."""
    def run(batch: DataFrame, batch_id: int) -> None:
        observations = batch.select("namespace", "name", "seq", "ts", application_state("text").alias("state"))
        keyed_table.append_changes(spark, root, OBSERVATION_SCHEMA, observations, batch_id, distinct_observations)
    return run


def read_job_states(spark: SparkSession, root: str) -> DataFrame:
    """Latest observation of each job, and how many numbers its observations have."""
    observations = keyed_table.read_reduced(spark, root, OBSERVATION_SCHEMA, distinct_observations)
    return (observations.groupBy("namespace", "name")
            .agg(F.max(F.struct("ts", "seq", "state")).alias("last"), F.count("seq").alias("observation_count"))
            .select("namespace", "name", "last.state", "last.ts", "last.seq", "observation_count"))


POD_STATE_SCHEMA = T.StructType([
    T.StructField("namespace", T.StringType()),
    T.StructField("pod", T.StringType()),
    T.StructField("phase", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("app_name", T.StringType()),
])


def latest_phases(phases: DataFrame) -> DataFrame:
    """The latest row of each pod."""
    return (phases.groupBy("namespace", "pod")
            .agg(F.max(F.struct("ts", "seq", "phase", "reason", "app_name")).alias("last"))
            .select("namespace", "pod", "last.phase", "last.reason", "last.ts", "last.seq", "last.app_name"))


def pod_phase_batches(spark: SparkSession, root: str):
    """Sink for pod events; those without a phase to count never change a row."""
    def run(batch: DataFrame, batch_id: int) -> None:
        counted = batch.where(F.col("type").isin("ADDED", "MODIFIED") & pod_phase().isNotNull())
        phases = counted.select("namespace", "pod", pod_phase().alias("phase"),
                                F.col("object.status.reason").alias("reason"), "ts", "seq",
                                F.col("object.app_name").alias("app_name"))
        keyed_table.append_changes(spark, root, POD_STATE_SCHEMA, phases, batch_id, latest_phases)
    return run


def read_pod_phases(spark: SparkSession, root: str) -> DataFrame:
    return keyed_table.read_reduced(spark, root, POD_STATE_SCHEMA, latest_phases)


STATE_SQL = ("CASE WHEN text IS NOT NULL AND json_valid(text) THEN "
             "coalesce(json_extract_string(text, '$.status.applicationState.state'), '') "
             "ELSE '' END")

STATUS_WINDOWS_SQL = f"""
WITH w AS (
  SELECT namespace, {STATE_SQL} AS state,
         time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start
  FROM status_events)
SELECT namespace, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS observations, count(*) FILTER (WHERE state IN ('COMPLETED', 'FAILED')) AS terminal
FROM w GROUP BY ALL
HAVING window_start + INTERVAL 1 HOUR <= (SELECT max(ts) FROM status_events) - INTERVAL 30 MINUTE
"""

JOB_STATE_SQL = f"""
WITH s AS (SELECT namespace, name, ts, seq, {STATE_SQL} AS state FROM status_events)
SELECT namespace, name, arg_max(state, (ts, seq)) AS state, max(ts) AS ts,
       arg_max(seq, (ts, seq)) AS seq, count(DISTINCT seq) AS observation_count
FROM s GROUP BY ALL
"""

POD_STATE_SQL = """
WITH l AS (
  SELECT namespace, pod,
         arg_max({'phase': object.status.phase, 'reason': object.status.reason, 'ts': ts,
                  'seq': seq, 'app_name': object.app_name}, (ts, seq)) AS l
  FROM pod_events WHERE type IN ('ADDED', 'MODIFIED') AND object.status.phase IS NOT NULL
  GROUP BY ALL)
SELECT namespace, pod, l.phase AS phase, l.reason AS reason, l.ts AS ts, l.seq AS seq,
       l.app_name AS app_name FROM l
"""

JOB_OUTCOME_STREAM_SQL = f"""
SELECT * FROM ({JOB_OUTCOME_SQL}) WHERE outcome <> 'PENDING'
"""
