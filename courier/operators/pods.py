"""Pod event jobs: watches, phase time, final phases, failures.

``phase_watch`` asks, per watch, for the first pod event of its namespace
in [start_ts, start_ts + timeout) that reaches the target phase or fails.
That is two forward as-of lookups: the first event at or after start_ts
with phase == target, and the first failing event.  Both run as ordered
scans over watches and events together, cut into hours, so no watch is
ever paired with the events of a busy namespace one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.functions.quantiles import lower_median
from courier.functions.sequence import last_before
from courier.functions.status import counted_pod_event, pod_phase
from courier.functions.times import utc_day
from courier.operators.status import JOB_OUTCOME_SQL, job_outcome
from courier.session import ensure_checkpoint_dir

POD = ["namespace", "pod"]


FAILING_PHASES = ["Failed", "Error"]


def _first_event_from(watches: DataFrame, events: DataFrame, keys: list[str]) -> DataFrame:
    """Per watch row, the first event (by ts, seq) with the same ``keys``
    at or after the watch's start: (watch_id, start_ts, ev)."""
    ev_type = "struct<ts:timestamp,seq:bigint,pod:string>"
    w = watches.select(
        "watch_id", *keys, F.col("start_ts").alias("ts"), F.lit(0).alias("_kind"),
        F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast(ev_type).alias("_ev"))
    e = events.select(
        F.lit(None).cast("bigint").alias("watch_id"), *keys, "ts", F.lit(1).alias("_kind"),
        "seq", F.struct("ts", "seq", "pod").cast(ev_type).alias("_ev"))
    # Events at the watch's own start time sort after it (kind 1 > 0).
    found = last_before(w.unionByName(e), keys, ["ts", "_kind", "seq"], F.col("_ev"), "ts",
                        "ev", after=True)
    return found.where(F.col("_kind") == 0).select("watch_id", F.col("ts").alias("start_ts"),
                                                   "ev")


def watch_candidates(watches: DataFrame, pod_events: DataFrame,
                     timeout_s: int = 120) -> DataFrame:
    """Deciding events for each watch row: at most one REACHED and one
    FAILED candidate, (watch_id, outcome, pod, ts, seq, rank)."""
    events = (pod_events
              .where((F.col("type") == "MODIFIED") & F.col("object").isNotNull()
                     & F.col("object.status").isNotNull() & pod_phase().isNotNull()
                     & F.col("namespace").isNotNull() & F.col("ts").isNotNull())
              .select("namespace", "pod", "ts", "seq", pod_phase().alias("phase")))
    live = watches.where(F.col("namespace").isNotNull() & F.col("start_ts").isNotNull())
    reached = _first_event_from(
        live.where(F.col("target").isNotNull()).withColumn("phase", F.col("target")),
        events, ["namespace", "phase"]).withColumn("outcome", F.lit("REACHED"))
    failed = _first_event_from(
        live, events.where(F.col("phase").isin(*FAILING_PHASES)),
        ["namespace"]).withColumn("outcome", F.lit("FAILED"))
    within = F.col("ev.ts") < F.col("start_ts") + F.make_interval(secs=F.lit(timeout_s))
    # The same event can be found by both lookups (target Failed or Error);
    # the rank makes it count as REACHED, as the phase check comes first.
    return (reached.unionByName(failed).where(F.col("ev").isNotNull() & within)
            .select("watch_id", "outcome", F.col("ev.pod").alias("pod"),
                    F.col("ev.ts").alias("ts"), F.col("ev.seq").alias("seq"),
                    F.when(F.col("outcome") == "REACHED", 0).otherwise(1).alias("rank")))


def phase_watch(watches: DataFrame, pod_events: DataFrame,
                timeout_s: int = 120) -> DataFrame:
    """Outcome of every watch: REACHED, FAILED or TIMEOUT, with the event."""
    cands = watch_candidates(watches, pod_events, timeout_s)
    first = (cands.groupBy("watch_id")
             .agg(F.min_by(F.struct("outcome", "pod", "ts"), F.struct("ts", "seq", "rank"))
                  .alias("d")))
    return (watches.select("watch_id").join(first, "watch_id", "left")
            .select("watch_id",
                    F.coalesce(F.col("d.outcome"), F.lit("TIMEOUT")).alias("outcome"),
                    F.col("d.pod").alias("pod"), F.col("d.ts").alias("ts")))


PHASE_WATCH_SQL = """
WITH e AS (
  SELECT namespace, pod, ts, seq, object.status.phase AS phase FROM pod_events
  WHERE type = 'MODIFIED' AND object IS NOT NULL AND object.status IS NOT NULL
), c AS (
  SELECT w.watch_id, e.pod, e.ts, e.seq,
         CASE WHEN e.phase = w.target THEN 'REACHED'
              WHEN e.phase IN ('Failed', 'Error') THEN 'FAILED' END AS outcome
  FROM watches w JOIN e ON e.namespace = w.namespace
   AND e.ts >= w.start_ts AND e.ts < w.start_ts + INTERVAL 120 SECOND
), d AS (
  SELECT watch_id, arg_min(outcome, (ts, seq)) AS outcome, arg_min(pod, (ts, seq)) AS pod,
         min(ts) AS ts
  FROM c WHERE outcome IS NOT NULL GROUP BY 1
)
SELECT w.watch_id, coalesce(d.outcome, 'TIMEOUT') AS outcome, d.pod, d.ts
FROM watches w LEFT JOIN d USING (watch_id)
"""


def watch_outcome_summary(watches: DataFrame, pod_events: DataFrame,
                          timeout_s: int = 120) -> DataFrame:
    """Watches per (namespace, target) by outcome, with the median wait.

    The median is exact (the lower middle value, ``percentile_disc(0.5)``)
    and found by radix selection, so a busy (namespace, target) is never
    held in one aggregation buffer.  The per-watch outcomes are
    checkpointed once because both the counts and the selection read them.
    """
    ensure_checkpoint_dir(watches.sparkSession)
    outcomes = phase_watch(watches, pod_events, timeout_s)
    wait_us = F.unix_micros("ts") - F.unix_micros("start_ts")
    w = (watches.select("watch_id", "namespace", "target", "start_ts")
         .join(outcomes, "watch_id")
         .select("namespace", "target", "outcome",
                 F.when(F.col("outcome") != "TIMEOUT", wait_us).alias("wait_us"))
         .checkpoint())
    counts = w.groupBy("namespace", "target").agg(
        F.count(F.lit(1)).alias("watches"),
        F.count(F.when(F.col("outcome") == "REACHED", 1)).alias("reached"),
        F.count(F.when(F.col("outcome") == "FAILED", 1)).alias("failed"),
        F.count(F.when(F.col("outcome") == "TIMEOUT", 1)).alias("timeout"))
    # A wait is shorter than the timeout, which bounds the selection levels.
    median = lower_median(w, ["namespace", "target"], "wait_us", "_m",
                          max_value=timeout_s * 1_000_000)
    keys = ["namespace", "target"]
    joined = counts.join(median.select(*[F.col(k).alias(f"_{k}") for k in keys], "_m"),
                         [counts[k].eqNullSafe(F.col(f"_{k}")) for k in keys], "left")
    return joined.select(*keys, "watches", "reached", "failed", "timeout",
                         (F.col("_m") / F.lit(1e6)).alias("median_wait_s"))


WATCH_OUTCOME_SUMMARY_SQL = f"""
WITH pw AS ({PHASE_WATCH_SQL})
SELECT w.namespace, w.target, count(*) AS watches,
       count(*) FILTER (WHERE outcome = 'REACHED') AS reached,
       count(*) FILTER (WHERE outcome = 'FAILED') AS failed,
       count(*) FILTER (WHERE outcome = 'TIMEOUT') AS timeout,
       quantile_disc(epoch(pw.ts - w.start_ts), 0.5) FILTER (WHERE outcome <> 'TIMEOUT') AS median_wait_s
FROM watches w JOIN pw USING (watch_id) GROUP BY ALL
"""


def pod_phase_durations(pod_events: DataFrame) -> DataFrame:
    """Seconds each pod spent in each phase, from consecutive counted events."""
    ev = pod_events.where(counted_pod_event()).select(
        *POD, "ts", "seq", pod_phase().alias("phase"))
    # The next event's time, split by hour so a very busy pod is not sorted
    # in one task.
    ev = last_before(ev, POD, ["ts", "seq"], F.col("ts"), "ts", "next_ts", after=True)
    spans = ev.withColumn(
        "secs", F.coalesce((F.unix_micros("next_ts") - F.unix_micros("ts")) / F.lit(1e6),
                           F.lit(0.0)))
    return (spans.groupBy(*POD, "phase")
            .agg(F.sum("secs").alias("seconds"), F.count(F.lit(1)).alias("events")))


PHASE_DURATIONS_SQL = """
WITH e AS (
  SELECT namespace, pod, ts, seq, object.status.phase AS phase FROM pod_events
  WHERE type IN ('ADDED', 'MODIFIED') AND object.status.phase IS NOT NULL
), s AS (
  SELECT *, coalesce(epoch(lead(ts) OVER (PARTITION BY namespace, pod ORDER BY ts, seq) - ts), 0) AS secs
  FROM e)
SELECT namespace, pod, phase, sum(secs) AS seconds, count(*) AS events FROM s GROUP BY ALL
"""


def pod_latest_phase(pod_events: DataFrame) -> DataFrame:
    """Latest counted event of every pod, with its seq."""
    latest = (pod_events.where(counted_pod_event()).groupBy(*POD)
              .agg(F.max_by(F.struct(pod_phase().alias("phase"),
                                     F.col("object.status.reason").alias("reason"),
                                     "ts", "seq",
                                     F.col("object.app_name").alias("app_name")),
                            F.struct("ts", "seq")).alias("l")))
    return latest.select(*POD, "l.phase", "l.reason", "l.ts", "l.seq", "l.app_name")


def pod_final_phase(pod_events: DataFrame) -> DataFrame:
    """Latest counted event of every pod: phase, reason, ts, app name."""
    return pod_latest_phase(pod_events).drop("seq")


POD_FINAL_PHASE_SQL = """
WITH l AS (
  SELECT namespace, pod,
         arg_max({'phase': object.status.phase, 'reason': object.status.reason,
                  'ts': ts, 'app_name': object.app_name}, (ts, seq)) AS l
  FROM pod_events WHERE type IN ('ADDED', 'MODIFIED') AND object.status.phase IS NOT NULL
  GROUP BY ALL)
SELECT namespace, pod, l.phase AS phase, l.reason AS reason, l.ts AS ts, l.app_name AS app_name FROM l
"""


def job_pod_mismatch(status_events: DataFrame, pod_events: DataFrame) -> DataFrame:
    """Decided jobs whose driver pod ended the other way."""
    jobs = (job_outcome(status_events).where(F.col("outcome") != "PENDING")
            .select("namespace", "name", "outcome"))
    drivers = (pod_final_phase(pod_events).where(F.col("pod").endswith("-driver"))
               .select("namespace", F.col("app_name").alias("name"), "pod",
                       F.col("phase").alias("driver_phase")))
    j = jobs.join(drivers, ["namespace", "name"])
    bad = (((F.col("outcome") == "COMPLETED") & F.col("driver_phase").isin("Failed", "Error"))
           | ((F.col("outcome") == "FAILED") & (F.col("driver_phase") == "Succeeded")))
    return j.where(bad).select("namespace", "name", "outcome", "pod", "driver_phase")


JOB_POD_MISMATCH_SQL = f"""
WITH o AS ({JOB_OUTCOME_SQL}), fp AS ({POD_FINAL_PHASE_SQL})
SELECT o.namespace, o.name, o.outcome, fp.pod, fp.phase AS driver_phase
FROM o JOIN fp ON fp.namespace = o.namespace AND fp.app_name = o.name
WHERE suffix(fp.pod, '-driver')
  AND ((o.outcome = 'COMPLETED' AND fp.phase IN ('Failed', 'Error'))
       OR (o.outcome = 'FAILED' AND fp.phase = 'Succeeded'))
"""


def pod_failure_reasons(pod_events: DataFrame) -> DataFrame:
    """MODIFIED events in phase Failed or Error per namespace, day, reason."""
    ev = pod_events.where((F.col("type") == "MODIFIED")
                          & pod_phase().isin("Failed", "Error"))
    return (ev.select("namespace", utc_day("ts").alias("day"),
                      F.col("object.status.reason").alias("reason"), "pod")
            .groupBy("namespace", "day", "reason")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("pod").alias("pods")))


POD_FAILURE_REASONS_SQL = """
SELECT namespace, CAST(ts AS DATE) AS day, object.status.reason AS reason,
       count(*) AS events, count(DISTINCT pod) AS pods
FROM pod_events WHERE type = 'MODIFIED' AND object.status.phase IN ('Failed', 'Error')
GROUP BY ALL
"""


def approx_distinct_pods(pod_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Events and estimated distinct pods per namespace and UTC day."""
    return (pod_events.select("namespace", utc_day("ts").alias("day"), "pod")
            .groupBy("namespace", "day")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("pod", rsd).alias("pods")))
