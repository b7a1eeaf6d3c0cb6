"""Job status jobs: current state, outcome, durations, stalls, transitions.

Every job is keyed by (namespace, name).  One aggregation per job gathers
all the facts the reports need (first observation, deciding observation,
latest observation); ``min_by``/``max_by`` combine map-side, so a job with
many observations is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.functions.sequence import last_before
from courier.functions.status import application_state, is_terminal
from courier.functions.times import utc_day

JOB = ["namespace", "name"]

# Shared by the SQL statements below: the state of each observation.
STATE_SQL = ("CASE WHEN text IS NOT NULL AND json_valid(text) THEN "
             "coalesce(json_extract_string(text, '$.status.applicationState.state'), '') "
             "ELSE '' END")


def with_state(status_events: DataFrame) -> DataFrame:
    return status_events.withColumn("state", application_state("text"))


def job_facts(status_events: DataFrame) -> DataFrame:
    """Per job: first ts, deciding observation, latest observation."""
    obs = with_state(status_events).select(*JOB, "ts", "seq", "state")
    order = F.struct("ts", "seq")
    deciding = F.when(is_terminal(F.col("state")), order)
    facts = obs.groupBy(*JOB).agg(
        F.min("ts").alias("first_ts"),
        F.min_by(F.struct("state", "ts", "seq"), deciding).alias("decided"),
        F.max_by(F.struct("state", "ts", "seq"), order).alias("latest"))
    return facts.select(
        *JOB, "first_ts",
        F.coalesce(F.col("decided.state"), F.lit("PENDING")).alias("outcome"),
        F.col("decided.ts").alias("decided_ts"),
        F.col("decided.seq").alias("decided_seq"),
        F.col("latest.state").alias("last_state"),
        F.col("latest.ts").alias("last_ts"),
        F.col("latest.seq").alias("last_seq"))


def job_outcome(status_events: DataFrame) -> DataFrame:
    """Each job's first COMPLETED or FAILED observation, else PENDING."""
    return job_facts(status_events).select(
        *JOB, "outcome", "decided_ts", "decided_seq")


JOB_OUTCOME_SQL = f"""
WITH s AS (SELECT namespace, name, ts, seq, {STATE_SQL} AS state FROM status_events),
d AS (
  SELECT namespace, name, arg_min(state, (ts, seq)) AS outcome,
         arg_min(ts, (ts, seq)) AS decided_ts, arg_min(seq, (ts, seq)) AS decided_seq
  FROM s WHERE state IN ('COMPLETED', 'FAILED') GROUP BY ALL
), j AS (SELECT DISTINCT namespace, name FROM status_events)
SELECT j.namespace, j.name, coalesce(d.outcome, 'PENDING') AS outcome, d.decided_ts, d.decided_seq
FROM j LEFT JOIN d USING (namespace, name)
"""


def status_lookup(watches: DataFrame, status_events: DataFrame) -> DataFrame:
    """Latest application state of every watched job, '' when unknown."""
    jobs = watches.select(*JOB).distinct()
    observed = status_events.join(jobs, JOB, "left_semi")
    latest = (with_state(observed).groupBy(*JOB)
              .agg(F.max_by("state", F.struct("ts", "seq")).alias("state")))
    return (jobs.join(latest, JOB, "left")
            .select(*JOB, F.coalesce("state", F.lit("")).alias("state")))


STATUS_LOOKUP_SQL = f"""
WITH s AS (SELECT namespace, name, ts, seq, {STATE_SQL} AS state FROM status_events),
l AS (SELECT namespace, name, arg_max(state, (ts, seq)) AS state FROM s GROUP BY ALL),
j AS (SELECT DISTINCT namespace, name FROM watches)
SELECT j.namespace, j.name, coalesce(l.state, '') AS state FROM j LEFT JOIN l USING (namespace, name)
"""


def job_durations(status_events: DataFrame) -> DataFrame:
    """Seconds from each decided job's first observation to its decision."""
    f = job_facts(status_events).where(F.col("outcome") != "PENDING")
    return f.select(
        *JOB, "outcome", "first_ts", "decided_ts",
        ((F.unix_micros("decided_ts") - F.unix_micros("first_ts")) / F.lit(1e6))
        .alias("duration_s"))


JOB_DURATIONS_SQL = f"""
WITH s AS (SELECT namespace, name, ts, seq, {STATE_SQL} AS state FROM status_events),
f AS (SELECT namespace, name, min(ts) AS first_ts FROM s GROUP BY ALL),
d AS (
  SELECT namespace, name, arg_min(state, (ts, seq)) AS outcome, min(ts) AS decided_ts
  FROM s WHERE state IN ('COMPLETED', 'FAILED') GROUP BY ALL)
SELECT namespace, name, outcome, first_ts, decided_ts,
       epoch(decided_ts - first_ts) AS duration_s
FROM d JOIN f USING (namespace, name)
"""


def stuck_jobs(status_events: DataFrame, idle_hours: float = 6.0) -> DataFrame:
    """Undecided jobs silent for more than ``idle_hours`` at the log end."""
    log_end = status_events.agg(F.max("ts").alias("end")).scalar()
    f = job_facts(status_events).where(F.col("outcome") == "PENDING")
    idle = (F.unix_micros(log_end) - F.unix_micros("last_ts")) / F.lit(3.6e9)
    return (f.select(*JOB, "last_state", "last_ts", idle.alias("idle_hours"))
            .where(F.col("idle_hours") > F.lit(idle_hours)))


STUCK_JOBS_SQL = f"""
WITH s AS (SELECT namespace, name, ts, seq, {STATE_SQL} AS state FROM status_events),
j AS (
  SELECT namespace, name, arg_max(state, (ts, seq)) AS last_state, max(ts) AS last_ts,
         bool_or(state IN ('COMPLETED', 'FAILED')) AS decided
  FROM s GROUP BY ALL)
SELECT namespace, name, last_state, last_ts,
       epoch((SELECT max(ts) FROM status_events) - last_ts) / 3600.0 AS idle_hours
FROM j WHERE NOT decided
  AND epoch((SELECT max(ts) FROM status_events) - last_ts) > 6 * 3600
"""


def namespace_daily_outcomes(status_events: DataFrame) -> DataFrame:
    """Completed and failed jobs per namespace and UTC day of decision."""
    f = (job_outcome(status_events).where(F.col("outcome") != "PENDING")
         .withColumn("day", utc_day("decided_ts")))
    done = F.count(F.when(F.col("outcome") == "COMPLETED", 1))
    failed = F.count(F.when(F.col("outcome") == "FAILED", 1))
    return (f.groupBy("namespace", "day")
            .agg(done.alias("completed"), failed.alias("failed"))
            .withColumn("failure_rate",
                        F.col("failed") / (F.col("completed") + F.col("failed"))))


NAMESPACE_DAILY_OUTCOMES_SQL = f"""
WITH s AS (SELECT namespace, name, ts, seq, {STATE_SQL} AS state FROM status_events),
d AS (
  SELECT namespace, name, arg_min(state, (ts, seq)) AS outcome, min(ts) AS decided_ts
  FROM s WHERE state IN ('COMPLETED', 'FAILED') GROUP BY ALL)
SELECT namespace, CAST(decided_ts AS DATE) AS day,
       count(*) FILTER (WHERE outcome = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE outcome = 'FAILED') AS failed,
       count(*) FILTER (WHERE outcome = 'FAILED') / count(*) AS failure_rate
FROM d GROUP BY 1, 2
"""


def state_transition_counts(status_events: DataFrame) -> DataFrame:
    """Changes of application state between consecutive observations.

    Copies of an observation share its (ts, seq) and state, so they sit
    next to each other in the ordering and never form a transition; the
    copies need no separate de-duplication pass.  The previous state comes
    from ``last_before``, which splits a job with very many observations
    by hour instead of sorting all of them in one task.
    """
    obs = with_state(status_events).select(*JOB, "ts", "seq", "state")
    pairs = (last_before(obs, JOB, ["ts", "seq"], F.col("state"), "ts", "from_state")
             .where(F.col("from_state").isNotNull()
                    & (F.col("from_state") != F.col("state")))
             .select("namespace", "name", "from_state",
                     F.col("state").alias("to_state")))
    per_job = (pairs.groupBy("namespace", "from_state", "to_state", "name")
               .agg(F.count(F.lit(1)).alias("n")))
    return (per_job.groupBy("namespace", "from_state", "to_state")
            .agg(F.sum("n").cast("bigint").alias("transitions"),
                 F.count(F.lit(1)).alias("jobs")))


STATE_TRANSITION_COUNTS_SQL = f"""
WITH s AS (
  SELECT DISTINCT ON (seq) namespace, name, ts, seq, {STATE_SQL} AS state FROM status_events),
p AS (
  SELECT namespace, name, state AS to_state,
         lag(state) OVER (PARTITION BY namespace, name ORDER BY ts, seq) AS from_state
  FROM s)
SELECT namespace, from_state, to_state, count(*) AS transitions, count(DISTINCT name) AS jobs
FROM p WHERE from_state IS NOT NULL AND from_state <> to_state GROUP BY ALL
"""


def approx_job_duration_quantiles(status_events: DataFrame,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95 job duration per (namespace, outcome)."""
    d = job_durations(status_events)
    q = F.percentile_approx("duration_s", [0.5, 0.95], accuracy)
    return (d.groupBy("namespace", "outcome")
            .agg(F.count(F.lit(1)).alias("jobs"), q.alias("q"))
            .select("namespace", "outcome", "jobs",
                    F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s")))
