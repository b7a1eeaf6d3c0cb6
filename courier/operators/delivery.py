"""What became of envelopes and requests after they were accepted: batches
taken by consumers, envelopes still waiting, and the time until a job starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courier.functions.quantiles import kth_smallest
from courier.functions.routing import with_channel
from courier.functions.sequence import last_before
from courier.functions.status import application_state, is_terminal
from courier.functions.times import HOUR_S, utc_day
from courier.session import ensure_checkpoint_dir
from courier.sources.channel_log import LOG_COLUMNS, LOG_SCHEMA, split_routable
from courier.streaming import keyed_table

BATCH = ["channel", "upload_id", "batch_seq"]


def batches(envelopes: DataFrame) -> DataFrame:
    """(channel, upload_id, batch_seq, envelopes, arrival): copies count once, the earliest arrival holds."""
    rows = (with_channel(envelopes).groupBy(*BATCH, "row_seq").agg(F.min("received_ts").alias("arrival")))
    return rows.groupBy(*BATCH).agg(F.count(F.lit(1)).alias("envelopes"), F.min("arrival").alias("arrival"))


def channel_delivery(envelopes: DataFrame, consumer_acks: DataFrame) -> DataFrame:
    """Batches that each consumer of a channel took, their envelopes, those
    that another consumer took too, and the mean wait from arrival to
    acknowledgement.  The earliest acknowledgement of a consumer counts."""
    taken = (consumer_acks.groupBy(*BATCH, "consumer").agg(F.min("ack_ts").alias("ack_ts"))
             .withColumn("consumers", F.count(F.lit(1)).over(Window.partitionBy(*BATCH))))
    wait = F.unix_micros("ack_ts") - F.unix_micros("arrival")
    return (taken.join(batches(envelopes), BATCH).groupBy("channel", "consumer")
            .agg(F.count(F.lit(1)).alias("batches"), F.sum("envelopes").alias("envelopes"),
                 F.count(F.when(F.col("consumers") > 1, 1)).alias("shared_batches"), (F.avg(wait) / 1e6).alias("mean_wait_s")))


CHANNEL_DELIVERY_SQL = """
WITH b AS (
  SELECT path[1] AS channel, upload_id, batch_seq, count(DISTINCT row_seq) AS envelopes, min(received_ts) AS arrival
  FROM envelopes WHERE path[1] <> '' GROUP BY ALL
), a AS (
  SELECT channel, upload_id, batch_seq, consumer, min(ack_ts) AS ack_ts FROM consumer_acks GROUP BY ALL
), s AS (SELECT *, count(*) OVER (PARTITION BY channel, upload_id, batch_seq) AS consumers FROM a)
SELECT channel, consumer, count(*) AS batches, CAST(sum(envelopes) AS BIGINT) AS envelopes,
       count(*) FILTER (consumers > 1) AS shared_batches, avg(epoch_us(ack_ts) - epoch_us(arrival)) / 1e6 AS mean_wait_s
FROM s JOIN b USING (channel, upload_id, batch_seq) GROUP BY ALL
"""


def channel_backlog(envelopes: DataFrame, consumer_acks: DataFrame) -> DataFrame:
    """Envelopes received but not taken by the end of each hour, per channel.

    Hours run without gaps from the channel's first arrival to the end of the
    log.  Each envelope adds one in the hour it arrives and takes it away in
    the hour its batch is taken.  Only hours with a change are summed up; each
    is then repeated until the next change.
    """
    def hour(ts: str):
        return F.floor(F.unix_seconds(ts) / HOUR_S)

    rows = (with_channel(envelopes).groupBy(*BATCH, "row_seq").agg(F.min("received_ts").alias("arrival"))
            .where(F.col("arrival").isNotNull())
            .groupBy(*BATCH, hour("arrival").alias("came")).agg(F.count(F.lit(1)).alias("n")))
    taken = consumer_acks.groupBy(*BATCH).agg(F.min("ack_ts").alias("ack_ts")).select(*BATCH, hour("ack_ts").alias("went"))
    # Envelopes taken within their hour or before it change nothing, but their channel's hours start with them too.
    waiting = F.when(F.col("went") <= F.col("came"), 0).otherwise(F.col("n"))
    changes = rows.join(taken, BATCH, "left").select("channel", F.inline(F.array(
        F.struct(F.col("came").alias("hour"), waiting.alias("change")),
        F.struct(F.greatest("came", "went").alias("hour"), F.when(F.col("went").isNotNull(), -waiting).alias("change")))))
    last = F.lit(envelopes.agg(F.max(hour("received_ts"))).first()[0]).cast("bigint")
    in_order = Window.partitionBy("channel").orderBy("hour")
    return (changes.where((F.col("hour") <= last) & F.col("change").isNotNull())
            .groupBy("channel", "hour").agg(F.sum("change").alias("change"))
            .select("channel", "hour", F.sum("change").over(in_order).alias("backlog"),
                    F.coalesce(F.lead("hour").over(in_order) - 1, last).alias("until"))
            .select("channel", "backlog", F.explode(F.sequence("hour", "until")).alias("hour"))
            .select("channel", F.timestamp_seconds(F.col("hour") * HOUR_S).alias("hour"), "backlog"))


CHANNEL_BACKLOG_SQL = """
WITH e AS (
  SELECT path[1] AS channel, upload_id, batch_seq, row_seq, min(received_ts) AS arrival
  FROM envelopes WHERE path[1] <> '' GROUP BY ALL
), a AS (SELECT channel, upload_id, batch_seq, min(ack_ts) AS ack_ts FROM consumer_acks GROUP BY ALL
), w AS (SELECT e.channel, arrival, ack_ts FROM e LEFT JOIN a USING (channel, upload_id, batch_seq)
), h AS (
  SELECT channel, unnest(generate_series(date_trunc('hour', min(arrival)),
         (SELECT date_trunc('hour', max(received_ts)) FROM envelopes), INTERVAL 1 HOUR)) AS hour
  FROM e GROUP BY channel)
SELECT h.channel, hour, count(w.channel) AS backlog
FROM h LEFT JOIN w ON w.channel = h.channel AND arrival < hour + INTERVAL 1 HOUR
  AND (ack_ts IS NULL OR ack_ts >= hour + INTERVAL 1 HOUR)
GROUP BY ALL
"""


def append_envelopes(spark: SparkSession, envelopes: DataFrame, root: str) -> None:
    """Add the envelopes that have a channel to the delivery log at ``root``, repeats included."""
    routed, _ = split_routable(envelopes)
    keyed_table.append_changes(spark, root, LOG_SCHEMA, routed, keyed_table.next_version(spark, root), lambda rows: rows)


def trim_log(spark: SparkSession, consumer_acks: DataFrame, root: str) -> DataFrame:
    """Take the batches that any consumer acknowledged out of the log at ``root``; returns what it still holds.

    All rows of such a batch go, also copies that came after the
    acknowledgement.  Trimming again changes nothing.
    """
    taken = consumer_acks.select(*BATCH).distinct()
    keyed_table.rewrite(spark, root, LOG_SCHEMA, lambda rows: rows.join(taken, BATCH, "left_anti"))
    return keyed_table.read_stored(spark, root, LOG_SCHEMA).select(*LOG_COLUMNS)


CHANNEL_LOG_TRIM_SQL = """
SELECT path[1] AS channel, upload_id, batch_seq, row_seq, received_ts, type, query, config
FROM envelopes e
WHERE path[1] <> '' AND NOT EXISTS (
  SELECT 1 FROM consumer_acks a
  WHERE a.channel = e.path[1] AND a.upload_id = e.upload_id AND a.batch_seq = e.batch_seq)
"""


def first_observation(job_runs: DataFrame, events: DataFrame) -> DataFrame:
    """``job_runs`` with ``first_ts``: the earliest of ``events`` (namespace, name, ts) that belongs to each run.

    It is looked up forward from the run's creation, so runs of a reused name
    aren't paired with all its observations.
    """
    runs = job_runs.select(F.struct("*").alias("run"), "namespace", "name", F.col("created_ts").alias("ts"), F.lit(0).alias("kind"))
    seen = events.where(F.col("namespace").isNotNull() & F.col("name").isNotNull()).select(
        "namespace", "name", "ts", F.lit(1).alias("kind"))
    found = last_before(runs.unionByName(seen, allowMissingColumns=True), ["namespace", "name"], ["ts", "kind"],
                        F.when(F.col("kind") == 1, F.col("ts")), "ts", "first_ts", after=True).where("kind = 0")
    own = F.col("run.removed_ts").isNull() | (F.col("first_ts") < F.col("run.removed_ts"))
    return found.select("run.*", F.when(own, F.col("first_ts")).alias("first_ts"))


def request_latency(job_runs: DataFrame, status_events: DataFrame) -> DataFrame:
    """Time from a request's submission to the first observation of its run,
    per namespace and UTC day of submission.

    Median and 95th percentile are exact.
    """
    groups = ["namespace", "day"]
    wait = F.unix_micros("first_ts") - F.unix_micros("submitted_ts")
    # Counts and both percentiles read the waits, which are computed once.
    ensure_checkpoint_dir(job_runs.sparkSession)
    waits = first_observation(job_runs, status_events).select(
        "namespace", utc_day("submitted_ts").alias("day"), wait.alias("wait")).checkpoint()
    totals = waits.groupBy(*groups).agg(F.count(F.lit(1)).alias("runs"), F.count("wait").alias("observed"),
                                        (F.avg("wait") / 1e6).alias("mean_s"))
    # The selection takes no negative values: clocks may differ, so all are moved up alike.
    moved = waits.select(*groups, (F.col("wait") + 10**15).alias("v"))
    for name, percent in (("median_s", 50), ("p95_s", 95)):
        ranks = totals.where("observed > 0").select(*groups, F.ceil(F.col("observed") * percent / 100).alias("k"))
        picked = kth_smallest(moved, groups, "v", ranks, "v").select(
            *[F.col(g).alias(f"_{g}") for g in groups], ((F.col("v") - 10**15) / 1e6).alias(name))
        same = F.col("namespace").eqNullSafe(F.col("_namespace")) & F.col("day").eqNullSafe(F.col("_day"))
        totals = totals.join(picked, same, "left").drop("_namespace", "_day")
    return totals


REQUEST_LATENCY_SQL = """
WITH f AS (
  SELECT r.run_id, r.namespace, CAST(r.submitted_ts AS DATE) AS day,
         epoch_us(min(s.ts)) - epoch_us(any_value(r.submitted_ts)) AS wait
  FROM job_runs r LEFT JOIN status_events s ON s.namespace = r.namespace AND s.name = r.name
   AND s.ts >= r.created_ts AND (r.removed_ts IS NULL OR s.ts < r.removed_ts)
  GROUP BY ALL)
SELECT namespace, day, count(*) AS runs, count(wait) AS observed, avg(wait) / 1e6 AS mean_s,
       quantile_disc(wait, 0.5) / 1e6 AS median_s, quantile_disc(wait, 0.95) / 1e6 AS p95_s
FROM f GROUP BY ALL
"""


def namespace_core_hours(job_runs: DataFrame, rendered: DataFrame, status_events: DataFrame) -> DataFrame:
    """Executor core-hours of each namespace's runs per UTC day of creation.

    Sizes come from the ``rendered`` manifests.  A run ends with its first
    deciding observation, else when it was removed, else with the status log.
    Runs whose size is not a plain number are counted apart.
    """
    decided = status_events.where(is_terminal(application_state("text")))
    log_end = status_events.agg(F.max("ts")).first()[0]
    sizes = rendered.select("request_id", "submitted_ts", "cores", "instances")
    end = F.coalesce("first_ts", "removed_ts", F.lit(log_end).cast("timestamp"))
    hours = F.greatest(F.unix_micros(end) - F.unix_micros("created_ts"), F.lit(0)) / 3.6e9
    number = r"^[0-9]+(\.[0-9]+)?\z"
    sized = F.coalesce(F.col("cores").rlike(number) & F.col("instances").rlike(number), F.lit(False))
    used = F.when(sized, F.col("cores").try_cast("double") * F.col("instances").try_cast("double") * hours)
    return (first_observation(job_runs, decided).join(sizes, ["request_id", "submitted_ts"], "left")
            .groupBy("namespace", utc_day("created_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("runs"), F.count(F.when(~sized, 1)).alias("unsized_runs"),
                 F.coalesce(F.sum(used), F.lit(0.0)).alias("core_hours")))
