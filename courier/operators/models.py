"""Learned and statistical jobs over the relay's logs.

* ``job_failure_model``: logistic regression predicting whether a rendered
  request's job fails, trained on decided outcomes, evaluated on the
  latest submissions held out by time.
* ``job_duration_model``: gradient-boosted trees (absolute loss) predicting seconds to
  decision from namespace, executor sizes, resources and request history.
* ``upload_anomaly_scores``: robust z-scores of each upload's size,
  timing, replays and content against its channel's median and MAD.
* ``channel_volume_forecast``: hourly envelope volume for the day after
  the log ends, from each channel's hour-of-day profile over the last
  week.

Training runs on Spark ML (distributed estimators over DataFrames); the
feature tables are built with joins and aggregations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courier.functions.routing import with_channel
from courier.functions.sequence import extreme_beyond
from courier.functions.times import hour_of_day, utc_day
from courier.operators.overrides import unique_requests
from courier.operators.status import job_durations
from courier.plans.render import request_outcome
from courier.session import ensure_checkpoint_dir

REQUEST = ["request_id", "submitted_ts"]
NUMERIC = ["cores_n", "instances_n", "leaf_count_n", "resources_n", "commands_n",
           "cache_files_n", "app_requests_n", "hour_n"]


def _time_split(df: DataFrame, holdout: float) -> DataFrame:
    """Mark the latest ``holdout`` share of submissions as the test split.

    Callers checkpoint the result: estimators pass over it many times, and
    the checkpoint keeps them from re-running the feature plan each time.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cut = df.agg(F.percentile_approx(F.unix_micros("submitted_ts"), 1.0 - holdout, 10000)
                 .alias("cut")).scalar()
    return df.withColumn("split", F.when(F.unix_micros("submitted_ts") > cut, "test")
                         .otherwise("train"))


def request_features(job_requests: DataFrame, rendered: DataFrame) -> DataFrame:
    """Numeric and categorical features of each rendered request, all known when it is submitted."""
    requests = unique_requests(job_requests).withColumn("day", utc_day("submitted_ts"))
    earlier = Window.partitionBy("app_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    app_load = (requests.groupBy("app_name", "day").agg(F.count(F.lit(1)).alias("n"))
                .select("app_name", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("app_requests")))
    r = (requests.join(app_load, ["app_name", "day"], "left")
         .select(*REQUEST, "app_name",
                 F.coalesce(F.size("resources"), F.lit(0)).alias("resources"),
                 F.coalesce(F.size("commands"), F.lit(0)).alias("commands"),
                 F.coalesce(F.size("cache_files"), F.lit(0)).alias("cache_files"),
                 "app_requests", hour_of_day("submitted_ts").alias("hour")))
    ok = rendered.where(F.col("error").isNull())
    f = ok.join(r, REQUEST)

    def num(c):
        return F.coalesce(F.col(c).try_cast("double"), F.lit(0.0))
    return f.select(
        *REQUEST, "namespace", "name",
        num("cores").alias("cores_n"), num("instances").alias("instances_n"),
        num("leaf_count").alias("leaf_count_n"), num("resources").alias("resources_n"),
        num("commands").alias("commands_n"), num("cache_files").alias("cache_files_n"),
        num("app_requests").alias("app_requests_n"), num("hour").alias("hour_n"))


def _pipeline(estimator) -> Pipeline:
    index = StringIndexer(inputCol="namespace", outputCol="ns_idx", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["ns_idx"], outputCols=["ns_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[*NUMERIC, "ns_vec"], outputCol="features")
    return Pipeline(stages=[index, onehot, assemble, estimator])


def job_failure_model(job_requests: DataFrame, rendered: DataFrame,
                      status_events: DataFrame, holdout: float = 0.2) -> DataFrame:
    """Failure probability of every decided request, with its split.

    Columns: request_id, submitted_ts, namespace, name, split, label
    (1 = FAILED), p_fail, predicted.
    """
    outcomes = request_outcome(rendered, status_events).where(
        F.col("outcome").isin("COMPLETED", "FAILED")).select(*REQUEST, "outcome")
    data = (request_features(job_requests, rendered).join(outcomes, REQUEST)
            .withColumn("label", (F.col("outcome") == "FAILED").cast("double")))
    data = _time_split(data, holdout).checkpoint()
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                            regParam=0.01)
    model = _pipeline(lr).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(*REQUEST, "namespace", "name", "split",
                         F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("p_fail"),
                         F.col("prediction").cast("int").alias("predicted"))


def job_duration_model(job_requests: DataFrame, rendered: DataFrame,
                       status_events: DataFrame, holdout: float = 0.2) -> DataFrame:
    """Predicted seconds to decision for every decided request, with its split.

    Trained with absolute loss on log(1 + seconds): durations are heavy
    tailed (reruns days later), so the fit follows the typical job instead
    of the tail, and predictions stay non-negative.
    """
    durations = job_durations(status_events).select("namespace", "name", "duration_s")
    data = (request_features(job_requests, rendered)
            .join(durations, ["namespace", "name"]))
    data = _time_split(data, holdout).withColumn("log_s", F.log1p("duration_s")).checkpoint()
    gbt = GBTRegressor(featuresCol="features", labelCol="log_s", lossType="absolute",
                       maxIter=30, maxDepth=3, seed=7)
    model = _pipeline(gbt).fit(data.where(F.col("split") == "train"))
    return model.transform(data).select(
        *REQUEST, "namespace", "name", "split", "duration_s",
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_s"))


def _robust_z(df: DataFrame, group: str, metrics: list[str]) -> DataFrame:
    """Add ``z_<m>``: the distance from the channel's median in its typical deviations."""
    stats = df.groupBy(group).agg(*[F.percentile_approx(m, 0.5, 1000).alias(f"med_{m}")
                                    for m in metrics])
    d = df.join(stats, group)
    mads = (d.groupBy(group).agg(*[F.percentile_approx(F.abs(F.col(m) - F.col(f"med_{m}")),
                                                       0.5, 1000).alias(f"mad_{m}")
                                   for m in metrics],
                                 *[F.avg(F.abs(F.col(m) - F.col(f"med_{m}"))).alias(f"mean_{m}") for m in metrics]))
    d = d.join(mads, group)
    for m in metrics:
        # Where most uploads are alike, the mean deviation takes the median's place.
        scale = F.when(F.col(f"mad_{m}") > 0, F.col(f"mad_{m}") * 1.4826).otherwise(F.col(f"mean_{m}") * 1.2533)
        d = d.withColumn(f"z_{m}", F.when(scale > 0, (F.col(m) - F.col(f"med_{m}")) / scale).otherwise(0.0))
    return d.drop(*[f"{kind}_{m}" for kind in ("med", "mad", "mean") for m in metrics])


ANOMALY_METRICS = ["rows", "batches", "replayed_rows", "late_batches", "spread_s",
                   "query_bytes", "missing_configs"]


def upload_anomaly_scores(envelopes: DataFrame) -> DataFrame:
    """Score each (channel, upload) against its channel's uploads.

    Metrics: rows, batches, replayed rows (copies beyond the first), late
    batches (overtaken by a higher batch), arrival spread in seconds, mean
    query bytes and configs missing.  The score is the largest absolute
    robust z-score; ``reason`` names the metric that gave it.
    """
    routed = with_channel(envelopes)
    per_row = (routed.groupBy("channel", "upload_id", "batch_seq", "row_seq")
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.min("received_ts").alias("arrival"),
                    F.max(F.octet_length("query")).alias("qbytes"),
                    F.max(F.col("config").isNull().cast("int")).alias("no_config")))
    per_batch = (per_row.groupBy("channel", "upload_id", "batch_seq")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.sum(F.col("copies") - 1).alias("replayed"),
                      F.min("arrival").alias("arrival"),
                      F.sum(F.coalesce("qbytes", F.lit(0))).alias("qbytes"),
                      F.sum("no_config").alias("no_config")))
    per_batch = extreme_beyond(per_batch, ["channel", "upload_id"], "batch_seq", "arrival",
                               "_first_higher", pick="min", higher=True)
    per_batch = per_batch.withColumn(
        "late", (F.col("_first_higher") < F.col("arrival")).cast("int"))
    uploads = (per_batch.groupBy("channel", "upload_id").agg(
        F.sum("rows").cast("double").alias("rows"),
        F.count(F.lit(1)).cast("double").alias("batches"),
        F.sum("replayed").cast("double").alias("replayed_rows"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("double").alias("late_batches"),
        ((F.unix_micros(F.max("arrival")) - F.unix_micros(F.min("arrival"))) / 1e6)
        .alias("spread_s"),
        (F.sum("qbytes") / F.sum("rows")).alias("query_bytes"),
        F.sum("no_config").cast("double").alias("missing_configs")))
    # Scoring reads the per-upload metrics three times (medians, deviations,
    # scores): checkpoint them once so the log is scanned once.
    ensure_checkpoint_dir(envelopes.sparkSession)
    scored = _robust_z(uploads.checkpoint(), "channel", ANOMALY_METRICS)
    z = [F.struct(F.abs(F.col(f"z_{m}")).alias("z"), F.lit(m).alias("metric"))
         for m in ANOMALY_METRICS]
    return scored.withColumn("top", F.greatest(*z)).select(
        "channel", "upload_id", *ANOMALY_METRICS,
        F.col("top.z").alias("score"), F.col("top.metric").alias("reason"))


def channel_volume_forecast(envelopes: DataFrame) -> DataFrame:
    """Hourly rows expected per channel on the UTC day after the log ends.

    forecast(channel, h) = rows in hour-of-day h over the whole log, divided
    by how often the log has that hour; hours without rows count as zero.
    """
    # The log is read once, into rows per (channel, hour); the span of the
    # log and the profile both come from that small table.
    hourly = (with_channel(envelopes).where(F.col("received_ts").isNotNull())
              .groupBy("channel", F.floor(F.unix_seconds("received_ts") / 3600).alias("hour_no"))
              .agg(F.count(F.lit(1)).alias("rows")))
    span = hourly.agg(F.min("hour_no").alias("first"), F.max("hour_no").alias("last")).first()
    if span["first"] is None:
        return hourly.select("channel", F.timestamp_seconds("hour_no").alias("hour"), F.lit(0.0).alias("forecast_rows"))
    h = F.col("h")
    held = F.floor((span["last"] - h) / 24) - F.floor((span["first"] - 1 - h) / 24)
    profile = hourly.groupBy("channel", F.pmod("hour_no", F.lit(24)).alias("h")).agg(F.sum("rows").alias("rows"))
    grid = hourly.select("channel").distinct().select("channel", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    next_day = (span["last"] // 24 + 1) * 24
    return (grid.join(profile, ["channel", "h"], "left")
            .select("channel", F.timestamp_seconds((h + next_day) * 3600).alias("hour"),
                    F.coalesce(F.col("rows") / F.greatest(held, F.lit(1)), F.lit(0.0)).alias("forecast_rows")))
