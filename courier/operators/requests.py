"""Job-request history: fingerprints, shared cache files, upserts, apps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courier.operators.status import job_outcome
from courier.session import ensure_checkpoint_dir
from courier.streaming import keyed_table

REQUEST = ["request_id", "submitted_ts"]


def fingerprint_reuse(job_requests: DataFrame) -> DataFrame:
    """Per fingerprint: requests, apps, and the request that used it first."""
    uses = (job_requests.select("request_id", "app_name", "submitted_ts",
                                F.explode(F.array_distinct("fingerprints")).alias("fingerprint"))
            .where(F.col("fingerprint").isNotNull()).distinct())
    return uses.groupBy("fingerprint").agg(
        F.countDistinct("request_id").alias("requests"),
        F.countDistinct("app_name").alias("apps"),
        F.min_by(F.struct("request_id", "submitted_ts"),
                 F.struct("submitted_ts", "request_id")).alias("f")
    ).select("fingerprint", "requests", "apps", F.col("f.request_id").alias("first_request_id"),
             F.col("f.submitted_ts").alias("first_ts"))


FINGERPRINT_REUSE_SQL = """
WITH u AS (
  SELECT DISTINCT request_id, app_name, submitted_ts, unnest(fingerprints) AS fingerprint
  FROM job_requests)
SELECT fingerprint, count(DISTINCT request_id) AS requests, count(DISTINCT app_name) AS apps,
       arg_min(request_id, (submitted_ts, request_id)) AS first_request_id,
       min(submitted_ts) AS first_ts
FROM u WHERE fingerprint IS NOT NULL GROUP BY 1
"""


def cache_file_groups(spark: SparkSession, job_requests: DataFrame) -> DataFrame:
    """Connected components of requests linked by shared cache files.

    Labels start as the request's own id and only ever decrease.  Each
    round sends the smallest label of every cache file to all its requests
    (one aggregation per side, combined map-side, so a file shared by very
    many requests is not gathered in one task), then lets every request
    jump to its label's label.  Rounds repeat until no label changes; the
    lineage is cut with reliable checkpoints.
    """
    ensure_checkpoint_dir(spark)
    nodes = job_requests.select("request_id").distinct()
    edges = (job_requests.select("request_id", F.explode("cache_files").alias("file"))
             .where(F.col("file").isNotNull()).distinct()).checkpoint()
    labels = nodes.withColumn("label", F.col("request_id")).checkpoint()
    rounds = 0
    while True:
        file_label = (edges.join(labels, "request_id").groupBy("file")
                      .agg(F.min("label").alias("fl")))
        offered = (edges.join(file_label, "file").groupBy("request_id")
                   .agg(F.min("fl").alias("offer")))
        stepped = (labels.join(offered, "request_id", "left")
                   .select("request_id", F.least("label", F.coalesce("offer", "label"))
                           .alias("label")))
        jumps = stepped.select(F.col("request_id").alias("label"),
                               F.col("label").alias("via"))
        jumped = (stepped.join(jumps, "label", "left")
                  .select("request_id", F.least("label", F.coalesce("via", "label"))
                          .alias("label")))
        rounds += 1
        jumped = jumped.checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "request_id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .select("request_id", F.col("label").alias("group_id"), "group_size"))


def frequent_cache_files(job_requests: DataFrame, support: float = 0.01) -> DataFrame:
    """Cache files used by at least ``support`` of request rows.

    Counts are exact (a partial aggregation per file), which is within any
    error bound; a row using a file several times counts once.
    """
    total = job_requests.agg(F.count(F.lit(1)).alias("n")).scalar()
    uses = (job_requests.select(F.explode(F.array_distinct(
        F.filter("cache_files", lambda x: x.isNotNull()))).alias("cache_file"))
        .groupBy("cache_file").agg(F.count(F.lit(1)).alias("uses")))
    return uses.where(F.col("uses") >= F.lit(support) * total)


FREQUENT_CACHE_FILES_SQL = """
WITH u AS (
  SELECT DISTINCT rid, f AS cache_file FROM (
    SELECT row_number() OVER () AS rid, unnest(cache_files) AS f FROM job_requests)
  WHERE f IS NOT NULL)
SELECT cache_file, count(*) AS uses FROM u GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM job_requests)
"""


SUBMISSION_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("submitted_ts", T.TimestampType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("project_dir", T.StringType()),
    T.StructField("resources", T.ArrayType(T.StringType())),
])
_REQUEST_FIELDS = ["app_name", "uri", "project_dir", "resources"]


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """One row per request and submission time; of several, the one that sorts last."""
    return (submissions.groupBy("request_id", "submitted_ts").agg(F.max(F.struct(*_REQUEST_FIELDS)).alias("r"))
            .select("request_id", "submitted_ts", "r.*"))


def merge_requests(spark: SparkSession, root: str, job_requests: DataFrame) -> None:
    """Merge request rows into the table at ``root``.

    Merging the same rows again, or in pieces in any order, gives the same
    table.
    """
    keyed_table.append_changes(spark, root, SUBMISSION_SCHEMA, job_requests.select(*SUBMISSION_SCHEMA.names),
                               keyed_table.next_version(spark, root), distinct_submissions)


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    """The latest submission of each request, and how many times it was submitted."""
    submissions = keyed_table.read_reduced(spark, root, SUBMISSION_SCHEMA, distinct_submissions)
    return (submissions.groupBy("request_id")
            .agg(F.max(F.struct("submitted_ts", *_REQUEST_FIELDS)).alias("r"), F.count("submitted_ts").alias("submissions"))
            .select("request_id", "r.app_name", "r.uri", "r.project_dir", "r.submitted_ts", "r.resources", "submissions"))


def app_run_history(job_requests: DataFrame, status_events: DataFrame) -> DataFrame:
    """Per app name: requests, submissions, projects, dates and job outcomes."""
    r = job_requests.select("app_name", "request_id", "submitted_ts", "project_dir").distinct()
    reqs = r.groupBy("app_name").agg(
        F.countDistinct("request_id").alias("requests"),
        F.countDistinct("request_id", "submitted_ts").alias("submissions"),
        F.countDistinct("project_dir").alias("projects"),
        F.min("submitted_ts").alias("first_submitted"),
        F.max("submitted_ts").alias("last_submitted"))
    o = job_outcome(status_events).groupBy(F.col("name").alias("app_name")).agg(
        F.count(F.when(F.col("outcome") == "COMPLETED", 1)).alias("completed"),
        F.count(F.when(F.col("outcome") == "FAILED", 1)).alias("failed"),
        F.count(F.when(F.col("outcome") == "PENDING", 1)).alias("pending"))
    return (reqs.join(o, "app_name", "left")
            .select("app_name", "requests", "submissions", "projects", "first_submitted",
                    "last_submitted",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("completed", "failed", "pending")]))


CACHE_FILE_GROUPS_SQL = """
WITH RECURSIVE n AS (SELECT DISTINCT request_id FROM job_requests),
e AS (SELECT DISTINCT request_id, f FROM (
        SELECT request_id, unnest(cache_files) AS f FROM job_requests) WHERE f IS NOT NULL),
p AS (SELECT DISTINCT a.request_id AS x, b.request_id AS y FROM e a JOIN e b ON a.f = b.f),
r(x, y) AS (SELECT request_id, request_id FROM n
            UNION SELECT r.x, p.y FROM r JOIN p ON r.y = p.x),
g AS (SELECT x AS request_id, min(y) AS group_id FROM r GROUP BY 1)
SELECT request_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""

APP_RUN_HISTORY_SQL = """
WITH s AS (
  SELECT namespace, name, ts, seq,
    CASE WHEN text IS NOT NULL AND json_valid(text)
         THEN coalesce(json_extract_string(text, '$.status.applicationState.state'), '')
         ELSE '' END AS state FROM status_events),
o AS (
  SELECT namespace, name,
    coalesce(arg_min(state, (ts, seq)) FILTER (WHERE state IN ('COMPLETED', 'FAILED')), 'PENDING')
      AS outcome
  FROM s GROUP BY ALL),
oc AS (
  SELECT name AS app_name,
    count(*) FILTER (WHERE outcome = 'COMPLETED') AS completed,
    count(*) FILTER (WHERE outcome = 'FAILED') AS failed,
    count(*) FILTER (WHERE outcome = 'PENDING') AS pending
  FROM o GROUP BY 1),
r AS (
  SELECT app_name, count(DISTINCT request_id) AS requests,
    count(DISTINCT (request_id, submitted_ts)) AS submissions,
    count(DISTINCT project_dir) AS projects,
    min(submitted_ts) AS first_submitted, max(submitted_ts) AS last_submitted
  FROM job_requests GROUP BY 1)
SELECT r.*, coalesce(oc.completed, 0) AS completed, coalesce(oc.failed, 0) AS failed,
       coalesce(oc.pending, 0) AS pending
FROM r LEFT JOIN oc USING (app_name)
"""

REQUEST_UPSERT_SQL = """
SELECT request_id,
  arg_max({'a': app_name, 'u': uri, 'p': project_dir, 'r': resources}, submitted_ts).a AS app_name,
  arg_max({'a': app_name, 'u': uri, 'p': project_dir, 'r': resources}, submitted_ts).u AS uri,
  arg_max({'a': app_name, 'u': uri, 'p': project_dir, 'r': resources}, submitted_ts).p AS project_dir,
  max(submitted_ts) AS submitted_ts,
  arg_max({'a': app_name, 'u': uri, 'p': project_dir, 'r': resources}, submitted_ts).r AS resources,
  count(DISTINCT submitted_ts) AS submissions
FROM job_requests GROUP BY 1
"""
