"""Runnable jobs: each takes a SparkSession and the folder holding the
relay's Parquet tables, and returns the job's result as a DataFrame.

Jobs that publish durable output (channel logs, datasets, registries)
write it to a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from courier.operators import channels as ch
from courier.operators import datasets as ds
from courier.operators import delivery as dl
from courier.operators import documents as dc
from courier.operators import envelope_reports as er
from courier.operators import models
from courier.operators import overrides as ov
from courier.operators import pods
from courier.operators import requests as rq
from courier.operators import status as st
from courier.operators import uploads as up
from courier.plans import render
from courier.session import work_dir
from courier.streaming import channels as scs
from courier.streaming import pods as spo
from courier.streaming import requests as srq
from courier.streaming import status as sst
from courier.streaming.sources import read_stream, start_batches, start_parquet, table_glob
from courier.sources.datasets import DatasetCatalog
from courier.sources.tables import Tables


def upload_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ch.upload_counts(Tables(spark, folder).envelopes)


def channel_put(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append to the channel log at ``root``; without one, to a new log."""
    return ch.channel_put(spark, Tables(spark, folder).envelopes,
                          root or work_dir(spark, "channel_put"))


def channel_log_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace the clean log at ``root``; without one, build a new log."""
    return ch.channel_log_build(spark, Tables(spark, folder).envelopes,
                                root or work_dir(spark, "channel_log_build"))


def new_channel_configs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ch.new_channel_configs(t.envelopes, t.known_channels)


def channel_registry_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Update the channel registry at ``root``; without one, start a new registry."""
    t = Tables(spark, folder)
    return ch.update_registry(spark, t.known_channels, t.envelopes, root or work_dir(spark, "channel_registry"))



def channel_hourly_volume(spark, folder):
    return er.channel_hourly_volume(Tables(spark, folder).envelopes)


def envelope_quarantine_report(spark, folder):
    return er.envelope_quarantine_report(Tables(spark, folder).envelopes)


def duplicate_batches(spark, folder):
    return er.duplicate_batches(Tables(spark, folder).envelopes)


def late_batches(spark, folder):
    return er.late_batches(Tables(spark, folder).envelopes)


def envelope_type_mix(spark, folder):
    return er.envelope_type_mix(Tables(spark, folder).envelopes)


def heavy_channels(spark, folder):
    return er.heavy_channels(Tables(spark, folder).envelopes)


def query_text_top(spark, folder):
    return er.query_text_top(Tables(spark, folder).envelopes)


def approx_distinct_queries(spark, folder):
    return er.approx_distinct_queries(Tables(spark, folder).envelopes)


def approx_batch_size_quantiles(spark, folder):
    return er.approx_batch_size_quantiles(Tables(spark, folder).envelopes)


def status_lookup(spark, folder):
    t = Tables(spark, folder)
    return st.status_lookup(t.watches, t.status_events)


def job_outcome(spark, folder):
    return st.job_outcome(Tables(spark, folder).status_events)


def job_durations(spark, folder):
    return st.job_durations(Tables(spark, folder).status_events)


def stuck_jobs(spark, folder):
    return st.stuck_jobs(Tables(spark, folder).status_events)


def namespace_daily_outcomes(spark, folder):
    return st.namespace_daily_outcomes(Tables(spark, folder).status_events)


def state_transition_counts(spark, folder):
    return st.state_transition_counts(Tables(spark, folder).status_events)


def approx_job_duration_quantiles(spark, folder):
    return st.approx_job_duration_quantiles(Tables(spark, folder).status_events)


def phase_watch(spark, folder):
    t = Tables(spark, folder)
    return pods.phase_watch(t.watches, t.pod_events)


def watch_outcome_summary(spark, folder):
    t = Tables(spark, folder)
    return pods.watch_outcome_summary(t.watches, t.pod_events)


def pod_phase_durations(spark, folder):
    return pods.pod_phase_durations(Tables(spark, folder).pod_events)


def pod_final_phase(spark, folder):
    return pods.pod_final_phase(Tables(spark, folder).pod_events)


def job_pod_mismatch(spark, folder):
    t = Tables(spark, folder)
    return pods.job_pod_mismatch(t.status_events, t.pod_events)


def pod_failure_reasons(spark, folder):
    return pods.pod_failure_reasons(Tables(spark, folder).pod_events)


def approx_distinct_pods(spark, folder):
    return pods.approx_distinct_pods(Tables(spark, folder).pod_events)


def document_parse(spark, folder):
    return dc.document_parse(Tables(spark, folder).project_templates)


def manifest_flatten(spark, folder):
    return dc.manifest_flatten(Tables(spark, folder).project_templates)


def manifest_key_frequency(spark, folder):
    return dc.manifest_key_frequency(Tables(spark, folder).project_templates)


def manifest_identity(spark, folder):
    return dc.manifest_identity(Tables(spark, folder).project_templates)


def placeholder_substitute(spark, folder):
    return dc.placeholder_substitute(Tables(spark, folder).project_templates)


def executor_coerce(spark, folder):
    return dc.executor_coerce(Tables(spark, folder).project_templates)


def manifest_scan(spark, folder):
    t = Tables(spark, folder)
    return dc.manifest_scan(t.job_requests, t.project_templates)


def override_parse_typed(spark, folder):
    return ov.override_parse_typed(Tables(spark, folder).job_requests)


def override_parse_simple(spark, folder):
    return ov.override_parse_simple(Tables(spark, folder).job_requests)


def override_fold(spark, folder):
    return ov.override_fold(Tables(spark, folder).job_requests)


def override_conflicts(spark, folder):
    return ov.override_conflicts(Tables(spark, folder).job_requests)


def document_merge(spark, folder):
    t = Tables(spark, folder)
    return ov.document_merge(t.job_requests, t.project_templates)


def request_pack(spark, folder):
    return render.request_pack(Tables(spark, folder).job_requests)


def _rendered(spark, folder):
    t = Tables(spark, folder)
    path = work_dir(spark, "manifest_render")
    render.manifest_render(t.job_requests, t.project_templates).write.parquet(path)
    return spark.read.schema(render.RENDER_SCHEMA).parquet(path)


def manifest_render(spark, folder):
    return _rendered(spark, folder)


def request_outcome(spark, folder):
    t = Tables(spark, folder)
    outcome = render.request_outcome(_rendered(spark, folder), t.status_events)
    path = work_dir(spark, "request_outcome")
    outcome.write.parquet(path)
    return spark.read.parquet(path)


def _catalog(spark, job, database):
    """The datasets of a lasting database, or of a new one if none is named."""
    return DatasetCatalog(spark, work_dir(spark, job), database or f"courier_{uuid.uuid4().hex[:12]}")


RAW_DATASET = "envelopes-raw"


def dataset_put(spark, folder, database=None):
    result = _catalog(spark, "dataset_put", database).put(RAW_DATASET, Tables(spark, folder).envelopes)
    return spark.createDataFrame(
        [(RAW_DATASET, result["row_count"], result["column_count"])],
        "name string, row_count bigint, column_count int")


def dataset_get(spark, folder, database=None):
    catalog = _catalog(spark, "dataset_get", database)
    catalog.put(RAW_DATASET, Tables(spark, folder).envelopes)
    return catalog.get(RAW_DATASET)


def dataset_info(spark, folder, database=None):
    catalog = _catalog(spark, "dataset_info", database)
    catalog.put(RAW_DATASET, Tables(spark, folder).envelopes)
    return catalog.info(RAW_DATASET)


def dataset_catalog_replay(spark, folder):
    t = Tables(spark, folder)
    return ds.dataset_catalog_replay(t.dataset_actions, t.envelopes)


def dataset_delete(spark, folder, table=None):
    """What each delete did; the datasets left are the partitions of ``table``, or of a new table if none is named."""
    t = Tables(spark, folder)
    ds.replay_into_table(spark, t.dataset_actions, t.envelopes, table or f"courier_datasets_{uuid.uuid4().hex[:12]}")
    return ds.dataset_delete(t.dataset_actions, t.envelopes)


def dataset_list(spark, folder):
    t = Tables(spark, folder)
    return ds.store_catalog(spark, ds.final_catalog(t.dataset_actions, t.envelopes),
                            t.envelopes, work_dir(spark, "dataset_list"))


def upload_dataset_store(spark, folder):
    t = Tables(spark, folder)
    return ds.store_uploads(spark, ds.upload_dataset_store(t.envelopes), t.envelopes,
                            work_dir(spark, "upload_dataset_store"))


def arrow_ipc_read(spark, folder):
    return up.arrow_ipc_read(Tables(spark, folder).upload_blobs)


def envelope_conform(spark, folder):
    return up.envelope_conform(Tables(spark, folder).upload_blobs)


def upload_rejection_summary(spark, folder):
    return up.upload_rejection_summary(Tables(spark, folder).upload_blobs)


def upload_ingest(spark, folder, root=None):
    """Ingest into the log at ``root``; without one, into a new log."""
    return up.upload_ingest(spark, Tables(spark, folder).upload_blobs,
                            root or work_dir(spark, "upload_ingest"))


def arrow_ipc_write(spark, folder):
    return up.arrow_ipc_write(spark, Tables(spark, folder).envelopes,
                              work_dir(spark, "arrow_ipc_write"), max_rows=10000)


def fingerprint_reuse(spark, folder):
    return rq.fingerprint_reuse(Tables(spark, folder).job_requests)


def cache_file_groups(spark, folder):
    return rq.cache_file_groups(spark, Tables(spark, folder).job_requests)


def frequent_cache_files(spark, folder):
    return rq.frequent_cache_files(Tables(spark, folder).job_requests)


def app_run_history(spark, folder):
    t = Tables(spark, folder)
    return rq.app_run_history(t.job_requests, t.status_events)


def request_upsert(spark, folder, table_root=None):
    """Merge the folder's job requests into the current-request table.

    ``table_root`` holds the durable, versioned table; every call publishes
    one new version, so a table can be fed increment by increment.  Without
    it the table starts empty in a fresh folder under the checkpoint root.
    """
    root = table_root or work_dir(spark, "request_upsert")
    rq.merge_requests(spark, root, Tables(spark, folder).job_requests)
    return rq.read_requests(spark, root)


def channel_log_merge(spark, folder, log_root=None, increment_id=None):
    """Merge the folder's envelopes into the keyed channel log as one increment.

    ``log_root`` holds the durable log (a fresh folder under the checkpoint
    root when not given).  ``increment_id`` names the increment; merging an
    id that is already in the log is a no-op.  It defaults to a digest of
    the table's files, so re-running the job on the same files changes
    nothing, and a table that has grown is merged again as a whole.
    """
    root = log_root or work_dir(spark, "channel_log_merge")
    envelopes = Tables(spark, folder).envelopes
    ch.merge_increment(spark, root, envelopes, increment_id or ch.content_id(spark, envelopes))
    return ch.read_merged_log(spark, root)


def config_validity_by_channel(spark, folder):
    return ch.config_validity_by_channel(Tables(spark, folder).envelopes)


def new_channel_launch(spark, folder):
    t = Tables(spark, folder)
    launches = ch.new_channel_launch(t.envelopes, t.known_channels)
    path = work_dir(spark, "new_channel_launch")
    launches.write.parquet(path)
    return spark.read.schema(launches.schema).parquet(path)


# -- continuous jobs, run over the whole table until it is consumed --------

SUBSCRIBED_CHANNEL = "jobs-main"
CONSUMERS = 4


def _stream(spark, folder, name):
    return read_stream(spark, table_glob(folder, name), name)


def _finish(query):
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def channel_subscribe(spark, folder):
    root = work_dir(spark, "channel_subscribe")
    rows = scs.subscribe(_stream(spark, folder, "envelopes"), SUBSCRIBED_CHANNEL)
    _finish(start_parquet(rows, root + "/out", root + "/checkpoint"))
    return spark.read.schema(rows.schema).parquet(root + "/out")


def channel_share(spark, folder):
    root = work_dir(spark, "channel_share")
    rows = scs.share(_stream(spark, folder, "envelopes"), SUBSCRIBED_CHANNEL, CONSUMERS)
    _finish(start_parquet(rows, root + "/out", root + "/checkpoint",
                          partition_by=["consumer"]))
    return spark.read.schema(rows.schema).parquet(root + "/out")


def channel_volume_stream(spark, folder):
    root = work_dir(spark, "channel_volume_stream")
    counts = scs.volume_windows(_stream(spark, folder, "envelopes"))
    _finish(start_parquet(counts, root + "/out", root + "/checkpoint"))
    return spark.read.schema(counts.schema).parquet(root + "/out")


def new_channel_stream(spark, folder):
    root = work_dir(spark, "new_channel_stream")
    rows = scs.new_channels(_stream(spark, folder, "envelopes"),
                            Tables(spark, folder).known_channels)
    _finish(start_parquet(rows, root + "/out", root + "/checkpoint"))
    return spark.read.schema(rows.schema).parquet(root + "/out")


def job_outcome_stream(spark, folder):
    root = work_dir(spark, "job_outcome_stream")
    rows = sst.job_outcomes(_stream(spark, folder, "status_events"))
    _finish(start_batches(rows, sst.outcome_batches(spark, root + "/table"),
                          root + "/checkpoint"))
    return sst.read_outcomes(spark, root + "/table")


def status_window_stream(spark, folder):
    root = work_dir(spark, "status_window_stream")
    counts = sst.status_windows(_stream(spark, folder, "status_events"))
    _finish(start_parquet(counts, root + "/out", root + "/checkpoint"))
    return spark.read.schema(counts.schema).parquet(root + "/out")


def job_state_upsert_stream(spark, folder):
    root = work_dir(spark, "job_state_upsert_stream")
    _finish(start_batches(_stream(spark, folder, "status_events"),
                          sst.job_state_batches(spark, root + "/table"),
                          root + "/checkpoint"))
    return sst.read_job_states(spark, root + "/table")


def pod_phase_upsert_stream(spark, folder):
    root = work_dir(spark, "pod_phase_upsert_stream")
    _finish(start_batches(_stream(spark, folder, "pod_events"),
                          sst.pod_phase_batches(spark, root + "/table"),
                          root + "/checkpoint"))
    return sst.read_pod_phases(spark, root + "/table")


def phase_watch_stream(spark, folder):
    root = work_dir(spark, "phase_watch_stream")
    rows = spo.watch_outcomes(_stream(spark, folder, "watches"),
                              _stream(spark, folder, "pod_events"))
    _finish(start_parquet(rows, root + "/out", root + "/checkpoint"))
    return spark.read.schema(rows.schema).parquet(root + "/out")


def request_render_stream(spark, folder):
    root = work_dir(spark, "request_render_stream")
    templates = Tables(spark, folder).project_templates
    _finish(start_batches(srq.new_submissions(_stream(spark, folder, "job_requests")),
                          srq.render_batches(spark, root + "/table", templates),
                          root + "/checkpoint"))
    return srq.read_rendered(spark, root + "/table")


def _rendered_requests(spark, folder):
    t = Tables(spark, folder)
    path = work_dir(spark, "rendered_requests")
    render.manifest_render(t.job_requests, t.project_templates).write.parquet(path)
    return spark.read.schema(render.RENDER_SCHEMA).parquet(path)


def job_failure_model(spark, folder):
    t = Tables(spark, folder)
    return models.job_failure_model(t.job_requests, _rendered_requests(spark, folder),
                                    t.status_events)


def job_duration_model(spark, folder):
    t = Tables(spark, folder)
    return models.job_duration_model(t.job_requests, _rendered_requests(spark, folder),
                                     t.status_events)


def upload_anomaly_scores(spark, folder):
    return models.upload_anomaly_scores(Tables(spark, folder).envelopes)


def channel_volume_forecast(spark, folder):
    return models.channel_volume_forecast(Tables(spark, folder).envelopes)


def channel_delivery(spark, folder):
    t = Tables(spark, folder)
    return dl.channel_delivery(t.envelopes, t.consumer_acks)


def channel_backlog(spark, folder):
    t = Tables(spark, folder)
    return dl.channel_backlog(t.envelopes, t.consumer_acks)


def channel_log_trim(spark, folder, root=None):
    """Append the folder's envelopes to the delivery log at ``root``, or to a new one, and clear it of taken batches."""
    t = Tables(spark, folder)
    root = root or work_dir(spark, "channel_log_trim")
    dl.append_envelopes(spark, t.envelopes, root)
    return dl.trim_log(spark, t.consumer_acks, root)


def request_latency(spark, folder):
    t = Tables(spark, folder)
    return dl.request_latency(t.job_runs, t.status_events)


def namespace_core_hours(spark, folder):
    t = Tables(spark, folder)
    return dl.namespace_core_hours(t.job_runs, render.manifest_render(t.job_requests, t.project_templates), t.status_events)
