import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from courier.operators import models
from courier.sources.tables import ENVELOPE_SCHEMA, SCHEMAS, read_table


def test_forecast_matches_hour_profile(spark, sf_dir):
    env = read_table(spark, sf_dir, "envelopes")
    got = {(r.channel, r.hour.hour): r.forecast_rows
           for r in models.channel_volume_forecast(env).collect()}
    pdf = pd.read_parquet(f"{sf_dir}/envelopes.parquet")
    pdf["channel"] = pdf["path"].map(lambda p: p[0] if p is not None and len(p) else None)
    pdf = pdf[pdf["channel"].notna() & (pdf["channel"] != "")]
    hours = pd.date_range(pdf["received_ts"].min().floor("h"), pdf["received_ts"].max(), freq="h")
    held = hours.hour.value_counts()
    rows = pdf.groupby(["channel", pdf["received_ts"].dt.hour]).size()
    expected = {key: n / held[key[1]] for key, n in rows.items()}
    assert len(got) == 24 * pdf["channel"].nunique()
    for (channel, hour), value in expected.items():
        assert got[(channel, hour)] == pytest.approx(value)


def test_anomaly_flags_injected_upload(spark):
    # Made-up uploads: twenty ordinary ones and one with fifty times the rows.
    base = dt.datetime(2026, 3, 2, 12)
    rows = []
    for u in range(20):
        for r in range(10):
            rows.append((u, 0, r, ["ch"], base + dt.timedelta(hours=u), "sql", "select 1", None))
    for r in range(500):
        rows.append((99, r // 50, r % 50, ["ch"], base, "sql", "select 1", None))
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    scores = models.upload_anomaly_scores(df).orderBy(F.col("score").desc()).collect()
    assert scores[0].upload_id == 99 and scores[0].score > 3
    assert all(s.score < 3 for s in scores[1:])


def test_features_count_only_earlier_days(spark):
    requests = [(f"r{i}", "app", None, "p", dt.datetime(2026, 3, day, 12), None, None, None, None, None)
                for i, day in enumerate([1, 1, 2, 4])]
    fields = [f.name for f in SCHEMAS["job_requests"].fields]
    table = spark.createDataFrame([dict(zip(["request_id", "app_name", "uri", "project_dir", "submitted_ts"], r)) | {
        f: None for f in fields[5:]} for r in requests], SCHEMAS["job_requests"])
    rendered = table.selectExpr("request_id", "submitted_ts", "'n' AS namespace", "'a' AS name", "'1' AS cores",
                                "'1' AS instances", "3 AS leaf_count", "CAST(null AS string) AS error")
    found = {r.request_id: r.app_requests_n for r in models.request_features(table, rendered).collect()}
    assert found == {"r0": 0, "r1": 0, "r2": 2, "r3": 3}
