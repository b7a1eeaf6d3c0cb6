import pytest

from courier import jobs
from courier.testing import diff, spark_rows


def _envelope_rows():
    from datetime import datetime, timedelta
    t0 = datetime(2026, 3, 2, 8, 0, 0)
    rows = []
    for u in range(1, 5):
        for b in range(3):
            for r in range(2):
                rows.append((u, b, r, [f"ch{u % 2}", "x"], t0 + timedelta(days=3 * b, minutes=u),
                             "SQL", f"select {u}", None))
    rows.append((1, 0, 0, ["ch1", "x"], t0 + timedelta(days=9), "SQL", "select 1", None))
    rows.append((1, 0, 0, ["ch1", "x"], t0 + timedelta(days=9), "SQL", "other copy", None))
    rows.append((9, 0, 0, None, t0, "SQL", "no path", None))
    rows.append((9, 0, 1, ["", "x"], t0, "SQL", "empty channel", None))
    rows.append((9, 1, 0, ["007"], None, None, None, None))
    return rows


def test_channel_log_merge_job_is_idempotent_per_folder(spark, small_dir):
    from courier.session import work_dir
    root = work_dir(spark, "merge-job")
    first = spark_rows(jobs.channel_log_merge(spark, small_dir, log_root=root))
    again = spark_rows(jobs.channel_log_merge(spark, small_dir, log_root=root))
    assert first == again


def test_earliest_copy_skips_null_times_and_breaks_ties_by_content(spark):
    from courier.functions.dedupe import earliest_by_key, latest_by_key
    rows = [(1, None, "undated"), (1, "2026-03-02 10:00:00", "b"), (1, "2026-03-02 10:00:00", "a"),
            (1, "2026-03-03 10:00:00", "late"), (2, None, "x"), (2, None, None),
            (3, "2026-03-01 00:00:00", None), (3, "2026-03-01 00:00:00", "z")]
    df = spark.createDataFrame(rows, "k int, ts string, v string").selectExpr("k", "CAST(ts AS timestamp) AS ts", "v")
    first = {r.k: (str(r.ts) if r.ts else None, r.v)
             for r in earliest_by_key(df, ["k"], ["ts"]).collect()}
    assert first == {1: ("2026-03-02 10:00:00", "a"), 2: (None, "x"), 3: ("2026-03-01 00:00:00", "z")}
    last = {r.k: r.v for r in latest_by_key(df, ["k"], ["ts"]).collect()}
    assert last[1] == "late" and last[3] == "z"
