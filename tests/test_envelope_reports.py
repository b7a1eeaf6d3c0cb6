import math

import pytest

from courier import jobs
from courier.operators import envelope_reports as er
from courier.testing import diff, rows_of, spark_rows

CASES = [
    ("channel_hourly_volume", jobs.channel_hourly_volume, er.CHANNEL_HOURLY_VOLUME_SQL),
    ("envelope_quarantine_report", jobs.envelope_quarantine_report, er.ENVELOPE_QUARANTINE_REPORT_SQL),
    ("duplicate_batches", jobs.duplicate_batches, er.DUPLICATE_BATCHES_SQL),
    ("late_batches", jobs.late_batches, er.LATE_BATCHES_SQL),
    ("envelope_type_mix", jobs.envelope_type_mix, er.ENVELOPE_TYPE_MIX_SQL),
    ("heavy_channels", jobs.heavy_channels, er.HEAVY_CHANNELS_SQL),
    ("query_text_top", jobs.query_text_top, er.QUERY_TEXT_TOP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, job, sql):
    df = job(spark, sf_dir)
    expected = rows_of(duck.execute(sql).df(), df.columns)
    actual = spark_rows(df)
    assert actual == expected, diff(expected, actual)


def test_approx_distinct_queries_within_bound(spark, sf_dir, duck):
    got = {r.channel: (r.distinct_queries, r.rows)
           for r in jobs.approx_distinct_queries(spark, sf_dir).collect()}
    exact = duck.execute("""
        SELECT path[1] AS channel, count(DISTINCT query) AS d, count(*) AS n FROM envelopes
        WHERE path[1] <> '' AND query IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {c for c, _, _ in exact}
    for channel, d, n in exact:
        est, rows = got[channel]
        assert rows == n
        assert est >= 1 and abs(est - d) <= 0.05 * d


def test_batch_size_quantiles_within_rank_bound(spark, sf_dir, duck):
    got = {r.channel: r for r in jobs.approx_batch_size_quantiles(spark, sf_dir).collect()}
    sizes = duck.execute("""
        SELECT channel, list(size ORDER BY size) FROM (
          SELECT path[1] AS channel, upload_id, batch_seq, count(DISTINCT row_seq) AS size
          FROM envelopes WHERE path[1] <> '' GROUP BY ALL) GROUP BY 1""").fetchall()
    assert set(got) == {c for c, _ in sizes}
    for channel, values in sizes:
        n = len(values)
        row = got[channel]
        assert row.batches == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_late_batches_brute_force(spark):
    import datetime as dt
    import random

    from courier.sources.tables import ENVELOPE_SCHEMA
    rng = random.Random(3)
    base = dt.datetime(2026, 3, 2, 9, 0)
    rows = []
    for upload in (1, 2, 3):
        for seq in range(300 if upload == 1 else 20):
            jitter = rng.choice([0, 0, 0, 0, 5, -7, 40]) if upload != 3 else 0
            when = base + dt.timedelta(seconds=10 * seq + jitter)
            for copy in range(1 + (seq % 9 == 0)):
                rows.append((upload, seq, 0, ["ch", "x"], when + dt.timedelta(seconds=copy),
                             "SQL", "q", None))
    rows.append((None, 1, 0, ["ch"], base, "SQL", "q", None))
    rows.append((1, None, 0, ["ch"], base, "SQL", "q", None))
    rows.append((1, 301, 0, ["ch"], None, "SQL", "q", None))
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    arrival = {}
    for u, b, _, _, t, *_ in rows:
        if u is not None and b is not None and t is not None:
            arrival[(u, b)] = min(arrival.get((u, b), t), t)
    want = {}
    for (u, b), t in arrival.items():
        over = [t2 for (u2, b2), t2 in arrival.items() if u2 == u and b2 > b and t2 < t]
        if over:
            want[(u, b)] = (t, len(over), (t - min(over)).total_seconds())
    got = {(r.upload_id, r.batch_seq): (r.arrival, r.overtaken_by, r.lag_s)
           for r in er.late_batches(df).collect()}
    assert want and got == want
