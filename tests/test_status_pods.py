import math

import pytest

from courier import jobs
from courier.operators import pods
from courier.operators import status as st
from courier.testing import diff, rows_of, spark_rows

CASES = [
    ("status_lookup", jobs.status_lookup, st.STATUS_LOOKUP_SQL),
    ("job_outcome", jobs.job_outcome, st.JOB_OUTCOME_SQL),
    ("job_durations", jobs.job_durations, st.JOB_DURATIONS_SQL),
    ("stuck_jobs", jobs.stuck_jobs, st.STUCK_JOBS_SQL),
    ("namespace_daily_outcomes", jobs.namespace_daily_outcomes, st.NAMESPACE_DAILY_OUTCOMES_SQL),
    ("state_transition_counts", jobs.state_transition_counts, st.STATE_TRANSITION_COUNTS_SQL),
    ("phase_watch", jobs.phase_watch, pods.PHASE_WATCH_SQL),
    ("watch_outcome_summary", jobs.watch_outcome_summary, pods.WATCH_OUTCOME_SUMMARY_SQL),
    ("pod_phase_durations", jobs.pod_phase_durations, pods.PHASE_DURATIONS_SQL),
    ("pod_final_phase", jobs.pod_final_phase, pods.POD_FINAL_PHASE_SQL),
    ("job_pod_mismatch", jobs.job_pod_mismatch, pods.JOB_POD_MISMATCH_SQL),
    ("pod_failure_reasons", jobs.pod_failure_reasons, pods.POD_FAILURE_REASONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, job, sql):
    df = job(spark, sf_dir)
    expected = rows_of(duck.execute(sql).df(), df.columns)
    actual = spark_rows(df)
    assert actual == expected, diff(expected, actual)


def test_distinct_pods_within_bound(spark, sf_dir, duck):
    got = {(r.namespace, r.day): (r.events, r.pods)
           for r in jobs.approx_distinct_pods(spark, sf_dir).collect()}
    exact = duck.execute("""SELECT namespace, CAST(ts AS DATE), count(*), count(DISTINCT pod)
                            FROM pod_events GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for ns, day, n, d in exact:
        events, est = got[(ns, day)]
        assert events == n and abs(est - d) <= 0.05 * d


def test_duration_quantiles_within_rank_bound(spark, sf_dir, duck):
    got = {(r.namespace, r.outcome): r
           for r in jobs.approx_job_duration_quantiles(spark, sf_dir).collect()}
    groups = duck.execute(f"""SELECT namespace, outcome, list(round(duration_s, 6) ORDER BY duration_s)
                             FROM ({st.JOB_DURATIONS_SQL}) GROUP BY 1, 2""").fetchall()
    assert len(got) == len(groups)
    for ns, outcome, values in groups:
        n = len(values)
        row = got[(ns, outcome)]
        assert row.jobs == n
        for q, v in ((0.5, row.p50_s), (0.95, row.p95_s)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == round(v, 6)]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
