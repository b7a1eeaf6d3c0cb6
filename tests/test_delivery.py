import datetime as dt

import pytest

from courier import jobs
from courier.operators import delivery
from courier.sources.tables import SCHEMAS
from courier.testing import diff, rows_of, spark_rows

CASES = [
    (jobs.channel_delivery, delivery.CHANNEL_DELIVERY_SQL),
    (jobs.channel_backlog, delivery.CHANNEL_BACKLOG_SQL),
    (jobs.channel_log_trim, delivery.CHANNEL_LOG_TRIM_SQL),
    (jobs.request_latency, delivery.REQUEST_LATENCY_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    found = job(spark, sf_dir)
    expected, actual = rows_of(duck.execute(sql).df(), found.columns), spark_rows(found)
    assert actual == expected, diff(expected, actual)


def test_backlog_fills_quiet_hours_after_summing_up(spark):
    def at(hours):
        return dt.datetime(2026, 3, 2) + dt.timedelta(hours=hours)

    # Upload 1 arrives first but is taken before its hour ends; upload 2 waits for 1000 hours.
    envelopes = spark.createDataFrame([(1, 0, 0, ["c"], at(0.2), "t", "q", None), (2, 0, 0, ["c"], at(2), "t", "q", None),
                                       (2, 0, 1, ["c"], at(2), "t", "q", None), (3, 0, 0, None, at(1005), "t", "q", None)],
                                      SCHEMAS["envelopes"])
    acks = spark.createDataFrame([("c", 1, 1, 0, at(0.5)), ("c", 1, 2, 0, at(1002))], SCHEMAS["consumer_acks"])
    found = delivery.channel_backlog(envelopes, acks)
    assert [(r.hour, r.backlog) for r in found.orderBy("hour").collect()] == [(at(h), 2 if 2 <= h < 1002 else 0) for h in range(1006)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("explode(sequence(") < plan.index("Window") < plan.index("Aggregate")  # no hour without a change is shuffled


def test_core_hours_of_reused_names(spark):
    def at(hours):
        return dt.datetime(2026, 3, 2) + dt.timedelta(hours=hours)

    def seen(hours, state):
        return ("n", "a", at(hours), 0, '{"status":{"applicationState":{"state":"%s"}}}' % state)

    runs = [(1, "r1", at(0), "n", "a", at(1), at(5)), (2, "r2", at(0), "n", "a", at(6), None), (3, "r3", at(0), "n", "b", at(7), None),
            (4, "gone", at(0), "n", "c", at(7), at(6))]
    events = [seen(2, "RUNNING"), seen(3, "COMPLETED"), seen(3, "COMPLETED"), seen(5, "FAILED"), seen(10, "RUNNING")]
    rendered = spark.createDataFrame([("r1", at(0), "2", "3"), ("r2", at(0), "1.5", "1"), ("r3", at(0), "4\n", "1")],
                                     "request_id string, submitted_ts timestamp, cores string, instances string")
    found = delivery.namespace_core_hours(spark.createDataFrame(runs, SCHEMAS["job_runs"]), rendered,
                                          spark.createDataFrame(events, SCHEMAS["status_events"])).collect()
    # Two hours on six cores, then four hours to the end of the log on one and a half.
    assert [(r.namespace, str(r.day), r.runs, r.unsized_runs, r.core_hours) for r in found] == [("n", "2026-03-02", 4, 2, 18.0)]
