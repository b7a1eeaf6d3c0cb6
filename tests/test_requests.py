import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from courier.operators import requests as rq
from courier.sources.tables import JOB_REQUEST_SCHEMA, read_table
from courier.testing import spark_rows


def _apply(spark, root, requests, order):
    piece = F.pmod(F.xxhash64("request_id", "submitted_ts"), F.lit(3))
    for part in order:
        rq.merge_requests(spark, root, requests.where(piece == part))
    return spark_rows(rq.read_requests(spark, root))


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_file = {}
    for rid, f in pairs:
        by_file.setdefault(f, []).append(rid)
    for members in by_file.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_cache_file_groups_match_union_find(spark, sf_dir):
    got = {r.request_id: (r.group_id, r.group_size)
           for r in rq.cache_file_groups(spark, read_table(spark, sf_dir, "job_requests")).collect()}
    rows = pq.read_table(f"{sf_dir}/job_requests.parquet").to_pylist()
    nodes = {r["request_id"] for r in rows}
    pairs = {(r["request_id"], f) for r in rows for f in (r["cache_files"] or []) if f is not None}
    assert got == _components(pairs, nodes)


def test_cache_file_chain(spark):
    ts = dt.datetime(2026, 3, 2)

    def req(rid, files):
        return (rid, "app", None, "/p", ts, [], [], [], files, [])
    # Made-up requests: a-b share f1, b-c share f2, d shares nothing, e has no list.
    df = spark.createDataFrame([req("c", ["f2"]), req("a", ["f1"]), req("b", ["f1", "f2", None]),
                                req("d", ["f9"]), req("e", None)], JOB_REQUEST_SCHEMA)
    got = {r.request_id: (r.group_id, r.group_size) for r in rq.cache_file_groups(spark, df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1)}
