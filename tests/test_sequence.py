import datetime as dt
import random

from pyspark.sql import functions as F

from courier.functions.sequence import extreme_beyond, last_before, running_sum_before


def test_last_before_and_after_match_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else f"k{i % 7}"
        ts = base + dt.timedelta(minutes=rng.choice([0, 1, 5, 59, 61, 180, 1500]) + i % 13)
        value = None if i % 11 == 0 else f"v{i}"
        rows.append((key, ts, i, value))
    df = spark.createDataFrame(rows, "k string, ts timestamp, seq long, v string")
    before = {r.seq: r.prev for r in last_before(df, ["k"], ["ts", "seq"], F.col("v"), "ts",
                                                 "prev").collect()}
    after = {r.seq: r.nxt for r in last_before(df, ["k"], ["ts", "seq"], F.col("v"), "ts",
                                               "nxt", after=True).collect()}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        seen = None
        for r in ordered:
            assert before[r[2]] == seen
            if r[3] is not None:
                seen = r[3]
        seen = None
        for r in reversed(ordered):
            assert after[r[2]] == seen
            if r[3] is not None:
                seen = r[3]


def test_running_sum_before(spark):
    base = dt.datetime(2026, 3, 2)
    rows = [(base + dt.timedelta(minutes=37 * i), i, (i % 5) - 2) for i in range(100)]
    df = spark.createDataFrame(rows, "ts timestamp, id long, d long")
    got = {r.id: r.s for r in running_sum_before(df, ["ts", "id"], "d", "ts", "s").collect()}
    total = 0
    for ts, i, d in sorted(rows):
        assert got[i] == total
        total += d


def test_extreme_beyond_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for i in range(500):
        key = "hot" if i % 4 else (None if i % 8 == 0 else f"k{i % 5}")
        value = None if i % 17 == 0 else rng.randint(-50, 50)
        rows.append((key, i * 3 + rng.randint(0, 2), value))
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    for pick, higher in [("min", True), ("max", False), ("max", True), ("min", False)]:
        got = {(r.k, r.seq): r.x for r in extreme_beyond(
            df, ["k"], "seq", "v", "x", pick=pick, higher=higher, block=16).collect()}
        assert len(got) == len(rows)
        for k, seq, _ in rows:
            beyond = [v for k2, s2, v in rows
                      if k2 == k and (s2 > seq if higher else s2 < seq) and v is not None]
            want = (min if pick == "min" else max)(beyond) if beyond else None
            assert got[(k, seq)] == want, (pick, higher, k, seq)


def test_kth_smallest_and_lower_median_match_brute_force(spark):
    from courier.functions.quantiles import kth_smallest, lower_median
    rng = random.Random(7)
    rows = []
    for i in range(600):
        group = "hot" if i % 3 else rng.choice(["a", "b", None])
        scale = rng.choice([1, 1000, 1 << 22, 1 << 45])
        value = None if i % 13 == 0 else rng.randint(0, 50) * scale
        rows.append((group, value))
    rows.append(("only-null", None))
    df = spark.createDataFrame(rows, "g string, v long")
    by_group = {}
    for g, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    got = {r.g: r.m for r in lower_median(df, ["g"], "v", "m").collect()}
    assert got == {g: sorted(vs)[(len(vs) + 1) // 2 - 1] for g, vs in by_group.items()}
    ranks = spark.createDataFrame([("hot", 1), ("hot", 10**6), ("a", 3), (None, 2)],
                                  "g string, k long")
    picked = {(r.g, r.x) for r in kth_smallest(df, ["g"], "v", ranks.where("k < 1000"), "x")
              .collect()}
    assert picked == {(g, sorted(by_group[g])[k - 1]) for g, k in [("hot", 1), ("a", 3), (None, 2)]}
    assert kth_smallest(df, ["g"], "v", ranks.where("k > 1000"), "x").count() == 0
    # A bound below the largest values changes only the number of levels.
    for bound in (1, 1 << 30):
        got = {r.g: r.m for r in lower_median(df, ["g"], "v", "m", max_value=bound).collect()}
        assert got == {g: sorted(vs)[(len(vs) + 1) // 2 - 1] for g, vs in by_group.items()}
