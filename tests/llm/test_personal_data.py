import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from courier.llm import personal_data
from courier.llm.boosting import BoostedTrees

# All addresses and numbers in this file are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PARTS = ["a.b+c@x-y.example.com", "x@y", "@", "a", "_", ".", " ", " ", "-", "+", "(", ")", "1.2.3.4", "300.1.1.1", "255", "12",
         "4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (517) 555-5141", "+49 30 1234567", "é", "٣", "🙂"]


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                    "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def test_certain_spans_equal_the_plain_patterns():
    draw = random.Random(4)
    for _ in range(20_000):
        text = "".join(draw.choice(PARTS) for _ in range(draw.randrange(8)))
        assert personal_data.certain_spans(text) == plain_spans(text), text
    assert personal_data.certain_spans("9" * 50_000 + "." + "9" * 50_000 + ".1.1") == []


def test_trees_learn_a_rule():
    draw = np.random.default_rng(0)
    x = draw.random((4000, 5))
    y = ((x[:, 1] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    trees = BoostedTrees().fit(x[:2000], y[:2000])
    assert ((trees.predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97


def test_numbers_in_a_row_are_added_and_clean_texts_left(spark):
    draw = random.Random(8)
    rows = [None, "", "no numbers at all", "4111111111111111 5500005555555559"]
    for _ in range(400):
        number = "".join(str(draw.randrange(10)) for _ in range(15))
        right = next(number + d for d in "0123456789" if personal_data.luhn(number + d))
        wrong = right[:-1] + str((int(right[-1]) + draw.randrange(1, 10)) % 10)
        rows += [f"paid by {right} today", f"order {wrong} sent", f"x {number[:3]}.{number[3:6]}.1.2 y"]
    docs = spark.createDataFrame([(t,) for t in rows], "text string")
    model = personal_data.learn(spark, docs)
    found = {r["text"]: r["found"] for r in docs.select("text", personal_data.find_personal_data(docs.text, model).alias("found")).collect()}
    assert [(s["start"], s["end"]) for s in found[rows[3]]["added"] if s["kind"] == "card"] in ([(0, 16), (17, 33)], [(17, 33), (0, 16)])
    assert found[rows[3]]["certain"] == [] == found[None]["certain"] == found[""]["added"]
    for text in rows[4:]:
        assert not found[text]["added"], text


def test_other_ways_to_write_addresses_and_phone_numbers_are_added(spark):
    draw = random.Random(9)
    rows = []
    for i in range(400):
        a, b, c = draw.randrange(200, 999), draw.randrange(200, 999), draw.randrange(1000, 9999)
        rows += [f"write to user{i}@mail{a}.example.org today", f"reach us at +1 ({a}) {b}-{c} today",
                 f"built on 2024-{1 + i % 12:02}-{1 + i % 28:02} {i % 24:02} again", f"order {a}{b}{c} sent", f"host 10.{i % 256}.{a % 256}.7 up",
                 f"{i} items @ 3.{a} each"]
    docs = spark.createDataFrame([(t,) for t in rows], "text string")
    model = personal_data.learn(spark, docs)
    planted = {"ask jo [at] example [dot] org. Then wait": ["jo [at] example [dot] org"], "ring (517) 555-5141 now": ["(517) 555-5141"],
               "made 2023-11-05 12 times": [], "order 5175555141 sent": []}
    found = spark.createDataFrame([(t,) for t in planted], "text string").select(
        "text", personal_data.find_personal_data(F.col("text"), model)["added"].alias("added")).collect()
    assert {r["text"]: [r["text"][s["start"]:s["end"]] for s in r["added"]] for r in found} == planted


def test_every_proposal_trains_or_sets_thresholds(spark, monkeypatch):
    docs = spark.range(60_000).select(F.concat(F.lit("order "), F.col("id") + 1_000_000, F.lit(" by 10.0.0.7")).alias("text"))
    used = []

    def fit_table(trees, table):
        used.append(table.agg(F.sum("n")).first()[0])
        return trees

    monkeypatch.setattr(BoostedTrees, "fit_table", fit_table)
    assert personal_data.learn(spark, docs)
    proposals = set(personal_data.proposals("order 1000000 by 10.0.0.7"))
    assert used[0] > 0.45 * 60_000 * len(proposals) / 2


def test_without_labels_the_strict_rules_remain(spark):
    docs = spark.createDataFrame([("mail a@b.example now",)], "text string")
    assert personal_data.learn(spark, docs.limit(0)) is None
    row = docs.select(personal_data.find_personal_data(docs.text, None).alias("f")).first()
    assert [tuple(s) for s in row["f"]["certain"]] == [("email", 5, 16)] and row["f"]["added"] == []


def test_long_lists_of_contacts_take_linear_time(spark):
    docs = spark.createDataFrame([(f"mail user{i}@mail.example.org or +1 (517) 555-{i % 10000:04}, order {i}77321{i}",) for i in range(500)], "text string")
    model = personal_data.learn(spark, docs)
    assert model

    def seconds(contacts):
        text = "\n".join(f"user{i}@mail.example.org, +1 (517) 555-{i % 10000:04}, 10.0.{i % 256}.7, 517 555 {i % 10000:04}" for i in range(contacts))
        began = time.monotonic()
        spans = spark.createDataFrame([(text,)], "text string").select(
            personal_data.find_personal_data(F.col("text"), model).alias("f")).first()["f"]["certain"]
        assert len(spans) == 3 * contacts
        return time.monotonic() - began

    seconds(100)
    assert seconds(20_000) < 10 * seconds(5000)


def test_long_names_are_proposed_whole():
    name = "a" * 100
    assert ("email", 3, 117) in list(personal_data.proposals(f"to {name} [at] b.example"[:117]))
