import random
import re
import time

from pyspark.sql import functions as F

from courier.llm import secrets
from courier.llm.common import span_text

# All credentials in this file are made up for the tests.
PARTS = ["password", "PassWD", "secret", "token", "api_key", "ApiKey", "apikey", '"', "'", " ", "  ", ":", "=", "\n", "é", "🙂",
         "AKIA", "AKIAABCDEFGH1234", "ABCDEF123456", "deadbeef" * 4, "deadbeef", "0" * 31, "abcdefgh", "a/b+c=d.e_f-g", "x",
         "ghp_" + "a1" * 18, "xoxb-1234567890", "-----BEGIN RSA PRIVATE KEY-----", "secret: token: abcdefghij"]


def plain_spans(text):
    found = []
    for rank, rule in enumerate(secrets.RULES):
        for m in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), rank, f"{rule.kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(found))


def test_queries_hold_what_patterns_demand():
    assert secrets.trigram_query(r"AKIA[A-Z0-9]+") == [[["aki", "kia"]]]
    assert secrets.trigram_query(r"[0-9a-f]{32,}") == []
    assert secrets.trigram_query(r"(abc|abd)x?y*(?:foo)") == [[["abc"], ["abc", "bcx"], ["abd"], ["abd", "bdx"]], [["foo"]]]
    assert secrets.trigram_query(r"ab|abcd") == []


def test_equals_searching_every_text(spark):
    draw = random.Random(2)
    texts = [None, "", "token", "\U0001f642" * 20_000 + " token = abcdefgh12"]
    texts += ["".join(draw.choice(PARTS) for _ in range(draw.randrange(1, 12))) for _ in range(500)]
    docs = spark.createDataFrame([(i % 400, t, "other") for i, t in enumerate([*texts, *texts[:9]])],
                                 "doc_id long, text string, key string")
    kinds = [rule.kind for rule in secrets.RULES]
    rows = secrets.find_secrets(spark, docs).select("text", "key", span_text(F.col("spans"), kinds).alias("spans")).collect()
    assert len(rows) == len(texts) + 9
    for row in rows:
        assert row["spans"] == plain_spans(row["text"]), row["text"]
        assert row["key"] == "other"
    assert sum(bool(r["spans"]) for r in rows) > 100


def test_no_rows(spark):
    assert secrets.find_secrets(spark, spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_texts_full_of_matches(spark):
    def seconds(count):
        text = " ".join(f"{i:032x}" for i in range(count))
        began = time.monotonic()
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        spans = secrets.find_secrets(spark, docs).first()["spans"]
        assert [(s["start"], s["end"]) for s in spans] == [(33 * i, 33 * i + 32) for i in range(count)]
        return time.monotonic() - began

    seconds(10)
    assert seconds(40_000) < 8 * seconds(10_000)
