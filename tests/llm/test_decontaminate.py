import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from courier.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(text, items):
    """Hit words and items met, by trying every window at every place."""
    own, hit, met = plain_words(text), set(), set()
    for item, item_text in items:
        theirs = plain_words(item_text)
        for i in range(max(1, len(theirs) - 9) if theirs else 0):
            window = theirs[i:i + 10]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    met.add("" if item is None else str(item))
    return len(own), len(hit), sorted(met)


def test_suffixes_are_in_order():
    draw = np.random.default_rng(3)
    for high in (2, 4, 5000):
        symbols = np.r_[draw.integers(1, high, 300), np.ones(200, np.int64), draw.integers(1, high, 50), 0]
        order = decontaminate.suffix_order(symbols)
        rows = symbols.tolist()
        assert order.tolist() == sorted(range(len(rows)), key=lambda i: rows[i:])


@pytest.mark.parametrize("block_bytes, shard_symbols", [(32_000_000, 1_000_000), (300, 50)])
def test_equals_trying_every_window(spark, block_bytes, shard_symbols):
    draw = random.Random(5)
    some = ["a", "B", "é", "12", "the", "x"]
    items = [(i, " ".join(draw.choice(some) for _ in range(draw.choice([3, 8, 10, 14, 30])))) for i in range(12)]
    items += [(items[0][0], items[0][1]), (None, "null id here"), (90, None), (91, " ., "), (92, "É É É É")]
    texts = [None, "", "...", "a-B_É,12", "null  ID\nhere", "the " * 20_000]
    for _ in range(60):
        text = [draw.choice([*some, "unknown"]) for _ in range(draw.randrange(80))]
        text[draw.randrange(len(text) + 1):0] = draw.choice(items[:12])[1].split()
        texts.append(draw.choice([" ", "\n", "--"]).join(text))
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts + texts[:3])], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_passages(spark, docs, benchmark, block_bytes=block_bytes, shard_symbols=shard_symbols)
    rows = found.select("text", "items", "found.n_words", F.expr(
        "aggregate(found.spans, 0L, (n, s) -> n + s.end - s.start)").alias("n_hit"), F.col("found.items").alias("met")).collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        if len(row["text"] or "") < 10_000:
            assert (row["n_words"], row["n_hit"], row["met"]) == plain_search(row["text"], items), row["text"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.drop_contaminated(spark, docs, empty).collect() == docs.collect()
    assert decontaminate.drop_contaminated(spark, docs.limit(0), empty).count() == 0
