import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from courier.llm import lexical_search, vector_search


def nearest(vectors, queries, k):
    """Every score, then a sort. Vectors are None or lists of whole numbers."""
    out = set()
    for q, point in {(q, tuple(v)) for q, v in queries if q is not None and v is not None}:
        scores = sorted((-sum(a * b for a, b in zip(point, v)), i) for i, v in vectors if None not in (i, v) and i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("block_rows, query_block", [(16_384, 20_000), (7, 20_000), (50, 3)])
def test_nearest_vectors_equal_every_score_sorted(spark, block_rows, query_block):
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-9, 9, 6).tolist()) for i in range(300)]
    rows += [(i, [3, -2, 1, 0, 0, 5]) for i in range(300, 360)]  # ties far beyond k
    rows += [(400, None), (None, [1] * 6), (401, [0] * 6), (402, [4, 4])]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>").repartition(3)
    queries = [r for r in rows if r[0] is not None and (r[0] % 20 == 0 or r[0] > 400)]
    found = vector_search.find_nearest(vectors, spark.createDataFrame(queries + queries[:2], vectors.schema), 5,
                                       query_block=query_block, block_rows=block_rows)
    rows_found = [tuple(r) for r in found.collect()]
    assert len(rows_found) == len(set(rows_found))
    assert set(rows_found) == nearest([(i, v and v + [0] * (6 - len(v))) for i, v in rows], queries, 5)


def test_few_or_no_vectors_and_large_components(spark):
    schema = "id long, vector array<long>"
    one = spark.createDataFrame([(1, [2**40, 1]), (2, [2**20, 3])], schema)
    assert {(r.query_id, r.id, r.score) for r in vector_search.find_nearest(one, one).collect()} == {
        (1, 2, int(2**30.5) * 2**20 + 3), (2, 1, int(2**30.5) * 2**20 + 3)}
    assert vector_search.find_nearest(one.limit(0), one).count() == 0
    assert vector_search.find_nearest(one, one.limit(0)).count() == 0


def test_scaled_rounds_down_and_leaves_out_unusable_vectors(spark):
    rows = [([0.5, -0.0001],), ([1.0, None],), ([float("nan"), 0.0],), ([float("-inf"), 0.0],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(vector_search.scaled(F.col("v"), 1024)).collect()] == [[512, -1], None, None, None, None, []]


def terms_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def best_documents(docs, items, k):
    own = [(i, Counter(terms_of(t))) for i, t in docs]
    own = [(i, c, sum(c.values())) for i, c in own if c]
    n_docs, n_terms = len(own), sum(n for _, _, n in own)
    out = Counter()
    for item, text in set(items):
        scores = []
        for doc, counts, n in own:
            m, score = 25 + 75 * n * n_docs // n_terms, 0
            for term in terms_of(text):
                df = sum(term in c for _, c, _ in own)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * m))
            if score:
                scores.append((-score, doc is None, doc or 0))
        out.update((item, rank, None if null else doc, -s) for rank, (s, null, doc) in enumerate(sorted(scores)[:k], 1))
    return out


@pytest.mark.parametrize("shard_postings, block_bytes", [(1_000_000, 8_000_000), (40, 8_000_000), (300, 60)])
def test_ranked_documents_equal_every_score_sorted(spark, shard_postings, block_bytes):
    rng = np.random.default_rng(7)
    vocabulary = ["a", "B", "ßtrasse", "x9", "the", "THE", "été", "q-r", "7", "zz"] + [f"w{i}" for i in range(30)]
    text = lambda n: " ".join(vocabulary[int(i)] for i in rng.zipf(1.4, n) % len(vocabulary))
    docs = [(i, text(int(rng.integers(1, 40)))) for i in range(150)]
    docs += [(i, "the same words, the same score") for i in range(150, 190)]
    docs += [(200, None), (201, ""), (202, " .,;"), (None, "été zz"), (203, text(20_000)), (5, docs[5][1])]
    items = [(i, text(12)) for i in range(8)]
    items += [(20, "same words words"), (21, None), (22, "?!"), (23, "unknown"), (20, "same words words"), (None, "zz"), (3, "w1")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = lexical_search.rank_documents(spark, df.withColumn("id", F.lit("x")), spark.createDataFrame(items, "item_id long, text string"), 4,
                                          shard_postings=shard_postings, block_bytes=block_bytes)
    assert Counter(tuple(r) for r in found.collect()) == best_documents(docs, items, 4)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(spark, docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(spark, docs, items.limit(0)).count() == 0
