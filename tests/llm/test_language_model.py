import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from courier.llm import language_model
from courier.llm.gated_model import END, GatedModel


def made_up_texts(count, seed):
    """Two kinds of texts; within one, each word limits what may follow."""
    draw = random.Random(seed)
    texts = []
    for _ in range(count):
        word, words = draw.randrange(40), []
        for _ in range(draw.randrange(1, 120)):
            words.append(f"W{word}" if draw.random() < 0.95 else f"rare{draw.randrange(10**6)}é")
            word = (word * 3 + draw.randrange(3)) % 40
        texts.append(" \n\t"[draw.randrange(3)].join(words))
    return texts


def test_slopes_equal_small_changes():
    model = GatedModel(np.arange(1.0, 71), 5.0, size=4)
    draw = np.random.default_rng(1)
    model.weights = [(w + draw.normal(0, 0.2, w.shape)).astype(float) for w in model.weights]
    states, words = draw.normal(0, 0.5, (50, 4)), draw.integers(0, model.other + 1, 50)
    slopes = [np.zeros_like(w) for w in model.weights]
    _, back = model.log_chances(states, words, slopes)
    for weight, slope in zip(model.weights[2:], slopes[2:]):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        loss = []
        for change in (1e-2, -2e-2):
            weight[at] += change
            loss.append(-model.log_chances(states, words)[0].sum(dtype=float))
        weight[at] += 1e-2
        assert math.isclose((loss[0] - loss[1]) / 2e-2, slope[at], rel_tol=0.02)
    assert np.isfinite(back).all()


def test_scores_do_not_depend_on_windows():
    model = GatedModel(np.arange(1.0, 71), 5.0)
    draw = np.random.default_rng(2)
    model.weights[2] += draw.normal(0, 1, model.weights[2].shape).astype(np.float32)
    texts = [np.r_[draw.integers(1, model.other + 1, n), END] for n in (0, 1, 700, 31, 32, 33, 5)]
    whole = model.score(texts, window=1000)
    assert np.allclose(whole, model.score(texts, window=7, rows=3), rtol=1e-4)
    assert np.allclose(whole, [model.score([t])[0] for t in texts], rtol=1e-4)


def test_frequent_words_need_few_scores():
    counts = 1e6 / np.arange(1, 5001)
    model = GatedModel(counts, 1e5)
    model.weights[2] += np.random.default_rng(3).normal(0, 1, model.weights[2].shape).astype(np.float32)
    chances, _ = model.log_chances(np.full((5001, model.size), 0.5, np.float32), np.arange(5001))
    assert math.isclose(np.exp(chances).sum(), 1, rel_tol=1e-3)
    sizes = np.diff(model.starts)
    assert len(model.starts) + (counts * np.repeat(sizes, sizes)).sum() / counts.sum() < 120  # 168 with classes of 128


def test_training_tasks_return_few_rows():
    texts = pa.array(["a b a", " A\tc ", None])
    words = pa.array([b"", b"a", b"b", b"c"])
    network = GatedModel(np.array([3.1, 3.1, 1.1, 1.1]), 0.1)
    model = language_model.LanguageModel(None, 8, 4, words, np.array([3, 3, 1, 1]), network)
    assert model.encode(texts)[0].tolist() == [1, 2, 1, END, 1, 3, END, END]
    sent = list(language_model.train_on(model)(iter([pa.RecordBatch.from_arrays([texts], ["text"])])))
    both, = language_model.add_blocks(iter(sent * 2))
    total = np.frombuffer(b"".join(both["total"].to_pylist()))
    assert len(both) < 5 and len(total) == sum(w.size for w in network.weights) + 1 and total[-1] == 16
    assert np.allclose(total[:-1] / 16, np.concatenate([w.ravel() for w in network.weights]))


def test_counts_are_exact_and_the_network_beats_them(spark):
    training, held_out = made_up_texts(3000, 1), made_up_texts(300, 2) + [None, "", "\n", "unseen", "W1 " * 20_000]
    model = language_model.learn(spark, spark.createDataFrame([(t,) for t in training], "text string"),
                                 network_words=64, least_share=1e-3, fraction=1.0)
    counts = Counter(w for t in training for w in [*"".join(c.lower() if c < "\x80" else c for c in t).split(), ""])
    tokens, types = sum(counts.values()), len(counts)
    assert (model.tokens, model.types) == (tokens, types)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate([*held_out, *held_out[:3]])], "n long, text string, rare string")
    rows = language_model.score_texts(spark, docs, model).collect()
    assert len(rows) == len(held_out) + 3
    for row in rows:
        words = [*(row["text"] or "").lower().split(), ""]
        expected = sum(math.log10((counts[w] + 0.1) / (tokens + 0.1 * (types + 1))) for w in words)
        assert (row["scored"]["n_tokens"], row["scored"]["n_known"]) == (len(words), sum(w in counts for w in words))
        assert math.isclose(row["scored"]["base_score"], expected, rel_tol=1e-9)
    base, score = (sum(r["scored"][c] for r in rows if r["n"] < 300) for c in ("base_score", "score"))
    assert score > 0.9 * base


def test_every_text_trains_the_network(spark):
    for words in ("one two", "red green", "left right", "up down"):
        docs = spark.createDataFrame([(f"{words} " * 50,)] * 200, "text string")
        row = language_model.score_texts(spark, docs.limit(1), language_model.learn(spark, docs)).first()
        assert row["scored"]["score"] > 0.98 * row["scored"]["base_score"], words


def test_the_network_knows_every_frequent_word(spark):
    docs = spark.createDataFrame([(" ".join(f"w{i}" for i in range(3000)),)] * 4, "text string")
    model = language_model.learn(spark, docs)
    numbers, _ = model.encode(b"w0 w1500 w2999")
    assert len(model.frequent) == 3001
    assert len(set(model.inputs(numbers))) == 4 and model.inputs(numbers).max() < model.network.other


def test_untrained_network_equals_the_counts(spark):
    docs = spark.createDataFrame([(t,) for t in made_up_texts(200, 3)], "text string")
    model = language_model.learn(spark, docs, network_words=20, least_share=1e-2, rounds=0)
    for row in language_model.score_texts(spark, docs, model).collect():
        assert math.isclose(row["scored"]["base_score"], row["scored"]["score"], rel_tol=1e-4)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string")
    model = language_model.learn(spark, empty)
    docs = spark.createDataFrame([("a b",), (None,)], "text string")
    assert [r["scored"]["base_score"] for r in language_model.score_texts(spark, docs, model).collect()] == [0.0, 0.0]
    assert language_model.score_texts(spark, empty, model).count() == 0
