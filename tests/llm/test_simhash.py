import random

import numpy as np
import pytest
import xxhash

from courier.llm import simhash

SCHEMA = "doc_id long, text string, print string"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (value >> 63 << 64)


def plain_components(prints, ids, most_bits=4):
    """Smallest id reachable from each row, comparing all pairs."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j] & -1).bit_count() <= most_bits if prints[i] ^ prints[j] >= 0 else \
                    ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= most_bits:
                root[find(i)] = find(j)
    smallest = {}
    for i, doc_id in enumerate(ids):
        if doc_id is not None:
            smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return [smallest.get(find(i)) for i in range(len(ids))]


def made_up_texts():
    """Random words, with copies in which a few words differ."""
    draw = random.Random(11)
    texts = [None, "", " \n", "One", "one", "a b c", "a b c", "a  B\tc", "É é", "x y", "w " * 30_000]
    for _ in range(40):
        words = [str(draw.randrange(10_000)) for _ in range(draw.randrange(1, 300))]
        texts.append(" ".join(words))
        for _ in range(draw.randrange(5)):
            words[draw.randrange(len(words))] = "other"
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("most_members", [20_000, 2])
def test_components_equal_all_pairs(spark, most_members):
    texts = made_up_texts()
    ids = [None if i == 5 else 3 * i % 401 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], SCHEMA)
    prints = [plain_fingerprint(t) for t in texts]
    expected = zip(ids, prints, plain_components(prints, ids))
    found = simhash.near_duplicates(spark, docs, most_members=most_members).select("doc_id", "print", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_links_connect_a_crowded_ball():
    draw = np.random.default_rng(1)
    prints = np.unique(np.uint64(0) ^ np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (500, 3), np.uint64), axis=1))
    links = list(simhash.spanning_links(prints, 4))
    assert sum(len(a) for a, _ in links) <= len(prints) - 1
    ids = list(range(len(prints)))
    expected = plain_components([int(p) for p in prints], ids)
    assert len(prints) - sum(len(a) for a, _ in links) == len(set(expected))


def test_thresholds_cover_the_distance():
    groups = [list(range(20)), list(range(20, 42)), list(range(42, 64))]
    for most_bits in (0, 2, 4, 6):
        chosen = simhash.allocate(groups, np.full(64, 0.5), 10**6, most_bits)
        assert sum(t + 1 for t in chosen) == most_bits + 1


def test_empty_and_single(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(spark, empty).count() == 0
    one = spark.createDataFrame([(7, "a", None)], SCHEMA)
    assert [r["component_id"] for r in simhash.near_duplicates(spark, one).collect()] == [7]


def test_one_row_of_each_group_stays(spark):
    text = " ".join(map(str, range(300)))
    rows = [(5, text, "a"), (3, text + " end", "b"), (3, text + " end", "c"), (3, "other", "d"), (None, "third text", "e"),
            (None, "third text", "f"), (9, None, "g"), (8, "", "h")]
    kept = simhash.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept) == [
        ("3", text + " end"), ("3", "other"), ("8", ""), ("None", "third text")]
