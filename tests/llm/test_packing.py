import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courier.llm import packing

PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"


def test_pieces_hold_the_ids_that_the_library_gives(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library, capacity = Tokenizer.from_file(path), 16
    draw = random.Random(3)
    parts = ["The", " ", "\n", "\t", "word's", "É", "é", "12", "<|endoftext|>", "...", "\x1c", " ", "Σ", "語", "İ", "\ufb2f", "\u0f52", ".", ","]
    texts = [None, "", " ", "x " * 900] + ["".join(draw.choice(parts) for _ in range(30)) for _ in range(200)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", packing.cut_texts(F.col("text"), path, 1, capacity).alias("p")).collect()
    for row in found:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids + [1]
        expected = [(n, at, len(ids[at:at + capacity]), zlib.crc32(np.array(ids[at:at + capacity], "<u4").tobytes()))
                    for n, at in enumerate(range(0, len(ids), capacity))]
        assert [tuple(p) for p in row["p"]] == expected


def check(rows, capacity):
    """Sequences have no gap, overlap or overflow; returns how many there are."""
    places = defaultdict(list)
    for length, sequence, offset in rows:
        places[sequence].append((offset, length))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    return len(places)


def test_placing_wastes_little():
    draw = random.Random(5)
    for top in (100, 60, 34, 10):
        lengths = np.array([draw.randrange(1, top + 1) for _ in range(5000)])
        used = check(zip(lengths.tolist(), *map(np.ndarray.tolist, packing.place(lengths, 100))), 100)
        alone = max(-(-int(lengths.sum()) // 100), int((lengths > 50).sum()))
        assert used <= 1.03 * alone + 1


def test_few_pieces_reach_the_optimum():
    for lengths, best in [([6, 4, 6, 4], 2), ([5, 5, 5, 5, 5], 3), ([10], 1), ([7, 3, 4, 6, 10, 1], 4), ([], 0)]:
        assert check(zip(lengths, *packing.place(np.array(lengths, np.int64), 10)), 10) == best


def test_packing_keeps_every_piece(spark):
    pieces = spark.range(3000).select(F.col("id").alias("doc id"), (F.col("id") * 37 % 100 + 1).alias("length"))
    packed = packing.pack(spark, pieces, 100, pieces_per_task=800)
    rows = packed.collect()
    assert sorted(r["doc id"] for r in rows) == list(range(3000))
    assert check([(r["length"], r["sequence_id"], r["offset"]) for r in rows], 100) < 1.05 * sum(r["length"] for r in rows) / 100
    assert packing.pack(spark, pieces.limit(0), 100).count() == 0
