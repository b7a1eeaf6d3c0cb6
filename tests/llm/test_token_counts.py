import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courier.llm import token_counts

ALPHABET = ["a", "the", " ", " ", "\n", "\t", "  ", "'re", "'ll", "'", "s", "12", "é", "ß", "語", "🙂", "-", "...", "=",
            "\x1c", " ", "́", "<|endoftext|>", "<|end", "Z", "ing", "_"]


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def texts():
    draw = random.Random(7)
    made = ["".join(draw.choice(ALPHABET) for _ in range(draw.randrange(1, 14))) for _ in range(600)]
    return ["", "x" * 3000, " " * 700 + "y", "<|endoftext|>" * 3, "a b c"] + made


def test_every_prefix_equals_a_new_encoding(path):
    library, counter = Tokenizer.from_file(path), token_counts.PrefixCounter(path)
    for text in texts():
        ends = range(len(text) + 1) if len(text) < 100 else (1, 500, len(text))
        changes = counter.changes(text)
        stored = [0]
        for change in memoryview(changes).cast("b"):
            stored.append(stored[-1] + change)
        assert stored[-1] == token_counts.total(changes)
        for end in ends:
            assert stored[end] == len(library.encode(text[:end], add_special_tokens=False)), (text, end)


def test_truncation_and_budget_from_stored_counts(spark, path):
    rows = spark.createDataFrame([("the cat sat on the mat", 11), (None, 3), ("", 5)], "text string, characters int")
    counts = token_counts.prefix_counts(F.col("text"), path)
    found = rows.select(counts.alias("c"), "characters").select(
        "c.n_tokens", token_counts.tokens_within(F.col("c.changes"), F.col("characters")),
        token_counts.longest_within(F.col("c.changes"), 3)).collect()
    assert [tuple(r) for r in found] == [(6, 3, 11), (0, 0, 0), (0, 0, 0)]


def test_totals_of_whole_documents(spark, path, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    library = Tokenizer.from_file(path)
    found = docs.select("text", token_counts.prefix_counts(F.col("text"), path)["n_tokens"].alias("n")).collect()
    assert len(found) == docs.count()
    assert all(r["n"] == len(library.encode(r["text"] or "", add_special_tokens=False)) for r in found)
