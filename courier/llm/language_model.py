"""Log-likelihood of whole texts under a recurrent language model learned from the same corpus.

Word counts cover every training text and stay in a Spark table.  The most
frequent words are few by arithmetic and go to every task; the network
predicts the first of them by number, and all rarer words as one group whose
members are told apart by their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.llm.common import staged
from courier.llm.gated_model import END, GatedModel

SMOOTHING = 0.1
BLOCK, BLOCKS = 1024, "i int, total binary"
SCORED = ("struct<n_tokens: bigint, n_known: bigint, n_other: bigint, log_counts: double, other_log_counts: double, "
          "log_chance: double, rare: array<struct<word: binary, n: bigint>>>")


@dataclass
class LanguageModel:
    counts: DataFrame  # word, n: every word of the training texts, and the empty word for the end of each text
    tokens: int  # all training tokens
    types: int  # different ones
    frequent: pa.Array  # the frequent words by number, the most frequent first; the network knows the first of them
    frequent_counts: np.ndarray
    network: GatedModel

    @property
    def mass(self) -> float:
        """All tokens, with the smoothing of every known word and of an unknown one."""
        return self.tokens + SMOOTHING * (self.types + 1)

    def encode(self, texts: pa.Array | bytes) -> tuple[np.ndarray, pa.Array]:
        """Numbers of the words of one or many texts, END after each text and -1 for those that aren't frequent; and the words."""
        words, lengths = split_words(texts if isinstance(texts, pa.Array) else pa.array([texts], pa.string()))
        numbers, inside = np.full(len(words) + len(lengths), END), np.ones(len(words) + len(lengths), bool)
        inside[np.cumsum(lengths + 1) - 1] = False
        numbers[inside] = pc.index_in(words, self.frequent).fill_null(-1).to_numpy()
        return numbers, words

    def inputs(self, numbers: np.ndarray) -> np.ndarray:
        """The same numbers as the network has them."""
        return np.where((numbers < 0) | (numbers >= self.network.other), self.network.other, numbers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, A-Z in lower case, and how many each text has; null is empty."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = lists.flatten().cast(pa.binary())
    filled = pc.greater(pc.binary_length(words), 0)  # white space at either end of a text leaves an empty word
    return words.filter(filled), np.bincount(pc.list_parent_indices(lists).filter(filled), minlength=len(texts))


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts, A-Z in lower case; the empty word counts the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = split_words(batch.column(0))[0].value_counts()
            yield pa.RecordBatch.from_arrays([counts.field(0), counts.field(1)], ["word", "n"])
            yield pa.RecordBatch.from_arrays([pa.array([b""]), pa.array([len(batch)])], ["word", "n"])

    return texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def learn(spark: SparkSession, texts: DataFrame, network_words: int | None = None, least_share: float = 1e-5,
          fraction: float = 1.0, rounds: int = 1, counted_share: float = 2e-6) -> LanguageModel:
    """Count the words of ``texts`` (one column) and train the network.

    The network knows all words with at least ``least_share`` of all tokens and
    at most 64 bytes, so never more than 1 / ``least_share``; or the first
    ``network_words``.  Tasks also hold the counts of those down to
    ``counted_share``, which then need no join.  The network learns from every
    text: in each round every task trains on its own texts from a common
    start, and the weights are averaged by the tokens behind them.  A
    ``fraction`` below 1 draws different texts by a hash, each with all its
    copies.  Without texts all words are equally unknown.
    """
    text = F.col(texts.columns[0])
    counts = staged(spark, count_words(texts), "word-counts")
    totals = counts.agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("types")).first()
    tokens = totals["tokens"] or 0
    known = counts.where((F.col("n") >= tokens * min(least_share, counted_share)) & (F.length("word").between(1, 64))).collect()
    end = counts.where(F.length("word") == 0).first()
    ranked = [(b"", end["n"] if end else 0), *sorted(((bytes(r["word"]), r["n"]) for r in known), key=lambda r: (-r[1], r[0]))]
    numbers = np.array([n for _, n in ranked], float)
    inside = numbers[:network_words or 1 + int((numbers[1:] >= tokens * least_share).sum())] + SMOOTHING
    mass = tokens + SMOOTHING * (totals["types"] + 1)
    model = LanguageModel(counts, tokens, totals["types"], pa.array([word for word, _ in ranked], pa.binary()), numbers,
                          GatedModel(inside, max(mass - inside.sum(), SMOOTHING)))
    sample = texts if fraction >= 1 else texts.where(F.pmod(F.xxhash64(text), F.lit(10_000)) < fraction * 10_000)
    for _ in range(rounds):
        sums = sample.mapInArrow(train_on(model), BLOCKS).repartition("i").mapInArrow(add_blocks, BLOCKS).toArrow().sort_by("i")
        if len(sums):
            flat = np.frombuffer(b"".join(sums["total"].to_pylist()))
            flat = (flat[:-1] / flat[-1]).astype(np.float32)
            sizes = np.cumsum([w.size for w in model.network.weights])[:-1]
            model.network.weights = [part.reshape(w.shape) for part, w in zip(np.split(flat, sizes), model.network.weights)]
    return model


def plain(model: LanguageModel) -> LanguageModel:
    """The model without its table, as tasks need it."""
    return LanguageModel(None, model.tokens, model.types, model.frequent, model.frequent_counts, model.network)


def train_on(model: LanguageModel):
    """For tasks: train on all texts given, then return every weight times the tokens seen, and last these tokens.

    They come as numbered blocks of ``BLOCK`` doubles.
    """
    model = plain(model)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory: list[list[np.ndarray]] = []
        tokens = 0
        for batch in batches:
            words = model.inputs(model.encode(batch.column(0))[0])
            if len(words):
                model.network.learn([words], memory)
                tokens += len(words)
        if tokens:
            flat = np.concatenate([*(w.ravel() for w in model.network.weights), [1]]) * float(tokens)
            yield blocks({i: flat[at:at + BLOCK] for i, at in enumerate(range(0, len(flat), BLOCK))})

    return train


def blocks(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(parts.keys(), pa.int32()), pa.array([p.tobytes() for p in parts.values()], pa.binary())],
                                      ["i", "total"])


def add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all blocks of each number."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, part in zip(batch["i"].to_pylist(), batch["total"].to_pylist()):
            sums[i] = sums.get(i, 0) + np.frombuffer(part)
    yield blocks(sums)


def score_frequent(text: Column, model: LanguageModel) -> Column:
    """Each text's score as far as frequent words go, and its other words with how often they occur."""
    model = plain(model)

    @F.arrow_udf(SCORED)
    def scored(texts: pa.Array) -> pa.Array:
        logs = np.log10(model.frequent_counts + SMOOTHING)
        columns: list[list[np.ndarray]] = [[] for _ in range(5)]
        inputs, rare = [], []
        for at in range(0, len(texts), 1000):
            numbers, words = model.encode(texts.slice(at, 1000))
            ends = np.flatnonzero(numbers == END) + 1
            starts = np.r_[0, ends[:-1]]
            given = model.inputs(numbers).astype(np.int32)
            inputs += np.split(given, ends[:-1])
            frequent, others = numbers >= 0, given == model.network.other
            own_logs = np.where(frequent, logs[numbers], 0)
            for column, values in zip(columns, (
                    np.ones(len(numbers), int), frequent & (model.frequent_counts[numbers] > 0), others, own_logs, own_logs * others)):
                column.append(np.add.reduceat(values, starts, dtype=float if values.dtype == float else int))
            unknown = words.filter(pa.array(~frequent[numbers != END])).dictionary_encode()
            different = max(len(unknown.dictionary), 1)
            text = np.repeat(np.arange(len(ends)), np.add.reduceat(~frequent, starts, dtype=int))
            pairs, n = np.unique(text * different + unknown.indices.to_numpy(), return_counts=True)
            rare.append(pa.ListArray.from_arrays(
                pa.array(np.searchsorted(pairs, np.arange(len(ends) + 1) * different), pa.int32()), pa.StructArray.from_arrays(
                    [unknown.dictionary.take(pa.array(pairs % different)), pa.array(n, pa.int64())], ["word", "n"])))
        kind = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))
        chances = model.network.score(inputs) / np.log(10) if inputs else np.zeros(0)
        return pa.StructArray.from_arrays(
            [*(pa.array(np.concatenate(c) if c else [], t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.float64()] * 2)),
             pa.array(chances), pa.concat_arrays(rare) if rare else pa.array([], kind)],
            ["n_tokens", "n_known", "n_other", "log_counts", "other_log_counts", "log_chance", "rare"])

    return scored(text)


def score_texts(spark: SparkSession, docs: DataFrame, model: LanguageModel, text: str = "text",
                scored: str = "scored", keep: list[str] | None = None) -> DataFrame:
    """``docs``, or their columns ``keep``, with the column ``scored``: n_tokens, n_known, base_score and score of each whole text.

    ``base_score`` is the log10 probability by word counts alone, ``score``
    that of the model.  Null texts count as empty: one token, the end.
    Repeated rows each give a row.
    """
    rows = staged(spark, docs.select(F.struct(*(keep or ["*"])).alias("doc"), F.monotonically_increasing_id().alias("_row"),
                                     score_frequent(F.col(text), model).alias("_s")), "scored-texts")
    rare = rows.select("_row", F.inline("_s.rare")).join(model.counts.withColumnRenamed("n", "count"), "word", "left")
    count = F.coalesce("count", F.lit(0))
    sums = rare.groupBy("_row").agg(F.sum(F.when(count > 0, F.col("n")).otherwise(0)).alias("_known"),
                                    F.sum(F.col("n") * F.log10(count + SMOOTHING)).alias("_logs"))
    part, logs = F.col("_s"), F.coalesce("_logs", F.lit(0.0))
    mass, network = model.mass, model.network.other
    inside = (model.frequent_counts[:network] + SMOOTHING).sum()
    other_mass = max(mass - inside, SMOOTHING)
    result = F.struct(
        part["n_tokens"].alias("n_tokens"), (part["n_known"] + F.coalesce("_known", F.lit(0))).alias("n_known"),
        (part["log_counts"] + logs - part["n_tokens"] * float(np.log10(mass))).alias("base_score"),
        (part["log_chance"] + part["other_log_counts"] + logs - part["n_other"] * float(np.log10(other_mass))).alias("score"))
    return rows.join(sums, "_row", "left").select("doc.*", result.alias(scored))
