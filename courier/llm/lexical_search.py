"""Ranked search for the documents that match a text best, by the Best Position Algorithm.

Documents are indexed in shards.  A shard keeps, for every term of the
queries, the list of documents that hold it, highest impact first.  A query
reads its lists in step and scores each document that it meets in full, which
also tells the document's place in the query's other lists.  The bound on
what is still unseen comes from the first place of each list that neither
kind of access has touched, which lies at or beyond the place last read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.llm.common import staged, utf8
from courier.llm.decontaminate import words
from courier.llm.top_k import FOUND, NO_ID, Best, found_rows, ranked, runs

# One row per shard: how many documents and terms it has, the documents that hold a term of the queries with
# their length and number of such terms, those terms and how often each occurs, and the documents that hold each.
SHARD = ("n_docs bigint, n_terms bigint, ids array<bigint>, lengths array<bigint>, sizes array<bigint>, "
         "terms array<int>, counts array<bigint>, holding array<bigint>")


def index_documents(docs: DataFrame, terms: dict[bytes, int], shard_postings: int) -> DataFrame:
    """Shards over ``docs`` (id, text) with the places of ``terms``."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shard() -> pa.RecordBatch:
            met = np.concatenate(own_terms) if own_terms else np.empty(0, np.int32)
            values = [n_docs, n_terms, ids, lengths, [len(t) for t in own_terms], met,
                      np.concatenate(counts) if counts else met, np.bincount(met, minlength=len(terms))]
            kinds = [pa.int64()] * 2 + [pa.list_(pa.int64())] * 3 + [pa.list_(pa.int32())] + [pa.list_(pa.int64())] * 2
            names = [column.split()[0] for column in SHARD.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], names)

        n_docs, n_terms, held, ids, lengths, own_terms, counts = 0, 0, 0, [], [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                own = words(text)
                n_docs, n_terms = n_docs + bool(own), n_terms + len(own)
                met = np.fromiter(map(terms.get, own, repeat(-1)), np.int32, len(own))
                met, times = np.unique(met[met >= 0], return_counts=True)
                if len(met):
                    ids.append(doc_id)
                    lengths.append(len(own))
                    own_terms.append(met)
                    counts.append(times)
                    held += len(met)
                if held >= shard_postings:
                    yield shard()
                    n_docs, n_terms, held, ids, lengths, own_terms, counts = 0, 0, 0, [], [], [], []
        if n_docs:
            yield shard()

    return docs.mapInArrow(build, SHARD)


class ImpactLists:
    """A shard's documents by term, highest score first, and by document."""

    def __init__(self, shard: dict, weights: np.ndarray, all_docs: int, all_terms: int):
        lengths, sizes, terms, counts = (np.array(shard[c], np.int64) for c in ("lengths", "sizes", "terms", "counts"))
        damping = 100 - 75 + 75 * lengths * all_docs // all_terms
        scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(damping, sizes)))
        self.ids, self.sizes, self.starts = np.array(shard["ids"], np.int64), sizes, np.cumsum(sizes) - sizes
        self.terms, self.scores = terms, scores
        by_list = np.lexsort((-scores, terms))
        self.place = np.empty(len(terms), np.int64)
        self.place[by_list] = np.arange(len(terms))
        self.list_docs, self.list_scores = np.repeat(np.arange(len(sizes)), sizes)[by_list], scores[by_list]
        self.lists = np.searchsorted(terms[by_list], np.arange(len(weights) + 1))

    def search(self, terms: np.ndarray, repeats: np.ndarray, best: Best, depth: int = 8) -> None:
        """Add to ``best`` what this shard has for a query of ``terms``, each so many times."""
        times = np.zeros(len(self.lists) - 1, np.int64)
        times[terms] = repeats
        unseen, ends = self.lists[terms], self.lists[terms + 1]  # the first place of each list not yet seen
        seen, scored = np.zeros(len(self.place), bool), np.zeros(len(self.ids), bool)
        while True:
            left = unseen < ends
            unseen, ends, repeats = unseen[left], ends[left], repeats[left]
            if best.beats(int((repeats * self.list_scores[unseen]).sum())):
                return
            new = np.unique(self.list_docs[runs(unseen, np.minimum(depth, ends - unseen))])
            new = new[~scored[new]]
            scored[new] = True
            sizes = self.sizes[new]
            own = runs(self.starts[new], sizes)
            weight = times[self.terms[own]]
            best.add(self.ids[new], np.add.reduceat(weight * self.scores[own], np.cumsum(sizes) - sizes))
            seen[self.place[own[weight > 0]]] = True
            for i, (start, end) in enumerate(zip(unseen.tolist(), ends.tolist())):
                step = int(seen[start:end].argmin())
                unseen[i] = end if seen[start + step] else start + step
            depth *= 2


def search_shards(shards: DataFrame, queries: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray,
                  all_docs: int, all_terms: int, k: int) -> DataFrame:
    """The best documents that each task finds for ``queries`` (number, terms, repeats) in its shards."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {number: Best(k, floor=0) for number, _, _ in queries}
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {c: batch.column(c)[row].values.to_numpy() for c in ("ids", "lengths", "sizes", "terms", "counts")}
                lists = ImpactLists(shard, weights, all_docs, all_terms)
                for number, terms, repeats in queries:
                    lists.search(terms, repeats, best[number])
        yield from found_rows(best)

    return shards.select("ids", "lengths", "sizes", "terms", "counts").mapInArrow(search, FOUND)


def rank_documents(spark: SparkSession, docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id",
                   text: str = "text", query_id: str = "item_id", query_text: str = "text",
                   block_bytes: int = 8_000_000, shard_postings: int = 1_000_000) -> DataFrame:
    """For every row of ``queries`` the ``k`` documents that match its text best.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case.  A term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))`` for
    N documents with terms, df of them with this one; a document scores for
    each term of the query, repeats included, by how often it has the term
    and how long it is against the mean, in whole numbers.

    Returns query_id, rank (from 1), doc_id and score, above 0 only; ties go
    to the smaller doc_id, a null one last.  Null and empty texts have no
    terms: such documents are never found and don't count, such queries
    return nothing.  Repeated documents are ranked each; repeated rows of
    ``queries`` are searched once, and rows that share an id but not a text
    are ranked apart.  Queries beyond ``block_bytes`` are searched in blocks,
    one pass over ``docs`` each.
    """
    docs = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(NO_ID)).alias("id"), F.col(text).alias("text"))
    items = queries.select(F.col(query_id).alias("i"), F.coalesce(query_text, F.lit("")).alias("t")).distinct()
    blocks = (items.agg(F.sum(F.octet_length("t"))).first()[0] or 0) // block_bytes + 1
    found = []
    for n in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == n).collect()
        counted = [Counter(words(row["t"].encode())) for row in rows]
        terms = {term: i for i, term in enumerate(sorted(set().union(*counted)))}
        shards = staged(spark, index_documents(docs, terms, shard_postings), "impact-lists")
        all_docs, all_terms = shards.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        holding = [0] * len(terms)
        for term, count in shards.select(F.posexplode("holding")).groupBy("pos").agg(F.sum("col")).collect():
            holding[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * (all_docs or 0) + 2) / (2 * df + 1))) for df in holding], np.int64)
        numbered = [(i, np.array([terms[t] for t in own], np.int64), np.array(list(own.values()), np.int64))
                    for i, own in enumerate(counted) if own]
        ids = spark.createDataFrame([(i, row["i"]) for i, row in enumerate(rows)],
                                    f"query bigint, query_id {items.schema['i'].dataType.simpleString()}")
        best = ranked(search_shards(shards, numbered, weights, all_docs, all_terms, k), k)
        found.append(best.join(ids, "query").select(
            "query_id", "rank", F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "score"))
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out
