"""Jobs over a folder of text tables, each a thin use of one operator.

Every job takes ``(spark, folder)``, reads whole tables and returns one row
per document, page or piece.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.llm import (decontaminate, exact_dedup, html_text, language_id, language_model, lexical_search, packing,
                         personal_data, secrets, simhash, token_counts, vector_search)
from courier.llm.common import span_digest, span_text

SEQUENCE_TOKENS = 4096
END_ID = 1


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """The vocabulary file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id's text modulo ``divisor``: fixes training and held-out parts. A null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, from a new digest index."""
    index = f"text_digests_{uuid.uuid4().hex}"
    return exact_dedup.label_copies(spark, documents(spark, folder), index).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; three quarters of the labelled ones supply the dictionaries."""
    docs = documents(spark, folder)
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    dictionaries = language_id.learn_dictionaries(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language_id.predict_language(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.margin")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 512 tokens."""
    counts = token_counts.prefix_counts(F.col("text"), tokenizer_file("byte_bpe_50k.json"))["n_tokens"]
    sizes = documents(spark, folder).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"), counts.alias("n_tokens"))
    return sizes.withColumn("over_limit", F.col("n_tokens") > 512)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(spark, documents(spark, folder), word_bytes=250_000_000)


def pack_documents(spark: SparkSession, docs: DataFrame, word_bytes: int = 80_000_000) -> DataFrame:
    """One row per piece of a document: its ids' position, length and CRC-32, its sequence and its offset there.

    The default for ``word_bytes`` leaves room for jobs that run other steps in the same Python workers.
    """
    pieces = docs.select("doc_id", F.inline(packing.cut_texts(
        F.col("text"), tokenizer_file("word_bpe_49k.json"), END_ID, SEQUENCE_TOKENS, word_bytes)))
    return packing.pack(spark, pieces, SEQUENCE_TOKENS)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: shingles of 4 words, at most 4 differing bits."""
    found = simhash.near_duplicates(spark, documents(spark, folder), shingle_words=4, most_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    weights = html_text.learn_tag_weights(pages)
    texts = pages.select("page_id", "url", html_text.extract_text(F.col("html"), weights).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and a digest for assignments, access keys and hex runs, and all spans."""
    base = ["assign", "access", "hex"]
    found = secrets.find_secrets(spark, documents(spark, folder).select("doc_id", "text"))
    return found.select(
        "doc_id", *[count_kind(F.col("spans"), kind) for kind in base],
        span_digest(F.col("spans"), base).alias("base_sha256"),
        span_text(F.col("spans"), [rule.kind for rule in secrets.RULES]).alias("spans"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that belong to benchmark passages, and the items these come from."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontaminate.find_passages(spark, documents(spark, folder).select("doc_id", "text"), benchmark)
    n_hit = F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256")).withColumn("contaminated", F.col("n_hit") > 0)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what strict rules mark, and all spans."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = personal_data.learn(spark, docs)
    found = docs.select("doc_id", personal_data.find_personal_data(F.col("text"), model).alias("found"))
    certain, kinds = F.col("found.certain"), personal_data.KINDS
    return found.select(
        "doc_id", *[count_kind(certain, kind) for kind in kinds], span_digest(certain, kinds).alias("base_sha256"),
        span_text(F.concat(certain, F.col("found.added")), kinds).alias("spans"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document; nine tenths of them train the model."""
    docs = documents(spark, folder).select("doc_id", "text", (id_remainder(F.col("doc_id"), 10) == 0).alias("held_out"))
    model = language_model.learn(spark, docs.where(~F.col("held_out")).select("text"))
    found = language_model.score_texts(spark, docs, model, keep=["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "scored.n_tokens", "scored.n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
                        "scored.base_score", "scored.score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest other embeddings of every hundredth one, by the inner product of components scaled by 1024."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), vector_search.scaled(F.col("embedding"), 1024).alias("vector"))
    found = vector_search.find_nearest(vectors, vectors.where(F.col("id") % 100 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that match the text of each benchmark item best."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return lexical_search.rank_documents(spark, documents(spark, folder), benchmark).withColumnRenamed("query_id", "item_id")
