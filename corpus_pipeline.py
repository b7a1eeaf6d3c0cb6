"""From raw documents to packed training sequences."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.llm import decontaminate, exact_dedup, jobs, language_id, simhash
from courier.llm.common import staged


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told.

    Dictionaries come from three quarters of the labelled ``docs``, the least margin from the others.
    """
    held_out = jobs.id_remainder(F.col("doc_id"), 4) == 2
    dictionaries = language_id.learn_dictionaries(docs.where(~held_out))
    margin = language_id.calibrate_margin(docs.where(held_out), dictionaries)
    return language_id.keep_identified(docs, dictionaries, min_margin=margin)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(spark, docs, f"text_digests_{uuid.uuid4().hex}")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by similar fingerprints."""
    return simhash.drop_near_copies(spark, docs, shingle_words=4, most_bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.drop_contaminated(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document in training sequences."""
    return jobs.pack_documents(spark, docs)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents, writing each result and reading it again for the next."""
    docs = jobs.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(spark, stage(spark, docs, sf_dir), "corpus")
    return docs
