import random

from pyspark.sql import functions as F

import corpus_pipeline
from courier.llm import jobs, language_id


def test_held_out_accuracy(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, sf_dir).where("held_out").join(docs, "doc_id")
    right = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95


def test_odd_texts(spark):
    # Made-up sentences in two languages.
    labelled = spark.createDataFrame(
        [(i, "the house and the garden with the old tree", "en", "x") for i in range(5)]
        + [(i, "das Haus und der Garten mit dem alten Baum", "de", "x") for i in range(5, 9)]
        + [(10, None, "de", "x"), (11, "ohne Angabe", None, "x")], "doc_id long, text string, lang string, score string")
    dictionaries = language_id.learn_dictionaries(labelled)
    assert list(dictionaries) == ["en", "de"]
    texts = [("the old house and the garden",), ("der alte Baum und das Haus",), (None,), ("",), ("12 - 34 ²",),
             ("the old tree and the garden " * 20_000,)]
    found = spark.createDataFrame(texts, "text string").select(
        language_id.predict_language(F.col("text"), dictionaries).alias("p")).select("p.*").collect()
    assert [r["lang"] for r in found] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in found)
    kept = language_id.keep_identified(spark.createDataFrame(texts, "text string"), dictionaries)
    assert kept.count() == 3


def test_languages_without_a_dictionary_are_rejected(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    # Made-up sentences in Polish, Finnish, Turkish and Hungarian.
    others = ["W naszym ogrodzie rosną stare drzewa, a dzieci bawią się tam każdego dnia po szkole.",
              "Puutarhassamme kasvaa vanhoja puita, ja lapset leikkivät siellä joka päivä koulun jälkeen.",
              "Bahçemizde yaşlı ağaçlar büyür ve çocuklar her gün okuldan sonra orada oynar.",
              "A kertünkben öreg fák nőnek, és a gyerekek minden nap ott játszanak iskola után."]
    unknown = spark.createDataFrame([(text,) for text in others], "text string").select(
        F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "text", F.lit(None).cast("string").alias("lang"))
    kept = corpus_pipeline.identify_language(spark, docs.union(unknown), sf_dir).select("doc_id").collect()
    assert all(row["doc_id"] is not None for row in kept)
    assert len(kept) > 0.95 * docs.count()


def test_every_held_out_text_counts_for_the_margin(spark):
    # Made-up texts of words in two languages, no two alike.
    words = "the house and garden with old tree under a wide blue sky near water".split()
    dictionaries = {"en": " ".join(words).encode(), "de": b"das haus und der garten mit dem alten baum"}
    draw = random.Random(3)
    texts = [(i, " ".join(draw.choice(words) for _ in range(draw.randrange(20, 60))), "en") for i in range(9000)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    margin = language_id.calibrate_margin(rows, dictionaries)
    found = sorted(r.margin for r in rows.select(language_id.predict_language(F.col("text"), dictionaries).alias("p"))
                   .where("p.lang = 'en'").select("p.margin").collect())
    assert abs(found.index(margin) - 0.02 * len(found)) <= found.count(margin) + 1


def test_without_labelled_rows_everything_is_undetermined(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language_id.learn_dictionaries(empty) == {}
    row = spark.createDataFrame([("a b",)], "text string").select(language_id.predict_language(F.col("text"), {})["lang"])
    assert row.first()[0] == "und"
