import uuid

from courier.llm import decontaminate, exact_dedup, language_model, personal_data, secrets, simhash

# Names that the operators use themselves somewhere.
EXTRA = ["row", "key", "digest", "print", "root", "word", "n", "items", "_row", "_key", "_hash", "_found", "component_id"]


def test_extra_columns_pass_through(spark):
    rows = [(i, text, *[f"{name}-{i}" for name in EXTRA]) for i, text in enumerate(["a b", "A b", "other words", None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{name}` string" for name in EXTRA))
    benchmark = spark.createDataFrame([(1, "other words")], "item_id long, text string")
    model = language_model.learn(spark, docs.select("text"))
    results = {
        "exact": (exact_dedup.drop_copies(spark, docs, f"t_{uuid.uuid4().hex}"), {1, 2, 4}),
        "near": (simhash.drop_near_copies(spark, docs), {0, 2, 3}),
        "benchmark": (decontaminate.drop_contaminated(spark, docs, benchmark), {0, 1, 3, 4}),
        "secrets": (secrets.find_secrets(spark, docs).drop("spans"), {0, 1, 2, 3, 4}),
        "scores": (language_model.score_texts(spark, docs, model).drop("scored"), {0, 1, 2, 3, 4}),
        "personal": (docs.where(personal_data.find_personal_data(docs.text, None).isNotNull()), {0, 1, 2, 3, 4}),
    }
    for name, (found, ids) in results.items():
        assert found.columns == docs.columns, name
        assert sorted(map(tuple, found.collect())) == [r for r in rows if r[0] in ids], name
