import hashlib
import uuid

from courier.llm import exact_dedup

SCHEMA = "doc_id long, text string, digest string"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(lower(text), []).append(doc_id)
    out = []
    for doc_id, text, _ in rows:
        same = groups[lower(text)]
        keep = max((i for i in same if i is not None), default=None)
        out.append((doc_id, hashlib.sha256(lower(text).encode()).hexdigest(), keep, len(same), doc_id == keep))
    return sorted(out, key=str)


def test_labels_match_brute_force_on_odd_rows(spark):
    rows = [(1, "Same Text", "x"), (2, "same text", None), (3, "same  text", "x"), (4, None, "x"), (5, "", "x"),
            (6, "É", "x"), (7, "é", "x"), (None, "alone", "x"), (None, "Same text", "x"), (9, "a" * 200_000, "x"),
            (9, "A" * 200_000, "x"), (9, "A" * 200_000, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = exact_dedup.label_copies(spark, docs, f"idx_{uuid.uuid4().hex}")
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows)


def test_dropping_copies_keeps_one_row_per_text_and_all_columns(spark):
    rows = [(1, "a", "p"), (2, "A", "q"), (2, "A", "q"), (3, None, "r"), (4, "", "s"), (None, "b", "t")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = exact_dedup.drop_copies(spark, docs, f"idx_{uuid.uuid4().hex}")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(2, "A", "q"), (4, "", "s"), (None, "b", "t")], key=str)


def test_later_batches_only_append_new_texts(spark):
    index = f"idx_{uuid.uuid4().hex}"
    first = spark.createDataFrame([(5, "one", ""), (6, "two", "")], SCHEMA)
    second = spark.createDataFrame([(7, "ONE", ""), (8, "three", ""), (9, "Three", "")], SCHEMA)
    exact_dedup.label_copies(spark, first, index).collect()
    found = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in exact_dedup.label_copies(spark, second, index).collect()}
    assert found == {7: (5, False), 8: (9, False), 9: (9, True)}
    assert spark.table(index).count() == 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.label_copies(spark, docs, f"idx_{uuid.uuid4().hex}").count() == 0
