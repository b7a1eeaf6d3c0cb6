"""Reports on manifests, with expected rows worked out by hand. All manifests are made up for the tests."""

import datetime as dt

from courier.operators import documents
from courier.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 3, 2)


def at(minutes):
    return DAY + dt.timedelta(minutes=minutes)


def templates(spark, *texts):
    return spark.createDataFrame([(f"p{i}", text, DAY) for i, text in enumerate(texts)], SCHEMAS["project_templates"])


def test_flatten_gives_each_leaf_its_kind(spark):
    text = """
spark.x: " a "
n: 12
big: 1.5e3
yes: yes
on: true
none: null
list: [7, {k: []}, {}]
"""
    rows = documents.manifest_flatten(templates(spark, text, "- : [")).collect()
    assert sorted((tuple(r.path), r.kind, r.value) for r in rows) == [
        (("big",), "double", "1500.0"), (("list", "0"), "int", "7"), (("list", "1", "k"), "empty_list", None),
        (("list", "2"), "empty_map", None), (("n",), "int", "12"), (("none",), "null", None), (("on",), "boolean", "true"),
        (("spark.x",), "string", " a "), (("yes",), "string", "yes")]


def test_key_frequency_folds_list_positions(spark):
    rows = documents.manifest_key_frequency(templates(spark, "a: [1, x, 2.5]", "a: [3]", "a: 4", "a: [")).collect()
    assert sorted((tuple(r.pattern), r.templates, r.leaves, r.kinds) for r in rows) == [
        (("a",), 1, 1, ["int"]), (("a", "*"), 2, 4, ["double", "int", "string"])]


USABLE, UNNAMED = "metadata: {name: j, namespace: x}", "metadata: {namespace: x}"
