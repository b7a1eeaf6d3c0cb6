import datetime as dt
import random

import pytest

from courier.functions import documents as docs
from courier.functions import leaves
from courier.operators import documents as dc
from courier.sources.tables import JOB_REQUEST_SCHEMA, PROJECT_TEMPLATE_SCHEMA

TS = dt.datetime(2026, 3, 2, 12, 0, 0)


def templates(spark, rows):
    return spark.createDataFrame([(d, t, TS) for d, t in rows], PROJECT_TEMPLATE_SCHEMA)


def requests(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict(request_id=f"r{i}", app_name="app", uri="u", project_dir="/p",
                    submitted_ts=TS, commands=["a", "b"], fingerprints=["f"],
                    job_ids=["1"], cache_files=["c"], resources=[])
        base.update(r)
        full.append(tuple(base[f.name] for f in JOB_REQUEST_SCHEMA.fields))
    return spark.createDataFrame(full, JOB_REQUEST_SCHEMA)


@pytest.mark.parametrize("text,status", [
    (None, "missing"), ("", "invalid"), ("a: 1\n---\nb: 2\n", "invalid"),
    ("[1, 2]", "not_a_map"), ("{a: 1", "invalid"), ('{"a": {"b": [1, {}]}}', "ok"),
])
def test_document_status(text, status):
    assert docs.load_document(text)[0] == status


def test_json_style_scalars():
    _, _, tree = docs.load_document(
        "a: yes\nb: 010\nc: 1.0\nd: 1e3\ne:\nf: 2026-01-01\ng: 1:30\nh: '5'\ni: true\nj: -7\n")
    assert tree == {"a": "yes", "b": "010", "c": 1.0, "d": 1000.0, "e": None,
                    "f": "2026-01-01", "g": "1:30", "h": "5", "i": True, "j": -7}
    kinds = {tuple(x["path"]): (x["kind"], x["value"]) for x in docs.leaves(tree)}
    assert kinds[("c",)] == ("double", "1.0")
    assert kinds[("d",)] == ("double", "1000.0")
    assert kinds[("e",)] == ("null", None)
    assert kinds[("i",)] == ("boolean", "true")


@pytest.mark.parametrize("x,text", [(0.25, "0.25"), (2147483648.0, "2147483648.0"),
                                    (1e20, "100000000000000000000.0"), (1e-7, "0.0000001"),
                                    (-1.5, "-1.5"), (3.0, "3.0")])
def test_plain_decimal(x, text):
    assert docs.plain_decimal(x) == text


def test_plain_decimal_column_equals_python(spark):
    rng = random.Random(3)
    values = [0.0, -0.0, 0.1, 1e22, 5e-324, 1.7976931348623157e308, 123456789.125, -1e-7] + [
        rng.choice([1, -1]) * round(rng.random(), rng.randrange(1, 17)) * 10.0 ** rng.randrange(-30, 30) for _ in range(500)]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", leaves.plain_decimal("x").alias("text")).collect()
    for r in rows:
        assert float(r.text) == r.x
        assert len(r.text) <= len(docs.plain_decimal(r.x)) + 1  # Java may know one digit more than the shortest form
    assert sum(r.text == docs.plain_decimal(r.x) for r in rows) > 0.95 * len(rows)


def merge_trees(base, patch, depth=1):
    """The merge on trees: maps merge, lists are joined, otherwise the patch wins. None stands for an error."""
    if depth > 8:
        return None
    out = dict(base)
    for key, new in patch.items():
        old = out.get(key)
        if isinstance(old, dict) and isinstance(new, dict):
            new = merge_trees(old, new, depth + 1)
        elif isinstance(old, list) and isinstance(new, list):
            new = old + new
        if new is None:
            return None
        out[key] = new
    return out


def tree_of(assignments):
    root = {}
    for path, _, value in assignments:
        node = root
        for key in path[:-1]:
            node = node.setdefault(key, {})
        node[path[-1]] = value
    return root


def merge_columns(spark, pairs):
    """Leaves and errors of merging (tree, [(path, kind, value)]) pairs by column expressions."""
    rows = [(i, docs.leaves(base), [(path, kind, value if kind != "list" else None, None, value if kind == "list" else None)
                                    for path, kind, value in patch]) for i, (base, patch) in enumerate(pairs)]
    df = spark.createDataFrame(rows, f"i int, base array<{leaves.LEAF}>, survivors array<struct<path: array<string>, kind: string, "
                                     "value: string, double_value: double, items: array<string>>>")
    df = df.withColumn("patch", leaves.patch_of("survivors"))
    return df.select("i", leaves.merged("base", "patch").alias("found"), leaves.merge_error("base", "patch", 8).alias("error"))


def leaf_set(found):
    return sorted((tuple(x["path"]), x["kind"], x["value"]) for x in found)


def test_merge_equals_merging_trees(spark):
    rng = random.Random(11)
    keys = ["a", "b", "*", "0", "", "a.b", "1:a"]

    def tree(depth):
        kind = rng.random()
        if depth and kind < 0.55:
            return {k: tree(depth - 1) for k in rng.sample(keys, rng.randrange(0, 4))}
        return [tree(depth - 1) for _ in range(rng.randrange(0, 3))] if depth and kind < 0.75 else rng.choice(["x", "", None, "1"])

    def patch():
        out = []
        for _ in range(rng.randrange(0, 4)):
            path = [rng.choice(keys) for _ in range(rng.randrange(1, 4))]
            if not any(p[:len(path)] == path or path[:len(p)] == p for p, _, _ in out):
                out.append((path, "list", [rng.choice(["p", None]) for _ in range(rng.randrange(0, 3))])
                           if rng.random() < 0.4 else (path, "string", rng.choice(["v", ""])))
        return out

    pairs = [({k: tree(3) for k in rng.sample(keys, rng.randrange(0, 5))}, patch()) for _ in range(1500)]
    for r in merge_columns(spark, pairs).collect():
        base, own = pairs[r.i]
        assert r.error is None
        assert leaf_set(r.found) == leaf_set(docs.leaves(merge_trees(base, tree_of(own)))), (base, own)


def test_merge_errors(spark):
    nested = lambda depth, inner: nested(depth - 1, {"k": inner}) if depth else inner
    path = lambda n: ["k"] * (n - 1) + ["w"]
    pairs = [({"a": "1"}, [(["a"], "string", None)]), *[(nested(n, {"v": "1"}), [(path(m), "string", "2")])
                                                       for n in (6, 7, 8, 9) for m in (7, 8, 9, 10)], (nested(8, {}), [(path(9), "string", "2")])]
    found = {r.i: r.error for r in merge_columns(spark, pairs).select("i", "error").collect()}
    assert found[0]
    for i, (base, patch) in enumerate(pairs[1:], 1):
        assert (found[i] is not None) == (merge_trees(base, tree_of(patch)) is None), (base, patch)


def test_json_text_of_any_tree(spark):
    trees = [{"a": {"b": [1, {"c": None, 'q"\n': "x\\y"}, [], [[2], {}]], "d": True}}, {"a": [[["é"]]]}, {"a": {"x": {"y": 1}, "z": {"y": 2}}},
             {"a": "text"}, {"a": None}, {"b": 1}, {"a": {}}, {"a": []}, {"a": [{"k": "v"}, "s"]}]
    df = spark.createDataFrame([(i, docs.leaves(t)) for i, t in enumerate(trees)], f"i int, leaves array<{leaves.LEAF}>")
    own = df.select("i", leaves.at("leaves", "a").alias("own"))
    for r in own.select("i", leaves.texts_at({"own": ["a"]})[0].alias("text"), leaves.elements_at("own", "a").alias("items")).collect():
        value = trees[r.i].get("a")
        assert r.text == docs.text_of(value)
        assert r["items"] == ([docs.text_of(v) for v in value] if isinstance(value, list) else None)


# Texts that are hard to parse: very long numbers, deep nesting, and lists that hold themselves or grow without end.
HARD = {
    "digits": "metadata: {name: n}\nspec: {executor: {cores: '%s', instances: %s}}" % ("9" * 5000, "7" * 5000),
    "zeros": "metadata: {name: n}\nspec: {executor: {cores: '%s5'}}" % ("0" * 5000),
    "json digits": '{"metadata": {"name": %s}}' % ("8" * 5000),
    "deep 600": '{"metadata": {"name": "n"}, "deep": %s}' % ("[" * 600 + "]" * 600),
    "deep 5000": '{"metadata": {"name": "n"}, "deep": %s}' % ("[" * 5000 + "]" * 5000),
    "deep 50000": "[" * 50_000 + "]" * 50_000,
    "itself": "metadata: {name: n}\na: &a [*a]",
    "laughs": "a0: &a0 [x, x]\n" + "".join(f"a{i}: &a{i} [{', '.join([f'*a{i - 1}'] * 9)}]\n" for i in range(1, 12)),
    "anchor": "a: *missing", "tag": "a: !other 5", "key": "? [a]\n: 1", "tab": "a:\tb\n\t- c",
}


def test_template_jobs(spark):
    df = templates(spark, [
        ("/ok", "metadata:\n  name: job\nspec:\n  arguments: ['#{result_dir}/x', '#{result_dir}', "
                "'#{result_dir}']\n  executor:\n    cores: '2'\n    instances: 1.5\n"),
        ("/nons", '{"metadata": {"name": 7}, "spec": {"executor": {"cores": "500m"}}}'),
        ("/nullns", "metadata:\n  name: job\n  namespace: null\n"),
        ("/noname", "metadata:\n  namespace: x\n"),
        ("/blank", "metadata:\n  name: job\nspec:\n  executor:\n    cores: ' 2'\n"),
        ("/missing", None),
    ])
    ident = {r.project_dir: (r.name, r.namespace, r.error is None)
             for r in dc.manifest_identity(df).collect()}
    assert ident["/ok"] == ("job", "gorkube", True)
    assert ident["/nons"] == ("7", "gorkube", True)
    assert ident["/nullns"] == (None, None, False)
    assert ident["/noname"] == (None, None, False)
    assert ident["/missing"] == (None, None, False)
    ph = {r.project_dir: (r.arguments, r.replaced_index)
          for r in dc.placeholder_substitute(df).collect()}
    assert ph == {"/ok": (["#{result_dir}/x", "", "#{result_dir}"], 1)}
    ex = {r.project_dir: r for r in dc.executor_coerce(df).collect()}
    assert (ex["/ok"].cores, ex["/ok"].cores_kind) == ("2", "int")
    assert (ex["/ok"].instances, ex["/ok"].instances_kind) == ("1.5", "double")
    assert ex["/nons"].error and ex["/nons"].cores is None
    assert ex["/blank"].error
    parsed = {r.project_dir: (r.status, r.leaf_count) for r in dc.document_parse(df).collect()}
    assert parsed["/ok"] == ("ok", 6)
    assert parsed["/missing"] == ("missing", None)


TYPED = [
    ("a=5", "int", 5), ("a=+5", "int", 5), ("a=005", "int", 5), ("a = 5", "int", 5),
    ("a=1.0", "double", 1.0), ("a=2147483648", "double", 2147483648.0), ("a=1d", "double", 1.0),
    ("a=4g", "string", "4g"), ("a=true", "string", "true"), ("a=inf", "string", "inf"),
    ("a=NaN", "string", "NaN"), ("a=Infinity", "string", "Infinity"),
    ("a='007'", "string", "007"), ("a='abc", "error", None), ("a='", "error", None),
    ("a=b=c", "string", "b=c"), ("a==c", "string", "=c"), ("a=", "string", ""),
    ("a==", "string", "="), ("a", "skipped", None), ("=5", "skipped", None),
]


SIMPLE = [
    ("a=5", "a", "int", 5), ("a = 5", "a ", "string", " 5"), ("a=1.0", "a", "string", "1.0"),
    ("a=2147483648", "a", "string", "2147483648"), ("a='007'", "a", "string", "'007'"),
    ("a=b=c", "a", "string", "b"), ("a==c", "a", "string", ""), ("=5", "", "int", 5),
    ("a=", None, "error", None), ("a==", None, "error", None), ("a", None, "error", None),
]
