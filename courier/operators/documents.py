"""Manifest template jobs: parse, flatten, identity, placeholder, executor.

A small per-row helper turns each text into its leaves.  All else is a column
expression over these: what a document is called, which argument is replaced,
how its executor sizes read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courier.functions import documents as docs
from courier.functions.arrow_rows import map_rows
from courier.functions.leaves import LEAF, at, elements_at, head_of, is_map, kind_at, texts_at
from courier.functions.overrides import materialize

DEFAULT_NAMESPACE = "gorkube"
RESULT_DIR_PLACEHOLDER = "#{result_dir}"
SIZES = ("cores", "instances")


def sql_text(text: str) -> str:
    """A string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_row(text: str | None, under: str | None = None) -> dict:
    status, error, tree = docs.load_document(text)
    if status != "ok":
        return {"status": status, "error": error, "leaves": None}
    try:
        return {"status": status, "error": None, "leaves": docs.leaves(tree, under)}
    except docs.DocumentError as exc:
        return {"status": "invalid", "error": str(exc), "leaves": None}


def with_documents(df: DataFrame, text_col: str, under: str | None = None) -> DataFrame:
    """Add ``status``, ``error`` and ``leaves`` of the document in ``text_col``.

    ``under`` keeps only the leaves beneath one key.  Successive equal texts
    are parsed once.
    """
    schema = T.StructType([*df.schema.fields, *T.StructType.fromDDL(f"status string, error string, leaves array<{LEAF}>").fields])

    def one(row, last={}):
        text = row[text_col]
        if "text" not in last or last["text"] != text:
            last.update(text=text, parsed=parse_row(text, under))
        return {**row, **last["parsed"]}

    return map_rows(df, df.columns, one, schema)


def parsed_templates(project_templates: DataFrame) -> DataFrame:
    """Status, error and leaves of every template."""
    return with_documents(project_templates.select("project_dir", "template_text"), "template_text").drop("template_text")


def document_parse(project_templates: DataFrame) -> DataFrame:
    return parsed_templates(project_templates).select(
        "project_dir", "status", F.when(F.col("status") == "ok", F.size("leaves")).alias("leaf_count"), "error")


def manifest_flatten(project_templates: DataFrame) -> DataFrame:
    return (parsed_templates(project_templates).select("project_dir", F.explode("leaves").alias("l"))
            .select("project_dir", "l.path", "l.kind", "l.value"))


def manifest_key_frequency(project_templates: DataFrame) -> DataFrame:
    """Templates and leaves per key path, list positions folded to '*'."""
    leaves = parsed_templates(project_templates).select("project_dir", F.explode("leaves").alias("l")).select(
        "project_dir", "l.pattern", "l.kind")
    per_template = (leaves.groupBy("pattern", "project_dir")
                    .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("kind")).alias("k")))
    return (per_template.groupBy("pattern")
            .agg(F.count(F.lit(1)).alias("templates"),
                 F.sum("n").cast("bigint").alias("leaves"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("k"))))
                 .alias("kinds")))


def with_identity(parsed: DataFrame, default_namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Add ``name``, ``namespace`` and ``identity_error`` of parsed manifests.

    The namespace defaults only when its key is absent; a present null is an
    error, as are a missing metadata map and a missing or null name.
    """
    df = parsed
    for column, keys in [("_metadata", ["metadata"]), ("_name", ["metadata", "name"]), ("_namespace", ["metadata", "namespace"])]:
        df = df.withColumn(column, at("leaves", *keys))
    metadata, name, namespace = (kind_at(c, *keys) for c, *keys in [
        ("_metadata", "metadata"), ("_name", "metadata", "name"), ("_namespace", "metadata", "namespace")])
    error = (F.when(F.col("status") != "ok", F.concat(F.lit("template is "), F.col("status")))
             .when(metadata == "absent", "metadata is missing").when(~is_map(metadata), "metadata is not a map")
             .when(name.isin("absent", "null"), "metadata.name is missing or null")
             .when(namespace == "null", "metadata.namespace is null"))
    df = df.withColumn("identity_error", error)
    valid = F.col("identity_error").isNull()
    df = df.withColumn("_texts", texts_at({"_name": ["metadata", "name"], "_namespace": ["metadata", "namespace"]}))
    return (df.withColumn("name", F.when(valid, F.get("_texts", F.lit(0))))
            .withColumn("namespace", F.when(valid, F.when(namespace == "absent", default_namespace)
                                            .otherwise(F.get("_texts", F.lit(1)))))
            .drop("_metadata", "_name", "_namespace", "_texts"))


def manifest_identity(project_templates: DataFrame) -> DataFrame:
    return with_identity(parsed_templates(project_templates)).select(
        "project_dir", "name", "namespace", F.col("identity_error").alias("error"))


def placeholder_index(leaves: str, placeholder: str = RESULT_DIR_PLACEHOLDER) -> Column:
    """Position of the first ``spec.arguments`` element equal to the placeholder, or null."""
    return F.expr(f"""cast(get(get(filter({leaves}, x -> x.listed AND size(x.path) = 3 AND x.kind = 'string'
        AND x.head = '{head_of("spec", "arguments")}' AND x.value = {sql_text(placeholder)}), 0).path, 2) AS int)""")


def substituted(leaves: str, index: str, value: str) -> Column:
    """The leaves with argument ``index`` replaced; all as they are where it is null."""
    return F.expr(f"""transform({leaves}, x -> if(x.listed AND x.path <=> array('spec', 'arguments', cast({index} AS string)),
        struct(x.path, x.pattern, x.head, x.listed, x.kind, {sql_text(value)} AS value), x))""")


def placeholder_substitute(project_templates: DataFrame, value: str = "") -> DataFrame:
    """The argument list of each template that has one, and which element was replaced by ``value``."""
    found = parsed_templates(project_templates).where("status = 'ok'").withColumn(
        "replaced_index", placeholder_index("leaves"))
    found = found.withColumn("leaves", substituted("leaves", "replaced_index", value))
    return (materialize(found, "_own", at("leaves", "spec", "arguments"))
            .select("project_dir", elements_at("_own", "spec", "arguments").alias("arguments"), "replaced_index")
            .where(F.col("arguments").isNotNull()))


# Whether leaf x is a string at spec.executor.cores or instances, and the 32-bit integer that it holds.
IS_SIZE = ("(x.kind = 'string' AND NOT x.listed AND x.head IN ("
           + ", ".join(f"'{head_of('spec', 'executor', key)}'" for key in SIZES) + "))")
INT32 = r"if(x.value RLIKE '^[+-]?[0-9]+\\z', try_cast(x.value AS int), NULL)"


def coerce_error(leaves: str) -> Column:
    """The first executor size that is a string but no 32-bit integer, as an error text."""
    bad = f"filter({leaves}, x -> {IS_SIZE} AND {INT32} IS NULL)"
    return F.expr(f"""get(transform(array_sort(transform({bad}, x -> struct(x.path[2] AS key, x.value AS value))),
        x -> concat('spec.executor.', x.key, ' is not an integer: ', x.value)), 0)""")


def coerced(leaves: str) -> Column:
    """The leaves with executor sizes that are strings turned into integers."""
    return F.expr(f"""transform({leaves}, x -> if({IS_SIZE}, struct(x.path, x.pattern, x.head, x.listed, 'int' AS kind,
        cast({INT32} AS string) AS value), x))""")


def executor_coerce(project_templates: DataFrame) -> DataFrame:
    """Executor sizes of each template that has an executor map, or why they can't be read."""
    found = parsed_templates(project_templates).where("status = 'ok'")
    found = materialize(found, "_executor", at("leaves", "spec", "executor"))
    found = found.where(is_map(kind_at("_executor", "spec", "executor"))).select(
        "project_dir", coerce_error("leaves").alias("error"), coerced("leaves").alias("leaves"))
    valid, columns = F.col("error").isNull(), []
    for i, key in enumerate(SIZES):
        found = materialize(found, f"_{key}", at("leaves", "spec", "executor", key))
        kind = kind_at(f"_{key}", "spec", "executor", key)
        columns += [F.when(valid, F.get("_texts", F.lit(i))).alias(key),
                    F.when(valid, F.when(kind.isin("int", "double", "boolean", "absent"), kind).otherwise("other")).alias(f"{key}_kind")]
    texts = texts_at({f"_{key}": ["spec", "executor", key] for key in SIZES})
    return found.withColumn("_texts", texts).select("project_dir", *columns, "error")


def manifest_scan(job_requests: DataFrame, project_templates: DataFrame) -> DataFrame:
    """The template text of every requested project directory, or null."""
    dirs = job_requests.select("project_dir").distinct()
    return dirs.join(project_templates.select("project_dir", "template_text"),
                     "project_dir", "left")


MANIFEST_SCAN_SQL = """
SELECT d.project_dir, t.template_text
FROM (SELECT DISTINCT project_dir FROM job_requests) d
LEFT JOIN project_templates t USING (project_dir)
"""


def with_config_identity(df: DataFrame, text_col: str = "config") -> DataFrame:
    """Add ``name``, ``namespace`` and ``error`` read from a manifest column."""
    found = with_identity(with_documents(df, text_col, under="metadata").withColumnRenamed("error", "_error"))
    return found.select(*df.columns, "name", "namespace", F.coalesce("_error", "identity_error").alias("error"))
