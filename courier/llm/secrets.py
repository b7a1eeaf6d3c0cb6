"""Credentials in texts, found through a trigram inverted index.

Every rule's pattern says which runs of three characters a text must hold to
match.  An index from trigrams to texts gives the few texts in which a rule
can match at all; only those are searched with its pattern.  Rules that
demand no trigram search every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.llm.common import staged

SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
# Positions are added up in blocks of this many matches, so that a text full of matches takes no quadratic time.
BLOCK = 200


@dataclass(frozen=True)
class Rule:
    """A match counts if the pattern's ``group`` has at least ``least`` characters."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]


def strings_of(nodes, most: int = 64) -> set[str] | None:
    """All strings that a part of a pattern matches, in lower case; None if they are many."""
    found = {""}
    for kind, value in nodes:
        if kind is op.LITERAL:
            own = {chr(value).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            own = {chr(v).lower() for _, v in value}
        elif kind is op.SUBPATTERN:
            own = strings_of(value[-1])
        elif kind is op.BRANCH:
            options = [strings_of(option) for option in value[1]]
            own = None if None in options else set().union(*options)
        elif kind is op.MAX_REPEAT and value[1] == 1:
            own = strings_of(value[2])
            own = own and own | ({""} if value[0] == 0 else set())
        else:
            own = None
        if own is None or len(found) * len(own) > most:
            return None
        found = {a + b for a, b in product(found, own)}
    return found


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """What a matching text must hold, in lower case: of each list one option, with all its trigrams.

    Follows the pattern's fixed stretches; parts that can match very many
    strings separate them.  An empty list demands nothing.
    """
    query, run = [], {""}

    def close() -> None:
        options = sorted({tuple(sorted({s[i:i + 3] for i in range(len(s) - 2)})) for s in run})
        if () not in options:
            query.append([list(o) for o in options])

    for node in _parser.parse(pattern):
        own = strings_of([node])
        if own is not None and len(run) * len(own) <= 64:
            run = {a + b for a, b in product(run, own)}
        else:
            close()
            run = own or {""}
    close()
    return query


def index_trigrams(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, key) of ``texts`` (key, text) for the given trigrams, whatever their case."""
    lowered = texts.select("key", F.lower("text").alias("text"))
    held = F.filter(F.array(*[F.lit(t) for t in trigrams]), lambda t: F.contains("text", t))
    return lowered.select(F.explode(held).alias("trigram"), "key")


def candidates(postings: DataFrame, queries: dict[str, list[list[list[str]]]]) -> DataFrame:
    """(key, kinds): the rules whose query a text's trigrams meet, for texts that meet any."""
    def meets(query: list[list[list[str]]]) -> Column:
        out = F.lit(True)
        for options in query:
            some = F.lit(False)
            for trigrams in options:
                wanted = F.array(*[F.lit(t) for t in trigrams])
                some = some | (F.size(F.array_except(wanted, "held")) == 0)
            out = out & some
        return out

    held = postings.groupBy("key").agg(F.collect_set("trigram").alias("held"))
    kinds = F.array_compact(F.array(*[F.when(meets(query), F.lit(kind)) for kind, query in queries.items()]))
    return held.select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def matches(text: Column, rule: Rule) -> Column:
    """Spans of a rule's matches in code points: from the lengths of what stands between the matches."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("found"),
                          F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("secret"))
    steps = F.transform(pieces, lambda p: F.struct(
        (F.length(p["gap"]) + F.coalesce(F.length(p["found"]), F.lit(0))).alias("step"), F.length(p["found"]).alias("length"),
        (F.length(p["secret"]) >= rule.least).alias("counts")))

    def total(rows: Column, start: Column) -> Column:
        return F.aggregate(rows, start, lambda at, row: at + row["step"])

    def block_spans(rows: Column, start: Column) -> Column:
        placed = F.transform(rows, lambda row, i: F.struct(
            total(F.slice(rows, F.lit(1), i + 1), start).alias("end"), row["length"].alias("length"), row["counts"].alias("counts")))
        return F.transform(F.filter(placed, lambda row: row["counts"]), lambda row: F.struct(
            F.lit(rule.kind).alias("kind"), (row["end"] - row["length"]).alias("start"), row["end"].alias("end")))

    def text_spans(blocks: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda block, i: block_spans(
            block["rows"], total(F.slice(blocks, F.lit(1), i), zero))))

    def cut(rows: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(rows) - 1) / BLOCK).cast("int"))
        blocks = F.transform(numbers, lambda i: F.slice(rows, i * BLOCK + 1, F.lit(BLOCK)))
        return F.transform(blocks, lambda block: F.struct(block.alias("rows"), total(block, zero).alias("step")))

    # Each one-element array names a value, which the functions inside then use without working it out again.
    zero = F.lit(0).cast("bigint")
    blocks = F.transform(F.array(steps), cut)
    return F.when(text.rlike(rule.pattern), F.transform(blocks, text_spans)[0].cast(SPANS))


def find_secrets(spark: SparkSession, docs: DataFrame, text: str = "text", spans: str = "spans",
                 rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with the column ``spans``: kind, start and end of every match of every rule.

    Matches of one rule don't overlap; those of several rules may.  Null and
    empty texts have no spans.  Repeated rows each give a row, and an empty
    table gives none.
    """
    # Rows whose keys collide share their candidates, which costs a search and changes no result.
    key = F.xxhash64(*[F.col(c) for c, kind in docs.dtypes if "map<" not in kind])
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for options in query for option in options for t in option})
    keyed = docs.select(F.struct("*").alias("_row"), key.alias("key"), F.col(text).alias("text"))
    postings = staged(spark, index_trigrams(keyed.select("key", "text"), trigrams), "trigrams")
    possible = staged(spark, candidates(postings, queries), "secret-candidates")
    found = [F.when(F.array_contains("kinds", rule.kind), matches(F.col("text"), rule)) if rule.kind in queries
             else matches(F.col("text"), rule) for rule in rules]
    empty = F.array().cast(SPANS)
    return (keyed.join(possible, "key", "left")
            .select("_row.*", F.concat(*[F.coalesce(f, empty) for f in found]).alias(spans)))
