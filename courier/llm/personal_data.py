"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Strict rules mark what is certain.  Generous generators then propose further,
overlapping spans, such as each of two card numbers written in a row,
addresses with a written-out "at" and phone numbers without "+".  Boosted trees,
which also learn from certain spans rewritten in these ways, score the proposals by their format and surroundings, and those
above a calibrated threshold are marked too.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courier.llm.boosting import BoostedTrees
from courier.llm.common import staged

KINDS = ["email", "ip", "card", "phone"]
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
RULES = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
AT = re.compile(r" ?(?:@|[\[(]at[\])]) ?")
LOOSE_LOCAL = re.compile(r"[\w.%+'-]+")
LOOSE_DOMAIN = re.compile(r"[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){1,8}")
NUMBER = re.compile(r"[+(]?[0-9][0-9 ().+-]{5,}[0-9]")
GROUP = re.compile(r"[0-9]+")
DATE = re.compile(r"(?:19|20)[0-9]{2}[-.][0-9]{2}[-.][0-9]{2}(?![0-9])|[0-9]{1,2}[-.][0-9]{1,2}[-.](?:19|20)[0-9]{2}(?![0-9])")
COUNTRY = re.compile(r"\+[0-9]{1,3}[ .-]+")
CUE = re.compile(r"\b(?:tel|phone|fax|call|mobile|card|visa|credit|mail|contact|ip|host|address)\b", re.IGNORECASE)

STEPS = 10_000  # thresholds are multiples of one part in so many

Span = tuple[str, int, int]


class Marked:
    """Spans of a text that don't overlap within their kind, kept in order so that a neighbour is found by bisection."""

    def __init__(self, spans: Iterable[Span] = ()):
        self.spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
        for span in spans:
            self.add(span)

    def add(self, span: Span) -> None:
        insort(self.spans[span[0]], span[1:])

    def overlapping(self, kind: str, start: int, end: int) -> tuple[int, int] | None:
        """The last marked span of this kind that shares a character with the given one."""
        own = self.spans[kind]
        i = bisect_left(own, (end,))
        return own[i - 1] if i and own[i - 1][1] > start else None


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def holds(kind: str, found: str) -> bool:
    """The check that follows a match of a strict rule."""
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in found.split("."))
    digits = "".join(GROUP.findall(found))
    return 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def certain_spans(text: str) -> list[Span]:
    """What the strict rules mark; matches of one rule don't overlap."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            spans.append(("email", start, done))
        at = text.find("@", max(done, at + 1))
    for kind, rule in RULES.items():
        spans += [(kind, m.start(), m.end()) for m in rule.finditer(text) if holds(kind, m[0])]
    return spans


def proposals(text: str) -> Iterator[Span]:
    """Overlapping spans that may be personal data, among them most certain ones."""
    if "@" in text or "at)" in text or "at]" in text:
        last = 0
        for m in AT.finditer(text):
            left, right = LOOSE_LOCAL.match(text[last:m.start()][::-1]), LOOSE_DOMAIN.match(text, m.end())
            last = m.end()
            if left and right:
                yield "email", m.start() - len(left[0]), right.end()
    for m in NUMBER.finditer(text):
        groups = [(g.start(), g.end()) for g in GROUP.finditer(text, m.start(), m.end())]
        for kind in ("ip", "card", "phone"):
            yield kind, m.start(), m.end()
        for i, (start, end) in enumerate(groups):
            if 13 <= end - start <= 19:
                yield "card", start, end
            if end - start == 4 and i + 4 <= len(groups) and groups[i + 3][1] - start == 19:
                yield "card", start, groups[i + 3][1]
            if i + 4 <= len(groups) and text[start:groups[i + 3][1]].count(".") == 3:
                yield "ip", start, groups[i + 3][1]
            if text[start - 1:start] == "+" and i + 3 < len(groups):
                yield "phone", start - 1, groups[i + 3][1]


def features(text: str, span: Span) -> list[float]:
    """Format and surroundings of a proposed span."""
    kind, start, end = span
    found, before, after = text[start:end], text[max(0, start - 30):start], text[end:end + 1]
    numbers = GROUP.findall(found)
    groups, digits = [len(g) for g in numbers] or [0], "".join(numbers)
    return [KINDS.index(kind), end - start, len(digits), len(groups), max(groups), min(groups), groups[0], groups[-1],
            luhn(digits), all(len(g) <= 3 and int(g) <= 255 for g in numbers), DATE.match(found) is not None,
            found[-1].isalpha(), found[0] == "+", found.count("("), found.count("-"), found.count("."), found.count(" "),
            before[-1:].isalnum(), after.isalnum(), CUE.search(before) is not None]


def label(text: str, span: Span, certain: Marked) -> int | None:
    """1 for certain spans, 0 for wrong ones, None for those that may be right although no strict rule marks them."""
    kind, start, end = span
    if near := certain.overlapping(*span):
        return 1 if near == (start, end) else None
    found = text[start:end]
    if kind == "email":
        open_case = found[-1].isalpha()
    elif kind == "phone":
        open_case = (holds(kind, found) and len(GROUP.findall(found)) > 1 and not DATE.match(found)
                     and not any(certain.overlapping(other, start, end) for other in KINDS))
    else:
        open_case = RULES[kind].fullmatch(found) is not None and holds(kind, found)
    return None if open_case else 0


def rewritten(text: str, certain: list[Span]) -> Iterator[tuple[int, str, Span]]:
    """Labelled spans in texts in which a certain address or phone number is written as no strict rule has it.

    A phone number is a wrong card and a wrong IP address.
    """
    for kind, start, end in certain:
        found, forms = text[start:end], []
        if kind == "email":
            name, _, domain = found.rpartition("@")
            forms = [f"{name} [at] {domain}", f"{name} [at] {domain.replace('.', ' [dot] ')}"]
        elif kind == "phone":
            forms = [form for form in dict.fromkeys([found[1:], COUNTRY.sub("", found, count=1).lstrip("+")])
                     if holds(kind, form) and len(GROUP.findall(form)) > 1 and not DATE.match(form)]
        for form in forms:
            near = text[max(0, start - 30):start] + form + text[end:end + 1]
            for own in [kind] if kind == "email" else [kind, "ip", "card"]:
                if own == kind or not RULES[own].fullmatch(form) or not holds(own, form):
                    yield int(own == kind), near, (own, min(start, 30), min(start, 30) + len(form))


def learn(spark: SparkSession, docs: DataFrame, text: str = "text", class_weight: float = 10_000,
          precision: float = 0.99) -> tuple[BoostedTrees, dict[str, float]] | None:
    """Trees, and for each kind the lowest score at which ``precision`` of held-out proposals are right.

    The proposals of all texts are labelled by the strict rules or are rewritten
    from what these mark: half of them train the trees, the others set the
    thresholds.  All count; where a label has more than ``class_weight`` of them, they
    weigh as much as so many.  None if the texts don't have both labels.
    """
    @F.arrow_udf("array<struct<y: int, x: array<double>>>")
    def labelled(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.to_pylist():
            found = dict.fromkeys(proposals(value or ""))
            certain = certain_spans(value) if found else []
            marked = Marked(certain)
            out.append([{"y": y, "x": features(value, span)} for span in found
                        if (y := label(value, span, marked)) is not None]
                       + [{"y": y, "x": features(*case)} for y, *case in rewritten(value or "", certain)])
        return pa.array(out, pa.list_(pa.struct([("y", pa.int32()), ("x", pa.list_(pa.float64()))])))

    # Proposals that look alike are one row with their number.
    rows = staged(spark, docs.select(F.xxhash64(text).alias("h"), F.posexplode(labelled(F.col(text))).alias("n", "row"))
                  .groupBy((F.pmod(F.xxhash64("h", "n"), F.lit(2)) == 0).alias("trains"), "row.y", "row.x")
                  .agg(F.count(F.lit(1)).alias("n")), "personal-data-labels")
    totals = {(r["trains"], r["y"]): r["n"] for r in rows.groupBy("trains", "y").agg(F.sum("n").alias("n")).collect()}
    if len({y for trains, y in totals if trains}) < 2:
        return None
    of_label = F.when(F.col("y") == 1, totals[True, 1]).otherwise(totals[True, 0])
    rows = rows.withColumn("weight", F.col("n") * F.least(F.lit(1.0), class_weight / of_label))
    trees = BoostedTrees().fit_table(rows.where("trains"))

    @F.arrow_udf("int")
    def step(x: pa.Array) -> pa.Array:
        scores = trees.predict(x.flatten().to_numpy().reshape(len(x), -1)) if len(x) else np.zeros(0)
        return pa.array((scores * STEPS).astype(np.int32))

    counts = (rows.where("NOT trains").groupBy(F.col("x")[0].cast("int").alias("kind"), step("x").alias("step"))
              .agg(F.sum("weight").alias("all"), F.sum(F.col("weight") * F.col("y")).alias("right")).collect())
    thresholds = dict.fromkeys(KINDS, 2.0)
    chosen, right = np.zeros(len(KINDS)), np.zeros(len(KINDS))
    for row in sorted(counts, key=lambda r: -r["step"]):
        kind = row["kind"]
        chosen[kind] += row["all"]
        right[kind] += row["right"]
        if row["right"] and right[kind] >= precision * chosen[kind]:
            thresholds[KINDS[kind]] = row["step"] / STEPS
    return trees, thresholds


def find_personal_data(text: Column, model: tuple[BoostedTrees, dict[str, float]] | None) -> Column:
    """``struct<certain, added>``: spans by the strict rules, and those that the model adds beside them.

    Added spans overlap no other of their kind; of overlapping ones the best
    score wins, then the first.  Null and empty texts have no spans.
    """
    @F.arrow_udf(f"struct<certain: {SPANS}, added: {SPANS}>")
    def found(texts: pa.Array) -> pa.Array:
        certain, added, open_spans, rows = [], [], [], []
        for n, value in enumerate(texts.to_pylist()):
            certain.append(certain_spans(value or ""))
            added.append([])
            marked = Marked(certain[-1])
            for span in dict.fromkeys(proposals(value or "")) if model else ():
                if not marked.overlapping(*span):
                    open_spans.append((n, span))
                    rows.append(features(value, span))
        if rows:
            trees, thresholds = model
            scores = trees.predict(np.array(rows, float))
            taken = [Marked() for _ in added]
            for i in np.argsort(-scores, kind="stable").tolist():
                n, span = open_spans[i]
                if scores[i] >= thresholds[span[0]] and not taken[n].overlapping(*span):
                    taken[n].add(span)
                    added[n].append(span)
        return pa.StructArray.from_arrays(
            [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in own] for own in column], pa.list_(SPAN))
             for column in (certain, added)], ["certain", "added"])

    return found(text)
