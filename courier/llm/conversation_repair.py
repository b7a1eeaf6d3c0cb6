"""Repair of damaged conversations by generalised LR parsing of their roles.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn.  All stacks that an LR parser could hold are followed
at once as a graph that shares what lies below their tops.  Every turn can be
kept, given another role or deleted, and missing turns can be inserted before
it; of the stacks with equal tops only the cheapest stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # costs; keeping a turn is free
ROLES = {"u": "user", "a": "assistant"}
SPACES, STOPS = " \t\n\x0b\x0c\r", ".!?"
REPAIR = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string, repaired_sha256 string")
TURN = "conv_id bigint, turn bigint, role string, text string, edit string"


class Stack(NamedTuple):
    """A node of the graph: the symbol on top (s, u, or T for whole pairs) and the node below."""
    top: str
    below: "Stack | None"


def shift(stack: Stack | None, role: str) -> Stack | None:
    """The stack after a turn whose role begins with ``role``; None if the grammar has no such turn there."""
    top = stack.top if stack else ""
    if role == "s" and not top or role == "u" and top in ("", "s", "T"):
        return Stack(role, stack)
    if role == "a" and top == "u":  # a pair is complete, and joins the pairs before it
        below = stack.below
        return Stack("T", below.below if below and below.top == "T" else below)
    return None


class Path(NamedTuple):
    """The cheapest way to a stack top.

    ``rank`` orders the audits of all paths up to the same turn. None of
    these begins with another, as each ends with an edit of that turn, so
    ranks decide between longer audits too, unless they go on from one path.
    """
    cost: int
    rank: int
    stack: Stack | None
    audit: tuple | None  # the edits of the last turn, and the audit before them
    text: Any  # SHA-256 of the repaired turns so far


def hashed(text: Any, turns: list[tuple[str, str]]) -> Any:
    if turns:
        first, text = text is None, text.copy() if text else hashlib.sha256()
        text.update("".join(("" if first and not i else "\n") + f"{role}:{own}" for i, (role, own) in enumerate(turns)).encode())
    return text


def insertions(path: Path) -> Iterator[tuple[int, str, Stack | None, list[str]]]:
    """What can be inserted next: cost, edits, stack and roles. More than two turns would lead back to a top."""
    stack, roles = path.stack, []
    yield 0, "", stack, []
    for _ in range(2):
        role = "a" if stack and stack.top == "u" else "u"
        stack, roles = shift(stack, role), [*roles, ROLES[role]]
        yield INSERT * len(roles), "I" * len(roles), stack, roles


def cheapest(options: list[tuple]) -> list[Path]:
    """One path per stack top: the least cost, then the least audit."""
    best: dict[str, tuple] = {}
    for option in options:
        cost, rank, edits, stack, _, _ = option
        top = stack.top if stack else ""
        if top not in best or (cost, rank, edits) < best[top][:3]:
            best[top] = option
    order = sorted(best.values(), key=lambda o: (o[1], o[2]))
    return [Path(cost, i, stack, (edits, before.audit), hashed(before.text, turns))
            for i, (cost, _, edits, stack, before, turns) in enumerate(order)]


def next_paths(paths: list[Path], role: str, text: str, faulty: bool, truncated: bool) -> list[Path]:
    """The paths after one more turn. A faulty turn has to go."""
    options = []
    for path in paths:
        for cost, edits, stack, inserted in insertions(path):
            turns = [(own, "") for own in inserted]
            options.append((path.cost + cost + DELETE, path.rank, edits + "D", stack, path, turns))
            for edit, new in [] if faulty else [("K", role), ("R", ROLES["u"]), ("R", ROLES["a"])]:
                if after := shift(stack, new[:1]):
                    options.append((path.cost + cost + REROLE * (edit == "R") + TRUNCATED * truncated, path.rank,
                                    edits + edit, after, path, [*turns, (new, text)]))
    return cheapest(options)


def repair_one(turns: Iterable[tuple[int | None, str, str]]) -> dict:
    """Faults and cheapest repair of one conversation, whose turns (number, role, text) come in order."""
    paths, seen, last_role = [Path(0, 0, None, None, None)], set(), None
    least = most = last = None
    distinct = blank = duplicate = truncated = illegal = 0
    for number, role, text in turns:
        if number is not None and number != last:
            least, most, last, distinct = number if least is None else least, number, number, distinct + 1
        own, key = text.strip(SPACES), hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        is_blank, is_duplicate = not own, bool(own) and key in seen
        is_truncated = bool(own) and not is_duplicate and own[-1] not in STOPS
        seen.add(key)
        blank, duplicate, truncated = blank + is_blank, duplicate + is_duplicate, truncated + is_truncated
        illegal += last_role is not None and last_role + role[:1] not in ("su", "ua", "au")
        last_role = role[:1]
        paths = next_paths(paths, role, text, is_blank or is_duplicate, is_truncated)
    ends = [(path.cost + cost, path.rank, edits, stack, path, [(role, "") for role in roles])
            for path in paths for cost, edits, stack, roles in insertions(path)
            if stack is None or stack.top == "T"]
    best = min(ends, key=lambda o: o[:3])
    edits, audit = [best[2]], best[4].audit
    while audit:
        edits.append(audit[0])
        audit = audit[1]
    text = hashed(best[4].text, best[5]) or hashlib.sha256()
    return {"gaps": most - least + 1 - distinct if distinct else 0, "blank": blank, "duplicate": duplicate,
            "truncated": truncated, "illegal": illegal, "cost": best[0], "audit": "".join(reversed(edits)),
            "repaired_sha256": text.hexdigest()}


def turns_of(conversations: DataFrame) -> DataFrame:
    """Conversation, number, role and text of every turn; a null role or text is one space."""
    return conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                                *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def in_order(conversations: DataFrame) -> DataFrame:
    """Whole conversations in each partition, their turns in order."""
    return turns_of(conversations).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, Iterator[tuple]]]:
    """The rows of each conversation, without its id, as they come."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (row[1:] for row in own)


def table(rows: Iterable[dict], columns: str, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Record batches of ``rows``, whose ``columns`` are named as for Spark."""
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    schema, held = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in columns.split(", ")]), []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def find_repairs(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation (conv_id, turn, role, text).

    Returns conv_id and

    - gaps: turn numbers missing between the least and the greatest;
    - blank, duplicate, truncated: turns without text, with the role and text
      of an earlier turn, or with a last character that ends no sentence.
      Only the first of these that holds is counted;
    - illegal: adjacent turns whose roles cannot follow each other;
    - cost and audit of the repair: K keeps a turn (free), R gives it another
      role (2), D deletes it (3; blank and duplicate turns must go), I inserts
      an empty one (2), and each truncated turn that stays adds 1. Of equal
      costs the audit that sorts first is taken;
    - repaired_sha256: SHA-256 of the repaired turns, as ``role:text`` lines.

    Turns come by number, null first, then by role and text. A null role or
    text counts as one space, so it fits nowhere or is blank; a null conv_id
    is a conversation of its own. Repeated rows are duplicates. An empty table
    gives no rows. Parser and hash need the turns of a conversation one after
    the other, so one task reads them, sorted by Spark: it holds one batch of
    texts, and of earlier turns a digest and an edit.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from table(({"conv_id": conv_id} | repair_one(turns) for conv_id, turns in streamed(batches)), REPAIR)

    return in_order(conversations).mapInArrow(repair, REPAIR)


def apply_repairs(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, turn (from 0), role, text and edit (K, R or I).

    ``repairs`` holds conv_id and audit, as ``find_repairs`` returns them for
    the same conversations. An audit sorts before the turns that it edits, so
    a task holds one audit and one batch of texts.
    """
    turns = turns_of(conversations).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text")
    audits = repairs.select(F.col("conv_id").cast("bigint"), F.lit(0), F.lit(None).cast("bigint"), F.lit(""), "audit")
    rows = turns.unionAll(audits).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text")

    def edited(own: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
        audit, last = next(own)[3], ""
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(own)[2:]
            if edit == "D":
                continue
            if edit != "K":
                role = ROLES["a" if last == "u" else "u"]
            last = role[:1]
            yield role, text, edit

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from table(({"conv_id": conv_id, "turn": i, "role": role, "text": text, "edit": edit}
                          for conv_id, own in streamed(batches) for i, (role, text, edit) in enumerate(edited(own))), TURN)

    return rows.mapInArrow(apply, TURN)
