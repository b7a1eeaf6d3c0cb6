import hashlib
import random
import re
from itertools import product

import pytest

from courier.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def faults(rows):
    """The first fault of each turn (role, text)."""
    for i, (role, text) in enumerate(rows):
        own = text.strip(" \t\n\x0b\x0c\r")
        yield "blank" if not own else "duplicate" if (role, text) in rows[:i] else "truncated" if own[-1] not in ".!?" else ""


def every_repair(rows):
    """Cost, audit and repaired turns of all repairs with at most two inserted turns in a row."""
    inserts = [[("I", 2, role, "") for role in own] for n in range(3) for own in product(["user", "assistant"], repeat=n)]
    steps = []
    for (role, text), fault in zip(rows, faults(rows)):
        own = [("D", 3, None, None)]
        if fault not in ("blank", "duplicate"):
            own += [(e, c + (fault == "truncated"), r, text) for e, c, r in [("K", 0, role), ("R", 2, "user"), ("R", 2, "assistant")]]
        steps.append([[*new, edit] for new in inserts for edit in own])
    for edits in product(*steps, inserts):
        edits = [e for step in edits for e in step]
        turns = [(role, text) for _, _, role, text in edits if role is not None]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in turns)):
            yield sum(e[1] for e in edits), "".join(e[0] for e in edits), turns


def digest(turns):
    return hashlib.sha256("\n".join(f"{role}:{text}" for role, text in turns).encode()).hexdigest()


# Made-up turns, some of them damaged on purpose.
TEXTS = ["Yes.", "No!", "and then", "", " \n", "Why? ", "Yes."]


@pytest.mark.parametrize("length", [1, 2, 3])
def test_repair_is_the_cheapest_of_all(length):
    rng = random.Random(length)
    for _ in range(60 if length < 3 else 12):
        rows = [(rng.choice(["system", "user", "assistant", "assistant", " "]), rng.choice(TEXTS)) for _ in range(length)]
        cost, audit, turns = min(every_repair(rows))
        found = conversation_repair.repair_one([(i, *row) for i, row in enumerate(rows)])
        assert (found["cost"], found["audit"], found["repaired_sha256"]) == (cost, audit, digest(turns)), rows
        assert [found[f] for f in ("blank", "duplicate", "truncated")] == [
            list(faults(rows)).count(f) for f in ("blank", "duplicate", "truncated")]


STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "T", ("T", "u"): "u"}


def keep_least(best, state, cost, audit):
    if state is not None:
        best[state] = min(best.get(state, (10**9, "")), (cost, audit))


def with_inserts(best):
    best = dict(best)
    for _ in range(2):
        for state, (cost, audit) in list(best.items()):
            for role in "ua":
                keep_least(best, STEPS.get((state, role)), cost + 2, audit + "I")
    return best


def cheapest_by_whole_audits(rows):
    """The same optimum from one whole audit per state of the role pattern."""
    best = {"": (0, "")}
    for (role, _), fault in zip(rows, faults(rows)):
        new = {}
        for state, (cost, audit) in with_inserts(best).items():
            keep_least(new, state, cost + 3, audit + "D")
            if fault not in ("blank", "duplicate"):
                for edit, more, own in [("K", 0, role[:1]), ("R", 2, "u"), ("R", 2, "a")]:
                    keep_least(new, STEPS.get((state, own)), cost + more + (fault == "truncated"), audit + edit)
        best = new
    best = with_inserts(best)
    return min(best[state] for state in ("", "T") if state in best)


def test_long_conversations_agree_with_comparing_whole_audits():
    rng = random.Random(5)
    for n in [5, 8, 13, 40, 300]:
        for _ in range(30):
            rows = [(rng.choice(["system", "user", "assistant", "user", "assistant", "other"]), f"{i // 2} {rng.choice(TEXTS)}")
                    for i in range(n)]
            found = conversation_repair.repair_one([(i, *row) for i, row in enumerate(rows)])
            assert (found["cost"], found["audit"]) == cheapest_by_whole_audits(rows), rows


def test_tables_of_conversations(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."), (1, 3, "user", "More?"), (1, 3, "user", "More?"),
        (2, None, None, "No role."), (2, None, "user", None), (2, 7, "assistant", "x" * 300_000),
        (None, 5, "system", "Alone."),
        *[(3, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3000)]]
    df = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA).repartition(5)
    found = {r["conv_id"]: r for r in conversation_repair.find_repairs(df).collect()}
    assert set(found) == {1, 2, 3, None}
    assert tuple(found[1])[1:8] == (1, 0, 1, 0, 1, 5, "KKKDI")
    assert (found[2]["gaps"], found[2]["blank"], found[2]["truncated"], found[2]["audit"]) == (0, 1, 1, "RDK")
    assert (found[3]["cost"], found[3]["audit"]) == (0, "K" * 3000)
    assert (found[None]["cost"], found[None]["audit"]) == (3, "D")

    turns = {}
    for r in conversation_repair.apply_repairs(df, conversation_repair.find_repairs(df)).collect():
        turns.setdefault(r["conv_id"], []).append((r["turn"], r["role"], r["text"]))
    for conv_id, repair in found.items():
        own = sorted(turns.get(conv_id, []))
        assert [t[0] for t in own] == list(range(len(own)))
        assert digest([t[1:] for t in own]) == repair["repaired_sha256"]


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.find_repairs(df).count() == 0
    assert conversation_repair.apply_repairs(df, conversation_repair.find_repairs(df)).count() == 0
