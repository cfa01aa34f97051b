"""Prefixes and repair of conversations against plain versions.  All turns here are made up for the tests."""

import itertools
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tripflow.llm import prefixes, repair

TURNS = "conv_id long, turn long, role string, text string"


def plain_prefixes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        yield path
        for child in children[path]:
            yield from below(child)

    out = set()
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        out.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), len(children[path]),
                 sum(not children[p] for p in below(path)),
                 sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below(path) if p), sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block, listed", [(20_000, 4096), (3, 4)])
def test_prefixes_equal_a_plain_tree(spark, block, listed):
    draw = random.Random(5)
    words = ["", "yes", "no", "né", "a longer turn"]
    said = {c: [(draw.choice(["user", "assistant"]), draw.choice(words[: 2 + c % 4])) for _ in range(draw.randint(0, 5))] for c in range(60)}
    said |= {c: said[7] for c in range(100, 130)} | {200: said[9] * 20}
    rows = [(c, t, role, text or None) for c, turns in said.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([(*r, "other") for r in rows + [(None, 1, "user", "lost")]], TURNS + ", path string")
    every = spark.createDataFrame([(c,) for c in said], "conv_id long")
    found = [tuple(r) for r in prefixes.conversation_prefixes(turns, every, block, listed).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_prefixes(said)


def test_repeated_and_unnumbered_turns(spark):
    rows = [(1, None, None, "first"), (1, 2, "user", "twice"), (1, 2, "user", "twice"), (2, 1, "", "first"), (2, 5, "user", "twice")]
    turns = spark.createDataFrame(rows, TURNS)
    found = {r[1]: tuple(r)[2:7] for r in prefixes.conversation_prefixes(turns, turns.select("conv_id")).collect()}
    assert found == {0: (None, 2, 1, 1, 10), 1: (1, 2, 1, 1, 10), 2: (1, 2, 1, 1, 5), 3: (1, 1, 0, 1, 0)}
    none = turns.limit(0)
    assert prefixes.conversation_prefixes(none, none.select("conv_id")).collect() == []


def test_extents_from_any_member():
    draw = np.random.default_rng(3)
    common = draw.integers(0, 5, 40)
    at, depth = np.repeat(np.arange(40), 6), np.tile(np.arange(6), 40)
    for i, d, left, right in zip(at, depth, *prefixes.extents(common, at, depth)):
        low, high = i, i
        while low and common[low] >= d:
            low -= 1
        while high < 39 and common[high + 1] >= d:
            high += 1
        assert (left, right) == (low, high)


def plain_repair(roles, faults, most=3):
    """Least cost and audit over all ways to edit, with at most ``most`` inserted turns in a row."""
    best = (10**9, "")
    choices = []
    for role, fault in zip(roles, faults):
        extra = 3 * (fault == "truncated")
        kept = [] if fault in ("blank", "duplicate") else [("K", role[:1], extra), ("R", "u", 3 + extra), ("R", "a", 3 + extra)]
        choices.append([("D", "", 4), *kept])
    inserted = [tuple(("I", r, 3) for r in "".join(x)) for n in range(most + 1) for x in itertools.product("ua", repeat=n)]
    slots = [x for choice in choices for x in (inserted, [(c,) for c in choice])] + [inserted]
    for way in itertools.product(*slots):
        edits = [e for part in way for e in part]
        now = "".join(e[1] for e in edits)
        if (now[1:] if now[:1] == "s" and len(now) > 1 else now) in ("ua" * n for n in range(len(now) + 1)):
            best = min(best, (sum(e[2] for e in edits), "".join(e[0] for e in edits)))
    return best


def test_repairs_are_the_cheapest(spark):
    draw = random.Random(8)
    for _ in range(150):
        size = draw.randint(0, 4)
        roles = draw.choices(["user", "assistant", "system", "tool", " "], [4, 4, 2, 1, 1], k=size)
        faults = draw.choices(["", "truncated", "blank", "duplicate"], [5, 2, 1, 1], k=size)
        cost, edits = repair.lightest_repair(roles, faults)
        assert (cost, "".join(e.letter for e in edits)) == plain_repair(roles, faults, 2 if size < 3 else 1), (roles, faults)


def test_long_conversations_are_repaired():
    cost, edits = repair.lightest_repair(["user"] * 50_000, [""] * 50_000)
    assert cost == 3 * 25_000 and len(edits) == 50_000


def test_repaired_turns(spark):
    rows = [(1, 1, "system", "Be brief."), (1, 2, "user", "Why?"), (1, 2, "user", "Why?"), (1, 5, "assistant", "Because"), (1, None, "user", " \n"),
            (2, 1, "assistant", "Hello."), (None, 1, "user", "Lost."), (4, 3, None, None)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS + ", turns string")
    every = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,)], "conv_id long")
    found = {r["conv_id"]: r for r in repair.repair_conversations(turns, every).collect()}
    assert sorted(found) == [1, 2, 3, 4]
    assert tuple(found[1])[1:8] == (2, 1, 1, 1, 2, 4 + 4 + 3, "DKKDK")
    assert [tuple(t) for t in found[1]["repaired"]] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "Because")]
    assert tuple(found[2])[1:8] == (0, 0, 0, 0, 0, 3, "IK")
    assert [tuple(t) for t in found[2]["repaired"]] == [("user", ""), ("assistant", "Hello.")]
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert tuple(found[4])[1:] == (0, 1, 0, 0, 0, 4, "D", [])
    assert repair.repair_conversations(turns.limit(0), every.limit(0)).collect() == []
