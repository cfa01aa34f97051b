"""Mend the turn structure of conversations with the cheapest edits."""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What each edit costs, and what keeping a truncated turn adds.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: A conversation is empty, or has pairs of user and assistant turns after at most one system turn.
#: From each last role, the roles that may follow, by their first letters.
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
COMPLETE = ("", "a")
WRITTEN = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}

_LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")


class Edit(NamedTuple):
    """How a lightest derivation begins: its letter, the role it writes, and the item that it goes on with."""

    letter: str
    role: str
    rest: tuple[int, str]


def lightest_repair(roles: list[str], faults: list[str]) -> tuple[int, list[Edit]]:
    """The cheapest edits that make the turns a complete conversation, and their cost.

    An item (place, last role) stands for completing the conversation from that turn on.  Each edit derives an item from
    another one, and adds to its cost and audit; none makes either less.  So the agenda gives out items by cost, and among
    equal costs later turns first, and what it gives out is final.  Derivations of one item that cost the same differ
    in their first edit, so the least letter is the least audit.
    """
    size = len(roles)
    # Which items an edit can lead back to: the last roles before a turn that wrote the given one.
    lead = {role: [last for last, allowed in FOLLOWS.items() if role in allowed] for role in "sua"}
    agenda: list[tuple] = []
    final: dict[tuple[int, str], Edit | None] = {}
    for last in COMPLETE:
        heappush(agenda, (0, 0, "", size, last, "", last))
    while agenda:
        cost, back, letter, place, last, role, wrote = heappop(agenda)
        if (place, last) in final:
            continue
        final[place, last] = Edit(letter, role, (place if letter == "I" else place + 1, wrote)) if letter else None
        if (place, last) == (0, ""):
            break
        for before in lead[last] if last in WRITTEN else ():
            heappush(agenda, (cost + INSERT, back, "I", place, before, WRITTEN[last], last))
        if not place:
            continue
        own, fault = roles[place - 1], faults[place - 1]
        heappush(agenda, (cost + DELETE, back + 1, "D", place - 1, last, "", last))
        if fault in ("blank", "duplicate"):
            continue
        extra = TRUNCATED if fault == "truncated" else 0
        for before in lead.get(last, ()):
            if own[:1] == last:
                heappush(agenda, (cost + extra, back + 1, "K", place - 1, before, own, last))
            elif last in WRITTEN:
                heappush(agenda, (cost + REROLE + extra, back + 1, "R", place - 1, before, WRITTEN[last], last))
    edits, item = [], (0, "")
    while edit := final[item]:
        edits.append(edit)
        item = edit.rest
    return cost, edits


def turn_faults(roles: list[str], texts: list[str]) -> list[str]:
    """The first fault of each turn: ``blank``, ``duplicate`` of an earlier one, ``truncated``, or none."""
    seen, out = set(), []
    for turn in zip(roles, texts):
        end = _LAST.search(turn[1])
        out.append("blank" if not end else "duplicate" if turn in seen else "truncated" if end[1] not in ".!?" else "")
        seen.add(turn)
    return out


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1)):
            turns = turns.as_py()
            roles, texts = [t["role"] for t in turns], [t["text"] for t in turns]
            faults = turn_faults(roles, texts)
            cost, edits = lightest_repair(roles, faults)
            numbers = {t["turn"] for t in turns if t["turn"] is not None}
            left, place = [], 0
            for edit in edits:
                if edit.letter != "D":
                    left.append({"role": edit.role, "text": "" if edit.letter == "I" else texts[place]})
                place += edit.letter != "I"
            rows.append({
                "conv_id": conv_id, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
                "illegal": sum(a[:1] + b[:1] not in LEGAL for a, b in zip(roles, roles[1:])),
                "cost": cost, "audit": "".join(e.letter for e in edits), "repaired": left})
        yield pa.RecordBatch.from_pylist(rows, OUTPUT)


OUTPUT = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                    ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Find the faults of every conversation and the cheapest edits that leave a well-formed one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` the ``conv_id`` of all conversations,
    also of those without turns.  Well-formed is an empty conversation, or pairs of user and assistant turns after at most
    one system turn; roles go by their first letter.  Blank turns and those that repeat an earlier role and text have to
    be deleted.  Returns one row per conversation: ``gaps`` in the turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` turns (each by its first fault); ``illegal`` neighbours; the ``cost`` of the edits; their ``audit``, a
    letter each (Keep, Rerole, Delete, Insert), the least in the alphabet where several cost the same; and ``repaired``,
    the turns left, as a list of role and text.

    Null roles and texts count as a blank.  Turns without a number come first, equal numbers go by role and text.  Rows
    without ``conv_id`` take no part, other columns are ignored.  A conversation is one unit of work, as its result is one
    row, and must fit in a task.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    alone = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"))
    whole = rows.union(alone).filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    left = "array<struct<role: string, text: string>>"
    return whole.mapInArrow(_repaired, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                       f"cost long, audit string, repaired {left}")
