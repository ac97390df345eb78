"""Repair of the turn structure of chat conversations.

A model learns to chat from conversations of an optional system turn and then
pairs of a user and an assistant turn. The cheapest repair of a conversation is
found by weighted interval parsing. A symbol of the grammar stands for a way
from one place in a conversation to another, and its rules, "from p to q" is
"from p to r" and then "from r to q", are in Chomsky normal form. Every span of
turns has a cell for each symbol, the cheapest repair and its edits. These rules
give a span the same cells wherever it is split, so spans are joined in pairs,
bottom-up by length, and one split of each span is enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: Where a turn with a role's initial leads from each place of a well-formed conversation.
NEXT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "assistant"}, "assistant": {"u": "user"}}
ENDS = ("start", "assistant")
WRITTEN = {"u": "user", "a": "assistant"}
IN_ORDER = ("su", "ua", "au")
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: By the place where a span begins and the one where it ends: cost and edits.
Cells = dict[str, dict[str, tuple[int, str]]]


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken as one. Of equally cheap edits the first in ASCII order stay.

    Equally cheap edits of one span never begin with each other, as any further edit would be an insertion
    that costs more, so the first edits of both parts give the first edits of the whole.
    """
    out: Cells = {}
    for start, ways in left.items():
        best = out[start] = {}
        for middle, (cost, edits) in ways.items():
            for end, (more, further) in right[middle].items():
                if end in best and cost + more > best[end][0]:
                    continue
                cell = (cost + more, edits + further)
                if end not in best or cell < best[end]:
                    best[end] = cell
    return out


def _closed_insertions() -> Cells:
    """Cells of a span without turns: any number of insertions."""
    once: Cells = {p: {p: (0, "")} | {q: (INSERT_COST, INSERT) for role, q in NEXT[p].items() if role in WRITTEN} for p in NEXT}
    cells = joined(once, once)
    while cells != once:
        once, cells = cells, joined(cells, cells)
    return cells


INSERTED = _closed_insertions()


@lru_cache(maxsize=1024)
def turn_cells(initial: str, fault: str | None) -> Cells:
    """Cells of one turn, with any insertions around it."""
    cells: Cells = {}
    for place, steps in NEXT.items():
        ways = cells[place] = {place: (DELETE_COST, DELETE)}
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            for role, to in steps.items():
                if role == initial:
                    ways[to] = (extra, KEEP)
                elif role in WRITTEN:
                    ways[to] = (extra + REROLE_COST, REROLE)
    return joined(joined(INSERTED, cells), INSERTED)


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: tuple[tuple[str, str | None], ...]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of turns, each given by its role's initial and its fault."""
    spans = [turn_cells(*t) for t in turns] or [INSERTED]
    while len(spans) > 1:
        pairs = [joined(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[2 * len(pairs) :]
    return min(spans[0]["start"][end] for end in ENDS if end in spans[0]["start"])


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn: it is blank, repeats an earlier one, or stops within a sentence."""
    found, seen = [], set()
    for turn in turns:
        shown = turn[1].strip(WHITE_SPACE)
        found.append(BLANK if not shown else DUPLICATE if turn in seen else None if shown[-1] in SENTENCE_ENDS else TRUNCATED)
        seen.add(turn)
    return found


def edited(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after the edits; inserted turns have an empty text."""
    out, place, rest = [], "start", iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = next(WRITTEN[r] for r in NEXT[place] if r in WRITTEN)
        place = NEXT[place][role[0]]
        out.append((role, text))
    return out


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>"
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _repair(rows: list[dict]) -> dict:
    numbers = {r["turn"] for r in rows} - {None}
    turns = [(r["role"] or "", r["text"] or "") for r in rows]
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    cost, edits = cheapest_edits(tuple(zip(initials, found, strict=True)))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{kind: found.count(kind) for kind in (BLANK, DUPLICATE, TRUNCATED)},
        "illegal": sum(a + b not in IN_ORDER for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": edits,
        "repaired": [{"role": role, "text": text} for role, text in edited(turns, edits)],
    }


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        found = [_repair(rows) for rows in batch.column("turns").to_pylist()]
        columns = {name: pa.array([f[name] for f in found], _TURNS if name == "repaired" else None) for name in found[0]}
        yield pa.record_batch({"conv_id": batch.column("conv_id")} | columns)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with its faults, its cheapest repair and the repaired turns.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not used. Turns come in the
    order of ``turn``, those without a number first, and equal numbers in the order of role and text. Null roles
    and texts count as empty, and a null ``conv_id`` is a conversation of its own.

    * ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do not follow each other;
    * ``blank``, ``duplicate`` and ``truncated`` count the turns by their first fault;
    * ``audit`` has an initial for each edit (Keep, Rerole, Delete, Insert), and ``cost`` is what they cost.
      Blank and repeated turns are deleted, truncated ones that stay cost extra.

    The audit of a conversation is one value, so all of its turns meet in one task.
    """
    listed = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return listed.mapInArrow(_repaired, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}")
