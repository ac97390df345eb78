"""Conversation repair against a search of all edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from cumulus.llm.queries import conversation_repairs
from cumulus.llm.turn_repair import cheapest_edits, edited, faults, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit int"


def plain_search(turns):
    """The cheapest edits by trying every edit of every turn, with up to three insertions at each place."""
    best = None
    kinds = faults(turns)
    for edits in itertools.product(*[["D"] if k in ("blank", "duplicate") else ["K", "Ru", "Ra", "D"] for k in kinds]):
        for inserted in itertools.product(["", "u", "a", "ua", "au", "uau", "aua"], repeat=len(turns) + 1) if len(turns) < 4 else [[""] * (len(turns) + 1)]:
            roles, audit, cost = "", "", 0
            for i, new in enumerate(inserted):
                roles, audit, cost = roles + new, audit + "I" * len(new), cost + 5 * len(new)
                if i < len(turns):
                    e = edits[i]
                    audit += e[0]
                    roles += "" if e == "D" else turns[i][0][:1] if e == "K" else e[1]
                    cost += {"K": 0, "R": 1, "D": 2}[e[0]] + (5 if kinds[i] == "truncated" and e != "D" else 0)
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_repairs_are_the_cheapest():
    # These turns are made up for the test.
    random.seed(3)
    for n in [0, 1, 1, 2, 2, 2, *[3] * 12, *[5] * 20]:
        turns = [(random.choice(["system", "user", "assistant", "tool"]), random.choice(["Yes.", "No!", "cut", "A?", "B.", " "])) for _ in range(n)]
        cost, audit = cheapest_edits(tuple((r[:1], f) for (r, _), f in zip(turns, faults(turns), strict=True)))
        if n < 4:
            assert (cost, audit) == plain_search(turns)
        else:
            assert (cost, audit) <= plain_search(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in edited(turns, audit)))


def test_conversations_with_odd_rows(spark):
    # These turns are made up for the test.
    rows = [
        (1, 0, "user", "Hi.", 1), (1, 3, "assistant", "Hello.", 1), (1, 3, "assistant", "Hello.", 1),
        (2, None, None, None, 1), (2, None, "user", "x", 1),
        (None, 1, "assistant", "Alone.", 1),
        *[(3, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", 1) for i in range(1000)],
    ]
    found = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[1]["gaps"], found[1]["duplicate"], found[1]["illegal"], found[1]["cost"], found[1]["audit"]) == (2, 1, 1, 2, "KKD")
    assert [tuple(t) for t in found[1]["repaired"]] == [("user", "Hi."), ("assistant", "Hello.")]
    assert (found[2]["gaps"], found[2]["blank"], found[2]["truncated"], found[2]["audit"], found[2]["repaired"]) == (0, 1, 1, "DD", [])
    assert (found[None]["cost"], found[None]["audit"]) == (2, "D")
    assert (found[3]["cost"], found[3]["audit"], len(found[3]["repaired"])) == (0, "K" * 1000, 1000)
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_report_has_every_conversation(spark):
    # These turns are made up for the test.
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", 1), (1, 1, "user", "Hello.", 1)], SCHEMA)
    asked = spark.createDataFrame([(1,), (1,), (2,)], "conv_id long")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(tuple(r) for r in conversation_repairs(turns, asked).collect()) == [
        (1, 0, 0, 0, 0, 1, 1, "KR", digest("user:Hi.\nassistant:Hello.")),
        (2, 0, 0, 0, 0, 0, 0, "", digest("")),
    ]
