"""Removal of shared lines against plain counting."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest

from cumulus.llm.repeated_lines import Shard, drop_shared_lines

WHITE = " \t\n\v\f\r"
SCHEMA = "doc_id long, text string, document int, lost string, key int"


def line_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def plain_result(rows, least=20, documents=3):
    having = collections.defaultdict(list)
    for doc_id, text in rows:
        for key in {line_key(x) for x in (text or "").split("\n")}:
            having[key].append(float("-inf") if doc_id is None else doc_id)
    gone = lambda key, own: len(key) >= least and len(having[key]) >= documents and max(having[key]) != (float("-inf") if own is None else own)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not gone(line_key(x), doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(kept), text if len(kept) == len(lines) else "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("share", [4096, 1], ids=["common lines", "dealt lines"])
def test_kept_lines_equal_plain_counting(spark, share):
    random.seed(11)
    long = [f"{random.choice(['Shared', 'SHARED', 'ÉTÉ'])} line number {i % 40} of many" for i in range(120)] + ["x" * 19, "é" * 20, "Z" * 20, "x" * 30_000]
    made = lambda: "\n".join(random.choice(["", " ", "\t "]) + random.choice(long if random.random() < 0.7 else ["", "short", str(random.random()) * 2]) + random.choice(["", " \r"]) for _ in range(random.choice([1, 2, 9])))
    rows = [(i, made()) for i in range(300)] + [(i, made()) for i in range(290, 305)] + [(None, made()) for _ in range(3)] + [(400, None), (401, "")]
    docs = spark.createDataFrame([(*r, 5, "x", 6) for r in rows], SCHEMA).repartition(4)
    found = drop_shared_lines(docs, common_share=share).collect()
    assert sorted(((r["doc_id"], r["n_lines"], r["n_dropped"], r["kept_text"]) for r in found), key=repr) == plain_result(rows)
    assert {(r["document"], r["lost"], r["key"]) for r in found} == {(5, "x", 6)}


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_perfect_hash_places_every_line_once():
    key = np.arange(5000, dtype=np.int64) // 2 * 77
    check = np.arange(5000, dtype=np.int64) % 2
    shard = Shard.of(key, check, check, key)
    assert sorted(shard.find(key, check)) == list(range(5000))
    assert (shard.find(key, check + 2) == -1).all()
