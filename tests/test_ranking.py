"""Distributed numbering and top-k against brute force on small made-up tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cumulus.operators.ranking import sequence_number, top_k, top_k_per


def _rows(n, seed):
    rng = random.Random(seed)
    return [(i, rng.randint(-5, 5), rng.choice(["a", "b", "B", "é", " a", None]), rng.randint(0, 3)) for i in range(n)]


def test_sequence_number_matches_sorted_order(spark):
    rows = _rows(500, 1)
    df = spark.createDataFrame(rows, "id int, v int, s string, g int").repartition(7)
    order = [F.col("v").desc(), F.col("s").asc_nulls_first(), F.col("id").asc()]
    got = {r.id: r.position for r in sequence_number(df, order).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], (r[2] is not None, (r[2] or "").encode()), r[0]))
    assert got == {r[0]: i for i, r in enumerate(expected)}


def test_sequence_number_on_empty_and_single_rows(spark):
    empty = spark.createDataFrame([], "id int")
    assert sequence_number(empty, [F.col("id")]).count() == 0
    one = spark.createDataFrame([(3,)], "id int")
    assert [r.position for r in sequence_number(one, [F.col("id")]).collect()] == [0]


def test_top_k_cuts_ties_by_order(spark):
    rows = _rows(200, 2)
    df = spark.createDataFrame(rows, "id int, v int, s string, g int")
    got = [(r.position, r.id) for r in top_k(df, [F.col("v").desc(), F.col("id").asc()], 10).collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))[:10]
    assert sorted(got) == [(i, r[0]) for i, r in enumerate(expected)]


def test_top_k_per_group(spark):
    rows = _rows(300, 3)
    df = spark.createDataFrame(rows, "id int, v int, s string, g int")
    got = sorted((r.g, r.position, r.id) for r in top_k_per(df, ["g"], [F.col("v").desc(), F.col("id")], 4).collect())
    expected = []
    for g in sorted({r[3] for r in rows}):
        members = sorted((r for r in rows if r[3] == g), key=lambda r: (-r[1], r[0]))[:4]
        expected += [(g, i, r[0]) for i, r in enumerate(members)]
    assert got == expected
