"""Cell rules against a plain Python statement of them, on many generated cells."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from cumulus.functions.cells import NULL_TOKENS, clean_text, is_bad_count, is_missing, parse_count
from cumulus.operators.rollup import percent_ratio


def _expected(cell):
    missing = cell is None or cell == "" or cell in NULL_TOKENS
    if missing:
        return True, False, None
    m = re.fullmatch(r"(-?[0-9]+)(\.0+)?", cell)
    if not m or not (-(2**63) <= int(m.group(1)) < 2**63):
        return False, True, None
    return False, False, int(m.group(1))


def _cells(n, seed):
    rng = random.Random(seed)
    alphabet = "0123456789-.+ e,5"
    cells = [None, "", " ", "28.0", "12.5", "-0", "007", "1.", ".0", "-", "1e3", "+5", " 5", "5 ",
             "99999999999999999999", "9223372036854775807", "-9223372036854775808", "9223372036854775808",
             "1.000", "1.0.0", "٣"] + list(NULL_TOKENS)
    cells += ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 6))) for _ in range(n)]
    return cells


def test_count_cells_follow_the_rule(spark):
    cells = _cells(400, 7)
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = df.select(
        "c", is_missing(F.col("c")).alias("m"), is_bad_count(F.col("c")).alias("b"), parse_count(F.col("c")).alias("v")
    ).collect()
    for row in got:
        assert (row.m, row.b, row.v) == _expected(row.c), row.c


def test_text_cells_keep_their_exact_text(spark):
    cells = [None, "", "NA", "na", " NA", "Dravenia ", "Ḱalden", "null", "Null", "N/A"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.t for r in df.select(clean_text(F.col("c")).alias("t")).collect()]
    assert got == [None, None, None, "na", " NA", "Dravenia ", "Ḱalden", None, "Null", None]


def test_ratios_with_a_zero_denominator(spark):
    rows = spark.createDataFrame([(5, 0), (-5, 0), (0, 0), (1, 4), (None, 0)], "n long, d long")
    values = lambda **how: [r[0] for r in rows.select(percent_ratio(F.col("n"), F.col("d"), **how)).collect()]
    assert values() == [None, None, None, 25.0, None]
    got = values(on_zero="ieee")
    assert got[:2] == [math.inf, -math.inf] and math.isnan(got[2]) and got[3:] == [25.0, None]
