"""Forecasts beat repeating the last count, and no later snapshot changes them."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from cumulus.plans.forecast import case_forecast
from cumulus.plans.reports import country_rollup_history
from tests.builders import FULL_HEADER, at, snapshot_row, write_tables


@pytest.mark.parametrize("cutoff", [None, "2031-05-08"])
def test_forecasts_beat_the_last_count(spark, sf001, cutoff):
    actual = {(r["country"], r["snapshot_date"]): r["confirmed"] for r in country_rollup_history(spark, sf001).collect()}
    last = dt.date.fromisoformat(cutoff or "2031-05-23")
    rows = case_forecast(spark, sf001, cutoff).collect()
    assert {r["country"] for r in rows} == {c for c, d in actual if d == last} and len(rows) == len({r[:2] for r in rows})
    known = [r for r in rows if (r["country"], r["forecast_date"]) in actual]
    error = lambda of: statistics.median(abs(of(r) - actual[r["country"], r["forecast_date"]]) for r in known)
    assert error(lambda r: r["forecast"]) <= 0.4 * error(lambda r: actual[r["country"], last])


def test_lines_through_odd_histories(spark, tmp_path):
    # Made-up counts: a steady country with one wrong day, one that falls, one seen once, and one gone before the cutoff.
    counts = {"A": {1: 10, 2: 20, 3: 999, 4: 40, 5: 50}, "B": {1: 9, 3: 5, 5: 1}, "C": {5: 7}, "D": {1: 3, 4: 4}}
    files = [(d, f"03-{d:02}-2021.csv", at(f"2021-03-{d + 1:02}"), FULL_HEADER) for d in range(1, 9)]
    rows = [snapshot_row(d, c, str(n)) for c, days in counts.items() for d, n in days.items()]
    folder = write_tables(spark, str(tmp_path / "a"), files, rows)
    later = write_tables(spark, str(tmp_path / "b"), files, rows + [snapshot_row(6, "A", "5000")])
    found = case_forecast(spark, folder, "2021-03-05", horizon=2)
    assert sorted((r["country"], r["forecast_date"].day, r["forecast"]) for r in found.collect()) == [
        ("A", 6, 60.0), ("A", 7, 70.0), ("B", 6, 5.0), ("B", 7, 5.0), ("C", 6, 7.0), ("C", 7, 7.0)]
    assert found.exceptAll(case_forecast(spark, later, "2021-03-05", horizon=2)).isEmpty()
    with pytest.raises(Exception, match="no snapshot landed"):
        case_forecast(spark, folder, "2021-04-01")
    assert found.where(F.col("forecast") < 0).isEmpty()
