"""Physical plans: pushed-down scans, distributed top-k, no Python in the hot path."""

from __future__ import annotations

import datetime as dt

import pytest
from cumulus.plans import history, ingest, reports, subscribers

D = dt.date(2031, 5, 30)


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _scans(plan: str, table: str) -> list[str]:
    blocks = plan.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and f"{table}.parquet" in b]


def test_single_date_scan_reads_two_landings_and_few_columns(spark, sf001):
    plan = _plan(reports.top_movers(spark, sf001, D))
    assert "TakeOrderedAndProject" in plan
    scans = _scans(plan, "snapshot_rows")
    assert len(scans) == 1
    assert "PushedFilters: [In(file_id, [" in scans[0]
    read = [line for line in scans[0].splitlines() if line.startswith("ReadSchema")][0]
    assert "Admin2" not in read and "Lat" not in read and "Last_Update" not in read
    # Landing ids and dates are literals and the earlier day comes from a window: no join at all.
    assert "Join" not in plan


def test_history_ranking_limits_before_shuffle(spark, sf001):
    plan = _plan(history.daily_top_k_history(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_no_python_evaluation(spark, sf001):
    for df in (reports.daily_top_movers_report(spark, sf001, D), subscribers.feed_update_extract(spark, sf001),
               history.country_key_variants(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [ingest.snapshot_quality_report])
def test_equal_lines_are_found_without_moving_their_text(spark, sf001, job):
    exchanges = [b for b in _plan(job(spark, sf001)).split("\n\n") if ") Exchange\n" in b]
    assert exchanges and not any("Combined_Key" in b or "Last_Update" in b for b in exchanges)
