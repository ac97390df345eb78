"""Relations that must hold between jobs on the sample tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cumulus.plans import history, ingest, reports
from tests.oracle_compare import canonical

DATES = [dt.date(2031, 3, 14), dt.date(2031, 4, 12), dt.date(2031, 5, 30)]


@pytest.fixture(scope="module")
def deltas(spark, sf001):
    return history.daily_delta_history(spark, sf001).cache()


@pytest.mark.parametrize("day", DATES)
def test_history_rows_equal_single_date_jobs(spark, sf001, deltas, day):
    assert canonical(deltas.where(F.col("report_date") == F.lit(day)).collect()) == canonical(
        reports.progress_table(spark, sf001, day).collect())
    top = history.daily_top_k_history(spark, sf001).where(F.col("report_date") == F.lit(day)).drop("report_date")
    assert canonical(top.collect()) == canonical(reports.top_movers(spark, sf001, day).collect())
    full = reports.full_movers_ranking(spark, sf001, day).where("position < 10")
    assert canonical(full.collect()) == canonical(reports.top_movers(spark, sf001, day).collect())


def test_no_delta_bridges_a_gap(spark, sf001, deltas):
    # 04-10-2031 never landed: neither it nor the day after has a report.
    days = {r.report_date for r in deltas.select("report_date").distinct().collect()}
    assert dt.date(2031, 4, 10) not in days and dt.date(2031, 4, 11) not in days
    with pytest.raises(Exception, match="no snapshot landed"):
        reports.top_movers(spark, sf001, dt.date(2031, 4, 11))


def test_rejected_landing_yields_no_report(spark, sf001):
    # 05-03-2031 lacks the Recovered column: its date and the next are not reported.
    with pytest.raises(Exception, match="rejected"):
        reports.top_movers(spark, sf001, dt.date(2031, 5, 4))


def test_backfill_rows_equal_the_daily_report(spark, sf001, scratch):
    backfill = history.report_backfill(spark, sf001, scratch)
    for day in DATES[::2]:
        single = reports.daily_top_movers_report(spark, sf001, day).collect()
        assert backfill.where(F.col("report_date") == F.lit(day)).collect() == single


def test_lines_split_into_accepted_and_rejected(spark, sf001, scratch):
    typed = ingest.snapshot_ingest(spark, sf001, scratch).count()
    rejected = ingest.snapshot_row_rejects(spark, sf001).count()
    files = spark.read.parquet(f"{sf001}/snapshot_files.parquet")
    from cumulus.sources.landings import accepted_landings
    ids = accepted_landings(files).select("file_id")
    total = spark.read.parquet(f"{sf001}/snapshot_rows.parquet").join(ids, "file_id", "left_semi").count()
    assert typed + rejected == total


def test_rollup_conserves_country_totals(spark, sf001, scratch):
    typed = ingest.snapshot_ingest(spark, sf001, scratch).where(F.col("country").isNotNull())
    per_date = {r.snapshot_date: r.s for r in typed.groupBy("snapshot_date").agg(
        F.coalesce(F.sum("confirmed"), F.lit(0)).alias("s")).collect()}
    rollup = reports.country_rollup_history(spark, sf001)
    summed = {r.snapshot_date: r.s for r in rollup.groupBy("snapshot_date").agg(F.sum("confirmed").alias("s")).collect()}
    assert summed == per_date


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = canonical(history.daily_top_k_history(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = canonical(history.daily_top_k_history(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
