"""Maintained tables: incremental landings, corrections, rejected corrections and reruns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cumulus.plans import delivery, ingest, reports, tables as maintained
from cumulus.plans.workspace import OUTBOX, REGISTRY, Workspace
from cumulus.sources.catalog import SourceTables
from tests.builders import FULL_HEADER, at, snapshot_row, write_tables
from tests.oracle_compare import canonical


def test_incremental_ingest_equals_batch(spark, sf001, scratch):
    tables = SourceTables(spark, sf001)
    ws = Workspace(spark, scratch)
    assert maintained.ingest(tables, ws, until="2031-04-01 00:00:00") > 0
    maintained.ingest(tables, ws, until="2031-05-01 00:00:00")
    maintained.ingest(tables, ws)
    assert maintained.ingest(tables, ws) == 0
    fresh = Workspace.fresh(spark, "batch")
    maintained.ingest(tables, fresh)
    assert canonical(maintained.typed_table(ws).collect()) == canonical(maintained.typed_table(fresh).collect())
    assert canonical(maintained.rejected_table(ws).collect()) == canonical(ingest.snapshot_row_rejects(spark, sf001).collect())
    rejected = maintained.rejected_landings(ws).collect()
    assert [(r.file_name, list(r.missing)) for r in rejected] == [("05-03-2031.csv", ["Recovered"])]


def test_rollup_refresh_resumes_without_double_counting(spark, sf001, scratch):
    tables = SourceTables(spark, sf001)
    ws = Workspace(spark, scratch)
    maintained.refresh_rollups(tables, ws, until="2031-03-20 00:00:00")
    maintained.refresh_rollups(tables, ws, until="2031-03-20 00:00:00")
    maintained.refresh_rollups(tables, ws)
    expected = canonical(reports.country_rollup_history(spark, sf001).collect())
    assert canonical(maintained.rollup_table(ws).collect()) == expected


def test_rejected_correction_empties_its_date(spark, tmp_path, scratch):
    short = FULL_HEADER.replace(",Deaths", "")
    files = [(1, "03-01-2021.csv", at("2021-03-02"), FULL_HEADER), (2, "03-02-2021.csv", at("2021-03-03"), FULL_HEADER),
             (3, "03-02-2021.csv", at("2021-03-05"), short)]
    rows = [snapshot_row(1, "A", "1", "0", "0", "1"), snapshot_row(2, "A", "3", "0", "0", "3"),
            snapshot_row(3, "A", "9", None, "0", "9")]
    folder = write_tables(spark, str(tmp_path), files, rows)
    tables = SourceTables(spark, folder)
    ws = Workspace(spark, scratch)
    maintained.refresh_rollups(tables, ws, until="2021-03-04 00:00:00")
    maintained.ingest(tables, ws, until="2021-03-04 00:00:00")
    assert maintained.rollup_table(ws).where(F.col("snapshot_date") == dt.date(2021, 3, 2)).count() == 1
    maintained.refresh_rollups(tables, ws)
    maintained.ingest(tables, ws)
    assert [r.snapshot_date for r in maintained.rollup_table(ws).collect()] == [dt.date(2021, 3, 1)]
    assert {r.snapshot_date for r in maintained.typed_table(ws).collect()} == {dt.date(2021, 3, 1)}
    assert canonical(maintained.rollup_table(ws).collect()) == canonical(reports.country_rollup_history(spark, folder).collect())


def test_landings_with_other_names_are_ignored(spark, tmp_path, scratch):
    files = [(1, "latest.csv", at("2021-03-02"), FULL_HEADER), (2, "3-1-2021.csv", at("2021-03-02"), FULL_HEADER),
             (3, "02-30-2021.csv", at("2021-03-02"), FULL_HEADER), (4, "03-01-2021.CSV", at("2021-03-02"), FULL_HEADER)]
    folder = write_tables(spark, str(tmp_path), files, [snapshot_row(i, "A", "1") for i in range(1, 5)])
    audit = {r.file_name: r.status for r in ingest.snapshot_file_audit(spark, folder).collect()}
    assert set(audit.values()) == {"bad_name"}
    assert ingest.snapshot_ingest(spark, folder, scratch).count() == 0


def test_audit_reports_reordered_missing_and_extra(spark, tmp_path):
    swapped = FULL_HEADER.replace("Confirmed,Deaths", "Deaths,Confirmed") + ",People_Tested"
    short = FULL_HEADER.replace(",Recovered", "")
    files = [(1, "03-01-2021.csv", at("2021-03-02"), swapped), (2, "03-02-2021.csv", at("2021-03-03"), short),
             (3, "03-01-2021.csv", at("2021-03-04", 9), FULL_HEADER)]
    folder = write_tables(spark, str(tmp_path), files, [])
    audit = {r.file_id: r for r in ingest.snapshot_file_audit(spark, folder).collect()}
    assert (audit[1].status, audit[1].reordered, list(audit[1].extra)) == ("superseded", True, ["People_Tested"])
    assert (audit[2].status, list(audit[2].missing)) == ("missing_columns", ["Recovered"])
    assert (audit[3].status, audit[3].reordered) == ("current", False)
    late = {r.file_id: (r.minutes_late, r.is_correction) for r in ingest.late_snapshot_files(spark, folder).collect()}
    assert late == {3: (2 * 24 * 60 + 3 * 60 + 5, True)}


def test_daily_report_quarantines_malformed_lines(spark, sf001, scratch):
    day = dt.date(2031, 3, 7)
    text = reports.daily_top_movers_report(spark, sf001, day, workspace=scratch).first().text
    assert text.startswith(" TOP_10 countries")
    ws = Workspace(spark, scratch)
    quarantined = maintained.rejected_table(ws).collect()
    expected = ingest.snapshot_row_rejects(spark, sf001).where(
        F.col("snapshot_date").isin(day, day - dt.timedelta(days=1))).collect()
    assert canonical(quarantined) == canonical(expected) and len(expected) > 0
    typed_dates = {r.snapshot_date for r in maintained.typed_table(ws).select("snapshot_date").distinct().collect()}
    assert typed_dates == {day, day - dt.timedelta(days=1)}


def test_daily_report_on_missing_day_leaves_the_other_day_on_record(spark, sf001, scratch):
    import pytest

    with pytest.raises(Exception, match="no snapshot landed"):
        reports.daily_top_movers_report(spark, sf001, dt.date(2031, 4, 11), workspace=scratch)
    ws = Workspace(spark, scratch)
    landed = dt.date(2031, 4, 11)
    assert [r["snapshot_date"] for r in maintained.current_log(ws, maintained.LINES_LOG).collect()] == [landed]
    expected = ingest.snapshot_row_rejects(spark, sf001).where(F.col("snapshot_date") == F.lit(landed))
    assert maintained.rejected_table(ws).count() == expected.count()


def test_rejected_landing_is_on_record_before_the_run_fails(spark, scratch):
    import pytest

    files = [(1, "03-01-2031.csv", at("2031-03-02"), FULL_HEADER), (2, "03-02-2031.csv", at("2031-03-03"), "FIPS")]
    rows = [snapshot_row(1, "A", "1"), snapshot_row(2, "A", "2")]
    folder = write_tables(spark, f"{scratch}/in", files, rows, subscribers=[7])
    ws = Workspace(spark, f"{scratch}/ws")
    for _ in range(2):
        with pytest.raises(Exception, match="was rejected"):
            delivery.daily_report_delivery(spark, folder, dt.date(2031, 3, 3), workspace=ws.root)
        assert [r["file_id"] for r in maintained.rejected_landings(ws).collect()] == [2]
    assert not ws.exists(OUTBOX) and not ws.exists(REGISTRY)


def test_history_joins_its_landings_and_named_dates_reach_the_scan(spark, sf001):
    from tests.test_plans import _plan

    assert "BroadcastHashJoin" in _plan(reports.country_rollup_history(spark, sf001))
    assert "In(file_id" in _plan(reports.top_movers(spark, sf001))


def test_rerun_replaces_a_table_whole(spark, scratch):
    ws = Workspace(spark, scratch)
    schema = "text string, report_date date"
    day = [dt.date(2031, 4, d) for d in (1, 2, 3)]
    for dates in (day[:2], day[1:]):
        ws.replace_all(spark.createDataFrame([("x", d) for d in dates], schema), "t", "report_date", schema)
    kept = ws.read("t", schema).where("text is not null").collect()
    assert sorted(r["report_date"] for r in kept) == day[1:]


def test_second_history_run_addresses_the_same_chats(spark, sf0001, scratch):
    first = canonical(delivery.delivery_history(spark, sf0001, workspace=scratch).groupBy("report_date").count().collect())
    assert canonical(delivery.delivery_history(spark, sf0001, workspace=scratch).groupBy("report_date").count().collect()) == first


def test_stopped_report_refresh_is_made_up_for(spark, sf0001, scratch, monkeypatch):
    import pytest

    from cumulus.sources.catalog import SourceTables
    from cumulus.streaming import reports as refresh

    tables, ws = SourceTables(spark, sf0001), Workspace(spark, scratch)
    batch = tables.snapshot_files().where("file_name in ('04-01-2031.csv', '04-02-2031.csv')")
    with monkeypatch.context() as stop:
        stop.setattr(refresh, "refresh_reports", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            refresh.apply_and_report(tables, ws)(batch, 0)
    refresh.apply_and_report(tables, ws)(batch, 0)
    assert [r["report_date"] for r in refresh.reports_table(ws).collect()] == [dt.date(2031, 4, 2)]
