"""The report service and the reports it owes, on a history with a late file and a correction."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cumulus.plans.resends import report_resends
from cumulus.plans.subscribers import REGISTRY_SCHEMA, open_registry
from cumulus.plans.workspace import OUTBOX, REGISTRY, Workspace
from cumulus.sources.catalog import SourceTables
from cumulus.streaming import daily_runs as service
from tests.builders import FULL_HEADER, at, snapshot_row, write_tables

LANDED = [  # file, its date, when it landed, confirmed cases
    (1, "03-01", at("2021-03-02"), 10), (2, "03-02", at("2021-03-03"), 15), (5, "03-01", at("2021-03-03", 12), 12),
    (3, "03-03", at("2021-03-05", 7), 21), (4, "03-04", at("2021-03-05"), 28), (6, "03-05", at("2021-03-06"), 36),
]
POLLED = [(1, at("2021-03-02", 12), 7), (2, at("2021-03-03", 5, 55), 8), (3, at("2021-03-04", 12), 9), (4, at("2021-03-04", 13), 7)]


def text(day, growth):
    return f" TOP_10 countries for the incidence of the COVID-19 \n\nReport for: {day:02d}-03-2021\n\nCountry➨Growth\nAvalon➨{growth}\n"


RUNS = [(1, "failed", None, 0, 0), (2, "sent", text(2, 5), 1, 3), (3, "failed", None, 0, 0), (4, "failed", None, 0, 0), (5, "sent", text(5, 8), 2, 5)]


@pytest.fixture()
def tables(spark, tmp_path):
    # Made-up landings and polls.
    files = [(i, f"{day}-2021.csv", landed, FULL_HEADER) for i, day, landed, _ in LANDED] + [(9, "latest.csv", at("2021-03-06"), FULL_HEADER)]
    polls = [(i, when, json.dumps({"ok": True, "result": [{"update_id": i, "message": {"chat": {"id": chat}}}]})) for i, when, chat in POLLED]
    return write_tables(spark, str(tmp_path), files, [snapshot_row(i, "Avalon", str(n)) for i, _, _, n in LANDED], polls, [1, 1])


def arrive(spark, tables, folder, since, until):
    for name, table, column in (("landings", "snapshot_files", "landed_at"), ("polls", "feed_polls", "polled_at")):
        rows = spark.read.parquet(f"{tables}/{table}.parquet")
        rows.where((rows[column] > since) & (rows[column] <= until)).write.mode("append").parquet(f"{folder}/{name}")


def serve(spark, tables, folder, until, **options):
    return service.daily_runs(spark, tables, f"{folder}/landings", f"{folder}/polls", f"{folder}/ws", f"{folder}/checkpoint", until, **options)


def rows_of(log):
    return sorted((r["report_date"].day, *r[1:]) for r in log.collect())


@pytest.mark.parametrize("stops", [[], ["2021-03-03T05:00:00", "2021-03-03T08:00:00", "2021-03-05T05:56:00", "2021-03-05T08:00:00"]], ids=["at once", "with stops"])
def test_runs_know_what_had_landed_by_then(spark, tables, scratch, stops):
    since = at("2021-01-01")
    for until in [*map(dt.datetime.fromisoformat, stops), at("2021-03-07")]:
        arrive(spark, tables, scratch, since, until)
        log = serve(spark, tables, scratch, until, files_per_batch=1)
        since = until
    assert rows_of(log) == RUNS
    assert rows_of(serve(spark, tables, scratch, at("2021-03-09"))) == RUNS
    ws = Workspace(spark, f"{scratch}/ws")
    assert sorted(r["chat_id"] for r in ws.read(REGISTRY, REGISTRY_SCHEMA).collect()) == [1, 1, 7, 8, 9]
    sent = sorted((r["report_date"].day, r["chat_id"], r["text"]) for r in ws.read(OUTBOX, "chat_id long, text string, report_date date").collect())
    assert sent == [(2, c, text(2, 5)) for c in (1, 1, 7)] + [(5, c, text(5, 8)) for c in (1, 1, 7, 8, 9)]


def test_a_planned_run_is_finished_after_a_stop(spark, tables, scratch, monkeypatch):
    arrive(spark, tables, scratch, at("2021-01-01"), at("2021-03-07"))
    write = Workspace.replace_partitions

    def stopped(ws, frame, table, *columns):
        if table == service.RUNS:
            raise KeyboardInterrupt
        write(ws, frame, table, *columns)

    monkeypatch.setattr(Workspace, "replace_partitions", stopped)
    with pytest.raises(KeyboardInterrupt):
        serve(spark, tables, scratch, at("2021-03-07"))
    monkeypatch.undo()
    assert rows_of(serve(spark, tables, scratch, at("2021-03-07"))) == RUNS
    assert Workspace(spark, f"{scratch}/ws").read(REGISTRY, REGISTRY_SCHEMA).count() == 5


def test_runs_fail_while_the_registry_holds_a_null_id(spark, tables, scratch):
    ws = Workspace(spark, f"{scratch}/ws")
    ws.append(spark.createDataFrame([(None, None, None, None)], REGISTRY_SCHEMA).unionByName(open_registry(SourceTables(spark, tables), ws)), REGISTRY)
    arrive(spark, tables, scratch, at("2021-01-01"), at("2021-03-07"))
    assert {r[1:] for r in rows_of(serve(spark, tables, scratch, at("2021-03-07")))} == {("failed", None, 0, 0)}


def test_missed_and_corrected_reports_are_addressed_once(spark, tables, scratch):
    expected = sorted(
        (day, chat, reason, text(day, growth))
        for day, reason, growth, chats in ((2, "corrected", 3, (1, 1, 7)), (3, "missed", 6, (1, 1, 7, 8)), (4, "missed", 7, (1, 1, 7, 8, 9)))
        for chat in chats)
    for _ in range(2):
        rows = report_resends(spark, tables, scratch).collect()
        assert sorted((r["report_date"].day, r["chat_id"], r["reason"], r["text"]) for r in rows) == expected
        assert all(r["query_string"].startswith(f"chat_id={r['chat_id']}&text=+TOP_10+countries") for r in rows)


def test_nothing_is_owed_without_late_landings(spark, tmp_path, scratch):
    # Made-up landings.
    files = [(i, f"03-0{i}-2021.csv", at(f"2021-03-0{i + 1}"), FULL_HEADER) for i in (1, 2)]
    folder = write_tables(spark, str(tmp_path), files, [snapshot_row(i, "Avalon", str(i)) for i in (1, 2)], [], [1])
    assert report_resends(spark, folder, scratch).count() == 0
