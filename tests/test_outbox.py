"""Outbox writes, the full daily run, delivery history and request encoding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cumulus.functions.text import form_encode
from cumulus.plans import delivery, reports, subscribers
from cumulus.plans.subscribers import REGISTRY_SCHEMA
from cumulus.plans.workspace import REGISTRY, Workspace
from tests.builders import FULL_HEADER, at, snapshot_row, write_tables
from tests.oracle_compare import canonical

D = dt.date(2031, 5, 30)


def test_form_encoding(spark):
    texts = ["a* ~b", "x\n➨y", "Ḱalden é", "100%", "a+b&c=d", "-_.~"]
    got = [r.e for r in spark.createDataFrame([(t,) for t in texts], "t string").select(
        form_encode(F.col("t")).alias("e")).collect()]
    assert got == ["a%2A+~b", "x%0A%E2%9E%A8y", "%E1%B8%B0alden+%C3%A9", "100%25", "a%2Bb%26c%3Dd", "-_.~"]


def test_outbox_write_is_idempotent_and_keeps_other_dates(spark, sf001, scratch):
    first = canonical(delivery.report_outbox_write(spark, sf001, D, scratch).collect())
    other = canonical(delivery.report_outbox_write(spark, sf001, dt.date(2031, 5, 29), scratch).collect())
    again = canonical(delivery.report_outbox_write(spark, sf001, D, scratch).collect())
    assert first == again
    both = delivery._outbox(Workspace(spark, scratch))
    assert canonical(both.collect()) == sorted(first + other, key=repr)
    requests = canonical(delivery.delivery_requests(spark, sf001, D).collect())
    assert [(r[0], r[1], r[3]) for r in first] == requests


def test_missing_snapshot_fails_before_writing(spark, sf001, scratch):
    with pytest.raises(Exception, match="no snapshot landed"):
        delivery.report_outbox_write(spark, sf001, dt.date(2031, 4, 11), scratch)
    with pytest.raises(Exception, match="no snapshot landed"):
        delivery.daily_report_delivery(spark, sf001, dt.date(2031, 4, 11), scratch)
    assert not Workspace(spark, scratch).exists(REGISTRY)


def test_daily_run_registers_then_delivers_and_replays_cleanly(spark, sf001, scratch):
    out = delivery.daily_report_delivery(spark, sf001, workspace=scratch)
    rows = out.collect()
    text = reports.daily_top_movers_report(spark, sf001, D).first().text
    assert {r.report_date for r in rows} == {D} and {r.text for r in rows} == {text}
    expected_ids = sorted(r.chat_id for r in subscribers.recipient_list(spark, sf001).collect())
    assert sorted(r.chat_id for r in rows) == expected_ids
    from urllib.parse import urlencode

    assert all(r.query_string == urlencode({"chat_id": r.chat_id, "text": r.text}) for r in rows)
    again = delivery.daily_report_delivery(spark, sf001, workspace=scratch)
    assert canonical(again.collect()) == canonical(rows)
    registry = Workspace(spark, scratch).read(REGISTRY, REGISTRY_SCHEMA)
    assert registry.count() == len(expected_ids)


def test_delivery_history_grows_the_audience(spark, sf001, scratch):
    out = delivery.delivery_history(spark, sf001, scratch)
    per_day = {r.report_date: r.n for r in out.groupBy("report_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    stored = spark.read.parquet(f"{sf001}/subscribers.parquet").count()
    days = sorted(per_day)
    assert all(per_day[a] <= per_day[b] for a, b in zip(days, days[1:]))
    assert per_day[days[0]] >= stored
    assert per_day[days[-1]] == stored + subscribers.new_subscribers(spark, sf001).count()
    last = out.where(F.col("report_date") == F.lit(days[-1])).select("report_date", "chat_id", "query_string")
    assert canonical(last.collect()) == canonical(delivery.delivery_requests(spark, sf001, days[-1]).collect())


def test_delivery_history_against_brute_force(spark, sf001, scratch, tmp_path):
    import json
    from collections import Counter
    from urllib.parse import urlencode

    from cumulus.plans import history

    texts = {r.report_date: r.text for r in history.report_backfill(spark, sf001, str(tmp_path)).collect()}
    stored = [r.chat_id for r in spark.read.parquet(f"{sf001}/subscribers.parquet").collect()]
    first = {}
    for poll in spark.read.parquet(f"{sf001}/feed_polls.parquet").orderBy("polled_at", "poll_id").collect():
        try:
            body = json.loads(poll.body)
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("result"), list):
            continue
        for update in body["result"]:
            chat = (update.get("message") or {}).get("chat", {}).get("id") if isinstance(update, dict) else None
            if isinstance(chat, int) and not isinstance(chat, bool):
                first.setdefault(chat, poll.polled_at)
    expected = Counter()
    for day, text in texts.items():
        moment = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(5, 55))
        fresh = [c for c, seen in first.items() if seen < moment and c not in set(stored)]
        for chat in stored + fresh:
            expected[(day, chat, text, urlencode({"chat_id": chat, "text": text}))] += 1
    got = Counter(tuple(r) for r in delivery.delivery_history(spark, sf001, scratch).collect())
    assert got == expected


def test_delivery_audit_counts_the_history_outbox(spark, sf001, scratch):
    outbox = delivery.delivery_history(spark, sf001, scratch)
    expected = {
        r.report_date: (r.n, r.d, r.n - r.d)
        for r in outbox.groupBy("report_date").agg(
            F.count(F.lit(1)).alias("n"), F.countDistinct("chat_id").alias("d")).collect()
    }
    got = {r.report_date: (r.deliveries, r.distinct_chats, r.extra_copies)
           for r in delivery.delivery_audit(spark, sf001).collect()}
    assert got == expected


def test_stored_outbox_holds_the_returned_rows_only(spark, tmp_path, scratch):
    # Made-up landings; at the rerun nobody is registered any more.
    files = [(i, f"03-0{i}-2021.csv", at(f"2021-03-0{i + 1}"), FULL_HEADER) for i in (1, 2)]
    rows = [snapshot_row(i, "Avalon", str(i)) for i in (1, 2)]
    for subscribers_now in ([4, 4], []):
        folder = write_tables(spark, str(tmp_path), files, rows, subscribers=subscribers_now)
        returned = delivery.report_outbox_write(spark, folder, workspace=scratch)
        assert sorted(r.chat_id for r in returned.collect()) == subscribers_now
        stored = spark.read.schema(delivery.OUTBOX_SCHEMA).parquet(f"{scratch}/outbox")
        assert sorted(r.chat_id for r in stored.collect()) == subscribers_now
