"""Feed parsing, first-seen order, registration and recipients on hand-made polls."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cumulus.plans import subscribers as subs
from cumulus.plans.workspace import REGISTRY, Workspace
from cumulus.plans.subscribers import REGISTRY_SCHEMA
from cumulus.sources import feed
from cumulus.sources.catalog import SourceTables
from tests.builders import at, write_tables


def poll(poll_id, when, chat_ids):
    # Made-up feed responses for the test.
    updates = [{"update_id": 100 + i, "message": {"chat": {"id": c}, "text": "hi"}} for i, c in enumerate(chat_ids)]
    return (poll_id, when, json.dumps({"ok": True, "result": updates}))


@pytest.fixture()
def golden(spark, tmp_path):
    polls = [poll(1, at("2021-03-01", 6), [30, 10, 30, -5000000000])]
    return write_tables(spark, str(tmp_path), polls=polls, subscribers=[10, 20, 20])


def test_first_seen_order(spark, golden):
    rows = sorted((r.seq, r.chat_id, r.first_pos) for r in subs.first_seen_chat_ids(spark, golden).collect())
    assert rows == [(0, 30, 0), (1, 10, 1), (2, -5000000000, 3)]


def test_new_subscribers_and_recipients(spark, golden):
    assert sorted((r.seq, r.chat_id) for r in subs.new_subscribers(spark, golden).collect()) == [(0, 30), (1, -5000000000)]
    got = sorted((r.chat_id, r.is_new) for r in subs.recipient_list(spark, golden).collect())
    assert got == sorted([(10, False), (20, False), (20, False), (30, True), (-5000000000, True)])


def test_registration_appends_once_and_replay_adds_nothing(spark, golden, scratch):
    first = subs.subscriber_registration(spark, golden, scratch)
    assert sorted((r.seq, r.chat_id) for r in first.collect()) == [(0, 30), (1, -5000000000)]
    registry = Workspace(spark, scratch).read(REGISTRY, REGISTRY_SCHEMA)
    assert sorted(r.chat_id for r in registry.collect()) == sorted([10, 20, 20, 30, -5000000000])
    again = subs.subscriber_registration(spark, golden, scratch)
    assert again.count() == 0
    registry = Workspace(spark, scratch).read(REGISTRY, REGISTRY_SCHEMA)
    assert registry.count() == 5


def test_empty_result_appends_nothing(spark, tmp_path, scratch):
    folder = write_tables(spark, str(tmp_path), polls=[(1, at("2021-03-01"), '{"ok":true,"result":[]}')],
                          subscribers=[7])
    assert subs.subscriber_registration(spark, folder, scratch).count() == 0
    assert Workspace(spark, scratch).read(REGISTRY, REGISTRY_SCHEMA).count() == 1


def test_malformed_polls_and_updates_are_quarantined(spark, tmp_path):
    # Made-up feed responses covering every reject reason.
    bodies = [
        (1, '{"ok":false,"error_code":409,"description":"Conflict"}'),
        (2, '{"ok":true,"result":[{"update_id":1,"message":{"chat":{"id":3'),
        (3, '[1, 2]'),
        (4, json.dumps({"ok": True, "result": [
            {"update_id": 1, "edited_message": {"chat": {"id": 5}}},
            {"update_id": 2, "message": {"chat": {"id": "12"}}},
            {"update_id": 3, "message": {"chat": {"id": 1.5}}},
            {"update_id": 4, "message": {"chat": {}}},
            {"update_id": 5, "message": {"chat": {"id": 99999999999999999999}}},
            {"update_id": 6, "message": {"chat": {"id": 9223372036854775807}}},
            {"update_id": 7, "my_chat_member": {"chat": {"id": 8}}},
            {"update_id": 8, "message": "text"},
            {"update_id": 9, "message": {"chat": {"id": True}}},
        ]})),
        (5, '{"ok":true,"result":{"update_id":1}}'),
        (6, ''),
        (7, '{"ok":true,"result":[]} trailing'),
    ]
    polls = [(pid, at("2021-03-01", 5, pid), body) for pid, body in bodies]
    folder = write_tables(spark, str(tmp_path), polls=polls)
    rejects = sorted((r.poll_id, -1 if r.pos is None else r.pos, r.reason) for r in subs.feed_rejects(spark, folder).collect())
    assert rejects == [
        (1, -1, "no_result"), (2, -1, "invalid_json"), (3, -1, "invalid_json"),
        (4, 0, "no_message"), (4, 1, "bad_chat_id"), (4, 2, "bad_chat_id"), (4, 3, "bad_chat_id"),
        (4, 4, "bad_chat_id"), (4, 6, "no_message"), (4, 7, "no_message"), (4, 8, "bad_chat_id"),
        (5, -1, "no_result"), (6, -1, "invalid_json"), (7, -1, "invalid_json"),
    ]
    kept = [(r.poll_id, r.pos, r.update_id, r.chat_id) for r in subs.feed_update_extract(spark, folder).collect()]
    assert kept == [(4, 5, 6, 9223372036854775807)]


def test_repeated_update_in_many_polls(spark, tmp_path):
    polls = [poll(1, at("2021-03-01", 5), [1, 2]), poll(2, at("2021-03-01", 6), [2, 3]), poll(3, at("2021-03-01", 4), [3])]
    folder = write_tables(spark, str(tmp_path), polls=polls, subscribers=[None, 2])
    assert subs.feed_update_extract(spark, folder).count() == 5
    order = sorted((r.seq, r.chat_id, r.first_poll_id) for r in subs.first_seen_chat_ids(spark, folder).collect())
    assert order == [(0, 3, 3), (1, 1, 1), (2, 2, 1)]
    assert sorted((r.seq, r.chat_id) for r in subs.new_subscribers(spark, folder).collect()) == [(0, 3), (1, 1)]
    with pytest.raises(Exception, match="null chat_id"):
        subs.recipient_list(spark, folder).collect()


def test_duplicate_registry_ids(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), subscribers=[1, 1, 1, 2, None, None, 3, 3])
    got = sorted((r.chat_id, r.copies) for r in subs.duplicate_registry_ids(spark, folder).collect())
    assert got == [(1, 3), (3, 2)]


def test_polls_saved_as_files(spark, tmp_path):
    from cumulus.sources import feed

    folder = tmp_path / "polls"
    folder.mkdir()
    # Made-up feed responses for the test.
    (folder / "a.json").write_text(json.dumps({"ok": True, "result": [{"update_id": 1, "message": {"chat": {"id": 5}}}]}))
    (folder / "b.json").write_text('{"ok":true,"result":[{"update_id":2,"message":{"chat":{"id":6}}}')
    polls = feed.read_landed_polls(spark, str(folder))
    assert polls.count() == 2
    assert [r.chat_id for r in feed.updates(polls).collect()] == [5]
    assert [r.reason for r in feed.rejects(polls).collect()] == ["invalid_json"]


def test_registry_ids_from_several_columns(spark):
    from cumulus.operators.subscribers import stored_ids

    registry = spark.createDataFrame([(1, 2), (None, 3)], "a bigint, b bigint")
    assert sorted(r.chat_id for r in stored_ids(registry, ("a", "b")).collect()) == [1, 2, 3]


def test_extract_quarantines_rejects(spark, tmp_path, scratch):
    from cumulus.plans.subscribers import FEED_REJECT_SCHEMA
    from cumulus.plans.workspace import FEED_REJECTS

    # Made-up feed responses for the test.
    polls = [(1, at("2021-03-01"), '{"ok":false}'), poll(2, at("2021-03-01", 5), [4])]
    folder = write_tables(spark, str(tmp_path), polls=polls)
    assert [r.chat_id for r in subs.feed_update_extract(spark, folder, scratch).collect()] == [4]
    quarantined = Workspace(spark, scratch).read(FEED_REJECTS, FEED_REJECT_SCHEMA).collect()
    assert [(r.poll_id, r.reason) for r in quarantined] == [(1, "no_result")]


def test_chat_id_rule_against_python_json(spark, tmp_path):
    # Made-up chat ids written in many JSON number and value forms.
    raw_ids = ["5", "-5", "0", "12.0", "1e3", "1.5", "-0.0", "9223372036854775807", "-9223372036854775808",
               "9223372036854775808", "1e400", '"7"', "true", "null", "[1]", '{"a":1}', "1E2", "2.50"]
    body = '{"ok":true,"result":[' + ",".join(
        '{"update_id":%d,"message":{"chat":{"id":%s}}}' % (i, r) for i, r in enumerate(raw_ids)) + "]}"
    folder = write_tables(spark, str(tmp_path), polls=[(1, at("2021-03-01"), body)])
    got = {r.pos: r.chat_id for r in subs.feed_update_extract(spark, folder).collect()}
    expected = {}
    for pos, update in enumerate(json.loads(body)["result"]):
        value = update["message"]["chat"]["id"]
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            continue
        if isinstance(value, float) and (value != value or value in (float("inf"), float("-inf")) or not value.is_integer()):
            continue
        if -(2**63) <= int(value) < 2**63:
            expected[pos] = int(value)
    assert got == expected


def test_strict_reading_fails_on_malformed_feed_data(spark, tmp_path):
    # Made-up feed responses; the second one has a chat id that is no number.
    good = poll(1, at("2021-03-01"), [5])
    bad = (2, at("2021-03-02"), '{"result":[{"update_id":1,"message":{"chat":{"id":"x"}}}]}')
    fine = write_tables(spark, str(tmp_path / "fine"), polls=[good])
    assert [r.chat_id for r in subs.first_seen_chat_ids(spark, fine, strict=True).collect()] == [5]
    broken = write_tables(spark, str(tmp_path / "broken"), polls=[good, bad])
    assert subs.first_seen_chat_ids(spark, broken).count() == 1
    with pytest.raises(Exception, match="feed poll 2 is malformed: bad_chat_id"):
        subs.first_seen_chat_ids(spark, broken, strict=True).collect()


def test_each_body_is_parsed_once(spark, golden, capsys):
    SourceTables(spark, golden).feed_polls().transform(feed.rejects).explain()
    assert capsys.readouterr().out.count("Scan parquet") == 1
