"""Inputs that look right at first sight. All of them are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cumulus.functions.cells import parse_count
from cumulus.functions.dates import snapshot_date
from cumulus.operators.subscribers import recipients
from cumulus.sources import feed


def test_line_feeds_end_neither_counts_nor_file_names(spark):
    row = spark.createDataFrame([("5\n", "5.0", "04-01-2031.csv\n")], "a string, b string, c string")
    assert tuple(row.select(parse_count(F.col("a")), parse_count(F.col("b")), snapshot_date(F.col("c"))).first()) == (None, 5, None)


def poll(chat_id):
    return '{"ok":true,"result":[{"update_id":1,"message":{"chat":{"id":%s}}}]}' % chat_id


@pytest.mark.parametrize(
    ("body", "ids", "reasons"),
    [
        (poll(7), [7], []),
        (f" {poll(7)}\n", [7], []),
        (poll("7.0"), [7], []),
        (poll("1e3"), [1000], []),
        (poll("1.00000000001"), [], ["bad_chat_id"]),
        (poll("1e-11"), [], ["bad_chat_id"]),
        (poll(7) + poll(8), [], ["invalid_json"]),
        (f"{poll(7)},{poll(8)}", [], ["invalid_json"]),
        (poll(7) + "}", [], ["invalid_json"]),
        ("[1]", [], ["invalid_json"]),
        ("{}", [], ["no_result"]),
        (None, [], ["invalid_json"]),
    ],
)
def test_poll_bodies(spark, body, ids, reasons):
    polls = spark.createDataFrame([(1, None, body)], "poll_id long, polled_at timestamp_ntz, body string")
    assert [r["chat_id"] for r in feed.updates(polls).collect()] == ids
    assert [r["reason"] for r in feed.rejects(polls).collect()] == reasons


def test_a_null_stored_id_fails_even_a_count(spark):
    with pytest.raises(Exception, match="null chat_id"):
        recipients(spark.createDataFrame([(1,), (None,)], "chat_id long")).count()
