"""Curves, growth parts, nearby totals and the audience against plain statements of their rules, on whole sample tables."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import re

import pytest

from cumulus.functions.cells import NULL_TOKENS
from cumulus.plans import ingest, subscribers
from tests.builders import REQUIRED_COLUMNS, at, write_tables

DAY = dt.timedelta(days=1)
EPOCH = dt.date(1970, 1, 1)
PARTS = ("genuine", "appeared", "vanished", "unreadable", "repeated")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, data_root):
    return f"{data_root}/{request.param}"


def cell(text):
    return None if text is None or text == "" or text in NULL_TOKENS else text


def decimal(text):
    return float(text) if text and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text) else None


def lines_by_day(spark, folder):
    """Different lines of every accepted landing, with their copies: area, confirmed cases (None if unknown), accepted, copies, row."""
    dates = {r["file_id"]: r["snapshot_date"] for r in ingest.snapshot_file_audit(spark, folder).where("status = 'current'").collect()}
    found = collections.defaultdict(list)
    for row, copies in collections.Counter(tuple(r) for r in spark.read.parquet(f"{folder}/snapshot_rows.parquet").collect()).items():
        r = dict(zip(("file_id", *REQUIRED_COLUMNS), row, strict=True))
        country = cell(r["Country_Region"])
        if r["file_id"] in dates and country is not None:
            counts = [cell(r[c]) for c in ("Confirmed", "Deaths", "Recovered", "Active")]
            accepted = all(c is None or re.fullmatch(r"-?[0-9]+(\.0+)?", c) for c in counts)
            confirmed = int(counts[0].partition(".")[0]) if accepted and counts[0] is not None else None
            found[dates[r["file_id"]]].append(((country, cell(r["Province_State"]), cell(r["Admin2"])), confirmed, accepted, copies, r))
    return found


def columns(spark, folder):
    return spark.read.parquet(f"{folder}/snapshot_rows.parquet").columns == ["file_id", *REQUIRED_COLUMNS]


def known(lines, name=lambda area: area):
    """Known counts by area."""
    sums = collections.defaultdict(list)
    for area, confirmed, *_ in lines:
        sums[name(area)].append(confirmed)
    return {a: sum(v) for a, v in sums.items() if None not in v}


def distance(a, b):
    (lat, long), (lat2, long2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((long - long2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_audience(spark, tmp_path):
    # Made-up feed elements: (update id, kind, chat, day, status).
    told = [
        (1, "message", 5, 2, None), (2, "message", 5, 2, None), (3, "my_chat_member", 1, 3, "kicked"), (4, "edited_message", 6, 3, None),
        (5, "my_chat_member", 7, 3, "member"), (6, "my_chat_member", 5, 5, "left"), (7, "message", 1, 7, None), (8, "message", 7, 7, None),
        (10, "my_chat_member", 8, 4, "kicked"), (9, "message", 8, 6, None), (11, "message", 9, None, None),
    ]
    seconds = lambda day: (dt.date(2021, 3, day) - EPOCH).days * 86400 + 86399
    element = lambda i, kind, chat, day, status: {"update_id": i, kind: {"chat": {"id": chat}} | ({"date": seconds(day)} if day else {}) | ({"new_chat_member": {"status": status}} if status else {})}
    polls = [(n, at("2021-03-09"), json.dumps({"result": [element(*t) for t in told]})) for n in (1, 2)]
    folder = write_tables(spark, str(tmp_path), polls=polls, subscribers=[1, 1, 2, None])
    assert sorted((r["date"].day, *r[1:]) for r in subscribers.audience_history(spark, folder).collect()) == [
        (2, 3, 1, 0, 1), (3, 2, 0, 1, 0), (4, 2, 0, 0, 0), (5, 1, 0, 1, 0), (6, 1, 0, 0, 1), (7, 3, 2, 0, 2)]
