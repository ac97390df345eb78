"""Area histories, incidence and missed updates on small tables, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt
import json

from cumulus.plans import subscribers
from tests.builders import FULL_HEADER, REQUIRED_COLUMNS, at, write_tables


def day(n: int) -> dt.date:
    return dt.date(2031, 3, n)


def landing(n: int, header: str = FULL_HEADER) -> tuple:
    return (n, f"03-{n:02}-2031.csv", at(f"2031-03-{n + 1:02}"), header)


def with_rate(row: tuple, rate: str) -> tuple:
    cells = list(row)
    cells[1 + REQUIRED_COLUMNS.index("Incident_Rate")] = rate
    return tuple(cells)


def test_missed_updates_across_blocks(spark, scratch):
    # The polls are made up for the test.
    far = 3 << 20
    bodies = [[{"update_id": 5}, {"update_id": 6}, {"update_id": 9}], [{"update_id": 6}, {"update_id": far}, {"update_id": far + 1}, {"update_id": "7"}, {"x": 1}]]
    polls = [(i, at(f"2031-03-0{i + 1}"), json.dumps({"ok": True, "result": b})) for i, b in enumerate(bodies)] + [(9, at("2031-03-09"), "{")]
    found = subscribers.missed_feed_updates(spark, write_tables(spark, scratch, polls=polls))
    assert sorted(tuple(r) for r in found.collect()) == [
        (7, 8, 2, at("2031-03-01"), at("2031-03-01")), (10, far - 1, far - 10, at("2031-03-01"), at("2031-03-02")),
    ]
