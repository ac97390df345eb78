"""Golden report: two hand-made daily snapshots with every tricky case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cumulus.plans import reports
from tests.builders import FULL_HEADER, at, snapshot_row, write_tables

CUR, PREV = 1, 2
# Current day (03-01-2021): a count written as 28.0, an empty Active cell, a
# name with a comma and one with '*', a blank and an 'NA' country, and a
# country (Lima) missing from the previous day.
CURRENT_ROWS = [
    ("Alpha", "100", "10", "50", "40"), ("Alpha", "60", "2", "30", "28.0"), ("Bravo", "250", "25", "110", "115"),
    ("Charlie", "150", "3", "90", "57"), ("Delta", "80", "2", "25", "53"), ("Echo", "80", "4", "25", "51"),
    ("Foxtrot", "50", "1", "10", None), ("Golf", "50", "1", "10", "39"), ("India*", "40", "0", "0", "40"),
    ("Hotel, South", "40", "0", "0", "40"), ("Juliet", "0", "1", "0", "0"), ("Kilo", "90", "0", "0", "90"),
    ("Lima", "999", "0", "0", "999"), ("", "5000", "0", "0", "5000"), ("NA", "7000", "0", "0", "7000"),
]
PREVIOUS_ROWS = [
    ("Alpha", "70", "5", "40", "25"), ("Alpha", "30", "0", "10", "20"), ("Bravo", "200", "16", "100", "84"),
    ("Charlie", "100", "2", "70", "28"), ("Delta", "40", "1", "20", "19"), ("Echo", "40", "1", "20", "19"),
    ("Foxtrot", "20", "1", "10", None), ("Golf", "20", "1", "10", "9"), ("India*", "20", "0", "0", "20"),
    ("Hotel, South", "20", "0", "0", "20"), ("Juliet", "0", "0", "0", "0"), ("Kilo", "100", "0", "0", "100"),
    ("Mike", "5", "0", "0", "5"), ("", "1", "0", "0", "1"), ("NA", "1", "0", "0", "1"),
]
SWAPPED_HEADER = FULL_HEADER.replace("Confirmed,Deaths", "Deaths,Confirmed")

EXPECTED = [
    (0, "Alpha", 60, 30, 7, 23, 2.5), (1, "Charlie", 50, 20, 1, 29, 0.0), (2, "Bravo", 50, 10, 9, 31, 2.0),
    (3, "Echo", 40, 5, 3, 32, 2.5), (4, "Delta", 40, 5, 1, 34, 0.0), (5, "Golf", 30, 0, 0, 30, -3.0),
    (6, "Foxtrot", 30, 0, 0, 0, -3.0), (7, "Hotel, South", 20, 0, 0, 20, 0.0), (8, "India*", 20, 0, 0, 20, 0.0),
    (9, "Juliet", 0, 0, 1, 0, None), (10, "Kilo", -10, 0, 0, -10, 0.0),
]
MESSAGE = (
    " TOP_10 countries for the incidence of the COVID-19 \n\nReport for: 01-03-2021\n\nCountry➨Growth\n"
    "Alpha➨60\nCharlie➨50\nBravo➨50\nEcho➨40\nDelta➨40\nGolf➨30\nFoxtrot➨30\nHotel, South➨20\nIndia*➨20\nJuliet➨0\n"
)
D = dt.date(2021, 3, 1)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    rows = [snapshot_row(CUR, *r) for r in CURRENT_ROWS] + [snapshot_row(PREV, *r) for r in PREVIOUS_ROWS]
    files = [(CUR, "03-01-2021.csv", at("2021-03-02"), FULL_HEADER),
             (PREV, "02-28-2021.csv", at("2021-03-01"), SWAPPED_HEADER)]
    return write_tables(spark, folder, files, rows)


def test_full_ranking_matches_golden_progress(spark, golden):
    ranked = sorted((r.position, r.country, r.growth) for r in reports.full_movers_ranking(spark, golden, D).collect())
    assert ranked == [(e[0], e[1], e[2]) for e in EXPECTED]


def test_progress_deltas_and_ratio_change(spark, golden):
    table = {r.country: r for r in reports.progress_table(spark, golden, D).collect()}
    assert set(table) == {e[1] for e in EXPECTED}
    for _, country, c_add, r_add, d_add, a_add, change in EXPECTED:
        row = table[country]
        assert (row.confirmed_add, row.recovered_add, row.deaths_add, row.active_add) == (c_add, r_add, d_add, a_add)
        if change is None:
            assert row.ratio_change is None
        else:
            assert row.ratio_change == pytest.approx(change, abs=1e-9)


def test_top_movers_cuts_at_ten(spark, golden):
    top = sorted((r.position, r.country, r.growth) for r in reports.top_movers(spark, golden, D).collect())
    assert top == [(e[0], e[1], e[2]) for e in EXPECTED[:10]]


def test_message_is_byte_exact(spark, golden):
    rows = reports.daily_top_movers_report(spark, golden, D).collect()
    assert [(r.report_date, r.text) for r in rows] == [(D, MESSAGE)]


def test_missing_day_fails(spark, golden):
    with pytest.raises(Exception, match="no snapshot landed"):
        reports.top_movers(spark, golden, dt.date(2021, 3, 2))


def test_empty_join_gives_header_only(spark, tmp_path):
    folder = write_tables(
        spark, str(tmp_path),
        [(1, "03-01-2021.csv", at("2021-03-02"), FULL_HEADER), (2, "02-28-2021.csv", at("2021-03-01"), FULL_HEADER)],
        [snapshot_row(1, "A", "1", "0", "0", "1"), snapshot_row(2, "B", "1", "0", "0", "1")],
    )
    text = reports.daily_top_movers_report(spark, folder, D).first().text
    assert text.endswith("Report for: 01-03-2021\n\nCountry➨Growth\n")


def test_quoting_of_country_names(spark, tmp_path):
    names = ['a"b', "a➨b", "plain, comma"]
    rows = [snapshot_row(1, n, "10", "0", "0", "10") for n in names] + [snapshot_row(2, n, "1", "0", "0", "1") for n in names]
    folder = write_tables(
        spark, str(tmp_path),
        [(1, "03-01-2021.csv", at("2021-03-02"), FULL_HEADER), (2, "02-28-2021.csv", at("2021-03-01"), FULL_HEADER)],
        rows,
    )
    text = reports.daily_top_movers_report(spark, folder, D).first().text
    assert '"a""b"➨9\n' in text and '"a➨b"➨9\n' in text and "plain, comma➨9\n" in text


def test_rejected_landing_fails_the_report(spark, tmp_path):
    short_header = FULL_HEADER.replace(",Recovered", "")
    folder = write_tables(
        spark, str(tmp_path),
        [(1, "03-01-2021.csv", at("2021-03-02"), short_header), (2, "02-28-2021.csv", at("2021-03-01"), FULL_HEADER)],
        [snapshot_row(1, "A", "1", "0", None, "1"), snapshot_row(2, "A", "1", "0", "0", "1")],
    )
    with pytest.raises(Exception, match="rejected"):
        reports.daily_top_movers_report(spark, folder, D).collect()


def test_fractional_count_rejects_the_line(spark, tmp_path):
    folder = write_tables(
        spark, str(tmp_path),
        [(1, "03-01-2021.csv", at("2021-03-02"), FULL_HEADER), (2, "02-28-2021.csv", at("2021-03-01"), FULL_HEADER)],
        [snapshot_row(1, "A", "12.5", "0", "0", "1"), snapshot_row(1, "A", "4", "0", "0", "1"),
         snapshot_row(2, "A", "1", "0", "0", "1")],
    )
    rows = reports.top_movers(spark, folder, D).collect()
    assert [(r.country, r.growth) for r in rows] == [("A", 3)]
    scan = reports.snapshot_pair_scan(spark, folder, D)
    assert scan.where(F.col("snapshot_date") == F.lit(D)).count() == 1
