"""Typed snapshot rows from the landed rows table.

``snapshot_rows`` is the large table: one row per data line of every
landed file. The landing chosen per date (a small table, see
:mod:`cumulus.sources.landings`) is joined to it on ``file_id``; a job that
names its dates also pushes their ids into the Parquet scan, so that row
groups of other landings are skipped. Everything after the join is row-local (no
shuffle): null tokens, count parsing and rejection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.functions.cells import COUNT_COLUMNS, clean_text, is_bad_count, parse_count

# Typed output columns and the raw cells they come from.
TEXT_FIELDS = {"admin2": "Admin2", "province": "Province_State", "country": "Country_Region"}
COUNT_FIELDS = {name.lower(): name for name in COUNT_COLUMNS}
TYPED_COLUMNS = ("snapshot_date", "file_id", "admin2", "province", "country",
                 "confirmed", "deaths", "recovered", "active")


def _any_bad() -> Column:
    flags = [is_bad_count(F.col(c)) for c in COUNT_COLUMNS]
    out = flags[0]
    for flag in flags[1:]:
        out = out | flag
    return out


def bad_column_names() -> Column:
    """Names of the malformed count cells of a rejected line, in column order.

    Built from plain string functions (no lambda), so it stays inside
    generated code; it is only evaluated for rejected lines.
    """
    flagged = [F.when(is_bad_count(F.col(c)), F.lit(c)) for c in COUNT_COLUMNS]
    return F.split(F.concat_ws(",", *flagged), ",")


def rows_of_landings(rows: DataFrame, landings: Mapping[int, dt.date], named: bool = False) -> DataFrame:
    """Raw rows of the given landings, with the landing's ``snapshot_date`` attached.

    ``landings`` maps landing ids to dates, one per date at most: bounded by
    the days of history, not by the rows, so it is broadcast to a join. A job
    that names its few dates sets ``named``; it needs no join, and the ids
    reach the Parquet scan as a filter, which skips the row groups of other
    landings.
    """
    if named and landings:
        dates = F.create_map(*[x for i in sorted(landings) for x in (F.lit(i), F.lit(landings[i]))])
        return rows.where(F.col("file_id").isin(sorted(landings))).withColumn("snapshot_date", dates[F.col("file_id")])
    keys = rows.sparkSession.createDataFrame(sorted(landings.items()), "file_id bigint, snapshot_date date")
    return rows.join(F.broadcast(keys), "file_id")


def classify_rows(raw: DataFrame) -> DataFrame:
    """Add ``rejected``: whether a raw row of an accepted landing has a malformed count cell."""
    return raw.withColumn("rejected", _any_bad())


def typed_rows(classified: DataFrame) -> DataFrame:
    """Accepted lines as typed rows; repeated lines are kept."""
    fields = [clean_text(F.col(raw)).alias(name) for name, raw in TEXT_FIELDS.items()]
    counts = [parse_count(F.col(raw)).alias(name) for name, raw in COUNT_FIELDS.items()]
    return classified.where(~F.col("rejected")).select("snapshot_date", "file_id", *fields, *counts)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Lines with at least one malformed count cell, with the offending column names."""
    return classified.where(F.col("rejected")).select(
        "file_id", "snapshot_date",
        F.col("Country_Region").alias("country"),
        F.col("Combined_Key").alias("combined_key"),
        bad_column_names().alias("bad_columns"),
    )
