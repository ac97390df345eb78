"""Date-partitioned tables that jobs keep current as landings arrive.

Two tables are maintained in a :class:`~cumulus.plans.workspace.Workspace`:

* ``snapshot_lines`` - every line of every applied landing in one table
  partitioned by ``line_status`` ('typed' or 'rejected') and then by
  ``snapshot_date``. Typed and quarantined lines are written by one job
  from a single scan of the raw rows; the ``line_status=typed`` folder is
  the typed snapshot table, partitioned by date, and
  ``line_status=rejected`` the quarantined lines with their offending
  columns.
* ``rollups`` - country rollups partitioned by ``snapshot_date``.

Applying landings replaces only the partitions of the dates they touch
(dynamic partition overwrite). Each table has a small append-only log
with one row per applied landing. Readers keep, for every date, the rows
of its latest logged landing when that landing was accepted; so a
rejected correction hides the date's older rows without deleting files,
and a job that stops between its data write and its log append is redone
by the next run. Replacing a partition twice gives the same rows, so
nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cumulus.functions.cells import clean_text, parse_count
from cumulus.operators.rollup import country_rollup
from cumulus.plans.workspace import Workspace
from cumulus.sources.catalog import SourceTables
from cumulus.sources.landings import with_header_checks
from cumulus.sources.snapshots import (
    COUNT_FIELDS, TEXT_FIELDS, TYPED_COLUMNS, bad_column_names, classify_rows, rows_of_landings, typed_rows,
)

SNAPSHOT_LINES = "snapshot_lines"
LINES_LOG = "snapshot_lines_log"
ROLLUPS = "rollups"
ROLLUPS_LOG = "rollups_log"
LANDING_QUARANTINE = "rejected_landings"

LOG_SCHEMA = (
    "snapshot_date date, file_id bigint, file_name string, landed_at timestamp_ntz, "
    "accepted boolean, missing array<string>"
)
TYPED_SCHEMA = (
    "file_id bigint, admin2 string, province string, country string, confirmed bigint, deaths bigint, "
    "recovered bigint, active bigint, snapshot_date date"
)
REJECTED_SCHEMA = (
    "file_id bigint, raw_country string, combined_key string, bad_columns array<string>, snapshot_date date"
)
ROLLUP_SCHEMA = (
    "country string, confirmed bigint, deaths bigint, recovered bigint, active bigint, ratio double, "
    "file_id bigint, snapshot_date date"
)
ROLLUP_COLUMNS = ("snapshot_date", "country", "confirmed", "deaths", "recovered", "active", "ratio")


def _latest_first() -> list:
    return [F.col("landed_at").desc(), F.col("file_id").desc()]


def current_log(ws: Workspace, log_table: str) -> DataFrame:
    """The latest logged landing of every date (one row per date)."""
    log = ws.read(log_table, LOG_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("snapshot_date").orderBy(*_latest_first()))
    return log.withColumn("_r", rank).where("_r = 1").drop("_r")


def pending_landings(files: DataFrame, ws: Workspace, log_table: str, until=None, dates=None) -> list[Row]:
    """For every date with landings in ``files`` not yet applied, the latest such landing.

    Applying landings in ``landed_at`` order (ties by ``file_id``) leaves
    every date with its latest landing, so only that one is applied, and
    landings older than the one already applied change nothing; the result
    does not depend on the order in which landings are offered. ``until``
    limits the landings to those landed at or before it, and ``dates`` to
    those of the given snapshot dates. The result has one row per touched
    date and is collected.
    """
    if until is not None:
        files = files.where(F.col("landed_at") <= F.lit(str(until)).cast("timestamp_ntz"))
    dated = with_header_checks(files).where(F.col("snapshot_date").isNotNull())
    if dates is not None:
        dated = dated.where(F.col("snapshot_date").isin(sorted(set(dates))))
    applied = current_log(ws, log_table).select(
        "snapshot_date", F.col("landed_at").alias("_at"), F.col("file_id").alias("_id")
    )
    newer = dated.join(applied, "snapshot_date", "left").where(
        F.col("_at").isNull()
        | (F.col("landed_at") > F.col("_at"))
        | ((F.col("landed_at") == F.col("_at")) & (F.col("file_id") > F.col("_id")))
    )
    rank = F.row_number().over(Window.partitionBy("snapshot_date").orderBy(*_latest_first()))
    latest = newer.withColumn("_r", rank).where("_r = 1")
    return latest.select(
        "snapshot_date", "file_id", "file_name", "landed_at", F.col("complete").alias("accepted"), "missing"
    ).collect()


def _line_columns(classified: DataFrame) -> DataFrame:
    ok = ~F.col("rejected")
    texts = [clean_text(F.col(raw)).alias(name) for name, raw in TEXT_FIELDS.items()]
    counts = [F.when(ok, parse_count(F.col(raw))).alias(name) for name, raw in COUNT_FIELDS.items()]
    return classified.select(
        "file_id", *texts, *counts,
        F.when(~ok, F.col("Country_Region")).alias("raw_country"),
        F.when(~ok, F.col("Combined_Key")).alias("combined_key"),
        F.when(~ok, bad_column_names()).alias("bad_columns"),
        F.when(ok, F.lit("typed")).otherwise(F.lit("rejected")).alias("line_status"),
        "snapshot_date",
    )


def apply_lines(rows: DataFrame, ws: Workspace, decided: list[Row]) -> None:
    """Type and quarantine the lines of the ``decided`` landings, replacing their dates."""
    if not decided:
        return
    decided_df = ws.spark.createDataFrame(decided, schema=LOG_SCHEMA)
    ids = {r["file_id"]: r["snapshot_date"] for r in decided if r["accepted"]}
    if ids:
        raw = rows_of_landings(rows, ids)
        lines = _line_columns(classify_rows(raw))
        ws.replace_partitions(lines, SNAPSHOT_LINES, "line_status", "snapshot_date")
    if any(not r["accepted"] for r in decided):
        ws.append(decided_df.where(~F.col("accepted")), LANDING_QUARANTINE)
    ws.append(decided_df, LINES_LOG)


def ingest(tables: SourceTables, ws: Workspace, until=None, dates=None) -> int:
    """Apply every landing not yet in the typed snapshot table; returns the dates touched.

    ``dates`` limits the work to the landings of those snapshot dates.
    """
    decided = pending_landings(tables.snapshot_files(), ws, LINES_LOG, until, dates)
    apply_lines(tables.snapshot_rows(), ws, decided)
    return len(decided)


def _current_accepted(ws: Workspace, log_table: str) -> DataFrame:
    return current_log(ws, log_table).where("accepted").select("snapshot_date", "file_id")


def _status_part(ws: Workspace, status: str, schema: str) -> DataFrame:
    table = f"{SNAPSHOT_LINES}/line_status={status}"
    return ws.read(table, schema)


def typed_table(ws: Workspace) -> DataFrame:
    """Typed rows of every date's current accepted landing, in the typed snapshot layout."""
    lines = _status_part(ws, "typed", TYPED_SCHEMA)
    current = F.broadcast(_current_accepted(ws, LINES_LOG))
    return lines.join(current, ["snapshot_date", "file_id"], "left_semi").select(*TYPED_COLUMNS)


def rejected_table(ws: Workspace) -> DataFrame:
    """Quarantined lines of every date's current accepted landing."""
    lines = _status_part(ws, "rejected", REJECTED_SCHEMA)
    current = F.broadcast(_current_accepted(ws, LINES_LOG))
    return lines.join(current, ["snapshot_date", "file_id"], "left_semi").select(
        "file_id", "snapshot_date", F.col("raw_country").alias("country"), "combined_key", "bad_columns"
    )


def rejected_landings(ws: Workspace) -> DataFrame:
    """Landings rejected whole, with the required columns their header lacks."""
    # A run repeated after a stop can have written a landing twice.
    return ws.read(LANDING_QUARANTINE, LOG_SCHEMA).dropDuplicates(["file_id"])


def apply_rollups(tables: SourceTables, ws: Workspace, decided: list[Row]) -> None:
    """Roll up the ``decided`` landings and replace their dates in the rollup table."""
    if not decided:
        return
    decided_df = tables.spark.createDataFrame(decided, schema=LOG_SCHEMA)
    ids = {r["file_id"]: r["snapshot_date"] for r in decided if r["accepted"]}
    if ids:
        typed = typed_rows(classify_rows(rows_of_landings(tables.snapshot_rows(), ids)))
        applied = decided_df.where("accepted").select("snapshot_date", "file_id")
        rollup = country_rollup(typed).join(F.broadcast(applied), "snapshot_date")
        ws.replace_partitions(
            rollup.select(*[c for c in ROLLUP_COLUMNS if c != "snapshot_date"], "file_id", "snapshot_date"),
            ROLLUPS, "snapshot_date",
        )
    ws.append(decided_df, ROLLUPS_LOG)


def refresh_rollups(tables: SourceTables, ws: Workspace, until=None) -> int:
    """Apply every landing not yet in the rollup table; returns the dates touched."""
    decided = pending_landings(tables.snapshot_files(), ws, ROLLUPS_LOG, until)
    apply_rollups(tables, ws, decided)
    return len(decided)


def rollup_table(ws: Workspace) -> DataFrame:
    """The rollup table: one row per (snapshot_date, country) of current accepted landings."""
    rows = ws.read(ROLLUPS, ROLLUP_SCHEMA)
    current = F.broadcast(_current_accepted(ws, ROLLUPS_LOG))
    return rows.join(current, ["snapshot_date", "file_id"], "left_semi").select(*ROLLUP_COLUMNS)
