"""Streaming report refresh: a day's report as soon as both of its snapshots landed.

Every micro-batch of landing manifests is applied to the rollup table
(only the touched dates are replaced). A landing of date D changes the
reports of D and D + 1, so exactly those are recomputed from the rollup
table and written to the report table, one partition per report date. A
report date that lost one of its inputs (its landing was replaced by a
rejected one) gets an empty marker row in its partition, which readers
skip. Landings can arrive in any order and batches can be rerun.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.dates import snapshot_date
from cumulus.functions.text import DEFAULT_TITLE
from cumulus.operators.compare import compare_days
from cumulus.operators.ranking import mover_order, top_k_per
from cumulus.operators.render import report_messages, table_text
from cumulus.plans import tables as maintained
from cumulus.plans.reports import DEFAULT_K
from cumulus.plans.snapshots import date_table
from cumulus.plans.workspace import Workspace
from cumulus.sources.catalog import SourceTables
from cumulus.streaming.runner import run
from cumulus.streaming.sources import landing_stream

REPORT_TABLE = "streamed_reports"
REPORT_SCHEMA = "text string, report_date date"
PROGRESS_TABLE = "streamed_progress"


def affected_report_dates(touched: list[dt.date]) -> list[dt.date]:
    """A snapshot of D feeds the reports of D and D + 1."""
    return sorted({d for t in touched for d in (t, t + dt.timedelta(days=1))})


def refresh_reports(ws: Workspace, dates: list[dt.date], k: int = DEFAULT_K, title: str = DEFAULT_TITLE) -> list:
    """Recompute the reports of ``dates`` from the rollup table; returns the dates now reported."""
    spark = ws.spark
    if not dates:
        return []
    accepted = {
        r["snapshot_date"]
        for r in maintained.current_log(ws, maintained.ROLLUPS_LOG).where("accepted")
        .where(F.col("snapshot_date").isin(sorted({d - dt.timedelta(days=i) for d in dates for i in (0, 1)})))
        .select("snapshot_date").collect()
    }
    valid = [d for d in dates if d in accepted and d - dt.timedelta(days=1) in accepted]
    markers = [(None, d) for d in dates if d not in valid]
    # Progress rows of the affected dates; an empty marker row (null country)
    # keeps a date's partition replaced when it no longer has a report.
    needed = sorted({d - dt.timedelta(days=i) for d in valid for i in (0, 1)})
    rollup = maintained.rollup_table(ws).where(F.col("snapshot_date").isin(needed))
    fresh = compare_days(rollup).where(F.col("report_date").isin(valid))
    marker_rows = date_table(spark, dates).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "report_date" else F.col("report_date")
          for f in fresh.schema.fields]
    )
    ws.replace_partitions(fresh.unionByName(marker_rows).select(*[c for c in fresh.columns if c != "report_date"],
                                                               "report_date"), PROGRESS_TABLE, "report_date")
    frames = []
    if valid:
        ranked = top_k_per(fresh, ["report_date"], mover_order(), k).select(
            "report_date", "position", "country", F.col("confirmed_add").alias("growth")
        )
        report_days = date_table(spark, valid)
        frames.append(report_messages(table_text(ranked, report_days), title).select("text", "report_date"))
    if markers:
        frames.append(spark.createDataFrame(markers, REPORT_SCHEMA))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    ws.replace_partitions(out, REPORT_TABLE, "report_date")
    return valid


def progress_table(ws: Workspace) -> DataFrame:
    """Day-over-day progress rows of every date currently reported."""
    return ws.spark.read.parquet(ws.path(PROGRESS_TABLE)).where(F.col("country").isNotNull())


def reports_table(ws: Workspace) -> DataFrame:
    """``(report_date, text)`` of every report currently valid."""
    return ws.read(REPORT_TABLE, REPORT_SCHEMA).where(F.col("text").isNotNull()).select("report_date", "text")


def apply_and_report(tables: SourceTables, ws: Workspace, k: int = DEFAULT_K, title: str = DEFAULT_TITLE,
                     after=None):
    """The micro-batch function: apply landings to the rollups, then refresh affected reports.

    ``after`` (optional) is called with the workspace and the report dates
    written by the batch.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        decided = maintained.pending_landings(batch, ws, maintained.ROLLUPS_LOG)
        maintained.apply_rollups(tables, ws, decided)
        # All dates of the batch, not only those just applied: after a stop between the
        # two steps the batch comes again, finds its landings applied and still owes reports.
        named = batch.select(snapshot_date(F.col("file_name")).alias("d")).where("d is not null").distinct()
        written = refresh_reports(ws, affected_report_dates([r["d"] for r in named.collect()]), k, title)
        if after is not None and written:
            after(ws, written)

    return apply


def report_stream(spark: SparkSession, rows_dir: str, landing_dir: str, workspace: str, checkpoint: str,
                  files_per_batch: int = 1, continuous: bool = False) -> DataFrame:
    """Refresh reports for every landing manifest that has arrived; returns the report table."""
    tables = SourceTables(spark, rows_dir)
    ws = Workspace(spark, workspace)
    run(landing_stream(spark, landing_dir, files_per_batch), apply_and_report(tables, ws), checkpoint,
        "report_refresh", continuous)
    return reports_table(ws)
