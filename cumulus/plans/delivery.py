"""Delivery jobs: address the report to every recipient through the outbox table.

The outbox is partitioned by ``report_date``; writing a date replaces that
date's partition only, so a rerun leaves the same rows and other dates
untouched. Each row carries the ready-to-send form-encoded request.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.dates import as_date, first_report_date_after
from cumulus.functions.text import DEFAULT_TITLE
from cumulus.operators.outbox import OUTBOX_COLUMNS, address
from cumulus.operators.subscribers import deliverable_id, first_occurrences, recipients, stored_ids
from cumulus.plans.history import stored_reports, write_reports
from cumulus.plans.reports import DEFAULT_K, ReportContext, report_for_date
from cumulus.plans.snapshots import LandingIndex, date_table
from cumulus.plans.subscribers import PROVENANCE, REGISTRY_SCHEMA, new_chats, open_registry, register
from cumulus.plans.workspace import OUTBOX, REGISTRY, REGISTRY_STAGING, Workspace
from cumulus.sources import feed
from cumulus.sources.catalog import SourceTables

OUTBOX_SCHEMA = "chat_id bigint, text string, query_string string, report_date date"


def _outbox(ws: Workspace) -> DataFrame:
    return ws.read(OUTBOX, OUTBOX_SCHEMA).select(*OUTBOX_COLUMNS)


def requests_for(tables: SourceTables, index: LandingIndex, report_date: dt.date, registry: DataFrame,
                 fresh: DataFrame | None, k: int = DEFAULT_K, title: str = DEFAULT_TITLE) -> DataFrame:
    """Outbox rows of one report date for the stored rows and the new ids."""
    report = report_for_date(tables, index, report_date, k, title)
    to = recipients(registry, fresh).withColumn("report_date", F.lit(report_date))
    return address(to, report)


def delivery_requests(spark: SparkSession, source_dir: str, report_date=None) -> DataFrame:
    """The request string delivering D's report to each recipient."""
    run = ReportContext(spark, source_dir, report_date)
    registry = run.tables.subscribers()
    rows = requests_for(run.tables, run.index, run.date, registry, new_chats(run.tables.feed_polls(), registry))
    return rows.select("report_date", "chat_id", "query_string")


def write_outbox(ws: Workspace, rows: DataFrame, report_date: dt.date) -> DataFrame:
    """Replace the outbox rows of one date, also by none; returns the outbox."""
    ws.replace_partition(rows, OUTBOX, "report_date", report_date)
    return _outbox(ws)


def report_outbox_write(spark: SparkSession, source_dir: str, report_date=None,
                        workspace: str | None = None) -> DataFrame:
    """Write one outbox row per recipient of D's report, replacing D's earlier rows.

    Fails, writing nothing, when either compared snapshot is missing.
    """
    run = ReportContext(spark, source_dir, report_date)
    run.index.require([run.date, run.date - dt.timedelta(days=1)])
    ws = Workspace.at(spark, workspace, "outbox")
    registry = run.tables.subscribers()
    rows = requests_for(run.tables, run.index, run.date, registry, new_chats(run.tables.feed_polls(), registry))
    return write_outbox(ws, rows, run.date).where(F.col("report_date") == F.lit(run.date))


def daily_report_delivery(spark: SparkSession, source_dir: str, run_date=None,
                          workspace: str | None = None) -> DataFrame:
    """The full daily run for run date R: report on R - 1, register, deliver.

    What is rejected of the two compared snapshots is quarantined; when one
    is missing or rejected, the job then fails before it registers a chat or
    writes to the outbox. New chats are appended to the registry
    before the outbox is written and receive the same day's report.
    Returns the outbox rows of the report date.
    """
    ctx = ReportContext(spark, source_dir)
    run = as_date(run_date) if run_date is not None else ctx.date + dt.timedelta(days=1)
    d = ctx.date = run - dt.timedelta(days=1)
    ws = Workspace.at(spark, workspace, "delivery")
    typed = ctx.ingest(ws, [d, d - dt.timedelta(days=1)])
    tables = ctx.tables
    registry = open_registry(tables, ws)
    register(tables.feed_polls(), ws, registry)
    updated = ws.read(REGISTRY, REGISTRY_SCHEMA)
    report = report_for_date(tables, ctx.index, d, typed=typed)
    to = recipients(updated).withColumn("report_date", F.lit(d))
    return write_outbox(ws, address(to, report), d).where(F.col("report_date") == F.lit(d))


def delivery_history(spark: SparkSession, source_dir: str, workspace: str | None = None,
                     k: int = DEFAULT_K, title: str = DEFAULT_TITLE) -> DataFrame:
    """The outbox every daily run would have written, with the registry of its day.

    The run for report date D happens at 05:55 on D + 1. Its recipients are
    every stored row and every chat first seen, in a valid update, in a
    poll before that moment and not stored. Each recipient is expanded into
    the report dates it receives (an equi-join on the date, not a product
    with a condition), and each report's text is encoded once.
    """
    tables = SourceTables(spark, source_dir)
    ws = Workspace.at(spark, workspace, "history")
    write_reports(ws, tables, k, title)
    reports = stored_reports(ws)
    bounds = reports.agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return _outbox(ws)
    lo, hi = F.lit(bounds["lo"]), F.lit(bounds["hi"])
    registry = open_registry(tables, ws)
    # Chats that an earlier run registered still start when they were first seen.
    joined_at = F.greatest(F.coalesce(first_report_date_after(F.col("first_polled_at")), lo), lo)
    stored = registry.select(deliverable_id(F.col("chat_id")).alias("chat_id"), joined_at.alias("_from")).where(F.col("_from") <= hi)
    firsts = first_occurrences(feed.updates(tables.feed_polls())).join(stored_ids(registry), "chat_id", "left_anti")
    since = F.greatest(first_report_date_after(F.col("first_polled_at")), lo)
    joined = firsts.select("chat_id", *PROVENANCE, since.alias("_from")).where(F.col("_from") <= hi)
    # Materialise who joins when before the registry changes.
    ws.overwrite(joined, REGISTRY_STAGING)
    staged = ws.read(REGISTRY_STAGING, REGISTRY_SCHEMA + ", _from date")
    eligible = stored.unionByName(staged.select("chat_id", "_from"))
    expanded = eligible.select("chat_id", F.explode(F.sequence(F.col("_from"), hi)).alias("report_date"))
    ws.replace_all(address(expanded, reports), OUTBOX, "report_date")
    ws.append(staged.select("chat_id", *PROVENANCE), REGISTRY)
    return _outbox(ws)


def delivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per report date of the history: deliveries, distinct chats and extra copies.

    The recipients of each daily run are counted as in
    :func:`delivery_history` (stored rows, then chats first seen before
    05:55 on the next day) without building the outbox: stored rows and
    distinct stored ids are two counts, and the new chats are counted per
    first eligible date and spread over the later dates, so the work grows
    with the chats and the calendar, not with their product. ``extra_copies``
    is the number of deliveries beyond one per chat, caused by ids stored
    more than once.
    """
    tables = SourceTables(spark, source_dir)
    index = LandingIndex(tables)
    days = index.report_dates()
    if not days:
        return spark.createDataFrame([], "report_date date, deliveries bigint, distinct_chats bigint, extra_copies bigint")
    lo, hi = F.lit(days[0]), F.lit(days[-1])
    registry = tables.subscribers()
    # Two numbers: stored rows (a null id fails the job, as for any delivery) and distinct stored ids.
    stored = registry.agg(
        F.count(deliverable_id(F.col("chat_id"))).alias("rows"), F.count_distinct("chat_id").alias("ids")
    ).first()
    firsts = first_occurrences(feed.updates(tables.feed_polls())).join(stored_ids(registry), "chat_id", "left_anti")
    since = F.greatest(first_report_date_after(F.col("first_polled_at")), lo)
    per_start = firsts.groupBy(since.alias("_from")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_from") <= hi)
    spread = per_start.select(F.explode(F.sequence(F.col("_from"), hi)).alias("report_date"), "_n")
    fresh = spread.groupBy("report_date").agg(F.sum("_n").alias("_new"))
    counts = date_table(spark, days).join(fresh, "report_date", "left")
    new = F.coalesce(F.col("_new"), F.lit(0))
    rows, ids = F.lit(stored["rows"]), F.lit(stored["ids"])
    return counts.select(
        "report_date",
        (rows + new).cast("bigint").alias("deliveries"),
        (ids + new).cast("bigint").alias("distinct_chats"),
        (rows - ids).cast("bigint").alias("extra_copies"),
    )
