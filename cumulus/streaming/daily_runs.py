"""The report service: every day's 05:55 run, on what had landed by then.

Landing manifests and feed polls arrive as two file streams. Each is taken
in as it comes: a landing's country sums and a poll's chats are kept with
the time that they landed, and nothing is sent. The clock decides when a run
is due, and the run then sees only what had landed by its moment. So its result
does not depend on how the streams were cut into files and batches, nor
on how late the service got to it.

Due runs are first planned: their reports and the chats that each one
registers are written down. Then the chats are appended to the registry, the
outbox is written, and the runs are logged. After a stop, planned runs that
are not in the log are finished from their plan; every step gives the same
tables when it is done twice.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.dates import run_moment
from cumulus.operators.outbox import address
from cumulus.operators.runs import (
    complete_runs, dated_landings, landings_of_runs, registering_runs, reports_of_runs, sums_by_landing,
)
from cumulus.operators.subscribers import first_occurrences, recipients, unregistered
from cumulus.plans.reports import DEFAULT_K
from cumulus.plans.snapshots import date_table
from cumulus.plans.subscribers import PROVENANCE, REGISTRY_SCHEMA, open_registry
from cumulus.plans.workspace import OUTBOX, REGISTRY, Workspace
from cumulus.sources.catalog import SourceTables
from cumulus.streaming.registry import first_seen_chats, log_first_seen
from cumulus.streaming.runner import run
from cumulus.streaming.sources import landing_stream, poll_stream

LANDINGS = "known_landings"
LANDING_SCHEMA = "snapshot_date date, file_id bigint, landed_at timestamp_ntz, accepted boolean"
LANDING_SUMS = "landing_sums"
SUMS_SCHEMA = "country string, confirmed bigint, deaths bigint, recovered bigint, active bigint, ratio double, file_id bigint"
PLANNED = "planned_runs"
PLAN_SCHEMA = "status string, text string, report_date date"
PLANNED_CHATS = "planned_chats"
CHATS_SCHEMA = f"{REGISTRY_SCHEMA}, report_date date"
RUNS = "runs"
RUN_SCHEMA = "status string, text string, new_chats bigint, deliveries bigint, report_date date"

SENT, FAILED = "sent", "failed"
FILES_PER_BATCH = 100


def take_landings(tables: SourceTables, ws: Workspace):
    """The micro-batch function: keep the batch's landings and the country sums of each."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        landings = dated_landings(batch).collect()  # One row per landed file.
        accepted = {r["file_id"]: r["snapshot_date"] for r in landings if r["accepted"]}
        if accepted:
            ws.replace_partitions(sums_by_landing(tables.snapshot_rows(), accepted), LANDING_SUMS, "file_id")
        if landings:
            ws.append(ws.spark.createDataFrame(landings, LANDING_SCHEMA), LANDINGS)

    return apply


def known_landings(ws: Workspace) -> DataFrame:
    # A batch that was repeated after a stop has its landings twice.
    return ws.read(LANDINGS, LANDING_SCHEMA).dropDuplicates(["file_id"])


def _dates(frame: DataFrame) -> set[dt.date]:
    """Report dates of a table with a row or a partition for each day of the calendar."""
    return {r["report_date"] for r in frame.select("report_date").distinct().collect()}


def due_runs(ws: Workspace, until: dt.datetime) -> list[dt.date]:
    """Report dates whose run takes place up to ``until`` and is not planned yet.

    There is a run for every date from the earliest to the latest that a landing is named after.
    """
    days = known_landings(ws).agg(F.sequence(F.min("snapshot_date"), F.max("snapshot_date")).alias("days"))
    dates = days.select(F.explode("days").alias("report_date")).where(run_moment(F.col("report_date")) <= F.lit(until).cast("timestamp_ntz"))
    return sorted(_dates(dates) - _dates(ws.read(PLANNED, PLAN_SCHEMA)))


def plan_runs(ws: Workspace, dates: list[dt.date], k: int = DEFAULT_K) -> None:
    """Write down the report of each run, and the chats that it registers.

    A run fails when one of its two days has no accepted landing by then, or when the registry holds a null id.
    """
    if not dates:
        return
    runs = date_table(ws.spark, dates)
    registry = ws.read(REGISTRY, REGISTRY_SCHEMA)
    deliverable = registry.where(F.col("chat_id").isNull()).isEmpty()
    chosen = landings_of_runs(known_landings(ws), runs).where(F.lit(deliverable))
    sent = _dates(complete_runs(chosen))
    chats = registering_runs(unregistered(first_seen_chats(ws), registry), sorted(sent))
    ws.replace_partitions(chats.select("chat_id", *PROVENANCE, "report_date"), PLANNED_CHATS, "report_date")
    reports = reports_of_runs(chosen, ws.read(LANDING_SUMS, SUMS_SCHEMA), k)
    status = F.when(F.col("text").isNull(), FAILED).otherwise(SENT).alias("status")
    # The plan counts from here on: the runs are written last.
    ws.replace_partitions(runs.join(reports, "report_date", "left").select(status, "text", "report_date"), PLANNED, "report_date")


def finish_runs(ws: Workspace) -> None:
    """Register the chats of every planned run that is not logged, address its report, and log it."""
    planned = ws.read(PLANNED, PLAN_SCHEMA)
    open_runs = sorted(_dates(planned) - _dates(ws.read(RUNS, RUN_SCHEMA)))
    if not open_runs:
        return
    pending = planned.where(F.col("report_date").isin(open_runs))
    chats = ws.read(PLANNED_CHATS, CHATS_SCHEMA)
    due = chats.where(F.col("report_date").isin(open_runs))
    # The anti-join is evaluated by this single append, before the registry changes.
    ws.append(unregistered(due.drop("report_date"), ws.read(REGISTRY, REGISTRY_SCHEMA)), REGISTRY)

    # Rows stored from the start belong to every run, the others to their own run and all later ones.
    joined = recipients(ws.read(REGISTRY, REGISTRY_SCHEMA)).join(chats.select("chat_id", F.col("report_date").alias("_from")), "chat_id", "left")
    sent = [r["report_date"] for r in pending.where(F.col("status") == SENT).select("report_date").collect()]
    deliveries = date_table(ws.spark, []).withColumn("deliveries", F.lit(0).cast("bigint"))
    if sent:
        dates = F.filter(F.array(*map(F.lit, sorted(sent))), lambda d: F.col("_from").isNull() | (d >= F.col("_from")))
        to = joined.select("chat_id", F.explode(dates).alias("report_date"))
        ws.replace_partitions(address(to, pending), OUTBOX, "report_date")
        deliveries = ws.read(OUTBOX, "chat_id bigint, report_date date").where(F.col("report_date").isin(sent)).groupBy("report_date").agg(F.count("*").alias("deliveries"))
    new = due.groupBy("report_date").agg(F.count("*").alias("new_chats"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("new_chats", "deliveries")]
    logged = pending.join(new, "report_date", "left").join(deliveries, "report_date", "left")
    ws.replace_partitions(logged.select("status", "text", *counts, "report_date"), RUNS, "report_date")


def run_log(ws: Workspace) -> DataFrame:
    """One row for every run that took place."""
    return ws.read(RUNS, RUN_SCHEMA).select("report_date", "status", "text", "new_chats", "deliveries")


def daily_runs(spark: SparkSession, source_dir: str, landing_dir: str, poll_dir: str, workspace: str, checkpoint: str,
               until: dt.datetime | None = None, continuous: bool = False, files_per_batch: int = FILES_PER_BATCH,
               pause_seconds: float = 60) -> DataFrame:
    """Take in what has arrived, carry out the runs that are due, and return the log of all runs.

    ``until`` is the time up to which everything has landed, by default now. With ``continuous`` the service goes on,
    looking for new files and due runs after each pause, until it is stopped.
    """
    tables, ws = SourceTables(spark, source_dir), Workspace(spark, workspace)
    open_registry(tables, ws)
    while True:
        # Read before the files are, so that all that landed up to it is taken in.
        moment = until or dt.datetime.now()
        run(landing_stream(spark, landing_dir, files_per_batch), take_landings(tables, ws), f"{checkpoint}/landings", "run_landings")
        run(poll_stream(spark, poll_dir, files_per_batch), log_first_seen(ws), f"{checkpoint}/polls", "run_polls")
        finish_runs(ws)
        plan_runs(ws, due_runs(ws, moment))
        finish_runs(ws)
        if not continuous:
            return run_log(ws)
        time.sleep(pause_seconds)
