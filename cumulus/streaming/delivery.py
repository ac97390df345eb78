"""Streaming delivery: outbox rows for every report as soon as it is produced.

Runs the report refresh of :mod:`cumulus.streaming.reports` and, after
each micro-batch, addresses every report it (re)computed to the registry
as it stands at that moment, replacing those report dates' outbox
partitions. The registry itself is kept current by the registration
stream (or the daily registration job) writing to the same workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.outbox import OUTBOX_COLUMNS, address
from cumulus.operators.subscribers import recipients
from cumulus.plans.delivery import OUTBOX_SCHEMA
from cumulus.plans.subscribers import REGISTRY_SCHEMA, open_registry
from cumulus.plans.workspace import OUTBOX, REGISTRY, Workspace
from cumulus.sources.catalog import SourceTables
from cumulus.streaming.reports import apply_and_report, reports_table
from cumulus.streaming.runner import run
from cumulus.streaming.sources import landing_stream


def deliver_reports(ws: Workspace, dates: list) -> None:
    """Replace the outbox partitions of ``dates`` with one row per current recipient."""
    reports = reports_table(ws).where(F.col("report_date").isin(dates))
    registry = ws.read(REGISTRY, REGISTRY_SCHEMA)
    # Each registry row once per report date of this batch (at most two per landed date).
    batch_days = F.explode(F.array(*[F.lit(d) for d in dates])).alias("report_date")
    to = recipients(registry).select("chat_id", batch_days)
    ws.replace_partitions(address(to, reports), OUTBOX, "report_date")


def delivery_stream(spark: SparkSession, source_dir: str, landing_dir: str, workspace: str, checkpoint: str,
                    files_per_batch: int = 1, continuous: bool = False) -> DataFrame:
    """Produce and address reports for every landing manifest that has arrived; returns the outbox."""
    tables = SourceTables(spark, source_dir)
    ws = Workspace(spark, workspace)
    open_registry(tables, ws)
    run(landing_stream(spark, landing_dir, files_per_batch),
        apply_and_report(tables, ws, after=deliver_reports), checkpoint, "daily_delivery", continuous)
    return ws.read(OUTBOX, OUTBOX_SCHEMA).select(*OUTBOX_COLUMNS)
