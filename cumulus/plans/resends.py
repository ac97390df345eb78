"""Reports that subscribers should get again: those that a daily run missed, and those that a later landing changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.dates import first_report_date_after
from cumulus.functions.text import DEFAULT_TITLE
from cumulus.operators.outbox import address
from cumulus.operators.runs import dated_landings, landings_of_runs, reports_of_runs, sums_by_landing
from cumulus.operators.subscribers import deliverable_id, first_occurrences, unregistered
from cumulus.plans.reports import DEFAULT_K
from cumulus.plans.subscribers import open_registry
from cumulus.plans.workspace import Workspace
from cumulus.sources import feed
from cumulus.sources.catalog import SourceTables

RESENDS = "resends"
RESEND_SCHEMA = "chat_id bigint, reason string, text string, query_string string, report_date date"
LANDING_SUMS = "resend_landing_sums"
SUMS_SCHEMA = "country string, confirmed bigint, deaths bigint, recovered bigint, active bigint, ratio double, file_id bigint"

MISSED, CORRECTED = "missed", "corrected"


def outdated_reports(tables: SourceTables, ws: Workspace, k: int = DEFAULT_K, title: str = DEFAULT_TITLE) -> DataFrame:
    """``(report_date, reason, text)`` of every report that its run did not send as it would be now.

    A run can only have sent something else if a landing of one of its two days came after it, so only the rows of
    these runs' landings are read, once for both versions of the report.
    """
    landings = dated_landings(tables.snapshot_files())
    days = landings.agg(F.explode(F.sequence(F.min("snapshot_date"), F.max("snapshot_date"))).alias("report_date"))
    # Two small rows for each day of the calendar.
    then, now = ({tuple(r) for r in landings_of_runs(landings, days, at).collect()} for at in (True, False))
    late = {r[0] for r in then ^ now}
    schema = "report_date date, snapshot_date date, file_id bigint, accepted boolean"
    versions = [tables.spark.createDataFrame(sorted(r for r in chosen if r[0] in late), schema) for chosen in (then, now)]
    ws.overwrite(sums_by_landing(tables.snapshot_rows(), {r[2]: r[1] for r in then | now if r[0] in late and r[3]}), LANDING_SUMS)
    sent, right = (reports_of_runs(chosen, ws.read(LANDING_SUMS, SUMS_SCHEMA), k, title) for chosen in versions)
    both = right.join(sent.withColumnRenamed("text", "_sent"), "report_date", "left").where(~F.col("text").eqNullSafe(F.col("_sent")))
    return both.select("report_date", F.when(F.col("_sent").isNull(), MISSED).otherwise(CORRECTED).alias("reason"), "text")


def audience(registry: DataFrame, polls: DataFrame) -> DataFrame:
    """Every recipient with ``joined``, the first report date that it receives; null for ids stored from the outset."""
    since = first_report_date_after(F.col("first_polled_at")).alias("joined")
    new = unregistered(first_occurrences(feed.updates(polls)), registry)
    return registry.select(deliverable_id(F.col("chat_id")).alias("chat_id"), since).unionByName(new.select("chat_id", since))


def report_resends(spark: SparkSession, source_dir: str, workspace: str | None = None, k: int = DEFAULT_K,
                   title: str = DEFAULT_TITLE) -> DataFrame:
    """Address missed and corrected reports to those who were, or should have been, sent them at the time.

    A report is missed when its run had no accepted landing for one of its days, and corrected when a later landing
    changes its text. The requests are written to a table of their own, which a rerun replaces, and returned.
    """
    tables = SourceTables(spark, source_dir)
    ws = Workspace.at(spark, workspace, "resends")
    reports = outdated_reports(tables, ws, k, title)
    # One short text for each day of the calendar at most.
    dates = [r["report_date"] for r in reports.select("report_date").collect()]
    owed = F.filter(F.array(*[F.lit(d) for d in dates]).cast("array<date>"), lambda d: F.col("joined").isNull() | (d >= F.col("joined")))
    to = audience(open_registry(tables, ws), tables.feed_polls()).select("chat_id", F.explode(owed).alias("report_date"))
    rows = address(to, reports).join(F.broadcast(reports.select("report_date", "reason")), "report_date")
    ws.replace_all(rows, RESENDS, "report_date")
    return ws.read(RESENDS, RESEND_SCHEMA).select("report_date", "chat_id", "reason", "text", "query_string")
