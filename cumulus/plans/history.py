"""History jobs: every report date at once, as the daily runs would have produced them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.text import DEFAULT_TITLE
from cumulus.operators.compare import compare_days
from cumulus.operators.quality import falling_counts, key_variants
from cumulus.operators.ranking import mover_order, top_k_per
from cumulus.operators.render import report_messages, table_text
from cumulus.plans.reports import DEFAULT_K
from cumulus.plans.snapshots import LandingIndex, date_table, rollup_history, typed_history
from cumulus.plans.workspace import REPORTS, Workspace
from cumulus.sources.catalog import SourceTables
from cumulus.sources.landings import CURRENT, FIRST

REPORT_SCHEMA = "text string, report_date date"


def delta_history(tables: SourceTables, lag_days: int = 1, choice: str = CURRENT,
                  index: LandingIndex | None = None, dates=None) -> DataFrame:
    """Progress rows of every report date (of the snapshot ``dates`` when given); gaps are never bridged."""
    idx = index or LandingIndex(tables, choice)
    return compare_days(rollup_history(tables, index=idx, dates=dates), lag_days=lag_days)


def top_k_history(tables: SourceTables, k: int = DEFAULT_K, choice: str = CURRENT,
                  index: LandingIndex | None = None, dates=None) -> DataFrame:
    """The ranked top ``k`` of every report date."""
    ranked = top_k_per(delta_history(tables, choice=choice, index=index, dates=dates), ["report_date"],
                       mover_order(), k)
    return ranked.select("report_date", "position", "country", F.col("confirmed_add").alias("growth"))


def report_history(tables: SourceTables, k: int = DEFAULT_K, title: str = DEFAULT_TITLE) -> DataFrame:
    """``(report_date, text)`` for every date whose day and previous day are accepted."""
    index = LandingIndex(tables)
    ranked = top_k_history(tables, k, index=index)
    days = date_table(tables.spark, index.report_dates())
    return report_messages(table_text(ranked, days), title)


def write_reports(ws: Workspace, tables: SourceTables, k: int = DEFAULT_K, title: str = DEFAULT_TITLE) -> None:
    """Write the reports of the whole history as the report table."""
    ws.replace_all(report_history(tables, k, title), REPORTS, "report_date")


def stored_reports(ws: Workspace) -> DataFrame:
    """The reports in the report table."""
    return ws.read(REPORTS, REPORT_SCHEMA)


def daily_delta_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day-over-day progress table for every date of the history."""
    return delta_history(SourceTables(spark, source_dir))


def daily_top_k_history(spark: SparkSession, source_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The ranked top ten for every report date of the history."""
    return top_k_history(SourceTables(spark, source_dir), k)


def report_backfill(spark: SparkSession, source_dir: str, workspace: str | None = None,
                    k: int = DEFAULT_K, title: str = DEFAULT_TITLE) -> DataFrame:
    """The message every daily run would have sent, written to the report table.

    One row per date D whose snapshot and D - 1's are both accepted; the
    table is partitioned by ``report_date`` and a rerun replaces it whole, so
    a date whose landing has been rejected since loses its report. Returns
    the table.
    """
    ws = Workspace.at(spark, workspace, "reports")
    write_reports(ws, SourceTables(spark, source_dir), k, title)
    return stored_reports(ws).select("report_date", "text")


def negative_delta_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country days whose cumulative counts fell from the day before."""
    return falling_counts(delta_history(SourceTables(spark, source_dir)))


def country_key_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country keys that differ only in case or surrounding white space."""
    return key_variants(typed_history(SourceTables(spark, source_dir)))


def corrected_report_dates(first: LandingIndex, current: LandingIndex) -> list:
    """Report dates whose inputs differ between the first and the current landings.

    A snapshot of D feeds the reports of D and D + 1.
    """
    changed = {d for d in set(first.by_date) | set(current.by_date)
               if first.by_date.get(d) != current.by_date.get(d)}
    return sorted({d + dt.timedelta(days=i) for d in changed for i in (0, 1)})


def correction_impact(spark: SparkSession, source_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Top-k rankings that change because a later landing replaced a date's file.

    The history is ranked twice: with each date's first landing and with
    its current one. Rows whose country or growth differ, or that exist in
    one version only, are kept; the absent side is null. Only report dates
    whose inputs were replaced can differ, so only their snapshots (the
    date and the day before) are read, once per version.
    """
    tables = SourceTables(spark, source_dir)
    first_index, current_index = LandingIndex(tables, FIRST), LandingIndex(tables, CURRENT)
    affected = corrected_report_dates(first_index, current_index)
    inputs = sorted({d - dt.timedelta(days=i) for d in affected for i in (0, 1)})
    versions = []
    for label, index in (("first", first_index), ("current", current_index)):
        ranked = top_k_history(tables, k, index=index, dates=inputs).where(F.col("report_date").isin(affected))
        versions.append(ranked.select(
            "report_date", "position", F.col("country").alias(f"country_{label}"),
            F.col("growth").alias(f"growth_{label}"),
        ))
    both = versions[0].join(versions[1], ["report_date", "position"], "full_outer")
    same = F.col("country_first").eqNullSafe(F.col("country_current")) & F.col("growth_first").eqNullSafe(
        F.col("growth_current")
    )
    return both.where(~same).select(
        "report_date", "position", "country_first", "growth_first", "country_current", "growth_current"
    )
