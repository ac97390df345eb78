"""Ingest jobs: audit landed files, type their rows, quarantine what is malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.quality import distorted_lines
from cumulus.plans import tables as maintained
from cumulus.plans.snapshots import LandingIndex, rejected_history
from cumulus.plans.workspace import Workspace
from cumulus.sources.catalog import SourceTables
from cumulus.sources.landings import coverage, file_audit, late_files
from cumulus.sources.snapshots import classify_rows, rows_of_landings


def snapshot_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landing with its snapshot date, header problems and status.

    ``missing`` lists required columns absent from the header (in the
    required order), ``extra`` the header columns that are not required
    (in header order), and ``reordered`` tells whether the required columns
    present appear in another relative order. ``status`` is 'bad_name',
    'missing_columns', 'superseded' (a later landing of the same name
    exists) or 'current'.
    """
    return file_audit(SourceTables(spark, source_dir).snapshot_files())


def late_snapshot_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated landings that arrived after 05:55 on the day after their date."""
    return late_files(SourceTables(spark, source_dir).snapshot_files())


def snapshot_ingest(spark: SparkSession, source_dir: str, workspace: str | None = None) -> DataFrame:
    """Load every date's current landing into the typed snapshot table.

    Landings whose header lacks a required column are quarantined whole;
    lines with a malformed count are quarantined with the offending column
    names; a later landing of a date replaces that date's rows. Returns the
    typed table as written (partitioned by ``snapshot_date``).
    """
    tables = SourceTables(spark, source_dir)
    ws = Workspace.at(spark, workspace, "ingest")
    maintained.ingest(tables, ws)
    return maintained.typed_table(ws)


def snapshot_row_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of current complete-header landings whose count cells are not whole numbers."""
    return rejected_history(SourceTables(spark, source_dir))


def rollup_table_refresh(spark: SparkSession, source_dir: str, workspace: str | None = None,
                         until=None) -> DataFrame:
    """Bring the country rollup table up to date with the landings so far.

    Applies every landing not yet applied (up to ``until`` when given),
    replacing only the partitions of the dates that received one; a
    rejected landing empties its date. Returns the table.
    """
    tables = SourceTables(spark, source_dir)
    ws = Workspace.at(spark, workspace, "rollups")
    maintained.refresh_rollups(tables, ws, until)
    return maintained.rollup_table(ws)


def snapshot_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and country: repeated lines, inconsistent active counts and outdated or unreadable update times."""
    tables = SourceTables(spark, source_dir)
    lines = classify_rows(rows_of_landings(tables.snapshot_rows(), LandingIndex(tables).accepted_ids()))
    return distorted_lines(lines.where(~F.col("rejected")).drop("rejected"))


def snapshot_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calendar date of the history with its landings and whether its report can run."""
    return coverage(SourceTables(spark, source_dir).snapshot_files())
