"""Single-date report jobs: progress table, top movers and the daily message.

Every job takes the Spark session and the folder of landed tables. A
report date defaults to the latest date with a landing. Each
job fails before scanning rows when a date it compares has no accepted
landing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.dates import as_date
from cumulus.functions.text import DEFAULT_TITLE
from cumulus.operators.compare import compare_days, one_sided
from cumulus.operators.ranking import mover_order, sequence_number, top_k
from cumulus.operators.render import report_messages, table_text
from cumulus.operators.rollup import COUNTRY_KEY, PROVINCE_KEY, country_rollup
from cumulus.plans import tables as maintained
from cumulus.plans.workspace import Workspace
from cumulus.plans.snapshots import LandingIndex, date_table, rollup_for_dates, rollup_history
from cumulus.sources.catalog import SourceTables

DEFAULT_K = 10

# Report date reviewed by default for key drift: in the sample history a
# country's spelling drifts on 2031-03-16 and returns on this date.
KEY_DRIFT_REVIEW_DATE = dt.date(2031, 3, 19)


class ReportContext:
    """The input tables, their landing index and the report date of one job run."""

    def __init__(self, spark: SparkSession, source_dir: str, report_date=None):
        self.tables = SourceTables(spark, source_dir)
        self.index = LandingIndex(self.tables)
        self.date = as_date(report_date) if report_date is not None else self.index.latest()

    def ingest(self, ws: Workspace, dates) -> DataFrame:
        """Type the landings of ``dates`` into ``ws`` and return their typed rows.

        The lines are written to the workspace's typed snapshot table, and
        malformed lines and rejected landings to its quarantine. The job then
        fails when a date has no accepted landing.
        """
        maintained.ingest(self.tables, ws, dates=dates)
        self.index.require(dates)
        return maintained.typed_table(ws).where(F.col("snapshot_date").isin(sorted(set(dates))))


def progress(tables: SourceTables, index: LandingIndex, report_date: dt.date, lag_days: int = 1,
             keys=COUNTRY_KEY, typed: DataFrame | None = None) -> DataFrame:
    """The progress table of one report date (see :func:`progress_table`).

    ``typed`` (optional) holds the typed rows of the two dates already
    ingested; otherwise they are read from the landed rows.
    """
    earlier = report_date - dt.timedelta(days=lag_days)
    if typed is None:
        rollup = rollup_for_dates(tables, [report_date, earlier], keys, index=index)
    else:
        rollup = country_rollup(typed, keys)
    compared = compare_days(rollup, keys, lag_days)
    return compared.where(F.col("report_date") == F.lit(report_date))


def ranked_movers(tables: SourceTables, index: LandingIndex, report_date: dt.date, k: int = DEFAULT_K,
                  lag_days: int = 1, keys=COUNTRY_KEY, typed: DataFrame | None = None) -> DataFrame:
    """Top ``k`` keys of one report date by growth, with ``position`` and ``growth``."""
    table = progress(tables, index, report_date, lag_days, keys, typed)
    head = top_k(table, mover_order(keys), k)
    return head.select("position", *keys, F.col("confirmed_add").alias("growth"))


def report_for_date(tables: SourceTables, index: LandingIndex, report_date: dt.date, k: int = DEFAULT_K,
                    title: str = DEFAULT_TITLE, typed: DataFrame | None = None) -> DataFrame:
    """``(report_date, text)`` of one date's report message."""
    ranked = ranked_movers(tables, index, report_date, k, typed=typed).withColumn("report_date", F.lit(report_date))
    return report_messages(table_text(ranked, date_table(tables.spark, [report_date])), title)


def snapshot_pair_scan(spark: SparkSession, source_dir: str, report_date=None, lag_days: int = 1,
                       workspace: str | None = None) -> DataFrame:
    """Typed rows of a report date's snapshot and of the one ``lag_days`` before.

    The two landings are typed into the workspace's snapshot table, their
    malformed lines quarantined; the job fails when either date has no
    accepted current landing.
    """
    run = ReportContext(spark, source_dir, report_date)
    ws = Workspace.at(spark, workspace, "pair")
    return run.ingest(ws, [run.date, run.date - dt.timedelta(days=lag_days)])


def progress_table(spark: SparkSession, source_dir: str, report_date=None) -> DataFrame:
    """Two consecutive days' country rollups side by side with their differences.

    One row per country present on both D and D - 1: the five rollup values
    of each day (``_cur``, ``_prev``), the four count differences and the
    change of the fatality ratio.
    """
    run = ReportContext(spark, source_dir, report_date)
    return progress(run.tables, run.index, run.date)


def top_movers(spark: SparkSession, source_dir: str, report_date=None, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` countries whose confirmed cases grew most from D - 1 to D.

    Ties are broken by recovered, deaths and active growth (all descending),
    then by country name; ``position`` counts from 0.
    """
    run = ReportContext(spark, source_dir, report_date)
    return ranked_movers(run.tables, run.index, run.date, k)


def weekly_top_movers(spark: SparkSession, source_dir: str, report_date=None, k: int = DEFAULT_K) -> DataFrame:
    """As :func:`top_movers`, comparing D with D - 7."""
    run = ReportContext(spark, source_dir, report_date)
    return ranked_movers(run.tables, run.index, run.date, k, lag_days=7)


def province_top_movers(spark: SparkSession, source_dir: str, report_date=None, k: int = DEFAULT_K) -> DataFrame:
    """As :func:`top_movers`, keyed by (country, province)."""
    run = ReportContext(spark, source_dir, report_date)
    return ranked_movers(run.tables, run.index, run.date, k, keys=PROVINCE_KEY)


def full_movers_ranking(spark: SparkSession, source_dir: str, report_date=None) -> DataFrame:
    """Every country present on D and D - 1, numbered 0..n-1 in the top-movers order."""
    run = ReportContext(spark, source_dir, report_date)
    ranked = sequence_number(progress(run.tables, run.index, run.date), mover_order(), "position")
    return ranked.select("position", "country", F.col("confirmed_add").alias("growth"))


def daily_top_movers_report(spark: SparkSession, source_dir: str, report_date=None, k: int = DEFAULT_K,
                            title: str = DEFAULT_TITLE, workspace: str | None = None) -> DataFrame:
    """The report message of one date: title, date label and the top-k table.

    The table is ``Country➨Growth`` followed by one ``country➨growth`` line
    per ranked country; an empty ranking leaves the header line alone. The
    two snapshots are first typed into the workspace, with their malformed
    lines and rejected landings quarantined there.
    """
    run = ReportContext(spark, source_dir, report_date)
    ws = Workspace.at(spark, workspace, "report")
    typed = run.ingest(ws, [run.date, run.date - dt.timedelta(days=1)])
    return report_for_date(run.tables, run.index, run.date, k, title, typed)


def country_rollup_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (snapshot_date, country): the four summed counts and the fatality ratio."""
    return rollup_history(SourceTables(spark, source_dir))


def unmatched_countries(spark: SparkSession, source_dir: str, report_date=KEY_DRIFT_REVIEW_DATE) -> DataFrame:
    """Countries present on only one of D and D - 1, which the ranking drops.

    ``side`` is 'current' (only on D) or 'previous' (only on D - 1), and
    ``confirmed`` is that day's sum. A spelling drift shows on both sides.
    """
    run = ReportContext(spark, source_dir, report_date)
    rollup = rollup_for_dates(run.tables, [run.date, run.date - dt.timedelta(days=1)], index=run.index)
    return one_sided(rollup, run.date)


def fatality_ratio_movers(spark: SparkSession, source_dir: str, report_date=None, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` countries whose case fatality ratio rose most from D - 1 to D.

    Rows of the progress table with a ratio on both days, ordered by the
    change in percentage points (descending), then by country name;
    ``position`` counts from 0.
    """
    run = ReportContext(spark, source_dir, report_date)
    table = progress(run.tables, run.index, run.date).where(F.col("ratio_change").isNotNull())
    head = top_k(table, [F.col("ratio_change").desc(), F.col("country").asc()], k)
    return head.select("position", "country", "ratio_prev", "ratio_cur", "ratio_change")
