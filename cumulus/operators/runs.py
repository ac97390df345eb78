"""What each daily run could know: the landings and chats of its moment, and the report they give."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.dates import first_report_date_after, run_moment
from cumulus.functions.text import DEFAULT_TITLE
from cumulus.operators.compare import compare_days
from cumulus.operators.ranking import mover_order, top_k_per
from cumulus.operators.render import report_messages, table_text
from cumulus.operators.rollup import MEASURES, country_rollup
from cumulus.sources.landings import with_header_checks
from cumulus.sources.snapshots import classify_rows, rows_of_landings, typed_rows

# A run compares its report date with the day before.
COMPARED_DAYS = (0, 1)


def landings_of_runs(landings: DataFrame, runs: DataFrame, at_the_time: bool = True) -> DataFrame:
    """The landing that counts for each of a run's two days: its latest one up to the run's moment.

    ``landings`` has ``snapshot_date, file_id, landed_at, accepted`` and ``runs`` one row per ``report_date``. Without
    ``at_the_time``, later landings count too. At most two rows per run: ``report_date, snapshot_date, file_id, accepted``.
    """
    days = F.explode(F.array(*[F.date_sub("report_date", i) for i in COMPARED_DAYS])).alias("snapshot_date")
    known = runs.select("report_date", days).join(landings, "snapshot_date")
    if at_the_time:
        known = known.where(F.col("landed_at") <= run_moment(F.col("report_date")))
    latest = known.groupBy("report_date", "snapshot_date").agg(
        F.max_by(F.struct("file_id", "accepted"), F.struct("landed_at", "file_id")).alias("_last"))
    return latest.select("report_date", "snapshot_date", "_last.file_id", "_last.accepted")


def dated_landings(files: DataFrame) -> DataFrame:
    """Landings named after a date: ``snapshot_date, file_id, landed_at`` and whether the header is ``accepted``."""
    dated = with_header_checks(files).where(F.col("snapshot_date").isNotNull())
    return dated.select("snapshot_date", "file_id", "landed_at", F.col("complete").alias("accepted"))


def sums_by_landing(rows: DataFrame, landings: Mapping[int, dt.date]) -> DataFrame:
    """Country sums of each of the given landings, from one scan of the rows."""
    typed = typed_rows(classify_rows(rows_of_landings(rows, landings)))
    return country_rollup(typed, ("file_id", "country")).select("country", *MEASURES, "ratio", "file_id")


def complete_runs(chosen: DataFrame) -> DataFrame:
    """Report dates of the runs that had an accepted landing for both days."""
    days = chosen.where("accepted").groupBy("report_date").agg(F.count("*").alias("_days"))
    return days.where(F.col("_days") == len(COMPARED_DAYS)).select("report_date")


def reports_of_runs(chosen: DataFrame, rollups: DataFrame, k: int, title: str = DEFAULT_TITLE) -> DataFrame:
    """``(report_date, text)`` of every complete run.

    ``rollups`` holds country sums by ``file_id``. A landing takes part once in each run that it counted for, so the
    runs before and after a correction each see their own version of the day.
    """
    complete = complete_runs(chosen)
    inputs = F.broadcast(chosen.join(complete, "report_date").select(F.col("report_date").alias("run"), "snapshot_date", "file_id"))
    compared = compare_days(rollups.join(inputs, "file_id"), ("run", "country"))
    ranked = top_k_per(compared, ["run"], mover_order(), k).select("report_date", "position", "country", F.col("confirmed_add").alias("growth"))
    return report_messages(table_text(ranked, complete), title)


def registering_runs(first_seen: DataFrame, runs: list) -> DataFrame:
    """First-seen chats with the ``report_date`` of the first of the given runs that takes place after their first poll.

    ``runs`` has at most one date per day of the calendar. Chats first polled after the last one are left out.
    """
    if not runs:
        return first_seen.limit(0).withColumn("report_date", F.lit(None).cast("date"))
    later = F.filter(F.array(*map(F.lit, sorted(runs))), lambda run: run >= first_report_date_after(F.col("first_polled_at")))
    return first_seen.withColumn("report_date", F.try_element_at(later, F.lit(1))).where(F.col("report_date").isNotNull())
