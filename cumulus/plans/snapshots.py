"""Shared steps of the snapshot jobs: choosing landings, typing rows, rolling up.

A job first resolves which landing counts for every date. That is a query
on the small ``snapshot_files`` table (one row per landed file), whose
result - one row per date - is collected once per job into a
:class:`LandingIndex`. A job that names its dates (a report for D needs D
and D - lag) fails there, before any large scan, when one of them has no
accepted landing; the ids of the landings it needs are then pushed into
the scan of ``snapshot_rows``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.dates import as_date
from cumulus.operators.rollup import COUNTRY_KEY, country_rollup
from cumulus.sources.catalog import SourceTables
from cumulus.sources.landings import CURRENT, chosen_landings
from cumulus.sources.snapshots import classify_rows, rejected_rows, rows_of_landings, typed_rows


class MissingSnapshotError(RuntimeError):
    """A date the job needs has no accepted landing."""


@dataclass(frozen=True)
class Landing:
    snapshot_date: dt.date
    file_id: int
    file_name: str
    accepted: bool
    missing: tuple


class LandingIndex:
    """The landing chosen for every snapshot date, collected from ``snapshot_files``.

    It holds one entry per date of the history, a bound set by the calendar
    rather than by the size of the data.
    """

    def __init__(self, tables: SourceTables, choice: str = CURRENT):
        rows = chosen_landings(tables.snapshot_files(), choice).select(
            "snapshot_date", "file_id", "file_name", "accepted", "missing"
        ).collect()
        self.by_date = {
            r["snapshot_date"]: Landing(r["snapshot_date"], r["file_id"], r["file_name"], r["accepted"],
                                        tuple(r["missing"] or ()))
            for r in rows
        }

    def accepted_dates(self) -> list[dt.date]:
        return sorted(d for d, landing in self.by_date.items() if landing.accepted)

    def latest(self) -> dt.date:
        """The newest date with a landing. If that was rejected, jobs for it fail; none falls back to an older day."""
        if not self.by_date:
            raise MissingSnapshotError("no snapshot landing")
        return max(self.by_date)

    def require(self, dates: Iterable) -> dict[int, dt.date]:
        """Landing id to date for the named dates; fails when one is missing or rejected."""
        found = {}
        for d in sorted({as_date(x) for x in dates}):
            landing = self.by_date.get(d)
            if landing is None:
                raise MissingSnapshotError(f"no snapshot landed for {d.isoformat()}")
            if not landing.accepted:
                raise MissingSnapshotError(
                    f"snapshot for {d.isoformat()} ({landing.file_name}) was rejected: "
                    f"missing columns {list(landing.missing)}"
                )
            found[landing.file_id] = d
        return found

    def accepted_ids(self, dates: Iterable | None = None) -> dict[int, dt.date]:
        """Landing id to date of every accepted date (of ``dates`` when given)."""
        wanted = None if dates is None else {as_date(d) for d in dates}
        return {
            landing.file_id: d for d, landing in self.by_date.items()
            if landing.accepted and (wanted is None or d in wanted)
        }

    def report_dates(self, lag_days: int = 1) -> list[dt.date]:
        """Dates D such that D and D - ``lag_days`` both have an accepted landing."""
        accepted = set(self.accepted_dates())
        return sorted(d for d in accepted if d - dt.timedelta(days=lag_days) in accepted)


def date_table(spark, dates: Sequence[dt.date], name: str = "report_date") -> DataFrame:
    """A one-column DataFrame of dates with an exact size for the planner."""
    if not dates:
        return spark.range(0).select(F.lit(None).cast("date").alias(name))
    return spark.range(1).select(F.explode(F.array(*[F.lit(d) for d in dates])).alias(name))


def typed_for_ids(tables: SourceTables, ids: dict[int, dt.date], named: bool = False) -> DataFrame:
    """Typed rows of the given landings; ``named`` when the job names their dates."""
    return typed_rows(classify_rows(rows_of_landings(tables.snapshot_rows(), ids, named)))


def typed_for_dates(tables: SourceTables, dates: Iterable, choice: str = CURRENT,
                    index: LandingIndex | None = None) -> DataFrame:
    """Typed rows of the named dates; fails when one of them has no accepted landing."""
    return typed_for_ids(tables, (index or LandingIndex(tables, choice)).require(dates), named=True)


def typed_history(tables: SourceTables, choice: str = CURRENT, index: LandingIndex | None = None,
                  dates: Iterable | None = None) -> DataFrame:
    """Typed rows of every accepted date (or of the accepted ones among ``dates``)."""
    return typed_for_ids(tables, (index or LandingIndex(tables, choice)).accepted_ids(dates))


def rejected_history(tables: SourceTables, choice: str = CURRENT) -> DataFrame:
    """Rejected lines of every accepted (complete-header) chosen landing."""
    ids = LandingIndex(tables, choice).accepted_ids()
    return rejected_rows(classify_rows(rows_of_landings(tables.snapshot_rows(), ids)))


def rollup_for_dates(tables: SourceTables, dates: Iterable, keys: Sequence[str] = COUNTRY_KEY,
                     choice: str = CURRENT, index: LandingIndex | None = None) -> DataFrame:
    """Country (or other key) rollups of the named dates."""
    return country_rollup(typed_for_dates(tables, dates, choice, index), keys)


def rollup_history(tables: SourceTables, keys: Sequence[str] = COUNTRY_KEY, choice: str = CURRENT,
                   index: LandingIndex | None = None, dates: Iterable | None = None) -> DataFrame:
    """Rollups of every accepted date (or of the accepted ones among ``dates``)."""
    return country_rollup(typed_history(tables, choice, index, dates), keys)
