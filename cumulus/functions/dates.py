"""Date expressions: snapshot dates from file names, report labels, run times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Snapshot files are named after the day they describe, month first.
SNAPSHOT_NAME_PATTERN = r"^([0-9]{2}-[0-9]{2}-[0-9]{4})\.csv\z"
SNAPSHOT_NAME_FORMAT = "MM-dd-yyyy"
# The report message writes its date day first.
REPORT_LABEL_FORMAT = "dd-MM-yyyy"
# The daily run for report date D starts at this wall-clock time on D + 1.
RUN_TIME_OF_DAY = dt.time(5, 55)


def snapshot_date(file_name: Column) -> Column:
    """DATE named by a ``MM-dd-yyyy.csv`` file name, or null for any other name."""
    stem = F.regexp_extract(file_name, SNAPSHOT_NAME_PATTERN, 1)
    return F.when(stem != F.lit(""), F.try_to_date(stem, SNAPSHOT_NAME_FORMAT))


def report_label(date: Column) -> Column:
    """The report date as printed in the message (day first)."""
    return F.date_format(date, REPORT_LABEL_FORMAT)


def run_moment(report_date: Column) -> Column:
    """TIMESTAMP_NTZ of the scheduled run that reports on ``report_date``."""
    seconds = RUN_TIME_OF_DAY.hour * 3600 + RUN_TIME_OF_DAY.minute * 60
    return F.to_timestamp_ntz(F.date_add(report_date, 1).cast("string")) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(seconds)
    )


def first_report_date_after(moment: Column) -> Column:
    """Earliest report date whose scheduled run starts strictly after ``moment``."""
    seconds = RUN_TIME_OF_DAY.hour * 3600 + RUN_TIME_OF_DAY.minute * 60
    shifted = moment - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
    return F.to_date(shifted)


def as_date(value: str | dt.date) -> dt.date:
    """Accept an ISO date string or a date and return a date."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def written_date(cell: Column) -> Column:
    """The date of an update time as the snapshot files write it, or null when it is no valid time.

    Written as ``2031-03-05 04:10:00``, ``2031-03-05T04:10:00Z`` or ``3/5/31 4:10``; the time zone is not applied.
    """
    clock = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    long = rf"^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})( {clock}|T{clock}Z)\z"
    short = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([01]?[0-9]|2[0-3]):[0-5][0-9]\z"
    day = F.when(cell.rlike(long), F.substring(cell, 1, 10)).when(cell.rlike(short), F.regexp_replace(cell, short, "20$3-$1-$2"))
    return day.try_cast("date")
