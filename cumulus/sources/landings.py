"""Landed snapshot files: name and header checks, and the landing chosen per date.

``snapshot_files`` holds one row per landing and grows with the number of
days only, so every operator here works on a small table. The landing
chosen for a date decides which ``snapshot_rows`` are read; see
:mod:`cumulus.sources.snapshots`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.dates import RUN_TIME_OF_DAY, run_moment, snapshot_date

# The fourteen columns every daily snapshot file must carry, in their usual order.
REQUIRED_COLUMNS = (
    "FIPS", "Admin2", "Province_State", "Country_Region", "Last_Update", "Lat", "Long_",
    "Confirmed", "Deaths", "Recovered", "Active", "Combined_Key", "Incident_Rate",
    "Case_Fatality_Ratio",
)

# Landing choice per date: the latest landing replaces earlier ones; the
# earliest one is what the first daily run saw.
CURRENT = "current"
FIRST = "first"

STATUS_BAD_NAME = "bad_name"
STATUS_MISSING_COLUMNS = "missing_columns"
STATUS_SUPERSEDED = "superseded"
STATUS_CURRENT = "current"


def _required() -> Column:
    return F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])


def header_columns(header: Column) -> Column:
    """The header line split into its column names, in file order; names may be quoted as in CSV."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), header), F.lit(r',("[^"]*(?:""[^"]*)*"|[^,]*)'), 1)
    plain = lambda c: F.replace(F.regexp_replace(c, '^"|"$', ""), F.lit('""'), F.lit('"'))
    return F.transform(cells, lambda c: F.when(c.startswith('"'), plain(c)).otherwise(c))


def with_header_checks(files: DataFrame) -> DataFrame:
    """Add ``snapshot_date``, ``missing``, ``extra``, ``reordered`` and ``complete``."""
    cols = header_columns(F.col("header"))
    required = _required()
    present_in_header_order = F.filter(cols, lambda c: F.array_contains(required, c))
    present_in_listed_order = F.filter(required, lambda c: F.array_contains(cols, c))
    missing = F.filter(required, lambda c: ~F.array_contains(cols, c))
    return files.withColumns(
        {
            "snapshot_date": snapshot_date(F.col("file_name")),
            "missing": missing,
            "extra": F.filter(cols, lambda c: ~F.array_contains(required, c)),
            "reordered": present_in_header_order != present_in_listed_order,
            "complete": F.size(missing) == 0,
        }
    )


def _latest_first() -> list[Column]:
    return [F.col("landed_at").desc(), F.col("file_id").desc()]


def _earliest_first() -> list[Column]:
    return [F.col("landed_at").asc(), F.col("file_id").asc()]


def file_audit(files: DataFrame) -> DataFrame:
    """Status of every landing: bad_name, missing_columns, superseded or current."""
    checked = with_header_checks(files)
    newer = Window.partitionBy("file_name").orderBy(*_latest_first())
    is_latest = F.row_number().over(newer) == 1
    status = (
        F.when(F.col("snapshot_date").isNull(), F.lit(STATUS_BAD_NAME))
        .when(~F.col("complete"), F.lit(STATUS_MISSING_COLUMNS))
        .when(~is_latest, F.lit(STATUS_SUPERSEDED))
        .otherwise(F.lit(STATUS_CURRENT))
    )
    return checked.select(
        "file_id", "file_name", "snapshot_date", "missing", "extra", "reordered",
        status.alias("status"),
    )


def chosen_landings(files: DataFrame, choice: str = CURRENT) -> DataFrame:
    """One row per snapshot date: the landing that counts for it.

    ``choice`` is :data:`CURRENT` (latest ``landed_at``, ties to the larger
    ``file_id``) or :data:`FIRST` (earliest, ties to the smaller id). Names
    that are not ``MM-dd-yyyy.csv`` are ignored. Columns: ``snapshot_date``,
    ``file_id``, ``landed_at``, ``accepted`` (the header has every required
    column) and ``missing``.
    """
    order = _latest_first() if choice == CURRENT else _earliest_first()
    checked = with_header_checks(files).where(F.col("snapshot_date").isNotNull())
    rank = F.row_number().over(Window.partitionBy("snapshot_date").orderBy(*order))
    return (
        checked.withColumn("_rank", rank)
        .where(F.col("_rank") == 1)
        .select(
            "snapshot_date", "file_id", "file_name", "landed_at", "header",
            F.col("complete").alias("accepted"), "missing",
        )
    )


def accepted_landings(files: DataFrame, choice: str = CURRENT) -> DataFrame:
    """Chosen landings whose header carries every required column."""
    return chosen_landings(files, choice).where("accepted")


def late_files(files: DataFrame) -> DataFrame:
    """Dated landings that arrived after the scheduled run that needed them.

    The run for report date D is scheduled at 05:55 on D + 1 (wall clock, as
    stored). ``is_correction`` marks landings that replace an earlier landing
    of the same file name.
    """
    dated = files.withColumn("snapshot_date", snapshot_date(F.col("file_name"))).where(
        F.col("snapshot_date").isNotNull()
    )
    deadline = run_moment(F.col("snapshot_date"))
    earlier = Window.partitionBy("file_name").orderBy(*_earliest_first())
    late = dated.withColumns(
        {"_deadline": deadline, "_order": F.row_number().over(earlier)}
    ).where(F.col("landed_at") > F.col("_deadline"))
    minutes_late = F.timestamp_diff("MINUTE", F.col("_deadline"), F.col("landed_at"))
    return late.select(
        "file_id", "file_name", "snapshot_date", "landed_at",
        minutes_late.cast("bigint").alias("minutes_late"),
        (F.col("_order") > 1).alias("is_correction"),
    )


__all__ = [
    "REQUIRED_COLUMNS", "CURRENT", "FIRST", "RUN_TIME_OF_DAY", "with_header_checks",
    "file_audit", "chosen_landings", "accepted_landings", "late_files",
]


def coverage(files: DataFrame) -> DataFrame:
    """One row per calendar date from the first to the last dated landing.

    ``landings`` counts the date's landings, ``file_id`` is the current one
    (null when none landed), and ``status`` is 'accepted', 'rejected' (the
    current landing lacks required columns) or 'missing'. ``reportable``
    tells whether the date and the day before are both accepted, which the
    daily report for the date needs.
    """
    checked = with_header_checks(files).where(F.col("snapshot_date").isNotNull())
    per_date = checked.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("landings"),
        F.max_by(F.struct("file_id", "complete"), F.struct("landed_at", "file_id")).alias("_current"),
    )
    span = checked.agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("snapshot_date"))
    status = (
        F.when(F.col("_current").isNull(), F.lit("missing"))
        .when(F.col("_current.complete"), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    by_day = days.join(per_date, "snapshot_date", "left").select(
        "snapshot_date", F.coalesce("landings", F.lit(0)).cast("bigint").alias("landings"),
        F.col("_current.file_id").alias("file_id"), status.alias("status"),
    )
    previous = by_day.select(
        F.date_add("snapshot_date", 1).alias("snapshot_date"), (F.col("status") == "accepted").alias("_prev_ok")
    )
    joined = by_day.join(previous, "snapshot_date", "left")
    reportable = (F.col("status") == "accepted") & F.coalesce(F.col("_prev_ok"), F.lit(False))
    return joined.select("snapshot_date", "landings", "file_id", "status", reportable.alias("reportable"))
