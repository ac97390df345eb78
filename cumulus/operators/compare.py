"""Day-over-day comparison of rollups: the progress table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.operators.rollup import COUNTRY_KEY, MEASURES

# Differences are listed in ranking order: confirmed, recovered, deaths, active.
DELTA_ORDER = ("confirmed", "recovered", "deaths", "active")


def compare_days(
    rollup: DataFrame,
    keys: Sequence[str] = COUNTRY_KEY,
    lag_days: int = 1,
    measures: Sequence[str] = MEASURES,
    ratio: str | None = "ratio",
    date_col: str = "snapshot_date",
) -> DataFrame:
    """Put each key's rollup on day D beside its rollup on D - ``lag_days``.

    One row per (report_date, key) present on both days; a key present on
    one day only is dropped and a missing day is never bridged. Columns:
    ``<m>_cur``, ``<m>_prev`` for every measure (and the ratio), then
    ``<m>_add`` = cur - prev (negative values kept) and ``ratio_change``.

    The earlier day is found with a range frame over the day number, which
    selects the row exactly ``lag_days`` earlier: the rollup is shuffled
    once by key and read once, instead of being joined with itself.
    """
    values = list(measures) + ([ratio] if ratio else [])
    day = F.unix_date(F.col(date_col))
    earlier = Window.partitionBy(*keys).orderBy(day).rangeBetween(-lag_days, -lag_days)
    prev = {f"{v}_prev": F.first(F.col(v)).over(earlier) for v in values}
    prev["_has_prev"] = F.count(F.lit(1)).over(earlier) > 0
    paired = rollup.withColumns(prev).where("_has_prev")
    current = [F.col(v).alias(f"{v}_cur") for v in values]
    side_by_side = [c for v in values for c in (f"{v}_cur", f"{v}_prev")]
    deltas = [(F.col(f"{m}_cur") - F.col(f"{m}_prev")).alias(f"{m}_add")
              for m in DELTA_ORDER if m in measures]
    extra = [(F.col(f"{ratio}_cur") - F.col(f"{ratio}_prev")).alias(f"{ratio}_change")] if ratio else []
    return paired.select(
        F.col(date_col).alias("report_date"), *keys, *current, *[c for c in paired.columns if c.endswith("_prev")]
    ).select("report_date", *keys, *side_by_side, *deltas, *extra)


def one_sided(rollup: DataFrame, report_date, lag_days: int = 1, keys: Sequence[str] = COUNTRY_KEY,
              measure: str = "confirmed", date_col: str = "snapshot_date") -> DataFrame:
    """Keys with a rollup on exactly one of D and D - ``lag_days``.

    ``side`` is 'current' when the key is on D only and 'previous' when it
    is on the earlier day only; ``measure`` is that day's value.
    """
    d = F.lit(report_date).cast("date")
    # A key has one row per day, so the maximum is that day's value.
    of_day = {"_cur": F.col(date_col) == d, "_prev": F.col(date_col) == F.date_sub(d, lag_days)}
    both = rollup.groupBy(*keys).agg(*[F.max(F.when(day, F.col(measure))).alias(name) for name, day in of_day.items()])
    return both.where(F.col("_cur").isNull() != F.col("_prev").isNull()).select(
        *keys,
        F.when(F.col("_prev").isNull(), F.lit("current")).otherwise(F.lit("previous")).alias("side"),
        F.coalesce(F.col("_cur"), F.col("_prev")).alias(measure),
    )
