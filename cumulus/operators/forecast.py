"""Forecasts of cumulative counts, one model per key, fitted where the key's rows are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def middle(values: Column) -> Column:
    """The median of an array of numbers, null for an empty one."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def trend_forecast(counts: DataFrame, cutoff, horizon: int, keys: Sequence[str] = ("country",), value: str = "confirmed",
                   date_col: str = "snapshot_date") -> DataFrame:
    """Expected ``value`` of every key with a count on ``cutoff``, for each of the ``horizon`` days after it.

    The model is a straight line through the key's counts: its slope is the median of the slopes between all pairs of
    days, its height the median of what the days leave. A few days with wrong or missing counts, the last one
    included, do not bend it. A cumulative count is not expected to fall, nor to be below 0. ``counts`` has one row per
    key and day of the time that the model learns from; each key's days are collected, no more than that time has.
    """
    day = F.datediff(F.col(date_col), F.lit(cutoff))
    points = counts.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(day.alias("x"), F.col(value).cast("double").alias("y")))).alias("p"))
    later = lambda a: F.filter("p", lambda b: b.x > a.x)
    slopes = F.flatten(F.transform("p", lambda a: F.transform(later(a), lambda b: (b.y - a.y) / (b.x - a.x))))
    fitted = points.where(F.exists("p", lambda a: a.x == 0)).withColumn("slope", F.greatest(F.coalesce(middle(slopes), F.lit(0.0)), F.lit(0.0)))
    fitted = fitted.withColumn("height", middle(F.transform("p", lambda a: a.y - F.col("slope") * a.x)))
    ahead = fitted.select(*keys, "slope", "height", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
    return ahead.select(
        *keys, F.date_add(F.lit(cutoff), F.col("ahead")).alias("forecast_date"),
        F.greatest(F.col("height") + F.col("slope") * F.col("ahead"), F.lit(0.0)).alias("forecast"),
    )
