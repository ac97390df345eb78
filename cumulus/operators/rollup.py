"""Keyed rollups of typed snapshot rows and the case fatality ratio."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four cumulative measures of a snapshot, in table order.
MEASURES = ("confirmed", "deaths", "recovered", "active")
COUNTRY_KEY = ("country",)
PROVINCE_KEY = ("country", "province")


def percent_ratio(numerator: Column, denominator: Column, scale: float = 100.0, on_zero: str = "null") -> Column:
    """``numerator / denominator * scale`` (division first).

    When the denominator is 0 the ratio is null, or with ``on_zero="ieee"`` what floating point numbers give:
    infinity with the sign of the numerator, or NaN for 0 / 0.
    """
    ratio = F.try_divide(numerator, denominator)
    if on_zero == "ieee":
        limit = F.when(numerator == 0, F.lit(float("nan"))).when(numerator > 0, F.lit(float("inf"))).when(numerator < 0, F.lit(float("-inf")))
        ratio = F.when(denominator == 0, limit).otherwise(ratio)
    elif on_zero != "null":
        raise ValueError(f"on_zero must be 'null' or 'ieee', not {on_zero!r}")
    return ratio * F.lit(scale)


def keyed_rollup(
    typed: DataFrame,
    keys: Sequence[str] = COUNTRY_KEY,
    measures: Sequence[str] = MEASURES,
    date_col: str = "snapshot_date",
) -> DataFrame:
    """Sum every measure per date and key.

    Rows with a null key are dropped, null cells are skipped and a group
    whose cells are all null sums to 0. Keys are compared exactly. The
    aggregation is partial on the map side, so a key holding a large share
    of the rows still sends one row per task through the shuffle.
    """
    keyed = typed
    for key in keys:
        keyed = keyed.where(F.col(key).isNotNull())
    sums = [F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures]
    return keyed.groupBy(date_col, *keys).agg(*sums)


def with_fatality_ratio(rollup: DataFrame, name: str = "ratio", on_zero: str = "null") -> DataFrame:
    """Add deaths per 100 confirmed cases, computed on the sums; see :func:`percent_ratio` for ``on_zero``."""
    return rollup.withColumn(name, percent_ratio(F.col("deaths"), F.col("confirmed"), on_zero=on_zero))


def country_rollup(typed: DataFrame, keys: Sequence[str] = COUNTRY_KEY) -> DataFrame:
    """Per (snapshot_date, key) sums of the four measures plus ``ratio``."""
    return with_fatality_ratio(keyed_rollup(typed, keys))
