"""Forecast jobs on the history of country sums."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cumulus.functions.dates import as_date
from cumulus.operators.forecast import trend_forecast
from cumulus.plans.snapshots import LandingIndex, rollup_history
from cumulus.sources.catalog import SourceTables

HORIZON_DAYS = 7
# The model learns from this many days up to the cutoff.
LEARNED_DAYS = 14


def case_forecast(spark: SparkSession, source_dir: str, cutoff=None, horizon: int = HORIZON_DAYS,
                  learned_days: int = LEARNED_DAYS) -> DataFrame:
    """Each country's expected confirmed cases for the days after ``cutoff``.

    Countries with cases on the cutoff are forecast from their last two weeks; later snapshots are not read. By default
    the cutoff lies ``horizon`` days before the newest landing, so that the forecast can be held against what came.
    The job fails when the cutoff has no accepted landing.
    """
    tables = SourceTables(spark, source_dir)
    index = LandingIndex(tables)
    day = as_date(cutoff) if cutoff is not None else index.latest() - dt.timedelta(days=horizon)
    index.require([day])
    learned = [day - dt.timedelta(days=i) for i in range(learned_days)]
    return trend_forecast(rollup_history(tables, index=index, dates=learned), day, horizon)
