"""Builders of small landed tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from cumulus.sources.landings import REQUIRED_COLUMNS

FULL_HEADER = ",".join(REQUIRED_COLUMNS)
ROW_COLUMNS = ("file_id",) + REQUIRED_COLUMNS
ROW_SCHEMA = ", ".join(["file_id bigint"] + [f"{c} string" for c in REQUIRED_COLUMNS])
FILES_SCHEMA = "file_id bigint, file_name string, landed_at timestamp_ntz, header string"


def snapshot_row(file_id: int, country, confirmed=None, deaths=None, recovered=None, active=None,
                 province=None, admin2=None, combined_key=None) -> tuple:
    cells = dict.fromkeys(REQUIRED_COLUMNS)
    cells.update(Country_Region=country, Confirmed=confirmed, Deaths=deaths, Recovered=recovered,
                 Active=active, Province_State=province, Admin2=admin2, Combined_Key=combined_key)
    return (file_id,) + tuple(cells[c] for c in REQUIRED_COLUMNS)


def write_tables(spark: SparkSession, folder: str, files=(), rows=(), polls=(), subscribers=None) -> str:
    """Write the four input tables of a deployment into ``folder``."""
    spark.createDataFrame(list(files), FILES_SCHEMA).write.mode("overwrite").parquet(f"{folder}/snapshot_files.parquet")
    spark.createDataFrame(list(rows), ROW_SCHEMA).write.mode("overwrite").parquet(f"{folder}/snapshot_rows.parquet")
    spark.createDataFrame(list(polls), "poll_id bigint, polled_at timestamp_ntz, body string").write.mode(
        "overwrite").parquet(f"{folder}/feed_polls.parquet")
    subs = [(s,) for s in (subscribers or [])]
    spark.createDataFrame(subs, "chat_id bigint").write.mode("overwrite").parquet(f"{folder}/subscribers.parquet")
    return folder


def at(day: str, hour: int = 4, minute: int = 0) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour, minute=minute)
