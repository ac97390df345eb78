"""Access to the job's input tables.

The job reads four landed tables from one folder:

* ``snapshot_files`` - one row per landing of a daily CSV file (name,
  landing time, header line);
* ``snapshot_rows`` - one row per data line of a landed file, every cell
  bound to its header name as raw text;
* ``feed_polls`` - one row per poll of the chat update feed (raw JSON);
* ``subscribers`` - the stored subscriber registry.

Each is a Parquet table named ``<table>.parquet`` inside that folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cumulus.functions.feed import accept_repeated_keys

SNAPSHOT_FILES = "snapshot_files"
SNAPSHOT_ROWS = "snapshot_rows"
FEED_POLLS = "feed_polls"
SUBSCRIBERS = "subscribers"


@dataclass(frozen=True)
class SourceTables:
    """The landed input tables of one deployment, read lazily from ``root``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def snapshot_files(self) -> DataFrame:
        return self.read(SNAPSHOT_FILES)

    def snapshot_rows(self) -> DataFrame:
        return self.read(SNAPSHOT_ROWS)

    def feed_polls(self) -> DataFrame:
        accept_repeated_keys(self.spark)
        return self.read(FEED_POLLS)

    def subscribers(self) -> DataFrame:
        return self.read(SUBSCRIBERS)
