"""Streaming sources: landing manifests and feed polls arriving as files.

A landing manifest is a Parquet file of ``snapshot_files`` rows (one row
per landed CSV file); a poll file is a Parquet file of ``feed_polls``
rows. Both are read with Spark's file stream source, which records the
files it has taken in the query's checkpoint, so a restarted query
continues where it stopped. ``files_per_batch`` bounds the work of one
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.functions.feed import accept_repeated_keys

LANDING_SCHEMA = "file_id bigint, file_name string, landed_at timestamp_ntz, header string"
POLL_SCHEMA = "poll_id bigint, polled_at timestamp_ntz, body string"


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming DataFrame of landing manifests dropped into ``landing_dir``."""
    return (spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def poll_stream(spark: SparkSession, poll_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming DataFrame of feed polls dropped into ``poll_dir``."""
    accept_repeated_keys(spark)
    return (spark.readStream.schema(POLL_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(poll_dir))
