"""Streaming subscriber registration: each feed chat id is registered once.

Polls are taken in by a first query, which parses each body once, quarantines
what is malformed, and logs where each chat of a micro-batch comes first. A
second query follows that log and the registry itself, and remembers
every chat id in Spark's streaming state. So a micro-batch knows which of its
chats are new without reading the registry, however large that is, and ids that
other jobs have registered become known as they are stored. Duplicate log rows
do not change the minimum kept per chat, so the order of first occurrence over
the whole stream is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators.ranking import sequence_number
from cumulus.operators.subscribers import first_occurrences, unregistered
from cumulus.plans.subscribers import PROVENANCE, REGISTRY_SCHEMA, open_registry
from cumulus.plans.workspace import REGISTRY, Workspace
from cumulus.sources import feed
from cumulus.sources.catalog import SourceTables
from cumulus.streaming.sources import poll_stream

FIRST_SEEN_LOG = "first_seen_log"
FEED_QUARANTINE = "feed_quarantine"
FIRST_SEEN_SCHEMA = "chat_id bigint, first_polled_at timestamp_ntz, first_poll_id bigint, first_pos int"


def log_first_seen(ws: Workspace):
    """The micro-batch function: log where each chat of the polls comes first, and quarantine malformed parts."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        # Parsed once per batch; a lost cached block is parsed again to the same rows.
        elements = feed.classified(batch).persist()
        try:
            ws.append(feed.rejected(elements).withColumn("epoch", F.lit(epoch_id)), FEED_QUARANTINE)
            ws.append(first_occurrences(feed.accepted(elements)), FIRST_SEEN_LOG)
        finally:
            elements.unpersist()

    return apply


def chats_by_state(ws: Workspace, files_per_batch: int = 1000) -> DataFrame:
    """Streaming DataFrame of the chats that a micro-batch names: where each came first, and whether it is ``new``.

    The state has one row for each chat id. A chat is new when the registry does not hold it and no earlier
    micro-batch named it; all rows of a micro-batch carry the same time.
    """
    read = ws.spark.readStream
    seen = read.schema(FIRST_SEEN_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(ws.path(FIRST_SEEN_LOG))
    held = read.schema(REGISTRY_SCHEMA).parquet(ws.path(REGISTRY)).where(F.col("chat_id").isNotNull())
    first = F.struct(*PROVENANCE)
    named = seen.select("chat_id", first.alias("first"), F.lit(False).alias("held")).unionByName(
        held.select("chat_id", F.lit(None).cast(seen.select(first.alias("first")).schema["first"].dataType).alias("first"), F.lit(True).alias("held")))
    state = named.withColumn("batch", F.current_timestamp()).groupBy("chat_id").agg(
        F.min("first").alias("first"), F.bool_or("held").alias("held"), F.min("batch").alias("since"), F.max("batch").alias("last"))
    return state.select("chat_id", "first.*", (~F.col("held") & (F.col("since") == F.col("last"))).alias("new"))


def append_new_chats(ws: Workspace):
    """The micro-batch function: append new chats to the registry.

    The first micro-batch after a start may have been appended before the last stop, so it alone is compared with
    the registry.
    """
    started = []

    def apply(batch: DataFrame, epoch_id: int) -> None:
        fresh = batch.where("new").select("chat_id", *PROVENANCE)
        if not started:
            # The anti-join is evaluated by this single append job, before the registry changes.
            fresh = unregistered(fresh, ws.read(REGISTRY, REGISTRY_SCHEMA))
        ws.append(fresh, REGISTRY)
        started.append(epoch_id)

    return apply


def first_seen_chats(ws: Workspace) -> DataFrame:
    """Where each chat of the logged batches comes first in the whole feed."""
    seen = ws.read(FIRST_SEEN_LOG, FIRST_SEEN_SCHEMA)
    return first_occurrences(seen.select(
        "chat_id", F.col("first_polled_at").alias("polled_at"), F.col("first_poll_id").alias("poll_id"),
        F.col("first_pos").alias("pos")))


def appended_ids(ws: Workspace) -> DataFrame:
    """Chats the feed added to the registry, numbered by first occurrence in the whole feed."""
    registry = ws.read(REGISTRY, REGISTRY_SCHEMA).where(F.col("first_poll_id").isNotNull()).select("chat_id")
    order = [F.col("first_polled_at"), F.col("first_poll_id"), F.col("first_pos")]
    return sequence_number(first_seen_chats(ws).join(registry.distinct(), "chat_id", "left_semi"), order, "seq")
